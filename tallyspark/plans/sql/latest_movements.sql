-- Latest receipt or issue per item, type and warehouse from 2023-01-01 to 2026-07-01.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM doc_lines),
mv AS (
  SELECT substr(l.warehouse, 1, 3) AS branch, h.doc_date, l.obj_type,
         CASE WHEN l.obj_type = 59 THEN 'ENTRADA' ELSE 'SALIDA' END AS direction, h.doc_num, l.item_code,
         a.item_name, l.warehouse, CASE WHEN l.obj_type = 59 THEN l.quantity ELSE -l.quantity END AS net_qty,
         l.price,
         row_number() OVER (PARTITION BY l.item_code, l.obj_type, l.warehouse
                            ORDER BY h.doc_date DESC NULLS LAST, l.line_num DESC NULLS LAST,
                                     h.doc_num DESC NULLS LAST, l.quantity DESC NULLS LAST,
                                     l.price DESC NULLS LAST) AS rk
  FROM dl l JOIN cur h ON h.doc_id = l.doc_id JOIN articles a ON a.item_code = l.item_code
  WHERE h.canceled = 'N' AND l.obj_type IN (59, 60)
    AND h.doc_date >= DATE '2023-01-01' AND h.doc_date < DATE '2026-07-01'
    AND (l.warehouse LIKE 'UIO%' OR l.warehouse LIKE 'GYE%')
    AND a.group_code IS NOT NULL AND a.group_code NOT IN (106, 107, 108))
SELECT branch, doc_date, obj_type, direction, doc_num, item_code, item_name, warehouse, net_qty, price
FROM mv WHERE rk = 1
