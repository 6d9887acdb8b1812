-- Signed receipts and issues of June 2026 in the two branches.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM doc_lines),
x AS (SELECT 1)
SELECT l.doc_id, l.line_num, h.doc_num, h.doc_date, l.obj_type,
       CASE WHEN l.obj_type = 59 THEN 'ENTRADA' ELSE 'SALIDA' END AS direction, l.item_code, l.warehouse,
       CASE WHEN l.obj_type = 59 THEN l.quantity WHEN l.quantity IS NOT NULL THEN 0 END AS in_qty,
       CASE WHEN l.obj_type = 60 THEN l.quantity WHEN l.quantity IS NOT NULL THEN 0 END AS out_qty,
       CASE WHEN l.obj_type = 59 THEN l.quantity ELSE -l.quantity END AS net_qty, l.price
FROM dl l JOIN cur h ON h.doc_id = l.doc_id
WHERE h.canceled = 'N' AND l.obj_type IN (59, 60)
  AND h.doc_date >= DATE '2026-06-01' AND h.doc_date < DATE '2026-07-01'
  AND (l.warehouse LIKE 'UIO%' OR l.warehouse LIKE 'GYE%')
