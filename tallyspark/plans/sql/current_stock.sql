-- Non-zero branch balances with free stock and the latest receipt and issue of the key.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM doc_lines),
mv AS (
  SELECT l.item_code, l.warehouse, l.obj_type, h.doc_date, l.line_num, h.doc_num, l.quantity,
         row_number() OVER (PARTITION BY l.item_code, l.warehouse, l.obj_type
                            ORDER BY h.doc_date DESC NULLS LAST, l.line_num DESC NULLS LAST,
                                     h.doc_num DESC NULLS LAST, l.quantity DESC NULLS LAST) AS rk
  FROM dl l JOIN cur h ON h.doc_id = l.doc_id
  WHERE h.canceled = 'N' AND l.obj_type IN (59, 60)),
r AS (SELECT * FROM mv WHERE rk = 1 AND obj_type = 59),
i AS (SELECT * FROM mv WHERE rk = 1 AND obj_type = 60)
SELECT substr(b.warehouse, 1, 3) AS branch, b.warehouse, b.warehouse_name, b.item_code, a.item_name,
       b.on_hand, b.committed, b.on_hand - coalesce(b.committed, 0) AS free_stock, b.on_order, b.avg_price,
       b.stock_value, r.doc_date, r.doc_num, r.quantity, i.doc_date, i.doc_num, i.quantity
FROM bin_stock b
JOIN articles a ON a.item_code = b.item_code
LEFT JOIN r ON r.item_code = b.item_code AND r.warehouse = b.warehouse
LEFT JOIN i ON i.item_code = b.item_code AND i.warehouse = b.warehouse
WHERE b.on_hand <> 0 AND (b.warehouse LIKE 'GYE%' OR b.warehouse LIKE 'UIO%')
  AND a.group_code IS NOT NULL AND a.group_code NOT IN (106, 107, 108)
