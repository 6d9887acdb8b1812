-- Closed receipts into the production warehouses with the work-order number of 202-based lines.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM doc_lines),
x AS (SELECT 1)
SELECT l.doc_id, l.line_num, h.doc_num, h.doc_date, l.item_code, a.item_name, a.group_name, l.warehouse,
       l.quantity, l.base_type, w.doc_num AS order_num
FROM dl l JOIN cur h ON h.doc_id = l.doc_id JOIN articles a ON a.item_code = l.item_code
LEFT JOIN work_orders w ON l.base_type = 202 AND w.work_order = l.base_id
WHERE l.obj_type = 59 AND l.warehouse IN ('UIO_PROD', 'GYE_PROD') AND h.canceled = 'N' AND h.doc_status = 'C'
  AND h.obj_type = 59
