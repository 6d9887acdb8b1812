-- Kilograms issued to and received from each work order, line by line.
WITH cur AS (
  SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) = 1),
dl AS (SELECT DISTINCT * FROM doc_lines WHERE base_type = 202 AND obj_type IN (59, 60)),
kg AS (
  SELECT l.base_id, l.obj_type,
         CASE WHEN upper(a.sales_unit) IN ('KG', 'KILOGRAMO') THEN CAST(l.quantity AS DOUBLE)
              ELSE CAST(l.quantity AS DOUBLE) * CAST(a.weight_g AS DOUBLE) / 1000 END AS kg
  FROM dl l JOIN cur h ON h.doc_id = l.doc_id AND h.canceled = 'N'
  LEFT JOIN articles a ON a.item_code = l.item_code),
sums AS (
  SELECT base_id, coalesce(sum(kg) FILTER (obj_type = 60), 0) AS issued, coalesce(sum(kg) FILTER (obj_type = 59), 0) AS received,
         count(*) FILTER (kg IS NULL) AS unknown
  FROM kg GROUP BY base_id)
SELECT w.work_order, w.mold_code, w.area, issued AS issued_kg, received AS received_kg, issued - received AS loss_kg,
       CASE WHEN issued <> 0 THEN (issued - received) / issued END AS loss_share, unknown AS lines_without_kg
FROM sums s JOIN work_orders w ON w.work_order = s.base_id
