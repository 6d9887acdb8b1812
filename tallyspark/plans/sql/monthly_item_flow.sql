-- Monthly quantity in and out per item and branch.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM doc_lines),
x AS (SELECT 1)
SELECT year(h.doc_date) AS year, month(h.doc_date) AS month, substr(l.warehouse, 1, 3) AS branch, l.item_code,
       coalesce(sum(CASE WHEN l.obj_type = 59 THEN l.quantity END), 0) AS in_qty,
       coalesce(sum(CASE WHEN l.obj_type IN (15, 60) THEN l.quantity END), 0) AS out_qty,
       count(*) AS lines
FROM dl l JOIN cur h ON h.doc_id = l.doc_id
WHERE h.canceled = 'N' AND l.obj_type IN (15, 59, 60) AND l.warehouse IS NOT NULL
GROUP BY ALL
