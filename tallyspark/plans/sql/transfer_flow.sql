-- Quantity moved per month, item and pair of branches: receipts, or issues of lines that never arrived.
WITH p AS (SELECT DISTINCT * FROM transfer_postings),
source AS (
  SELECT transfer_id, line_num, item_code, left(warehouse, 3) AS branch
  FROM p WHERE out_qty > 0
  QUALIFY row_number() OVER (PARTITION BY transfer_id, line_num, item_code ORDER BY trans_seq) = 1),
moves AS (
  SELECT r.doc_date, r.item_code, s.branch AS from_branch, left(r.warehouse, 3) AS to_branch, r.in_qty AS moved
  FROM p r LEFT JOIN source s ON s.transfer_id IS NOT DISTINCT FROM r.transfer_id
    AND s.line_num IS NOT DISTINCT FROM r.line_num AND s.item_code IS NOT DISTINCT FROM r.item_code
  WHERE r.in_qty > 0
  UNION ALL
  SELECT i.doc_date, i.item_code, left(i.warehouse, 3), NULL, i.out_qty
  FROM p i WHERE i.out_qty > 0 AND NOT EXISTS (
    SELECT 1 FROM p r WHERE r.in_qty > 0 AND r.transfer_id IS NOT DISTINCT FROM i.transfer_id
      AND r.line_num IS NOT DISTINCT FROM i.line_num AND r.item_code IS NOT DISTINCT FROM i.item_code))
SELECT year(doc_date) AS year, month(doc_date) AS month, item_code, from_branch, to_branch,
       sum(moved) AS quantity, count(*) AS postings
FROM moves GROUP BY ALL
