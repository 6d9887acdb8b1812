-- Stock to move between the branches, from 90 days of demand before 2026-07-01. Excess is kept as whole
-- millionths times 90, so that the final rounding (half up, to hundredths) is exact.
WITH cur AS (
  SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) = 1),
demand AS (
  SELECT l.item_code, left(l.warehouse, 3) AS branch, sum(l.quantity) AS used
  FROM (SELECT DISTINCT * FROM doc_lines WHERE obj_type = 15) l JOIN cur h ON h.doc_id = l.doc_id
  WHERE h.canceled = 'N' AND h.doc_date >= DATE '2026-04-02' GROUP BY ALL),
excess AS (
  SELECT a.item_code, b.branch,
         CAST(coalesce(s.on_hand, 0) * 1000000 AS HUGEINT) * 90
         - CAST(coalesce(d.used, 0) * 1000000 AS HUGEINT) * coalesce(a.target_days, 20) AS e
  FROM articles a CROSS JOIN (VALUES ('UIO'), ('GYE')) b(branch)
  LEFT JOIN bin_stock s ON s.item_code = a.item_code AND s.warehouse = b.branch || '_PT'
  LEFT JOIN demand d ON d.item_code = a.item_code AND d.branch = b.branch
  WHERE a.watched = 'Y'),
moves AS (
  SELECT f.item_code, f.branch AS from_branch, t.branch AS to_branch,
         (-t.e + 450000) // 900000 AS lack, (least(f.e, -t.e) + 450000) // 900000 AS quantity
  FROM excess f JOIN excess t ON t.item_code = f.item_code AND f.e > 0 AND t.e < 0)
SELECT item_code, from_branch, to_branch, CAST(lack / 100 AS DECIMAL(38,2)) AS lack,
       CAST(quantity / 100 AS DECIMAL(38,2)) AS quantity
FROM moves WHERE quantity > 0
