-- Positive on-hand assigned to receipt layers newest first, summed per age band at 2026-07-01.
WITH led AS (SELECT DISTINCT * FROM stock_ledger),
bal AS (SELECT item_code, warehouse, sum(on_hand) AS on_hand FROM bin_stock WHERE on_hand > 0 GROUP BY ALL),
rec AS (
  SELECT l.item_code, l.warehouse, l.doc_date, l.in_qty, b.on_hand,
         coalesce(sum(l.in_qty) OVER (PARTITION BY l.item_code, l.warehouse ORDER BY l.doc_date DESC, l.trans_seq DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
  FROM led l JOIN bal b ON b.item_code = l.item_code AND b.warehouse = l.warehouse
  WHERE l.in_qty > 0),
layers AS (
  SELECT item_code, warehouse,
         CASE WHEN DATE '2026-07-01' - doc_date <= 30 THEN '0-30' WHEN DATE '2026-07-01' - doc_date <= 90 THEN '31-90'
              WHEN DATE '2026-07-01' - doc_date <= 180 THEN '91-180' ELSE '181+' END AS age_band,
         least(in_qty, greatest(on_hand - newer, 0)) AS quantity
  FROM rec),
tot AS (SELECT item_code, warehouse, sum(in_qty) AS total_in FROM rec GROUP BY ALL),
unknown AS (
  SELECT b.item_code, b.warehouse, 'unknown' AS age_band, b.on_hand - coalesce(t.total_in, 0) AS quantity
  FROM bal b LEFT JOIN tot t ON t.item_code = b.item_code AND t.warehouse = b.warehouse),
alll AS (SELECT item_code, warehouse, age_band, sum(quantity) AS quantity FROM layers GROUP BY ALL
         UNION ALL SELECT * FROM unknown)
SELECT * FROM alll WHERE quantity > 0
