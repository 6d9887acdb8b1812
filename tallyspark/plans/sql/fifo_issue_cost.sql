-- Each issue against every receipt whose units overlap its own on the item's line of units.
WITH p AS (SELECT DISTINCT * FROM stock_ledger WHERE trans_type <> 67),
r AS (
  SELECT item_code, calc_price, in_qty AS qty, sum(in_qty) OVER (PARTITION BY item_code ORDER BY doc_date, trans_seq) AS until
  FROM p WHERE in_qty > 0),
i AS (
  SELECT trans_seq, item_code, doc_date, out_qty, out_qty AS qty,
         sum(out_qty) OVER (PARTITION BY item_code ORDER BY doc_date, trans_seq) AS until
  FROM p WHERE out_qty > 0),
used AS (
  SELECT i.trans_seq, least(i.until, r.until) - greatest(i.until - i.qty, r.until - r.qty) AS qty, r.calc_price
  FROM i JOIN r ON r.item_code = i.item_code AND r.until > i.until - i.qty AND r.until - r.qty < i.until
  WHERE r.calc_price IS NOT NULL),
c AS (SELECT trans_seq, sum(CAST(qty AS DECIMAL(19,6)) * calc_price) AS cost, sum(qty) AS qty FROM used GROUP BY trans_seq)
SELECT i.trans_seq, i.item_code, i.doc_date, i.out_qty, round(coalesce(c.cost, 0), 6) AS cost, i.out_qty - coalesce(c.qty, 0) AS uncosted_qty
FROM i LEFT JOIN c ON c.trans_seq = i.trans_seq
