-- Balances of 2025-07 to 2026-06 rewound from today's, posting by posting, at the latest price known by then.
WITH months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) t(m)),
l AS (SELECT DISTINCT * FROM stock_ledger),
p AS (
  SELECT item_code, warehouse, doc_date, in_qty - out_qty AS net FROM l
  UNION ALL
  SELECT item_code, warehouse, doc_date, in_qty - out_qty FROM (SELECT DISTINCT * FROM transfer_postings)),
pairs AS (SELECT item_code, warehouse FROM bin_stock UNION SELECT item_code, warehouse FROM p),
later AS (
  SELECT m.month_end, p.item_code, p.warehouse, sum(p.net) AS net
  FROM months m JOIN p ON p.doc_date > m.month_end GROUP BY ALL),
cost AS (
  SELECT m.month_end, l.item_code, l.warehouse, arg_max(l.calc_price, (l.doc_date, l.trans_seq)) AS price
  FROM months m JOIN l ON l.doc_date <= m.month_end WHERE l.calc_price IS NOT NULL GROUP BY ALL),
q AS (
  SELECT m.month_end, x.item_code, x.warehouse, coalesce(b.on_hand, 0) - coalesce(n.net, 0) AS quantity,
         coalesce(c.price, b.avg_price) AS unit_cost
  FROM months m CROSS JOIN pairs x
  LEFT JOIN bin_stock b ON b.item_code = x.item_code AND b.warehouse = x.warehouse
  LEFT JOIN later n ON n.month_end = m.month_end AND n.item_code = x.item_code AND n.warehouse = x.warehouse
  LEFT JOIN cost c ON c.month_end = m.month_end AND c.item_code = x.item_code AND c.warehouse = x.warehouse)
SELECT month_end, item_code, warehouse, quantity, unit_cost,
       round(CAST(quantity AS DECIMAL(19,6)) * CAST(unit_cost AS DECIMAL(18,6)), 6) AS value
FROM q WHERE quantity <> 0
