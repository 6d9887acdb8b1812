-- Balances that differ from the net of their ledger postings.
WITH led AS (SELECT item_code, warehouse, sum(in_qty - out_qty) AS ledger_net
             FROM (SELECT DISTINCT * FROM stock_ledger) GROUP BY ALL),
bal AS (SELECT item_code, warehouse, sum(on_hand) AS on_hand FROM bin_stock GROUP BY ALL),
j AS (SELECT coalesce(b.item_code, l.item_code) AS item_code, coalesce(b.warehouse, l.warehouse) AS warehouse,
             coalesce(b.on_hand, 0) AS on_hand, coalesce(l.ledger_net, 0) AS ledger_net
      FROM bal b FULL OUTER JOIN led l ON l.item_code = b.item_code AND l.warehouse = b.warehouse)
SELECT item_code, warehouse, on_hand, ledger_net, on_hand - ledger_net AS difference
FROM j WHERE on_hand <> ledger_net
