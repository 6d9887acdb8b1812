-- Positive balances without an outgoing posting in the 180 days before 2026-07-01.
WITH lo AS (SELECT item_code, warehouse, max(doc_date) AS last_out
            FROM (SELECT DISTINCT * FROM stock_ledger) WHERE out_qty > 0 GROUP BY ALL)
SELECT b.item_code, b.warehouse, b.on_hand, b.stock_value, lo.last_out,
       CAST(DATE '2026-07-01' - lo.last_out AS INTEGER) AS idle_days
FROM bin_stock b LEFT JOIN lo ON lo.item_code = b.item_code AND lo.warehouse = b.warehouse
WHERE b.on_hand > 0 AND (lo.last_out IS NULL OR DATE '2026-07-01' - lo.last_out > 180)
