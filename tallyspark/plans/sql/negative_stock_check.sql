-- Negative balances with the key's last incoming and outgoing posting dates.
WITH led AS (SELECT DISTINCT * FROM stock_ledger),
d AS (SELECT item_code, warehouse, max(CASE WHEN in_qty > 0 THEN doc_date END) AS last_in,
             max(CASE WHEN out_qty > 0 THEN doc_date END) AS last_out FROM led GROUP BY ALL)
SELECT b.item_code, b.warehouse, b.on_hand, d.last_in, d.last_out
FROM bin_stock b LEFT JOIN d ON d.item_code = b.item_code AND d.warehouse = b.warehouse
WHERE b.on_hand < 0
