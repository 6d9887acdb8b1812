-- Running balance per item and warehouse after each posting.
SELECT trans_seq, item_code, warehouse, doc_date, in_qty, out_qty,
       sum(in_qty - out_qty) OVER (PARTITION BY item_code, warehouse ORDER BY doc_date, trans_seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM (SELECT DISTINCT * FROM stock_ledger)
