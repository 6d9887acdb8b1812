-- Postings once each, counted and summed per transaction type.
SELECT trans_type, count(*) AS postings, sum(in_qty) AS in_qty, sum(out_qty) AS out_qty
FROM (SELECT DISTINCT * FROM stock_ledger) GROUP BY trans_type
