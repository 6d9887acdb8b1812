-- Balance, postings and last date per item and warehouse over the distinct postings.
SELECT item_code, warehouse, sum(in_qty - out_qty) AS balance, count(*) AS postings, max(doc_date) AS last_doc_date
FROM (SELECT DISTINCT * FROM stock_ledger) GROUP BY item_code, warehouse
