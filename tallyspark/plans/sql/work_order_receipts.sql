-- Costed production receipts of 2025 and 2026, one row per line and ledger posting.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM doc_lines),
led AS (SELECT DISTINCT * FROM stock_ledger WHERE trans_type = 59)
SELECT l.doc_id, l.line_num, g.trans_seq, h.doc_date, l.work_order, l.position_no, l.item_code, a.group_name,
       l.quantity, a.last_purchase_price AS std_cost, g.calc_price AS actual_cost, g.in_qty AS ledger_qty,
       CAST(CAST(g.calc_price AS DECIMAL(38,6)) * g.in_qty AS DECIMAL(38,6)) AS value,
       CAST(CAST(a.weight_g AS DECIMAL(38,6)) * l.quantity * 0.001 AS DECIMAL(38,6)) AS kg
FROM dl l JOIN cur h ON h.doc_id = l.doc_id JOIN articles a ON a.item_code = l.item_code
LEFT JOIN led g ON g.base_ref = CAST(h.doc_num AS VARCHAR) AND g.line_num = l.line_num AND g.item_code = l.item_code
WHERE l.obj_type = 59 AND h.canceled = 'N' AND year(h.doc_date) IN (2025, 2026) AND l.work_order > 0
  AND a.group_code BETWEEN 101 AND 104
