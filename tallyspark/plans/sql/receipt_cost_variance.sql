-- Actual against standard value of costed production receipts per year, month and item group.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM doc_lines),
led AS (SELECT DISTINCT * FROM stock_ledger WHERE trans_type = 59),
rows AS (
  SELECT h.doc_date, a.group_name, a.last_purchase_price AS std_cost, g.trans_seq, g.in_qty AS ledger_qty,
         CAST(CAST(g.calc_price AS DECIMAL(38,6)) * g.in_qty AS DECIMAL(38,6)) AS value
  FROM dl l JOIN cur h ON h.doc_id = l.doc_id JOIN articles a ON a.item_code = l.item_code
  JOIN led g ON g.base_ref = CAST(h.doc_num AS VARCHAR) AND g.line_num = l.line_num AND g.item_code = l.item_code
  WHERE l.obj_type = 59 AND h.canceled = 'N' AND l.work_order > 0 AND a.group_code BETWEEN 101 AND 104)
SELECT year(doc_date) AS year, month(doc_date) AS month, group_name, count(*) AS rows,
       sum(value) AS actual_value, CAST(sum(CAST(std_cost AS DECIMAL(38,6)) * ledger_qty) AS DECIMAL(38,6)) AS std_value,
       sum(value) - CAST(sum(CAST(std_cost AS DECIMAL(38,6)) * ledger_qty) AS DECIMAL(38,6)) AS variance
FROM rows WHERE std_cost IS NOT NULL GROUP BY ALL
