-- Same result as the batch trailing demand for 2026-07-01.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM doc_lines WHERE obj_type = 15),
demand AS (
  SELECT l.item_code, sum(l.quantity) AS consumption
  FROM dl l JOIN cur h ON h.doc_id = l.doc_id
  WHERE h.canceled = 'N' AND h.doc_date >= DATE '2026-04-02'
  GROUP BY l.item_code),
micro AS (SELECT item_code, consumption, CAST(round(coalesce(consumption, 0) * 1000000) AS HUGEINT) AS c FROM demand)
SELECT item_code, consumption,
       CAST(CAST(sign(c) * ((abs(c) * 100 + 45000000) // 90000000) AS DOUBLE) / 100 AS DECIMAL(38,2)) AS daily_consumption
FROM micro
