-- ABC classes by delivered value from 2025-07-01 to 2026-07-01.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM doc_lines),
v AS (
  SELECT l.item_code, sum(l.line_total) AS value
  FROM dl l JOIN cur h ON h.doc_id = l.doc_id
  WHERE l.obj_type = 15 AND h.canceled = 'N' AND h.doc_date >= DATE '2025-07-01' AND h.doc_date < DATE '2026-07-01'
  GROUP BY l.item_code HAVING sum(l.line_total) > 0),
r AS (
  SELECT item_code, value, CAST(row_number() OVER (ORDER BY value DESC, item_code) AS INTEGER) AS rank,
         CAST(sum(value) OVER (ORDER BY value DESC, item_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(value) OVER () AS DOUBLE) AS cum_share
  FROM v)
SELECT item_code, value, rank, cum_share,
       CASE WHEN cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS class
FROM r
