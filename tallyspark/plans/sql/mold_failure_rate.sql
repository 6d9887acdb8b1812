-- Mold stoppages (reason exactly 'Moldes') and timing records per mold and month of order start,
-- each order counted once.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM shop_events),
per_order AS (
  SELECT work_order, count(*) FILTER (WHERE event_kind = 'STOP' AND reason = 'Moldes') AS s,
         count(*) FILTER (WHERE event_kind = 'TIME') AS t
  FROM ev GROUP BY work_order),
g AS (
  SELECT year(o.start_date) AS year, month(o.start_date) AS month, o.mold_code,
         count(*) AS orders, coalesce(sum(p.t), 0) AS timings, coalesce(sum(p.s), 0) AS mold_stops
  FROM work_orders o LEFT JOIN per_order p ON p.work_order = o.work_order
  WHERE o.mold_code IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT year, month, mold_code, orders, timings, mold_stops,
       round(CAST(mold_stops AS DECIMAL(38,10)) / orders, 4) AS stops_per_order,
       CASE WHEN timings > 0 THEN round(CAST(mold_stops * 1000 AS DECIMAL(38,10)) / timings, 4) END
         AS stops_per_1000_timings
FROM g
