-- Actual against standard cycle where both are positive.
WITH perf AS (
WITH ev AS (SELECT DISTINCT * FROM shop_events),
st AS (SELECT work_order FROM ev WHERE event_kind = 'STOP' AND reason = 'Moldes'),
tm AS (SELECT work_order, cycle, cavities FROM ev WHERE event_kind = 'TIME'),
j AS (
  SELECT year(w.start_date) AS year, month(w.start_date) AS month, w.mold_code, w.area, a.asset_code,
         a.description, w.work_order, w.std_cavities, w.std_cycle, w.usable_cavities, st.work_order AS stop_wo,
         tm.cycle, tm.cavities
  FROM fixed_assets a JOIN work_orders w ON w.mold_code = a.shop_code
  LEFT JOIN st ON st.work_order = w.work_order LEFT JOIN tm ON tm.work_order = w.work_order)
SELECT year, month, mold_code, area, asset_code, description, max(std_cavities) AS std_cavities, max(std_cycle) AS std_cycle,
       min(coalesce(usable_cavities, 0)) AS usable_min, max(coalesce(usable_cavities, 0)) AS usable_max,
       min(coalesce(cavities, 0)) AS cavities_min, max(coalesce(cavities, 0)) AS cavities_max,
       count(stop_wo) AS failures,
       CASE WHEN count(cycle) > 0 THEN CAST(CAST((2 * CAST(sum(cycle) * 1000000 AS HUGEINT) + count(cycle)) // (2 * count(cycle)) AS DOUBLE) / 1000000 AS DECIMAL(38,6)) ELSE 0 END AS cycle,
       count(DISTINCT work_order) AS orders
FROM j GROUP BY year, month, mold_code, area, asset_code, description
)
SELECT year, month, mold_code, area, asset_code, std_cycle, cycle, CAST(cycle AS DOUBLE) / CAST(std_cycle AS DOUBLE) - 1 AS deviation FROM perf WHERE std_cycle > 0 AND cycle > 0
