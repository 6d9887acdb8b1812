-- Rows of the per-order mold report with a positive cycle and with a zero or NULL one.
WITH ev AS (SELECT DISTINCT * FROM shop_events),
st AS (SELECT work_order FROM ev WHERE event_kind = 'STOP' AND reason = 'Moldes'),
tm AS (SELECT work_order, cycle, cavities FROM ev WHERE event_kind = 'TIME'),
j AS (
  SELECT year(w.start_date) AS year, month(w.start_date) AS month, w.mold_code, w.area, a.asset_code,
         a.description, w.work_order, w.std_cavities, w.std_cycle, w.usable_cavities, st.work_order AS stop_wo,
         coalesce(tm.cycle, 0) AS cycle, tm.cavities
  FROM fixed_assets a LEFT JOIN work_orders w ON w.mold_code = a.maintenance_code
  LEFT JOIN st ON st.work_order = w.work_order LEFT JOIN tm ON tm.work_order = w.work_order),
byorder AS (
SELECT year, month, mold_code, area, asset_code, description, max(std_cavities) AS std_cavities, max(std_cycle) AS std_cycle,
       min(coalesce(usable_cavities, 0)) AS usable_min, max(coalesce(usable_cavities, 0)) AS usable_max,
       min(coalesce(cavities, 0)) AS cavities_min, max(coalesce(cavities, 0)) AS cavities_max,
       count(stop_wo) AS failures,
       CAST(CAST((2 * CAST(sum(cycle) * 1000000 AS HUGEINT) + count(cycle)) // (2 * count(cycle)) AS DOUBLE) / 1000000 AS DECIMAL(38,6)) AS cycle, count(DISTINCT work_order) AS orders, work_order
FROM j GROUP BY year, month, mold_code, area, asset_code, description, work_order)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE cycle > 0) AS with_cycle, count(*) FILTER (WHERE cycle = 0 OR cycle IS NULL) AS without_cycle FROM byorder
