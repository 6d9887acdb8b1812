-- Timing rows and mean cycle per asset (shop-floor code) and order started in 2026.
WITH tm AS (SELECT work_order, cycle FROM (SELECT DISTINCT * FROM shop_events) WHERE event_kind = 'TIME')
SELECT a.asset_code, w.work_order, w.mold_code, count(tm.work_order) AS timing_rows,
       count(*) FILTER (WHERE tm.cycle = 0) AS zero_rows,
       CASE WHEN count(cycle) > 0 THEN CAST(CAST((2 * CAST(sum(cycle) * 1000000 AS HUGEINT) + count(cycle)) // (2 * count(cycle)) AS DOUBLE) / 1000000 AS DECIMAL(38,6)) END AS mean_cycle
FROM fixed_assets a JOIN work_orders w ON w.mold_code = a.shop_code
LEFT JOIN tm ON tm.work_order = w.work_order
WHERE year(w.start_date) = 2026
GROUP BY a.asset_code, w.work_order, w.mold_code
