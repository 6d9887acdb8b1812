-- Per-order stoppage and timing totals over distinct events.
WITH e AS (SELECT DISTINCT * FROM shop_events)
SELECT work_order, count(*) FILTER (WHERE event_kind = 'STOP') AS stops,
       count(*) FILTER (WHERE event_kind = 'STOP' AND reason = 'Moldes') AS mold_stops,
       count(*) FILTER (WHERE event_kind = 'TIME') AS timings, count(*) FILTER (WHERE cycle = 0) AS zero_cycles,
       CASE WHEN count(cycle) > 0 THEN
         CAST(CAST((2 * CAST(sum(cycle) * 1000000 AS HUGEINT) + count(cycle)) // (2 * count(cycle)) AS DOUBLE) / 1000000
              AS DECIMAL(38,6)) END AS mean_cycle,
       min(event_ts) AS first_event, max(event_ts) AS last_event
FROM e GROUP BY work_order
