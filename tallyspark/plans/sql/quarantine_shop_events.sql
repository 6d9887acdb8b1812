-- Distinct machine-log events with the first failing check.
WITH e AS (SELECT DISTINCT * FROM shop_events)
SELECT e.event_id, e.work_order, e.event_kind,
       CASE WHEN NOT EXISTS (SELECT 1 FROM work_orders w WHERE w.work_order = e.work_order) THEN 'unknown_order'
            WHEN e.ingest_ts - e.event_ts > INTERVAL 1 DAY THEN 'late'
            WHEN e.event_kind = 'STOP' AND e.reason IS NULL THEN 'stop_without_reason'
            WHEN e.event_kind = 'TIME' AND e.cycle IS NULL THEN 'timing_without_cycle' END AS reason
FROM e
