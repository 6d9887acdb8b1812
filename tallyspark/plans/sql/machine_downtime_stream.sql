-- Stopped time per machine, day and reason: each stop lasts to the machine's next event, split at midnight.
WITH e AS (SELECT DISTINCT event_id, machine, event_ts, event_kind, reason FROM shop_events WHERE machine IS NOT NULL),
n AS (SELECT *, lead(event_ts) OVER (PARTITION BY machine ORDER BY event_ts, event_id) AS until FROM e),
d AS (SELECT machine, reason, event_ts, until, unnest(range(date_trunc('day', event_ts)::TIMESTAMP, until, INTERVAL 1 DAY)) AS day
      FROM n WHERE event_kind = 'STOP' AND until > event_ts)
SELECT machine, CAST(day AS DATE) AS day, reason, count(*) AS stops,
       sum(epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(event_ts, day))) / 60000000.0 AS minutes
FROM d GROUP BY ALL
