-- Daily logins, logouts and failures per user code over distinct events.
SELECT user_code, CAST(session_ts AS DATE) AS day, count(*) FILTER (WHERE action = 'L') AS logins,
       count(*) FILTER (WHERE action = 'O') AS logouts, count(*) FILTER (WHERE action = 'F') AS failures
FROM (SELECT DISTINCT * FROM login_log) GROUP BY ALL
