-- Each login with the user's next event as its end when that event is a logout.
WITH e AS (SELECT DISTINCT * FROM login_log WHERE action IN ('L', 'O')),
o AS (SELECT *, lead(action) OVER w AS na, lead(session_ts) OVER w AS nt FROM e
      WINDOW w AS (PARTITION BY user_code ORDER BY session_ts, CASE WHEN action = 'L' THEN 0 ELSE 1 END,
                   workstation NULLS FIRST, client_version NULLS FIRST))
SELECT user_code, session_ts AS start, CASE WHEN na = 'O' THEN nt END AS "end",
       CASE WHEN na = 'O' THEN (epoch_us(nt) - epoch_us(session_ts)) / 60000000.0 END AS minutes
FROM o WHERE action = 'L'
