-- Unlocked users by logins since 2026-06-01, with active days, logins per day and rank.
WITH lg AS (SELECT DISTINCT * FROM login_log WHERE action = 'L' AND session_date >= DATE '2026-06-01'),
pu AS (SELECT user_code, count(*) AS logins, count(DISTINCT session_date) AS active_days FROM lg GROUP BY user_code)
SELECT u.user_id, u.user_code, CASE WHEN license_code = 'S' THEN 'Professional' WHEN license_code = 'H' THEN 'Limited' ELSE 'Otro' END AS license, pu.logins, pu.active_days,
       CAST(CAST((200 * pu.logins + pu.active_days) // (2 * pu.active_days) AS DOUBLE) / 100 AS DECIMAL(38,2)) AS logins_per_day,
       CAST(rank() OVER (ORDER BY pu.logins DESC) AS INTEGER) AS rank
FROM erp_users u JOIN pu ON pu.user_code = u.user_code
WHERE u.locked = 'N'
