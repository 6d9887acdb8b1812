-- Every user with total logins, logins since 2026-06-01 and logins per completed month to 2026-07-01.
WITH lg AS (SELECT DISTINCT * FROM login_log WHERE action = 'L'),
pu AS (SELECT user_code, count(*) AS total, count(*) FILTER (WHERE session_date >= DATE '2026-06-01') AS l30,
              min(session_date) AS first_login FROM lg GROUP BY user_code),
j AS (SELECT u.*, pu.total, pu.l30, pu.first_login,
             (2026 * 12 + 7) - (year(pu.first_login) * 12 + month(pu.first_login))
               - CASE WHEN day(pu.first_login) > 1 THEN 1 ELSE 0 END AS months
      FROM erp_users u LEFT JOIN pu ON pu.user_code = u.user_code)
SELECT user_id, user_code, CASE WHEN license_code = 'S' THEN 'Professional' WHEN license_code = 'H' THEN 'Limited' ELSE 'Otro' END AS license, CASE WHEN superuser = 'Y' THEN 'Sí' ELSE 'No' END AS superuser_label,
       CASE WHEN locked = 'Y' THEN 'Bloqueado' ELSE 'Activo' END AS state, last_login, total AS total_logins,
       l30 AS logins_30d, first_login,
       CASE WHEN months > 0 THEN CAST(CAST((200 * total + months) // (2 * months) AS DOUBLE) / 100 AS DECIMAL(38,2)) END
         AS logins_per_month
FROM j
