-- Users with lock flag 'N', licence type and days since last login at 2026-07-01.
SELECT user_id, user_code, user_name, license_code, CASE WHEN license_code = 'S' THEN 'Professional' WHEN license_code = 'H' THEN 'Limited' ELSE 'Otro' END AS license,
       CASE WHEN superuser = 'Y' THEN 'Sí' ELSE 'No' END AS superuser_label, created, last_login,
       CAST(DATE '2026-07-01' - last_login AS INTEGER) AS days_since_login
FROM erp_users WHERE locked = 'N'
