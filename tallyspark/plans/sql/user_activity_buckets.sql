-- Users per recency band at 2026-07-01 and licence label.
SELECT CASE WHEN locked = 'Y' THEN 'Bloqueado' WHEN last_login IS NULL THEN 'Nunca ingresó'
            WHEN DATE '2026-07-01' - last_login <= 30 THEN 'Activo (0-30 días)'
            WHEN DATE '2026-07-01' - last_login <= 60 THEN 'Moderado (31-60 días)'
            WHEN DATE '2026-07-01' - last_login <= 90 THEN 'Bajo uso (61-90 días)'
            ELSE 'Inactivo (+90 días)' END AS band,
       CASE WHEN license_code = 'S' THEN 'Professional' WHEN license_code = 'H' THEN 'Limited' ELSE 'Otro' END AS license, count(*) AS users
FROM erp_users GROUP BY ALL
