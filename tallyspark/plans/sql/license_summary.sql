-- Users, active, locked and superusers per raw licence code.
SELECT license_code,
       CASE WHEN license_code = 'S' THEN 'Professional (Completa)' WHEN license_code = 'H' THEN 'Limited (Limitada)'
            ELSE 'Otro' END AS license,
       count(*) AS total, count(*) FILTER (WHERE locked = 'N') AS active, count(*) FILTER (WHERE locked = 'Y') AS locked,
       count(*) FILTER (WHERE superuser = 'Y') AS superusers
FROM erp_users GROUP BY license_code
