-- Assets whose two mold codes differ, with the orders each code reaches.
WITH c AS (SELECT mold_code, count(*) AS n FROM work_orders GROUP BY mold_code)
SELECT a.asset_code, a.shop_code, a.maintenance_code, coalesce(s.n, 0) AS shop_orders, coalesce(m.n, 0) AS maint_orders
FROM fixed_assets a LEFT JOIN c s ON s.mold_code = a.shop_code LEFT JOIN c m ON m.mold_code = a.maintenance_code
WHERE a.shop_code IS DISTINCT FROM a.maintenance_code
