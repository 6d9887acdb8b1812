-- Monthly energy per machine against the straight line through its months before July 2025.
WITH kg AS (
WITH pos AS (SELECT work_order, unnest(positions) AS p FROM work_orders),
cc AS (SELECT work_order, position_no, max(branch) AS branch, max(area) AS area, max(department) AS department,
              max(machine) AS machine, max(warehouse) AS warehouse
       FROM doc_lines WHERE work_order IS NOT NULL AND position_no IS NOT NULL GROUP BY ALL),
k AS (
  SELECT pos.work_order, p.position_no, p.item_code, p.closed_at, p.produced_qty,
         CASE WHEN upper(a.sales_unit) IN ('KG', 'KILOGRAMO') THEN p.produced_qty
              ELSE CAST(p.produced_qty AS DECIMAL(38,6)) * a.weight_g * 0.001 END AS base,
         coalesce(cc.branch, '') AS branch, coalesce(cc.area, '') AS area, coalesce(cc.department, '') AS department,
         coalesce(cc.machine, '') AS machine, coalesce(cc.warehouse, '') AS warehouse,
         CAST(coalesce(len(list_filter(p.resources, lambda r: r LIKE 'MA%')), 0) AS INTEGER) AS ma_steps
  FROM pos LEFT JOIN articles a ON a.item_code = p.item_code
  LEFT JOIN cc ON cc.work_order = pos.work_order AND cc.position_no = p.position_no
  WHERE p.closed = 'J' AND p.produced_qty > 0),
kg AS (
  SELECT work_order, position_no, item_code, closed_at, produced_qty, CAST(base AS DECIMAL(38,6)) AS base_kg,
         branch, area, department, machine, warehouse, ma_steps,
         CAST(CASE WHEN department = 'IMPR-BOB' THEN base * greatest(ma_steps, 1) ELSE base END AS DECIMAL(38,6)) AS kg
  FROM k)
SELECT * FROM kg
),
made AS (SELECT machine, date_trunc('month', closed_at)::DATE AS month, sum(kg)::DOUBLE AS kg FROM kg GROUP BY 1, 2),
used AS (SELECT machine, date_trunc('month', day)::DATE AS month, sum(kwh) AS kwh
         FROM (SELECT DISTINCT * FROM energy_readings) WHERE kwh IS NOT NULL GROUP BY 1, 2),
r AS (SELECT machine, month, kwh, coalesce(kg, 0) AS kg FROM used LEFT JOIN made USING (machine, month)),
b AS (SELECT machine, min(kg) = max(kg) AS flat, avg(kwh::DOUBLE) AS mean, regr_slope(kwh::DOUBLE, kg) AS slope,
             regr_intercept(kwh::DOUBLE, kg) AS base
      FROM r WHERE month < DATE '2025-07-01' GROUP BY machine),
e AS (SELECT machine, month, kwh, kg, CASE WHEN flat THEN mean ELSE base + slope * kg END AS expected
      FROM r LEFT JOIN b USING (machine))
SELECT *, CASE WHEN expected > 0 THEN kwh::DOUBLE / expected END AS ratio FROM e
