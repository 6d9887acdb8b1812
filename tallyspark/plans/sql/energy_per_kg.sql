-- Kilograms and metered energy per machine and month, either side kept where the other has nothing.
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
made AS (SELECT year(closed_at) AS year, month(closed_at) AS month, machine, count(*) AS positions, sum(kg) AS kg
         FROM kg WHERE closed_at IS NOT NULL GROUP BY 1, 2, 3),
used AS (SELECT year(day) AS year, month(day) AS month, coalesce(machine, '') AS machine, sum(kwh) AS kwh
         FROM (SELECT DISTINCT * FROM energy_readings) GROUP BY 1, 2, 3)
SELECT coalesce(m.year, u.year), coalesce(m.month, u.month), coalesce(m.machine, u.machine), coalesce(positions, 0),
       kg, kwh, CASE WHEN kg > 0 THEN round(CAST(kwh AS DOUBLE) / CAST(kg AS DOUBLE), 6) END
FROM made m FULL JOIN used u ON m.year = u.year AND m.month = u.month AND m.machine = u.machine
