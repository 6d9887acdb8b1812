-- One summary row over the coverage of 2026-07-01: monitored, passing, failing, share, verdict.
WITH cov AS (
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
dl AS (SELECT DISTINCT * FROM doc_lines WHERE obj_type = 15),
demand AS (
  SELECT l.item_code, sum(l.quantity) AS consumption
  FROM dl l JOIN cur h ON h.doc_id = l.doc_id
  WHERE h.canceled = 'N' AND h.doc_date >= DATE '2026-04-02'
  GROUP BY l.item_code),
piv AS (
  SELECT item_code,
         coalesce(sum(CASE WHEN warehouse = 'UIO_MP' THEN on_hand END), 0) AS uio_mp,
         coalesce(sum(CASE WHEN warehouse = 'UIO_PT' THEN on_hand END), 0) AS uio_pt,
         coalesce(sum(CASE WHEN warehouse = 'UIO_PROD' THEN on_hand END), 0) AS uio_prod,
         coalesce(sum(CASE WHEN warehouse = 'GYE_PT' THEN on_hand END), 0) AS gye_pt,
         coalesce(sum(CASE WHEN warehouse = 'GYE_MP' THEN on_hand END), 0) AS gye_mp,
         coalesce(sum(CASE WHEN warehouse = 'UIO_CONS' THEN on_hand END), 0) AS uio_cons,
         coalesce(sum(CASE WHEN warehouse = 'UIO_ MAT' THEN on_hand END), 0) AS uio_mat
  FROM bin_stock
  WHERE warehouse IN ('UIO_MP', 'UIO_PT', 'UIO_PROD', 'GYE_PT', 'GYE_MP', 'UIO_CONS', 'UIO_ MAT')
  GROUP BY item_code),
base AS (
  SELECT a.item_code, a.secondary_code, a.item_name, coalesce(a.watch_customer, 'Otro') AS customer,
         coalesce(a.target_days, 20) AS target_days, a.lead_time, a.min_level,
         p.uio_mp, p.uio_pt, p.uio_prod, p.gye_pt, p.gye_mp, p.uio_cons, p.uio_mat,
         p.uio_prod + p.uio_pt AS uio_total, p.gye_pt + p.gye_mp AS gye_total, p.uio_pt + p.gye_pt AS stock,
         d.consumption,
         CAST(round(coalesce(d.consumption, 0) * 1000000) AS HUGEINT) AS c,
         CAST(round((p.uio_pt + p.gye_pt) * 1000000) AS HUGEINT) AS s,
         CAST(round(coalesce(a.min_level, 0) * 1000000) AS HUGEINT) AS ml,
         coalesce(a.lead_time, 0) AS lt
  FROM articles a JOIN piv p ON p.item_code = a.item_code LEFT JOIN demand d ON d.item_code = a.item_code
  WHERE a.watched = 'Y'),
r AS (
  SELECT *, sign(c) * ((abs(c) * 100 + 45000000) // 90000000) AS dc,
         sign(c * lt + 90 * ml) * ((abs(c * lt + 90 * ml) * 100 + 45000000) // 90000000) AS ro
  FROM base),
q AS (
  SELECT *,
         CASE WHEN dc > 0 THEN sign(s) * ((2 * abs(s) + dc * 100) // (2 * dc * 100)) ELSE 0 END AS doh,
         CASE WHEN dc > 0 THEN s >= CAST(target_days AS HUGEINT) * dc * 10000 ELSE 0 >= target_days END AS ok,
         CASE WHEN dc > 0 THEN s >= CAST(target_days + 5 AS HUGEINT) * dc * 10000 ELSE 0 >= target_days + 5 END AS green
  FROM r)
SELECT item_code, secondary_code, item_name, customer, target_days, lead_time, min_level,
       uio_mp, uio_pt, uio_prod, gye_pt, gye_mp, uio_cons, uio_mat, uio_total, gye_total, stock, consumption,
       CAST(CAST(dc AS DOUBLE) / 100 AS DECIMAL(38,2)) AS daily_consumption,
       CAST(CAST(ro AS DOUBLE) / 100 AS DECIMAL(38,2)) AS reorder_qty,
       CAST(CAST(doh AS DOUBLE) / 100 AS DECIMAL(38,2)) AS days_on_hand,
       CASE WHEN ok THEN 1 ELSE 0 END AS meets_target,
       CASE WHEN green THEN 'Verde' WHEN ok THEN 'Amarillo' ELSE 'Rojo' END AS status
FROM q
), agg AS (SELECT count(*) AS n, count(*) FILTER (WHERE meets_target = 1) AS p FROM cov)
SELECT n AS items_monitored, p AS items_passing, n - p AS items_failing,
       CASE WHEN n > 0 THEN p / n ELSE 0.0 END AS share,
       CASE WHEN n > 0 THEN p / n ELSE 0.0 END >= 0.70 AS meets_goal,
       CASE WHEN (CASE WHEN n > 0 THEN p / n ELSE 0.0 END) >= 0.70 THEN 'CUMPLE META' ELSE 'NO CUMPLE META' END AS verdict
FROM agg
