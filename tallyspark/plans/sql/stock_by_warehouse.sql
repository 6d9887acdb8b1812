-- On-hand per watched item, one column per warehouse, with branch subtotals.
WITH piv AS (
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
  GROUP BY item_code)
SELECT p.item_code, p.uio_mp, p.uio_pt, p.uio_prod, p.gye_pt, p.gye_mp, p.uio_cons, p.uio_mat,
       p.uio_prod + p.uio_pt AS uio_total, p.gye_pt + p.gye_mp AS gye_total, p.uio_pt + p.gye_pt AS stock
FROM piv p
WHERE p.item_code IN (SELECT item_code FROM articles WHERE watched = 'Y')
