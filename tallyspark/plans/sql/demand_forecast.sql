-- Forecast of July to September 2026 by the method that did best on April to June. Quantities are whole
-- millionths, so that means round half up exactly. Age 1 is June 2026.
WITH cur AS (
  SELECT * FROM doc_headers QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) = 1),
h AS (
  SELECT l.item_code, datediff('month', h.doc_date, DATE '2026-07-01') AS age,
         CAST(sum(coalesce(l.quantity, 0)) * 1000000 AS HUGEINT) AS q
  FROM (SELECT DISTINCT * FROM doc_lines WHERE obj_type = 15) l JOIN cur h ON h.doc_id = l.doc_id
  WHERE h.canceled = 'N' AND h.doc_date < DATE '2026-07-01' GROUP BY ALL),
asked AS (
  SELECT i.item_code, s.skipped, t.t, m.method, m.rank, m.n,
         s.skipped + CASE WHEN m.n = 1 THEN 12 - t.t ELSE 1 END AS youngest,
         s.skipped + CASE WHEN m.n = 1 THEN 12 - t.t ELSE m.n END AS oldest
  FROM (SELECT DISTINCT item_code FROM h) i, (VALUES (0), (3)) s(skipped), (VALUES (0), (1), (2)) t(t),
       (VALUES ('mean_3', 1, 3), ('mean_12', 2, 12), ('last_year', 3, 1)) m(method, rank, n)),
sums AS (
  SELECT a.item_code, a.skipped, a.t, a.method, a.rank, a.n,
         coalesce(sum(h.q) FILTER (h.age BETWEEN a.youngest AND a.oldest), 0)::HUGEINT AS total,
         coalesce(sum(h.q) FILTER (h.age = 3 - a.t), 0)::HUGEINT AS actual
  FROM asked a LEFT JOIN h ON h.item_code IS NOT DISTINCT FROM a.item_code GROUP BY ALL),
f AS (SELECT *, sign(total)::HUGEINT * ((abs(total) + n * 5000) // (n * 10000)) AS cents FROM sums),
best AS (
  SELECT item_code, method, sum(abs(actual - cents * 10000)) AS error
  FROM f WHERE skipped = 3 GROUP BY item_code, method, rank
  QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY error, rank) = 1)
SELECT f.item_code, CAST(DATE '2026-07-01' + to_months(f.t) AS DATE) AS month, f.method,
       CAST(f.cents / 100 AS DECIMAL(38,2)) AS forecast, CAST(b.error / 1000000 AS DECIMAL(38,6)) AS backtest_error
FROM f JOIN best b ON b.item_code IS NOT DISTINCT FROM f.item_code AND b.method = f.method
WHERE f.skipped = 0
