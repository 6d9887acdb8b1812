-- Objects changed since 2026-01-01, and everything built on the changed views, at the fewest steps.
WITH RECURSIVE v AS (SELECT * FROM catalog_objects WHERE object_kind = 'VIEW'),
deps AS (SELECT object_id AS id, unnest(dependencies) AS d FROM v),
edges AS (
  SELECT DISTINCT deps.id, v.object_id AS base FROM deps JOIN v ON v.object_name = deps.d.base_name
  WHERE deps.d.base_type = 'VIEW'
  UNION
  SELECT q.object_id, v.object_id FROM catalog_objects q JOIN v
    ON list_contains(regexp_split_to_array(lower(q.object_text), '[^\p{L}\p{N}_]+'), lower(v.object_name))
  WHERE q.object_kind = 'QUERY'),
reach(id, hops) AS (
  SELECT object_id, 0 FROM v WHERE updated_at > TIMESTAMP '2026-01-01'
  UNION
  SELECT e.id, r.hops + 1 FROM reach r JOIN edges e ON e.base = r.id WHERE r.hops < (SELECT count(*) FROM v))
SELECT o.object_id, o.object_kind, o.object_name, o.changed, CASE WHEN o.changed THEN 0 ELSE r.hops END AS hops
FROM (SELECT *, coalesce(updated_at > TIMESTAMP '2026-01-01', false) AS changed FROM catalog_objects) o
LEFT JOIN (SELECT id, min(hops) AS hops FROM reach GROUP BY id) r ON r.id = o.object_id
WHERE o.changed OR r.id IS NOT NULL
