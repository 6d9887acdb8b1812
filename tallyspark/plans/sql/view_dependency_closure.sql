-- Base tables reached by each view directly or through views on views, at the fewest hops.
WITH RECURSIVE v AS (SELECT object_id, object_name, dependencies FROM catalog_objects WHERE object_kind = 'VIEW'),
deps AS (SELECT v.object_id AS via, unnest(coalesce(v.dependencies, [])) AS d FROM v),
edges AS (SELECT DISTINCT deps.via, c.object_id AS child FROM deps JOIN v c ON c.object_name = deps.d.base_name
          WHERE deps.d.base_type = 'VIEW'),
tables AS (SELECT DISTINCT via, d.base_name AS base_name FROM deps WHERE d.base_type = 'TABLE'),
reach(root, via, depth) AS (
  SELECT object_id, object_id, 0 FROM v
  UNION
  SELECT r.root, e.child, r.depth + 1 FROM reach r JOIN edges e ON e.via = r.via
  WHERE r.depth < (SELECT count(*) FROM v))
SELECT r.root AS object_id, v.object_name, t.base_name, min(r.depth) AS depth
FROM reach r JOIN tables t ON t.via = r.via JOIN v ON v.object_id = r.root
GROUP BY r.root, v.object_name, t.base_name
