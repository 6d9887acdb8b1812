-- Longest chain of views below each view, with circular groups taken as one view.
WITH RECURSIVE v AS (SELECT * FROM catalog_objects WHERE object_kind = 'VIEW'),
deps AS (SELECT object_id AS id, unnest(dependencies) AS d FROM v),
edges AS (SELECT DISTINCT deps.id, v.object_id AS base FROM deps JOIN v ON v.object_name = deps.d.base_name
          WHERE deps.d.base_type = 'VIEW'),
reach(id, base) AS (
  SELECT id, base FROM edges
  UNION
  SELECT r.id, e.base FROM reach r JOIN edges e ON e.id = r.base),
circles AS (SELECT a.id, min(a.base) AS circle FROM reach a JOIN reach b ON b.id = a.base AND b.base = a.id GROUP BY a.id),
units AS (SELECT v.object_id AS id, coalesce(c.circle, v.object_id) AS unit FROM v LEFT JOIN circles c ON c.id = v.object_id),
steps(unit, step) AS (
  SELECT unit, 0 FROM units
  UNION
  SELECT a.unit, s.step + 1 FROM steps s JOIN units b ON b.unit = s.unit JOIN edges e ON e.base = b.id
    JOIN units a ON a.id = e.id WHERE a.unit <> b.unit)
SELECT v.object_id, v.schema_name, v.object_name, max(s.step) AS step, any_value(c.circle) AS circle
FROM v JOIN units u ON u.id = v.object_id JOIN steps s ON s.unit = u.unit LEFT JOIN circles c ON c.id = v.object_id
GROUP BY v.object_id, v.schema_name, v.object_name
