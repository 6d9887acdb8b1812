-- Views without any table dependency.
WITH v AS (
  SELECT *, list_sort(list_transform(list_filter(coalesce(dependencies, []), lambda d: d.base_type = 'TABLE'),
                                     lambda d: d.base_name)) AS tl
  FROM catalog_objects WHERE object_kind = 'VIEW'),
t AS (SELECT *, CASE WHEN len(tl) > 0 THEN array_to_string(tl, ', ') END AS tables FROM v)
SELECT object_id, object_name, schema_name, CAST(coalesce(len(dependencies), 0) AS INTEGER) AS dependency_count
FROM t WHERE len(tl) = 0
