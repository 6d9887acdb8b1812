-- Views named SB1_VIEW% with base tables matching the manufacturing patterns.
WITH v AS (
  SELECT *, list_sort(list_transform(list_filter(coalesce(dependencies, []), lambda d: d.base_type = 'TABLE'),
                                     lambda d: d.base_name)) AS tl
  FROM catalog_objects WHERE object_kind = 'VIEW'),
t AS (SELECT *, CASE WHEN len(tl) > 0 THEN array_to_string(tl, ', ') END AS tables FROM v),
m AS (SELECT *, CAST(len(list_filter(tl, lambda x: x LIKE '%BEAS_%' OR x LIKE '%FTAPL%' OR x LIKE '%APLATZ%')) AS INTEGER) AS matches
      FROM t WHERE schema_name = 'SBO_PLANTA' AND object_name LIKE 'SB1_VIEW%' AND CAST(created_at AS DATE) >= DATE '2023-03-01')
SELECT object_id, object_name, tables, matches FROM m WHERE matches > 0
