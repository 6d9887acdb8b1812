-- The newest row per catalog object.
SELECT object_id, object_kind, object_name, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY updated_at DESC) AS rn FROM catalog_objects)
WHERE rn = 1
