-- Objects whose texts agree after lower-casing and collapsing white space.
WITH n AS (SELECT object_id, trim(regexp_replace(lower(object_text), '\s+', ' ', 'g')) AS norm
           FROM catalog_objects WHERE object_text IS NOT NULL)
SELECT min(object_id) AS first_id, count(*) AS copies, list_sort(list(object_id)) AS ids
FROM n GROUP BY norm HAVING count(*) >= 2
