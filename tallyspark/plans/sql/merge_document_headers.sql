-- Newest version per document and its number of distinct versions.
WITH h AS (SELECT DISTINCT * FROM doc_headers),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn,
             count(*) OVER (PARTITION BY doc_id) AS versions FROM h)
SELECT doc_id, obj_type, doc_num, doc_date, canceled, doc_status, updated_at, versions FROM r WHERE rn = 1
