-- Documents entered more than 3 days after their date, per type and month of the current version.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
ent AS (SELECT doc_id, min(created_at) AS entered FROM doc_headers GROUP BY doc_id),
d AS (SELECT c.obj_type, c.doc_date, CAST(CAST(e.entered AS DATE) - c.doc_date AS INTEGER) AS delay
      FROM cur c JOIN ent e ON e.doc_id = c.doc_id)
SELECT obj_type, year(doc_date) AS year, month(doc_date) AS month, count(*) AS documents,
       count(*) FILTER (WHERE delay > 3) AS late, max(delay) AS max_delay
FROM d GROUP BY ALL
