-- Distinct lines with the first failing check.
WITH l AS (SELECT DISTINCT * FROM doc_lines)
SELECT l.doc_id, l.line_num, l.item_code,
       CASE WHEN NOT EXISTS (SELECT 1 FROM doc_headers h WHERE h.doc_id = l.doc_id) THEN 'no_header'
            WHEN NOT EXISTS (SELECT 1 FROM articles a WHERE a.item_code = l.item_code) THEN 'unknown_item'
            WHEN l.warehouse IS NULL THEN 'no_warehouse' WHEN l.quantity IS NULL THEN 'no_quantity'
            WHEN l.quantity <= 0 THEN 'bad_quantity' END IS NULL AS accepted,
       CASE WHEN NOT EXISTS (SELECT 1 FROM doc_headers h WHERE h.doc_id = l.doc_id) THEN 'no_header'
            WHEN NOT EXISTS (SELECT 1 FROM articles a WHERE a.item_code = l.item_code) THEN 'unknown_item'
            WHEN l.warehouse IS NULL THEN 'no_warehouse' WHEN l.quantity IS NULL THEN 'no_quantity'
            WHEN l.quantity <= 0 THEN 'bad_quantity' END AS reason
FROM l
