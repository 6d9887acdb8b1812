-- Produced quantity per position against received quantity of live receipt lines.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC) AS rn
                 FROM doc_headers) WHERE rn = 1),
rec AS (
  SELECT l.work_order, l.position_no, sum(l.quantity) AS received
  FROM (SELECT DISTINCT * FROM doc_lines) l JOIN cur h ON h.doc_id = l.doc_id
  WHERE l.obj_type = 59 AND h.canceled = 'N' GROUP BY ALL),
pos AS (SELECT work_order, unnest(positions) AS p FROM work_orders)
SELECT pos.work_order, p.position_no, p.produced_qty, coalesce(r.received, 0) AS received,
       coalesce(p.produced_qty, 0) - coalesce(r.received, 0) AS gap
FROM pos LEFT JOIN rec r ON r.work_order = pos.work_order AND r.position_no = p.position_no
