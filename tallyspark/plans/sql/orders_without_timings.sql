-- Work orders without any timing event.
SELECT w.work_order, w.mold_code, w.start_date, w.status, year(w.start_date) AS year, month(w.start_date) AS month,
       'Sin registros en BEAS_TIEMPOS_PRODUCCION' AS reason
FROM work_orders w
WHERE NOT EXISTS (SELECT 1 FROM shop_events e WHERE e.work_order = w.work_order AND e.event_kind = 'TIME')
