-- Sorted base tables and area of the plant schema's views named SB1_VIEW% or PLG% from 2023-03-01.
WITH v AS (
  SELECT *, list_sort(list_transform(list_filter(coalesce(dependencies, []), lambda d: d.base_type = 'TABLE'),
                                     lambda d: d.base_name)) AS tl
  FROM catalog_objects WHERE object_kind = 'VIEW'),
t AS (SELECT *, CASE WHEN len(tl) > 0 THEN array_to_string(tl, ', ') END AS tables FROM v)
SELECT object_id, object_name, created_at, tables, CAST(len(tl) AS INTEGER) AS table_count,
       CASE
         WHEN tables LIKE '%BEAS_%' THEN 'BEAS Manufacturing'
         WHEN tables LIKE '%FTAPL%' THEN 'BEAS Manufacturing'
         WHEN tables LIKE '%FTPOS%' THEN 'BEAS Manufacturing'
         WHEN tables LIKE '%FTIMD%' THEN 'BEAS Manufacturing'
         WHEN tables LIKE '%FTORD%' THEN 'BEAS Manufacturing'
         WHEN tables LIKE '%FTRES%' THEN 'BEAS Manufacturing'
         WHEN tables LIKE '%FTINR%' THEN 'BEAS Manufacturing'
         WHEN tables LIKE '%FTHAUPT%' THEN 'BEAS Manufacturing'
         WHEN tables LIKE '%FTSTMP%' THEN 'BEAS Manufacturing'
         WHEN tables LIKE '%APLATZ%' THEN 'BEAS Manufacturing'
         WHEN tables LIKE '%OINV%' THEN 'Ventas'
         WHEN tables LIKE '%INV1%' THEN 'Ventas'
         WHEN tables LIKE '%ODLN%' THEN 'Ventas'
         WHEN tables LIKE '%DLN1%' THEN 'Ventas'
         WHEN tables LIKE '%ORDR%' THEN 'Ventas'
         WHEN tables LIKE '%RDR1%' THEN 'Ventas'
         WHEN tables LIKE '%OQUT%' THEN 'Ventas'
         WHEN tables LIKE '%QUT1%' THEN 'Ventas'
         WHEN tables LIKE '%OSLP%' THEN 'Ventas'
         WHEN tables LIKE '%OPOR%' THEN 'Compras'
         WHEN tables LIKE '%POR1%' THEN 'Compras'
         WHEN tables LIKE '%OPRQ%' THEN 'Compras'
         WHEN tables LIKE '%PRQ1%' THEN 'Compras'
         WHEN tables LIKE '%OPDN%' THEN 'Compras'
         WHEN tables LIKE '%PDN1%' THEN 'Compras'
         WHEN tables LIKE '%OPCH%' THEN 'Compras'
         WHEN tables LIKE '%PCH1%' THEN 'Compras'
         WHEN tables LIKE '%OITM%' THEN 'Inventario'
         WHEN tables LIKE '%OITW%' THEN 'Inventario'
         WHEN tables LIKE '%OWTR%' THEN 'Inventario'
         WHEN tables LIKE '%WTR1%' THEN 'Inventario'
         WHEN tables LIKE '%OIGE%' THEN 'Inventario'
         WHEN tables LIKE '%IGE1%' THEN 'Inventario'
         WHEN tables LIKE '%OIGN%' THEN 'Inventario'
         WHEN tables LIKE '%IGN1%' THEN 'Inventario'
         WHEN tables LIKE '%OBTQ%' THEN 'Inventario'
         WHEN tables LIKE '%OBTW%' THEN 'Inventario'
         WHEN tables LIKE '%OWHS%' THEN 'Inventario'
         WHEN tables LIKE '%OACT%' THEN 'Finanzas / Tesorería'
         WHEN tables LIKE '%OJDT%' THEN 'Finanzas / Tesorería'
         WHEN tables LIKE '%JDT1%' THEN 'Finanzas / Tesorería'
         WHEN tables LIKE '%OBNK%' THEN 'Finanzas / Tesorería'
         WHEN tables LIKE '%OVPM%' THEN 'Finanzas / Tesorería'
         WHEN tables LIKE '%VPM1%' THEN 'Finanzas / Tesorería'
         WHEN tables LIKE '%ORCT%' THEN 'Finanzas / Tesorería'
         WHEN tables LIKE '%RCT1%' THEN 'Finanzas / Tesorería'
         WHEN tables LIKE '%OPRJ%' THEN 'Proyectos'
         WHEN tables LIKE '%OPMG%' THEN 'Proyectos'
         WHEN tables LIKE '%OWOR%' THEN 'Producción SBO'
         WHEN tables LIKE '%WOR1%' THEN 'Producción SBO'
         WHEN tables LIKE '%OCRD%' THEN 'Socios de Negocio'
         WHEN tables LIKE '%CRD1%' THEN 'Socios de Negocio'
         ELSE 'Otros' END AS area
FROM t
WHERE schema_name = 'SBO_PLANTA' AND (object_name LIKE 'SB1_VIEW%' OR object_name LIKE 'PLG%')
  AND CAST(created_at AS DATE) >= DATE '2023-03-01'
