-- Area of saved queries created from 2023-03-01 in four categories, first matching pattern wins.
SELECT object_id, object_name, category_name, created_at, updated_at,
       CASE
         WHEN object_text LIKE '%BEAS_%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%SB1_VIEW_BEAS%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%SB1_VIEW_%BEAS%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%RECURSOS_BEAS%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%BEAS_PARADAS%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%BEAS_TIEMPOS_PRODUCCION%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%BEAS_FTAPL%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%BEAS_FTPOS%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%BEAS_RESUMEN%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%BEAS_CONSOLIDADO%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%U_beas_%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%U_PLG_%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%SB1_VIEW_PT_RESUMEN%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%RECICLADO_MIPRO%' THEN 'Produccion Beas Manufacturing'
         WHEN object_text LIKE '%OINV%' THEN 'Ventas'
         WHEN object_text LIKE '%INV1%' THEN 'Ventas'
         WHEN object_text LIKE '%ODLN%' THEN 'Ventas'
         WHEN object_text LIKE '%DLN1%' THEN 'Ventas'
         WHEN object_text LIKE '%ORDR%' THEN 'Ventas'
         WHEN object_text LIKE '%RDR1%' THEN 'Ventas'
         WHEN object_text LIKE '%OQUT%' THEN 'Ventas'
         WHEN object_text LIKE '%QUT1%' THEN 'Ventas'
         WHEN object_text LIKE '%OSLP%' THEN 'Ventas'
         WHEN object_text LIKE '%SB1_VIEW_REPORTECLIENTEVENDEDOR%' THEN 'Ventas'
         WHEN object_text LIKE '%SB1_VIEW_VENTAS%' THEN 'Ventas'
         WHEN object_text LIKE '%OPOR%' THEN 'Compras'
         WHEN object_text LIKE '%POR1%' THEN 'Compras'
         WHEN object_text LIKE '%OPRQ%' THEN 'Compras'
         WHEN object_text LIKE '%PRQ1%' THEN 'Compras'
         WHEN object_text LIKE '%OPQT%' THEN 'Compras'
         WHEN object_text LIKE '%PQT1%' THEN 'Compras'
         WHEN object_text LIKE '%OPDN%' THEN 'Compras'
         WHEN object_text LIKE '%PDN1%' THEN 'Compras'
         WHEN object_text LIKE '%OPCH%' THEN 'Compras'
         WHEN object_text LIKE '%PCH1%' THEN 'Compras'
         WHEN object_text LIKE '%OITM%' THEN 'Inventario'
         WHEN object_text LIKE '%OITW%' THEN 'Inventario'
         WHEN object_text LIKE '%OWHS%' THEN 'Inventario'
         WHEN object_text LIKE '%OWTR%' THEN 'Inventario'
         WHEN object_text LIKE '%WTR1%' THEN 'Inventario'
         WHEN object_text LIKE '%OIGE%' THEN 'Inventario'
         WHEN object_text LIKE '%IGE1%' THEN 'Inventario'
         WHEN object_text LIKE '%OGRE%' THEN 'Inventario'
         WHEN object_text LIKE '%GRE1%' THEN 'Inventario'
         WHEN object_text LIKE '%OIGN%' THEN 'Inventario'
         WHEN object_text LIKE '%IGN1%' THEN 'Inventario'
         WHEN object_text LIKE '%OBTQ%' THEN 'Inventario'
         WHEN object_text LIKE '%OBTW%' THEN 'Inventario'
         WHEN object_text LIKE '%OWTQ%' THEN 'Inventario'
         WHEN object_text LIKE '%WTQ1%' THEN 'Inventario'
         WHEN object_text LIKE '%SB1_VIEW_ANALISIS_STOCK%' THEN 'Inventario'
         WHEN object_text LIKE '%SB1_VIEW_REVISION_STOCK%' THEN 'Inventario'
         WHEN object_text LIKE '%SB1_VIEW_PERMANECIA%' THEN 'Inventario'
         WHEN object_text LIKE '%OBNK%' THEN 'Tesorería / Bancos'
         WHEN object_text LIKE '%BNK1%' THEN 'Tesorería / Bancos'
         WHEN object_text LIKE '%OCHO%' THEN 'Tesorería / Bancos'
         WHEN object_text LIKE '%OCQN%' THEN 'Tesorería / Bancos'
         WHEN object_text LIKE '%OBOE%' THEN 'Tesorería / Bancos'
         WHEN object_text LIKE '%BOE1%' THEN 'Tesorería / Bancos'
         WHEN object_text LIKE '%OBTB%' THEN 'Tesorería / Bancos'
         WHEN object_text LIKE '%BTB1%' THEN 'Tesorería / Bancos'
         WHEN object_text LIKE '%SB1_VIEW_%BANCO%' THEN 'Tesorería / Bancos'
         WHEN object_text LIKE '%SB1_VIEW_%CHEQUE%' THEN 'Tesorería / Bancos'
         WHEN object_text LIKE '%OVPM%' THEN 'Pagos y Cobros'
         WHEN object_text LIKE '%VPM1%' THEN 'Pagos y Cobros'
         WHEN object_text LIKE '%ORCT%' THEN 'Pagos y Cobros'
         WHEN object_text LIKE '%RCT1%' THEN 'Pagos y Cobros'
         WHEN object_text LIKE '%ODPI%' THEN 'Pagos y Cobros'
         WHEN object_text LIKE '%DPI1%' THEN 'Pagos y Cobros'
         WHEN object_text LIKE '%ODPO%' THEN 'Pagos y Cobros'
         WHEN object_text LIKE '%DPO1%' THEN 'Pagos y Cobros'
         WHEN object_text LIKE '%OACT%' THEN 'Contabilidad'
         WHEN object_text LIKE '%OJDT%' THEN 'Contabilidad'
         WHEN object_text LIKE '%JDT1%' THEN 'Contabilidad'
         WHEN object_text LIKE '%OACP%' THEN 'Contabilidad'
         WHEN object_text LIKE '%OFPR%' THEN 'Contabilidad'
         WHEN object_text LIKE '%OBTD%' THEN 'Contabilidad'
         WHEN object_text LIKE '%OITR%' THEN 'Contabilidad'
         WHEN object_text LIKE '%ITR1%' THEN 'Contabilidad'
         WHEN object_text LIKE '%ORIN%' THEN 'Notas Crédito/Débito'
         WHEN object_text LIKE '%RIN1%' THEN 'Notas Crédito/Débito'
         WHEN object_text LIKE '%ORPC%' THEN 'Notas Crédito/Débito'
         WHEN object_text LIKE '%RPC1%' THEN 'Notas Crédito/Débito'
         WHEN object_text LIKE '%SB1_VIEW_%CARTERA%' THEN 'Cartera / CxC / CxP'
         WHEN object_text LIKE '%SB1_VIEW_%FLUJO%' THEN 'Cartera / CxC / CxP'
         WHEN object_text LIKE '%SB1_VIEW_%MOROSIDAD%' THEN 'Cartera / CxC / CxP'
         WHEN object_text LIKE '%CASHFLOW%' THEN 'Cartera / CxC / CxP'
         WHEN object_text LIKE '%OPRJ%' THEN 'Proyectos'
         WHEN object_text LIKE '%PRJ1%' THEN 'Proyectos'
         WHEN object_text LIKE '%OPMG%' THEN 'Proyectos'
         WHEN object_text LIKE '%PMG1%' THEN 'Proyectos'
         WHEN object_text LIKE '%OPRC%' THEN 'Proyectos'
         WHEN object_text LIKE '%PRC1%' THEN 'Proyectos'
         WHEN object_text LIKE '%SB1_VIEW_%PROYECTO%' THEN 'Proyectos'
         WHEN object_text LIKE '%SB1_VIEW_%PLANIFICACION%' THEN 'Proyectos'
         WHEN object_text LIKE '%SB1_VIEW_%INVERSION%' THEN 'Proyectos'
         WHEN object_text LIKE '%OWOR%' THEN 'Producción SBO'
         WHEN object_text LIKE '%WOR1%' THEN 'Producción SBO'
         WHEN object_text LIKE '%OHEM%' THEN 'RRHH'
         WHEN object_text LIKE '%OCRD%' THEN 'Socios de negocio'
         WHEN object_text LIKE '%CRD1%' THEN 'Socios de negocio'
         WHEN object_text LIKE '%OCRG%' THEN 'Socios de negocio'
         WHEN object_text LIKE '%OCTG%' THEN 'Socios de negocio'
         ELSE 'Otros' END AS area
FROM catalog_objects
WHERE object_kind = 'QUERY' AND CAST(created_at AS DATE) >= DATE '2023-03-01'
  AND category_name IN ('Produccion', 'Inventario', 'Calidad', 'Sistema')
