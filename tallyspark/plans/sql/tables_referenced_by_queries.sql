-- Saved queries and views naming each known table as a whole word, case-insensitive.
WITH known(table_name) AS (VALUES ('OINV'), ('INV1'), ('ODLN'), ('DLN1'), ('ORDR'), ('RDR1'), ('OQUT'), ('QUT1'), ('OSLP'), ('OPOR'), ('POR1'), ('OPRQ'), ('PRQ1'), ('OPQT'), ('PQT1'), ('OPDN'), ('PDN1'), ('OPCH'), ('PCH1'), ('OITM'), ('OITW'), ('OWHS'), ('OWTR'), ('WTR1'), ('OIGE'), ('IGE1'), ('OGRE'), ('GRE1'), ('OIGN'), ('IGN1'), ('OBTQ'), ('OBTW'), ('OWTQ'), ('WTQ1'), ('OBNK'), ('BNK1'), ('OCHO'), ('OCQN'), ('OBOE'), ('BOE1'), ('OBTB'), ('BTB1'), ('OVPM'), ('VPM1'), ('ORCT'), ('RCT1'), ('ODPI'), ('DPI1'), ('ODPO'), ('DPO1'), ('OACT'), ('OJDT'), ('JDT1'), ('OACP'), ('OFPR'), ('OBTD'), ('OITR'), ('ITR1'), ('ORIN'), ('RIN1'), ('ORPC'), ('RPC1'), ('CASHFLOW'), ('OPRJ'), ('PRJ1'), ('OPMG'), ('PMG1'), ('OPRC'), ('PRC1'), ('OWOR'), ('WOR1'), ('OHEM'), ('OCRD'), ('CRD1'), ('OCRG'), ('OCTG')),
w AS (SELECT DISTINCT object_id, object_kind, unnest(string_split_regex(lower(object_text), '[^\p{L}\p{N}_]+')) AS word
      FROM catalog_objects WHERE object_text IS NOT NULL)
SELECT k.table_name, count(DISTINCT w.object_id) FILTER (WHERE w.object_kind = 'QUERY') AS queries,
       count(DISTINCT w.object_id) FILTER (WHERE w.object_kind = 'VIEW') AS views
FROM known k JOIN w ON w.word = lower(k.table_name)
GROUP BY k.table_name
