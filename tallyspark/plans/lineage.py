"""Catalog reports: business area of saved queries and views, view lineage, text checks.

Saved queries and views are rows of one catalog table; a view carries its dependencies as an array
of ``(base_schema, base_name, base_type)``. Table lists are built per row with higher-order array
functions, so the lineage reports need no join and no shuffle until they group by area.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import any_like, conform, first_match
from tallyspark.plans.supply import as_of_column
from tallyspark.session import work_dir

DEFAULT_AREA = "Otros"
SINCE = dt.date(2023, 3, 1)
VIEW_NAME_PATTERNS = ("SB1_VIEW%", "PLG%")
AREA_VIEW_PATTERNS = ("SB1_VIEW%",)
# Categories of saved queries the area report covers at the source site.
SOURCE_QUERY_CATEGORIES = ("IT_Consultas", "PLG - Reportes BEAS", "Reportes Beas TI", "Alertas")
# Table patterns of the manufacturing drill-down of views.
MANUFACTURING_TABLE_PATTERNS = ("%BEAS_%", "%FTAPL%", "%APLATZ%")


# Business areas of saved queries, in priority order, with the LIKE patterns (matched against the
# query text) that select each one; the first area with a matching pattern wins.
SAVED_QUERY_RULES = [
    ("Produccion Beas Manufacturing", "%BEAS_%"), ("Produccion Beas Manufacturing", "%SB1_VIEW_BEAS%"),
    ("Produccion Beas Manufacturing", "%SB1_VIEW_%BEAS%"), ("Produccion Beas Manufacturing", "%RECURSOS_BEAS%"),
    ("Produccion Beas Manufacturing", "%BEAS_PARADAS%"),
    ("Produccion Beas Manufacturing", "%BEAS_TIEMPOS_PRODUCCION%"), ("Produccion Beas Manufacturing", "%BEAS_FTAPL%"),
    ("Produccion Beas Manufacturing", "%BEAS_FTPOS%"), ("Produccion Beas Manufacturing", "%BEAS_RESUMEN%"),
    ("Produccion Beas Manufacturing", "%BEAS_CONSOLIDADO%"), ("Produccion Beas Manufacturing", "%U_beas_%"),
    ("Produccion Beas Manufacturing", "%U_PLG_%"), ("Produccion Beas Manufacturing", "%SB1_VIEW_PT_RESUMEN%"),
    ("Produccion Beas Manufacturing", "%RECICLADO_MIPRO%"),
    ("Ventas", "%OINV%"), ("Ventas", "%INV1%"), ("Ventas", "%ODLN%"), ("Ventas", "%DLN1%"), ("Ventas", "%ORDR%"),
    ("Ventas", "%RDR1%"), ("Ventas", "%OQUT%"), ("Ventas", "%QUT1%"), ("Ventas", "%OSLP%"),
    ("Ventas", "%SB1_VIEW_REPORTECLIENTEVENDEDOR%"), ("Ventas", "%SB1_VIEW_VENTAS%"),
    ("Compras", "%OPOR%"), ("Compras", "%POR1%"), ("Compras", "%OPRQ%"), ("Compras", "%PRQ1%"), ("Compras", "%OPQT%"),
    ("Compras", "%PQT1%"), ("Compras", "%OPDN%"), ("Compras", "%PDN1%"), ("Compras", "%OPCH%"), ("Compras", "%PCH1%"),
    ("Inventario", "%OITM%"), ("Inventario", "%OITW%"), ("Inventario", "%OWHS%"), ("Inventario", "%OWTR%"),
    ("Inventario", "%WTR1%"), ("Inventario", "%OIGE%"), ("Inventario", "%IGE1%"), ("Inventario", "%OGRE%"),
    ("Inventario", "%GRE1%"), ("Inventario", "%OIGN%"), ("Inventario", "%IGN1%"), ("Inventario", "%OBTQ%"),
    ("Inventario", "%OBTW%"), ("Inventario", "%OWTQ%"), ("Inventario", "%WTQ1%"),
    ("Inventario", "%SB1_VIEW_ANALISIS_STOCK%"), ("Inventario", "%SB1_VIEW_REVISION_STOCK%"),
    ("Inventario", "%SB1_VIEW_PERMANECIA%"),
    ("Tesorería / Bancos", "%OBNK%"), ("Tesorería / Bancos", "%BNK1%"), ("Tesorería / Bancos", "%OCHO%"),
    ("Tesorería / Bancos", "%OCQN%"), ("Tesorería / Bancos", "%OBOE%"), ("Tesorería / Bancos", "%BOE1%"),
    ("Tesorería / Bancos", "%OBTB%"), ("Tesorería / Bancos", "%BTB1%"), ("Tesorería / Bancos", "%SB1_VIEW_%BANCO%"),
    ("Tesorería / Bancos", "%SB1_VIEW_%CHEQUE%"),
    ("Pagos y Cobros", "%OVPM%"), ("Pagos y Cobros", "%VPM1%"), ("Pagos y Cobros", "%ORCT%"),
    ("Pagos y Cobros", "%RCT1%"), ("Pagos y Cobros", "%ODPI%"), ("Pagos y Cobros", "%DPI1%"),
    ("Pagos y Cobros", "%ODPO%"), ("Pagos y Cobros", "%DPO1%"),
    ("Contabilidad", "%OACT%"), ("Contabilidad", "%OJDT%"), ("Contabilidad", "%JDT1%"), ("Contabilidad", "%OACP%"),
    ("Contabilidad", "%OFPR%"), ("Contabilidad", "%OBTD%"), ("Contabilidad", "%OITR%"), ("Contabilidad", "%ITR1%"),
    ("Notas Crédito/Débito", "%ORIN%"), ("Notas Crédito/Débito", "%RIN1%"), ("Notas Crédito/Débito", "%ORPC%"),
    ("Notas Crédito/Débito", "%RPC1%"),
    ("Cartera / CxC / CxP", "%SB1_VIEW_%CARTERA%"), ("Cartera / CxC / CxP", "%SB1_VIEW_%FLUJO%"),
    ("Cartera / CxC / CxP", "%SB1_VIEW_%MOROSIDAD%"), ("Cartera / CxC / CxP", "%CASHFLOW%"),
    ("Proyectos", "%OPRJ%"), ("Proyectos", "%PRJ1%"), ("Proyectos", "%OPMG%"), ("Proyectos", "%PMG1%"),
    ("Proyectos", "%OPRC%"), ("Proyectos", "%PRC1%"), ("Proyectos", "%SB1_VIEW_%PROYECTO%"),
    ("Proyectos", "%SB1_VIEW_%PLANIFICACION%"), ("Proyectos", "%SB1_VIEW_%INVERSION%"),
    ("Producción SBO", "%OWOR%"), ("Producción SBO", "%WOR1%"),
    ("RRHH", "%OHEM%"),
    ("Socios de negocio", "%OCRD%"), ("Socios de negocio", "%CRD1%"), ("Socios de negocio", "%OCRG%"),
    ("Socios de negocio", "%OCTG%"),
]

# Business areas of views, in priority order, with the LIKE patterns matched against the view's
# list of base tables; the first area with a matching pattern wins.
VIEW_RULES = [
    ("BEAS Manufacturing", "%BEAS_%"), ("BEAS Manufacturing", "%FTAPL%"), ("BEAS Manufacturing", "%FTPOS%"),
    ("BEAS Manufacturing", "%FTIMD%"), ("BEAS Manufacturing", "%FTORD%"), ("BEAS Manufacturing", "%FTRES%"),
    ("BEAS Manufacturing", "%FTINR%"), ("BEAS Manufacturing", "%FTHAUPT%"), ("BEAS Manufacturing", "%FTSTMP%"),
    ("BEAS Manufacturing", "%APLATZ%"),
    ("Ventas", "%OINV%"), ("Ventas", "%INV1%"), ("Ventas", "%ODLN%"), ("Ventas", "%DLN1%"), ("Ventas", "%ORDR%"),
    ("Ventas", "%RDR1%"), ("Ventas", "%OQUT%"), ("Ventas", "%QUT1%"), ("Ventas", "%OSLP%"),
    ("Compras", "%OPOR%"), ("Compras", "%POR1%"), ("Compras", "%OPRQ%"), ("Compras", "%PRQ1%"), ("Compras", "%OPDN%"),
    ("Compras", "%PDN1%"), ("Compras", "%OPCH%"), ("Compras", "%PCH1%"),
    ("Inventario", "%OITM%"), ("Inventario", "%OITW%"), ("Inventario", "%OWTR%"), ("Inventario", "%WTR1%"),
    ("Inventario", "%OIGE%"), ("Inventario", "%IGE1%"), ("Inventario", "%OIGN%"), ("Inventario", "%IGN1%"),
    ("Inventario", "%OBTQ%"), ("Inventario", "%OBTW%"), ("Inventario", "%OWHS%"),
    ("Finanzas / Tesorería", "%OACT%"), ("Finanzas / Tesorería", "%OJDT%"), ("Finanzas / Tesorería", "%JDT1%"),
    ("Finanzas / Tesorería", "%OBNK%"), ("Finanzas / Tesorería", "%OVPM%"), ("Finanzas / Tesorería", "%VPM1%"),
    ("Finanzas / Tesorería", "%ORCT%"), ("Finanzas / Tesorería", "%RCT1%"),
    ("Proyectos", "%OPRJ%"), ("Proyectos", "%OPMG%"),
    ("Producción SBO", "%OWOR%"), ("Producción SBO", "%WOR1%"),
    ("Socios de Negocio", "%OCRD%"), ("Socios de Negocio", "%CRD1%"),
]


def known_tables(rules: Sequence[tuple[str, str]] = SAVED_QUERY_RULES) -> list[str]:
    """Table names the rules look for: every pattern that is one bare name between ``%`` signs."""
    names = []
    for _, p in rules:
        m = re.fullmatch(r"%([A-Z][A-Z0-9]*)%", p)
        if m and m.group(1) not in names:
            names.append(m.group(1))
    return names


def _since(since) -> Column:
    return F.to_date("created_at") >= as_of_column(since)


# --------------------------------------------------------------------------- saved queries


def classify_saved_queries(catalog: DataFrame, category_names: Sequence[str] = SOURCE_QUERY_CATEGORIES,
                           since=SINCE, rules: Sequence[tuple[str, str]] = SAVED_QUERY_RULES) -> DataFrame:
    """Business area of each saved query created from ``since`` in the given categories."""
    q = catalog.filter((F.col("object_kind") == "QUERY") & _since(since)
                       & F.col("category_name").isin(list(category_names)))
    out = q.withColumn("area", first_match("object_text", rules, DEFAULT_AREA))
    return conform(out, "object_id bigint, object_name string, category_name string, "
                        "created_at timestamp_ntz, updated_at timestamp_ntz, area string")


def tables_referenced_by_queries(catalog: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """Saved queries and views whose text names each table as a whole word, case-insensitive.

    Each text is split once into its distinct words and joined to the (parameter-sized, broadcast)
    table list, instead of testing every text against every table.
    """
    spark = catalog.sparkSession
    names = list(tables) if tables is not None else known_tables()
    wanted = spark.createDataFrame([(n, n.lower()) for n in names], "table_name string, word string")
    words = (catalog.filter(F.col("object_text").isNotNull())
             .select("object_id", "object_kind",
                     F.explode(F.array_distinct(F.split(F.lower("object_text"), r"[^\p{L}\p{N}_]+"))).alias("word")))
    hits = words.join(F.broadcast(wanted), "word", "inner")
    out = hits.groupBy("table_name").agg(
        F.count_distinct(F.when(F.col("object_kind") == "QUERY", F.col("object_id"))).alias("queries"),
        F.count_distinct(F.when(F.col("object_kind") == "VIEW", F.col("object_id"))).alias("views"))
    return conform(out, "table_name string, queries bigint, views bigint")


def duplicate_query_texts(catalog: DataFrame) -> DataFrame:
    """Objects whose texts agree after lower-casing and collapsing white space."""
    norm = F.trim(F.regexp_replace(F.lower("object_text"), r"\s+", " "))
    out = (catalog.filter(F.col("object_text").isNotNull()).groupBy(norm.alias("_norm"))
           .agg(F.count(F.lit(1)).alias("copies"), F.min("object_id").alias("first_id"),
                F.array_sort(F.collect_list("object_id")).alias("ids"))
           .filter(F.col("copies") >= 2))
    return conform(out, "first_id bigint, copies bigint, ids array<bigint>")


# --------------------------------------------------------------------------- views


def view_tables(catalog: DataFrame) -> DataFrame:
    """Views with ``table_list``: base names of their ``TABLE`` dependencies, repeats kept, sorted."""
    deps = F.coalesce(F.col("dependencies"), F.array())
    names = F.transform(F.filter(deps, lambda d: d["base_type"] == "TABLE"), lambda d: d["base_name"])
    return (catalog.filter(F.col("object_kind") == "VIEW")
            .withColumn("table_list", F.array_sort(names)))


def _tables_text(col: Column) -> Column:
    return F.when(F.size(col) > 0, F.array_join(col, ", "))


def view_lineage(catalog: DataFrame, schema: str, patterns: Sequence[str] = VIEW_NAME_PATTERNS,
                 since=SINCE, rules: Sequence[tuple[str, str]] = VIEW_RULES) -> DataFrame:
    """Sorted base-table list and business area of each view of ``schema`` matching ``patterns``."""
    v = (view_tables(catalog)
         .filter((F.col("schema_name") == schema) & any_like(F.col("object_name"), patterns) & _since(since))
         .withColumn("tables", _tables_text(F.col("table_list")))
         .withColumn("table_count", F.size("table_list"))
         .withColumn("area", first_match("tables", rules, DEFAULT_AREA)))
    return conform(v, "object_id bigint, object_name string, created_at timestamp_ntz, tables string, "
                      "table_count int, area string")


def views_per_area(catalog: DataFrame, schema: str, patterns: Sequence[str] = AREA_VIEW_PATTERNS,
                   since=SINCE, rules: Sequence[tuple[str, str]] = VIEW_RULES) -> DataFrame:
    out = view_lineage(catalog, schema, patterns, since, rules).groupBy("area").agg(
        F.count(F.lit(1)).alias("views"))
    return conform(out, "area string, views bigint")


def views_using_tables(catalog: DataFrame, schema: str, since=SINCE,
                       table_patterns: Sequence[str] = MANUFACTURING_TABLE_PATTERNS,
                       patterns: Sequence[str] = AREA_VIEW_PATTERNS) -> DataFrame:
    """Views with at least one base table matching ``table_patterns``, and how many entries match."""
    v = (view_tables(catalog)
         .filter((F.col("schema_name") == schema) & any_like(F.col("object_name"), patterns) & _since(since))
         .withColumn("matches", F.size(F.filter("table_list", lambda t: any_like(t, table_patterns))))
         .filter(F.col("matches") > 0)
         .withColumn("tables", _tables_text(F.col("table_list"))))
    return conform(v, "object_id bigint, object_name string, tables string, matches int")


def orphan_views(catalog: DataFrame) -> DataFrame:
    """Views without any table dependency, with their number of dependencies of any type."""
    v = (view_tables(catalog).filter(F.size("table_list") == 0)
         .withColumn("dependency_count", F.when(F.col("dependencies").isNotNull(), F.size("dependencies"))
                     .otherwise(F.lit(0))))
    return conform(v, "object_id bigint, object_name string, schema_name string, dependency_count int")


def view_dependency_closure(catalog: DataFrame) -> DataFrame:
    """Every base table a view reaches directly or through views built on views, at fewest hops.

    Reachability between views is computed by semi-naive iteration: each round joins only the
    newly reached ``(view, via)`` pairs to the view-on-view edges and drops pairs already known, so
    cycles end. The pairs each round adds are checkpointed to keep the plan short; the loop stops when a
    round adds nothing.
    """
    spark = catalog.sparkSession
    work_dir(spark)
    views = catalog.filter(F.col("object_kind") == "VIEW")
    deps = views.select(F.col("object_id").alias("via"),
                        F.explode(F.coalesce(F.col("dependencies"), F.array())).alias("d"))
    names = views.select(F.col("object_id").alias("child"), F.col("object_name").alias("_name"))
    view_edges = (deps.filter(F.col("d.base_type") == "VIEW")
                  .join(names, F.col("d.base_name") == F.col("_name"), "inner")
                  .select("via", "child").distinct())
    table_edges = deps.filter(F.col("d.base_type") == "TABLE").select(
        "via", F.col("d.base_name").alias("base_name")).distinct()

    reached = views.select(F.col("object_id").alias("root"), F.col("object_id").alias("via"),
                           F.lit(0).alias("depth")).checkpoint()
    frontier = reached
    depth = 0
    while True:
        depth += 1
        step = (frontier.join(view_edges, "via", "inner")
                .select("root", F.col("child").alias("via")).distinct()
                .join(reached.select("root", "via"), ["root", "via"], "left_anti")
                .withColumn("depth", F.lit(depth)).checkpoint())
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    out = (reached.join(table_edges, "via", "inner")
           .groupBy("root", "base_name").agg(F.min("depth").alias("depth"))
           .join(views.select(F.col("object_id").alias("root"), "object_name"), "root", "inner")
           .withColumnRenamed("root", "object_id"))
    return conform(out, "object_id bigint, object_name string, base_name string, depth int")
