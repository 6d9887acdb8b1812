"""Reports over the graph of views built on views: what a change reaches, and the order to rebuild in.

Both walk the graph outwards from a set of views, one step of every path at a time. Each step is checkpointed,
so the plan stays short, and the walk ends when a step finds nothing new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import conform
from tallyspark.session import work_dir

NOT_IN_WORDS = r"[^\p{L}\p{N}_]"


def _views(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("object_kind") == "VIEW")


def view_links(catalog: DataFrame) -> DataFrame:
    """(view, base): each view with each view that it is built on, by name in any schema, once."""
    deps = _views(catalog).select(F.col("object_id").alias("view"), F.explode("dependencies").alias("d")).filter("d.base_type = 'VIEW'")
    bases = _views(catalog).select(F.col("object_id").alias("base"), F.col("object_name").alias("name"))
    return deps.join(bases, F.col("d.base_name") == F.col("name")).select("view", "base").distinct()


def query_links(catalog: DataFrame) -> DataFrame:
    """(view, base): each saved query with each view that its text names as a whole word, in any case.

    A query meets a view through the first word of the view's name. If the name has more than that word,
    the text is searched for the name itself.
    """
    words = lambda text: F.filter(F.split(F.lower(text), NOT_IN_WORDS + "+"), lambda w: w != "")
    queries = catalog.filter(F.col("object_kind") == "QUERY").select(F.col("object_id").alias("view"), "object_text")
    named = _views(catalog).select(F.col("object_id").alias("base"), F.lower("object_name").alias("name"),
                                   F.get(words(F.col("object_name")), F.lit(0)).alias("word"))
    met = queries.select("view", F.explode(F.array_distinct(words(F.col("object_text")))).alias("word")).join(named, "word")
    edge = f"(?:^|$|(?={NOT_IN_WORDS})|(?<={NOT_IN_WORDS}))"
    pattern = F.concat(F.lit(f"{edge}\\Q"), F.col("name"), F.lit(f"\\E{edge}"))
    longer = (met.filter("name != word").join(queries, "view").filter(F.regexp_like(F.lower("object_text"), pattern)))
    return met.filter("name = word").select("view", "base").unionByName(longer.select("view", "base")).distinct()


def catalog_change_impact(catalog: DataFrame, since: dt.datetime) -> DataFrame:
    """Objects changed after ``since``, and all that is built on a changed view, with the fewest steps to one."""
    work_dir(catalog.sparkSession)
    objects = catalog.select("object_id", "object_kind", "object_name", F.coalesce(F.col("updated_at") > F.lit(since), F.lit(False)).alias("changed"))
    links = view_links(catalog).checkpoint()
    reached = objects.filter("changed AND object_kind = 'VIEW'").select("object_id", F.lit(0).alias("hops")).checkpoint()
    front, hops = reached, 0
    while not front.isEmpty():
        hops += 1
        front = (links.join(front, F.col("base") == F.col("object_id")).select(F.col("view").alias("object_id")).distinct()
                 .join(reached, "object_id", "left_anti").withColumn("hops", F.lit(hops)).checkpoint())
        reached = reached.unionByName(front)
    queries = (query_links(catalog).join(reached, F.col("base") == F.col("object_id"))
               .groupBy(F.col("view").alias("object_id")).agg((F.min("hops") + 1).alias("hops")))
    out = (objects.join(reached.unionByName(queries), "object_id", "left").filter("changed OR hops IS NOT NULL")
           .withColumn("hops", F.when(F.col("changed"), 0).otherwise(F.col("hops"))))
    return conform(out, "object_id bigint, object_kind string, object_name string, changed boolean, hops int")


def _in_circles(links: DataFrame) -> DataFrame:
    """(view, circle): views that are built on themselves through others, with the smallest id of their circle.

    Views that nothing else is built on, and those built on nothing, can't be part of a circle. They are
    dropped until none is left, which leaves little or nothing of an ordinary catalog to search for circles.
    """
    core, size = links, -1
    while size != (size := core.count()):
        core = (core.join(core.select(F.col("view").alias("base")).distinct(), "base", "left_semi")
                .join(core.select(F.col("base").alias("view")).distinct(), "view", "left_semi").select("view", "base").checkpoint())
    reached = front = core
    while not front.isEmpty():
        front = (front.join(core.toDF("base", "next"), "base").select("view", F.col("next").alias("base")).distinct()
                 .join(reached, ["view", "base"], "left_anti").checkpoint())
        reached = reached.unionByName(front)
    back = reached.select(F.col("base").alias("view"), F.col("view").alias("base"))
    return reached.join(back, ["view", "base"]).groupBy("view").agg(F.min("base").alias("circle"))


def view_rebuild_order(catalog: DataFrame) -> DataFrame:
    """Every view with the step at which to recreate it: after all views that it is built on.

    The views of a circle share a step and count as one view, named by its smallest id.
    """
    work_dir(catalog.sparkSession)
    links = view_links(catalog).checkpoint()
    circles = _in_circles(links).checkpoint()

    def unit(column: str) -> Column:
        return F.coalesce(F.col(f"{column}_circle"), F.col(column))

    units = links
    for column in ("view", "base"):
        units = units.join(circles.select(F.col("view").alias(column), F.col("circle").alias(f"{column}_circle")), column, "left")
    units = units.select(unit("view").alias("unit"), unit("base").alias("base")).filter("unit != base").distinct().checkpoint()
    # A unit's step is the length of the longest path down from it: the last walk upwards that meets it.
    steps = front = units.select("unit", F.lit(1).alias("step")).distinct().checkpoint()
    step = 1
    while not front.isEmpty():
        step += 1
        front = (units.join(front.select(F.col("unit").alias("base")), "base").select("unit", F.lit(step).alias("step")).distinct().checkpoint())
        steps = steps.unionByName(front)
    last = steps.groupBy("unit").agg(F.max("step").alias("step"))
    out = (_views(catalog).join(circles.withColumnRenamed("view", "object_id"), "object_id", "left")
           .withColumn("unit", F.coalesce("circle", "object_id")).join(last, "unit", "left").fillna(0, ["step"]))
    return conform(out, "object_id bigint, schema_name string, object_name string, step int, circle bigint")
