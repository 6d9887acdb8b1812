"""Personal data: pattern matches, and the terms around them that would give them away.

Masking an address does not help if the same few words always stand beside it. So the corpus is asked how
much each term near a protected value (an e-mail address, IP address, card or phone number) reveals it: the
pointwise mutual information of the two, as a share of the information in the value itself. Terms above
DISCLOSURE are masked as well in the texts that hold the value.

Most values occur in one text only, which says nothing about the words beside them. So the same question is
asked about what values have in common: the e-mail domain or the first digits, and the kind of value.

Positions count code points from 0, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.bloom import matching
from tallyspark.llm.common import let, stored

# Kinds of spans in the order in which spans with the same start are listed. The patterns are written so
# that they never try the same characters twice: possessive repeats, and starts at the edge of a run only.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
TERM = r"\p{L}{4,}"
DISCLOSURE = 0.9  # share of a value's information that a term may give away
BLOCK = 256
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    def worth(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + worth(i)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        small = lambda part: let(F.ltrim(part, F.lit("0")), lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
        return F.forall(F.split(match, r"\."), small)
    if kind == "card":
        return let(_digits(match), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(F.lit(False)))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _places(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of the matches of ``pattern`` for which ``keep`` holds.

    A match begins after all earlier matches and the gaps between them. The lengths are summed in blocks,
    so texts with very many matches stay affordable.
    """
    def located(found: Column) -> Column:
        sizes = F.zip_with(F.split(text, pattern), found, lambda gap, m: F.struct(
            F.length(gap).alias("gap"), F.length(m).alias("size"), m.alias("match")))
        return let(F.filter(sizes, lambda s: s["match"].isNotNull()), in_blocks)

    def running(items: Column, start: Column, step) -> Column:
        """(position after each item, ...) as an array with the position before the first in front."""
        return F.aggregate(items, F.array(start), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + step(x))))

    def in_blocks(sizes: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(sizes), F.lit(BLOCK)), lambda i: F.slice(sizes, i, BLOCK))
        length = lambda s: s["gap"] + s["size"]

        def of_blocks(b: Column) -> Column:
            sums = F.transform(b, lambda x: F.aggregate(x, F.lit(0), lambda a, s: a + length(s)))
            starts = running(sums, F.lit(0), lambda x: x)
            return F.flatten(let(starts, lambda st: F.transform(b, lambda x, i: let(
                running(x, F.get(st, i), length), lambda at: F.transform(x, lambda s, k: F.struct(
                    (F.get(at, k) + s["gap"]).alias("start"), F.lit(kind).alias("kind"),
                    F.get(at, k + 1).alias("end"), s["match"].alias("match")))))))

        return F.transform(F.filter(let(blocks, of_blocks), lambda s: keep(s["match"])),
                           lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, located(found)).otherwise(F.array().cast(_SPAN)))


def base_spans(text: Column) -> Column:
    """Spans of all pattern matches of a text, sorted by start and kind."""
    return F.sort_array(F.concat(*[
        _places(text, pattern, i, lambda m, kind=kind: _valid(kind, m))
        for i, (kind, pattern) in enumerate(PATTERNS.items())]))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _groups(value: Column) -> Column:
    """Hashes of what a value (``kind``, ``match``) belongs to: itself, its domain or first digits, its kind."""
    kind, match = value["kind"], value["match"]
    shared = (F.when(kind == KINDS.index("email"), F.lower(F.substring_index(match, "@", -1)))
              .when(kind == KINDS.index("ip"), F.substring_index(match, ".", 2))
              .when(kind == KINDS.index("card"), F.substring(_digits(match), 1, 6))
              .otherwise(F.substring(_digits(match), 1, 4)))
    return F.array(F.xxhash64(kind, F.lit("value"), match), F.xxhash64(kind, F.lit("shared"), shared), F.xxhash64(kind))


def revealing_terms(texts: DataFrame, held: DataFrame) -> DataFrame:
    """(digest, terms): for texts that hold protected values, the terms that reveal one of them or its group.

    ``texts`` has every ``text``; ``held`` has ``digest``, ``text`` and ``spans`` of those with matches. A term
    counts as near a value when both stand in one line.

    How often a term's texts hold the group is estimated from few texts, so the estimate is drawn towards the
    group's share of the corpus. One text weighs nothing against that share, and each further one weighs more.
    """
    values = F.array_distinct(F.transform("spans", lambda s: F.struct(
        s["kind"].alias("kind"), F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]).alias("match"))))
    held = held.select("digest", "text", values.alias("values"))
    lines = held.select("digest", "values", F.explode(F.split("text", "\n")).alias("line"))
    here = F.filter("values", lambda v: F.contains(F.col("line"), v["match"]))
    around = F.aggregate("here", F.col("line"), lambda line, v: F.replace(line, v["match"], F.lit(" ")))
    groups = F.array_distinct(F.flatten(F.transform("here", _groups)))
    near = (lines.withColumn("here", here).filter(F.size("here") > 0)
            .select("digest", groups.alias("groups"), F.explode(_terms(around)).alias("term")))
    pairs = stored(near.select("digest", F.explode("groups").alias("group"), "term").distinct(), "group-terms")
    # How many texts hold a group, and how many rows each text stands for.
    copies = held.groupBy("digest").agg(F.count("*").alias("copies"))
    weighed = pairs.join(copies, "digest")
    joint = (weighed.groupBy("group", "term").agg(F.count("*").alias("texts"), F.sum("copies").alias("both"))
             .filter("texts > 1"))
    joint = stored(joint, "joint-counts")
    per_group = (held.select(F.explode(F.array_distinct(F.flatten(F.transform("values", _groups)))).alias("group"))
                 .groupBy("group").agg(F.count("*").alias("with_group")))
    wanted = joint.select("term").distinct().withColumn("key", F.xxhash64("term"))
    exploded = texts.select(F.explode(_terms(F.col("text"))).alias("term")).withColumn("key", F.xxhash64("term"))
    per_term = matching(exploded, "key", wanted).groupBy("term").agg(F.count("*").alias("with_term"))
    total = texts.agg(F.count("*").alias("total"))
    share = F.col("with_group") / F.col("total")
    smoothed = ((F.col("texts") - 1) * F.col("both") / F.col("with_term") + share) / F.col("texts")
    revealing = (joint.join(per_group, "group").join(per_term, "term").join(F.broadcast(total))
                 .filter((share < 1) & (F.log2(smoothed / share) >= -DISCLOSURE * F.log2(share))).select("group", "term"))
    return pairs.join(revealing, ["group", "term"]).groupBy("digest").agg(F.collect_set("term").alias("terms"))


def find_personal(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``base`` (pattern matches), ``spans`` (with the revealing terms) and
    ``masked``, the text with all spans masked, or NULL where there is nothing to mask.

    Spans are (start, kind, end) with the kind's place in KINDS. NULL reads as the empty text, without spans.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    marked = stored(rows.withColumn("spans", base_spans(F.col("text")))
                    .withColumn("digest", F.when(F.size("spans") > 0, F.xxhash64("text")))
                    .select("id", "digest", "spans", F.when(F.size("spans") > 0, F.col("text")).alias("held")), "matches")
    held = marked.filter("digest IS NOT NULL").select("id", "digest", F.col("held").alias("text"), "spans")
    terms = revealing_terms(rows.select("text"), held)

    def of_terms(list_column: str) -> Column:
        """Every place of the listed terms outside the protected values."""
        found = _places(F.col("text"), TERM, KINDS.index("term"),
                        lambda m: F.array_contains(F.col(list_column), F.lower(m)))
        return F.filter(found, lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"])))

    added = held.join(terms, "digest", "left").withColumn(
        "all", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", of_terms("terms")))))
    clean = marked.filter("digest IS NULL")
    return (clean.select(F.col("id").alias(id_column), F.col("spans").alias("base"), "spans", F.lit(None).cast("string").alias("masked"))
            .unionByName(added.select(F.col("id").alias(id_column), F.col("spans").alias("base"), F.col("all").alias("spans"),
                                      masked(F.col("text"), F.col("all")).alias("masked"))))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in order."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; spans that overlap an earlier one join it."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        parts = F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(gap, F.get(names, s["kind"])))).otherwise(acc["parts"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), parts.alias("parts"))

    return let(F.aggregate(spans, start, step), lambda a: F.concat(
        F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))))
