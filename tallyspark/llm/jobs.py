"""Entry points over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (appraisal, divergence, exact, interactions, language, lines, mixing, near, personal, pieces, quality,
                            toxicity, urls)
from tallyspark.llm.grams import is_learned


# (host, path, verdict) of the crawl's url filter.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the strict policy for every document."""
    ledger = quality.rule_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.STRICT).alias("kept"),
        "n_lines", "n_distinct_words", "fail_bits")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the document that stays for its text."""
    return exact.duplicate_groups(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus replicated to flattened source shares, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its component of near-duplicates."""
    return near.near_duplicates(_table(spark, folder, "documents"), percent=85)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The url filter's verdict for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return (urls.apply_rules(_table(spark, folder, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def tokenized(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode_texts(docs, pieces.read_model()).select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "round_trip")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of the training."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.filter(is_learned("doc_id")))
    return language.predict(docs, model).select(
        "doc_id", F.coalesce(~is_learned("doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a quarter of the labels is held out of the training."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").filter(is_learned("doc_id")))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(~is_learned("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data and the terms that would reveal it, and its text without them."""
    found = personal.find_personal(_table(spark, folder, "documents"))
    numbers = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as bigint)").alias(f"n_{kind}")
               for i, kind in enumerate(personal.PATTERNS)]
    return found.select("doc_id", *numbers, F.sha2(personal.listed(F.col("base")), 256).alias("base_sha256"),
                        personal.listed(F.col("spans")).alias("spans"), "masked")


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "dropped_lines", F.size("dropped_lines").alias("n_dropped"), "text")


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set them apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What the filters remove from each source in every order."""
    return interactions.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out of the training."""
    docs = _table(spark, folder, "documents")
    learned = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    model = appraisal.train(docs, _table(spark, folder, "labels").filter(learned))
    return appraisal.score(docs, model).select(
        "doc_id", F.coalesce(~learned, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
