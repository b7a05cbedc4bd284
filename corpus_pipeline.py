"""Prepare a document table for training: filter, deduplicate, redact, mix, encode.

``STAGES`` lists the steps in order.  Each is a function of (spark, documents,
tables folder) and works on all that the one before kept; :func:`run` writes the
result of each step to shared storage and hands the written table on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, language, mixing, near_duplicates, secrets
from ledgerflow.llm.tables import in_fixed_order, materialise, read_table, unused_name


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any recognisable language (null or letterless
    texts), fill in missing language labels and correct those of texts that are
    clearly nearer to another language.  Where no document has a label there is
    nothing to learn from, and labels stay missing."""
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(language.has_letters("text"))
    name = unused_name(docs, "found")
    found = docs.withColumn(name, language.check_labels("text", "lang", profiles)).where(F.col(name).isNotNull())
    return found.withColumn("lang", F.col(name)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the
    smallest id, and one of equal rows.  Documents without an id stay."""
    groups = near_duplicates.near_duplicates(docs)
    spare = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept")).where("not kept")
    kept = docs.where("doc_id is not null").join(spare, "doc_id", "left_anti")
    name = unused_name(docs, "copy")
    copy = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy(in_fixed_order(kept)))
    once = kept.withColumn(name, copy).where(F.col(name) == 1).select(*docs.columns)
    return once.unionByName(docs.where("doc_id is null"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay.  ``n_chars`` follows the
    text where documents have it."""
    clean = docs.withColumn("text", secrets.redact_secrets("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixing.mix(docs, mixing.plan_copies(docs))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    vocabulary = bpe.load_vocabulary(spark)
    coded = bpe.round_trip(docs.select("doc_id", "source", "lang", "text"), vocabulary, remembered=100_000)
    intact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder), f"stage-{name}")
    return STAGES[-1][1](spark, docs, folder)
