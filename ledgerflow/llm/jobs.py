"""Text-corpus jobs: functions of (spark, tables folder) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bit_sliced, bpe, language, lexical, mixing, near_duplicates, nearest, pages, repeats, secrets, token_files
from ledgerflow.llm.tables import read_table
from ledgerflow.session import scratch_path


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether it was held out from learning.

    A quarter of the documents, by a checksum of the id, is never learned from,
    so that their predictions measure the accuracy.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = language.learn_profiles(documents.where(~held_out).select("text", "lang"))
    found = documents.select("doc_id", held_out.alias("held_out"), language.identify("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def token_table_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token table, read it back, and return for each
    document where its ids start, how many there are, and their checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-table")
    documents = read_table(spark, folder, "documents")
    token_files.write_tokens(documents, path, tokenizer, end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the mix of all sources."""
    plan = mixing.copies_per_row(mixing.plan_copies(read_table(spark, folder, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the
    spans that the fixed patterns give."""
    found = read_table(spark, folder, "documents").select("doc_id", secrets.find_secrets("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), count("random").alias("n_random"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again:
    number of ids and digests of the ids and of the decoded text."""
    vocabulary = bpe.load_vocabulary(spark)
    coded = bpe.round_trip(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, by inner product."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The exact ten best matches of every hundredth vector over quantised components."""
    return bit_sliced.top_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10, 1024)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur twice."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, over pairs of words; the
    document that names its group is the one to keep."""
    groups = near_duplicates.near_duplicates(read_table(spark, folder, "documents"), 2, 80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and comments."""
    found = read_table(spark, folder, "pages").select("page_id", "url", pages.main_text("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item the 50 documents that rank highest for its words."""
    found = lexical.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 50)
    return found.withColumnRenamed("query_id", "item_id")
