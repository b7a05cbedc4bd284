"""Invoice numbers: the year's high-water mark and gapless new numbers.

Numbers are ``<year>-<sequence>``, unpadded.  The high-water mark is one
aggregate over the issued invoices (plus invoices committed by earlier runs).
New numbers follow it in payer name order without gaps.  A global
``row_number`` would pull every payer into one task, so numbering is done per
range partition: payers are range-partitioned on the name, the partitioning
is materialised once (range bounds are sampled and would change if the plan
ran again), per-partition counts give each partition its starting offset, and
a ``row_number`` inside each partition completes the rank.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.session import materialise

# A number of any year: four digits, a dash, digits.
NUMBER_PATTERN = r"^(\d{4})-(\d+)"


def parse_numbers(invoices: DataFrame) -> DataFrame:
    """Add ``number_year`` (int) and ``seq`` (bigint) parsed from
    ``inv_number`` as given (untrimmed); both null when the number does not
    start with ``dddd-digits`` or the digits exceed the bigint range."""
    n = F.col("inv_number")
    seq = F.regexp_extract(n, NUMBER_PATTERN, 2).try_cast("bigint")
    ok = n.rlike(NUMBER_PATTERN) & seq.isNotNull()
    return invoices.withColumn(
        "number_year", F.when(ok, F.regexp_extract(n, NUMBER_PATTERN, 1).cast("int"))
    ).withColumn("seq", F.when(ok, seq))


def year_sequences(invoices: DataFrame, run_date: dt.date, pattern: str | None = None) -> DataFrame:
    """Invoices of the run year's series, dated on or after 1 January of the
    run year, with their ``seq``.

    ``pattern`` overrides the number pattern; its first group is the sequence.
    """
    year = run_date.year
    pat = pattern or rf"^{year}-(\d+)"
    n = F.col("inv_number")
    seq = F.regexp_extract(n, pat, 1).try_cast("bigint")
    return (
        invoices.where(F.col("invoice_date") >= F.lit(dt.date(year, 1, 1)))
        .where(n.rlike(pat))
        .select("invoice_id", "inv_number", "invoice_date", seq.alias("seq"))
        .where(F.col("seq").isNotNull())
    )


def high_water(sequences: DataFrame, run_date: dt.date) -> DataFrame:
    """One row: run year, highest used sequence (0 if none), next number."""
    year = run_date.year
    return sequences.agg(F.coalesce(F.max("seq"), F.lit(0).cast("bigint")).alias("high_water")).select(
        F.lit(year).cast("int").alias("run_year"),
        F.col("high_water").cast("bigint").alias("high_water"),
        F.concat_ws("-", F.lit(str(year)), (F.col("high_water") + 1).cast("string")).alias("next_number"),
    )


def rank_in_order(df: DataFrame, order=schemas.PAYER, partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (bigint, from 1) in ``order``, gapless, without moving all
    rows to one task.

    The range-partitioned input is written to the shared checkpoint folder, so
    the partition of each row is fixed before offsets are derived;
    a retry after a lost executor reads the same partitions back.  The table of
    per-partition counts has one row per partition, so broadcasting it is
    bounded by the partition count, not by the data.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = materialise(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "name-ranges")
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).select("_part", F.coalesce("_offset", F.lit(0)).cast("bigint").alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        parts.join(F.broadcast(offsets), "_part")
        .withColumn("rank", (F.col("_offset") + within).cast("bigint"))
        .drop("_part", "_offset")
    )


def number_payers(billable: DataFrame, mark: DataFrame, run_date: dt.date, keys=schemas.PAYER) -> DataFrame:
    """Billable payers with ``rank``, ``seq`` and ``inv_number``.

    ``mark`` is the one-row result of :func:`high_water`; its single number is
    fetched once and added to the ranks as a literal.
    """
    hw = mark.select("high_water").first()["high_water"]
    ranked = rank_in_order(billable, keys)
    return ranked.withColumn("seq", (F.lit(hw) + F.col("rank")).cast("bigint")).withColumn(
        "inv_number", F.concat_ws("-", F.lit(str(run_date.year)), F.col("seq").cast("string"))
    )


def duplicate_numbers(invoices: DataFrame) -> DataFrame:
    """Non-null invoice numbers (exact text) held by more than one invoice."""
    return (
        invoices.where(F.col("inv_number").isNotNull())
        .groupBy("inv_number")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            F.array_sort(F.collect_list("invoice_id")).alias("invoice_ids"),
        )
        .where(F.col("copies") > 1)
    )
