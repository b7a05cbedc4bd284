"""Reconciliation of the exports against the ledgers of earlier runs.

The exports carry no booking id, so a booking counts as billed when a ledger
row equals it in every column.  The match is a ``left_anti`` join: one ledger
row cancels every equal booking, and equal bookings without a ledger row are
all kept.  Columns that can be null compare with ``<=>`` so that null equals
null; Spark still plans such keys as an equi-join (hash partitioned on all
keys, so even a payer holding a large share of all rows spreads over many
tasks, because the purchase time and product are part of the key).
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import config, schemas

# Columns compared as parsed values when a drinks booking meets the ledger.
DRINK_MATCH_KEYS = config.WHOLE_ROW
COURT_MATCH_KEYS = (
    "play_date", "start_time", "end_time", "players",
    "duration", "amount", "paid_status", "court",
)

# So many rows are grouped in one task where nearly all rows differ.
ROWS_PER_TASK = 250_000
# Up to so many shuffle partitions Spark writes rows straight to files; for more it
# sorts them first, which holds all rows that a task reads in memory.
UNSORTED_PARTITIONS = 200


def unpaid(df: DataFrame, status: str = config.UNPAID_STATUS) -> DataFrame:
    """Rows whose status is exactly the unpaid status (case, blanks and
    Unicode form matter; null is excluded)."""
    return df.where(F.col("paid_status") == F.lit(status))


def _null_safe_condition(left: DataFrame, right: DataFrame, keys):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def exclude_billed(bookings: DataFrame, ledger: DataFrame, keys=DRINK_MATCH_KEYS) -> DataFrame:
    """Bookings that equal no ledger row on ``keys``, null equal to null.

    Keys never compare with plain ``=``: Spark would then drop ledger rows with a
    null key before their other values are checked.
    """
    led = ledger.select(*keys)
    return bookings.join(led, _null_safe_condition(bookings, led, keys), "left_anti")


def mark_billed(bookings: DataFrame, ledger: DataFrame, keys=DRINK_MATCH_KEYS) -> DataFrame:
    """All ``bookings`` with ``billed``: whether a ledger row equals them on ``keys``.

    The ledger's different keys are joined, so no booking is repeated.  Nearly all
    keys differ, so they are dealt out before equal ones are dropped: no task holds
    those of a whole file.
    """
    led = ledger.select(*[F.col(k).alias(f"_{k}") for k in keys])
    led = led.repartition(*led.columns).distinct().withColumn("_in_ledger", F.lit(True))
    same = reduce(lambda a, b: a & b, [bookings[k].eqNullSafe(led[f"_{k}"]) for k in keys])
    found = bookings.join(led, same, "left")
    return found.select(*bookings.columns, F.col("_in_ledger").isNotNull().alias("billed"))


def unbilled_drinks(
    valid_bookings: DataFrame,
    typed_ledger: DataFrame,
    status: str = config.UNPAID_STATUS,
    keys=DRINK_MATCH_KEYS,
) -> DataFrame:
    """Valid unpaid bookings that no ledger row cancels.

    The booking side only holds unpaid rows.  If the status is one of ``keys``,
    only unpaid ledger rows can match; filtering them first shrinks the join and
    reaches the scan.
    """
    if "paid_status" in keys:
        typed_ledger = unpaid(typed_ledger, status)
    return exclude_billed(unpaid(valid_bookings, status), typed_ledger, keys)


def unbilled_court(
    valid_bookings: DataFrame,
    typed_ledger: DataFrame,
    status: str = config.UNPAID_STATUS,
) -> DataFrame:
    """Valid unpaid court bookings that no court ledger row cancels."""
    return exclude_billed(
        unpaid(valid_bookings, status),
        unpaid(typed_ledger, status),
        COURT_MATCH_KEYS,
    )


def rows_of_payers(rows: DataFrame, payers: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Rows whose payer appears in ``payers`` (a semi join, no duplication)."""
    return rows.join(payers.select(*keys), list(keys), "left_semi")


def append_rows(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """Ledger rows followed by new rows, matched by name, duplicates kept."""
    return ledger.unionByName(rows, allowMissingColumns=True)


def _counted_together(bookings: DataFrame, ledger: DataFrame, columns) -> DataFrame:
    """Different rows over ``columns`` (null equal to null) with how often each
    side holds them: one grouping of both tables, no join.

    Nearly all rows differ, so counting them before the shuffle would save nothing
    and hold most of a file's rows in memory.  Rows are dealt out first, to as many
    tasks as their number asks for and Spark reaches without sorting; a task holds
    equal rows as one.
    """
    tagged = bookings.select(*columns, F.lit(1).alias("_b"), F.lit(0).alias("_l")).unionByName(
        ledger.select(*columns, F.lit(0).alias("_b"), F.lit(1).alias("_l"))
    )
    tasks = min(ceil(tagged.count() / ROWS_PER_TASK) or 1, UNSORTED_PARTITIONS)
    return tagged.repartition(tasks, *columns).groupBy(*columns).agg(F.sum("_b").alias("booked"), F.sum("_l").alias("billed"))


def repeated_rows(bookings: DataFrame, ledger: DataFrame, columns=schemas.DRINK_COLUMNS) -> DataFrame:
    """Rows occurring more than once in ``bookings``, with how often an equal
    row occurs in ``ledger`` (0 if never)."""
    counted = _counted_together(bookings, ledger, columns).where(F.col("booked") > 1)
    return counted.select(*columns, F.col("booked").alias("copies"), F.col("billed").alias("ledger_copies"))


def orphan_rows(ledger: DataFrame, bookings: DataFrame, columns=schemas.DRINK_COLUMNS) -> DataFrame:
    """Distinct ledger rows (with their copies) equal to no booking row in all
    ``columns`` as text, null equal to null."""
    counted = _counted_together(bookings, ledger, columns).where("booked = 0")
    return counted.select(*columns, F.col("billed").alias("copies"))


def late_rows(unbilled: DataFrame, typed_ledger: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Unbilled rows dated at or before their payer's last billed purchase."""
    last = (
        typed_ledger.where(F.col("purchased_at").isNotNull())
        .groupBy(*keys)
        .agg(F.max("purchased_at").alias("last_billed_at"))
    )
    return unbilled.join(last, list(keys), "inner").where(
        F.col("purchased_at") <= F.col("last_billed_at")
    )


def double_billing_suspects(unbilled: DataFrame, typed_ledger: DataFrame) -> DataFrame:
    """Unbilled rows for which the ledger has a row of the same payer and minute,
    with ``ledger_rows`` (how many, repeats counted) and ``same_product``.

    Only rows with a name and a readable time can match.  The ledger is counted
    per payer, minute and product and then once more per payer and minute, so a
    booking joins one row of each however often the ledger repeats it.
    """
    keys = list(config.PAYER_AND_TIME)
    per_product = typed_ledger.groupBy(*keys, "product").agg(F.count(F.lit(1)).alias("_n"))
    per_minute = per_product.groupBy(*keys).agg(
        F.sum("_n").alias("ledger_rows"),
        F.collect_set("product").alias("_products"),
        F.bool_or(F.col("product").isNull()).alias("_no_product"),
    )
    same = F.coalesce(F.array_contains("_products", F.col("product")), F.col("_no_product"))
    return unbilled.join(per_minute, keys, "inner").select(*unbilled.columns, "ledger_rows", same.alias("same_product"))
