"""Roll-ups of unbilled rows per payer and per payer-day.

Sums, counts and extremes are computed with partial (map-side) aggregation, so
a payer holding a large share of all rows is reduced inside every task before
the shuffle.  Nested lists are only built where the output needs them, and
always in two steps (lines per day, then days per payer) so that no step
collects more than it must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas

SUM = "decimal(28,2)"


def open_balances(unbilled: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Open amount, lines, quantity and first and last purchase per payer."""
    return unbilled.groupBy(*keys).agg(
        F.sum("amount").cast(SUM).alias("open_amount"),
        F.count(F.lit(1)).alias("open_lines"),
        F.sum("quantity").cast("bigint").alias("open_quantity"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
    )


def day_totals(unbilled: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Lines, drinks and amount per payer and purchase day."""
    return unbilled.groupBy(*keys, "purchase_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("drinks"),
        F.sum("amount").cast(SUM).alias("amount"),
    )


def day_summaries(unbilled: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """:func:`day_totals` plus the day's distinct products, sorted by code
    point and joined by ``', '`` (empty when all are null).

    The product set is bounded by the product list, whatever the number of
    lines, and is merged partially like the sums.
    """
    return unbilled.groupBy(*keys, "purchase_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("drinks"),
        F.sum("amount").cast(SUM).alias("amount"),
        F.array_sort(F.collect_set("product")).alias("product_set"),
    ).withColumn("products", F.array_join("product_set", ", "))


def day_products(unbilled: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Distinct products per payer-day, joined by ``', '``, and their count."""
    return day_summaries(unbilled, keys).select(
        *keys, "purchase_date", "products",
        F.size("product_set").cast("int").alias("product_count"),
    )


def _line_struct():
    return F.struct(
        F.col("purchased_at"), F.col("product"), F.col("quantity"), F.col("amount")
    )


def day_lines(unbilled: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """One ordered list of lines per payer and day.

    Lines sort by time, product (null first, then code point), quantity and
    amount, which is the order of the struct's fields.
    """
    return unbilled.groupBy(*keys, "purchase_date").agg(
        F.array_sort(F.collect_list(_line_struct())).alias("lines")
    )


def histories(unbilled: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """One row per payer with all its days, earliest first, each with its
    ordered lines.  Built from :func:`day_lines`, so the second grouping sees
    one row per day, not one per line."""
    days = day_lines(unbilled, keys)
    return days.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("purchase_date", "lines"))).alias("days")
    )


def payer_totals(days: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Invoice total and item count per payer from its day summaries."""
    return days.groupBy(*keys).agg(
        F.sum("amount").cast(SUM).alias("total_price"),
        F.count(F.lit(1)).cast("int").alias("item_count"),
        F.sum("lines").alias("lines"),
    )


def guest_totals(unbilled_court: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Flat sum of unbilled court prices and number of bookings per payer."""
    return unbilled_court.groupBy(*keys).agg(
        F.sum("amount").cast(SUM).alias("total"),
        F.count(F.lit(1)).alias("bookings"),
    )
