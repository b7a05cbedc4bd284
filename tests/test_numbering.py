"""Invoice numbers: high-water mark, gapless ranks, duplicates."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerflow import schemas
from ledgerflow.operators import numbering

RUN = dt.date(2024, 12, 6)


def invoices(spark, rows):
    from decimal import Decimal

    data = [(i, n, d, None, Decimal("1.00"), "revenue") for i, (n, d) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.ISSUED_INVOICES)


def test_high_water_rules(spark):
    inv = invoices(spark, [
        ("2024-123456", dt.date(2024, 1, 1)), ("2024-0042", dt.date(2024, 3, 1)), (" 2024-999999", dt.date(2024, 3, 1)),
        ("RE-2024-777777", dt.date(2024, 3, 1)), ("2024/888888", dt.date(2024, 3, 1)),
        ("2024-555555", dt.date(2023, 12, 31)), ("2023-999999", dt.date(2024, 2, 1)), (None, dt.date(2024, 2, 1)),
    ])
    row = numbering.high_water(numbering.year_sequences(inv, RUN), RUN).collect()[0]
    assert (row["run_year"], row["high_water"], row["next_number"]) == (2024, 123456, "2024-123457")


def test_no_invoice_this_year(spark):
    inv = invoices(spark, [("2023-5", dt.date(2023, 5, 1))])
    assert numbering.high_water(numbering.year_sequences(inv, RUN), RUN).collect()[0]["next_number"] == "2024-1"


def test_parse_numbers(spark):
    inv = invoices(spark, [("2024-0042", dt.date(2024, 1, 2)), ("2024-631x", dt.date(2024, 1, 2)),
                           ("GS-5", dt.date(2024, 1, 2)), ("2024-99999999999999999999", dt.date(2024, 1, 2))])
    got = [(r["number_year"], r["seq"]) for r in numbering.parse_numbers(inv).orderBy("invoice_id").collect()]
    assert got == [(2024, 42), (2024, 631), (None, None), (None, None)]


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_ranks_are_gapless_and_independent_of_partitioning(spark, parts):
    rnd = random.Random(7)
    names = {("".join(rnd.choice("aAäZ ß-é") for _ in range(rnd.randint(1, 6))),
              "".join(rnd.choice("xyÜ") for _ in range(3))) for _ in range(600)}
    df = spark.createDataFrame(sorted(names, key=lambda x: rnd.random()), "first_name string, last_name string")
    ranked = numbering.rank_in_order(df.repartition(5), partitions=parts).collect()
    got = sorted((r["rank"], r["first_name"], r["last_name"]) for r in ranked)
    # Brute force: Python sorts str by code point, as Spark compares strings.
    expected = [(i + 1, f, l) for i, (f, l) in enumerate(sorted(names))]
    assert got == expected


def test_duplicate_numbers(spark):
    inv = invoices(spark, [("2024-7", dt.date(2024, 1, 5)), ("2024-7", dt.date(2024, 2, 5)),
                           ("2024-7 ", dt.date(2024, 2, 5)), (None, dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 1))])
    got = [tuple(r) for r in numbering.duplicate_numbers(inv).collect()]
    assert got == [("2024-7", 2, dt.date(2024, 1, 5), dt.date(2024, 2, 5), [0, 1])]
