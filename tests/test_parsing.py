"""Column functions on small rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions import cleaning, parsing


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_purchase_timestamp(spark):
    got = one_col(spark, [
        "5.1.2024 8:05", "05.01.2024 08:05", "31.02.2024 18:00", "2024-05-14 19:00",
        "29.02.2024 23:59", "29.02.2023 10:00", "1.1.2024 24:00", "1.1.2024 8:5", " 5.1.2024 8:05",
        "5.1.2024 8:05\n", None, "",
    ], parsing.purchase_timestamp)
    assert got == [
        dt.datetime(2024, 1, 5, 8, 5), dt.datetime(2024, 1, 5, 8, 5), None, None,
        dt.datetime(2024, 2, 29, 23, 59), None, None, None, None, None, None, None,
    ]


def test_amounts_are_exact_or_rejected(spark):
    got = one_col(spark, ["6,00", "6.5", "7", "-3,50", "1.234,50", "2,505", "3,50 EUR", "", None, "١٢"],
                  parsing.amount)
    assert got == [Decimal("6.00"), Decimal("6.50"), Decimal("7.00"), Decimal("-3.50"),
                   None, None, None, None, None, None]


def test_quantities_truncate_toward_zero(spark):
    got = one_col(spark, ["2", "2.0", "2.9", "-2.9", "zwei", "2,5", "", "99999999999", "007"],
                  parsing.quantity)
    assert got == [2, 2, 2, -2, None, None, None, None, 7]


def test_play_dates_and_clock_times(spark):
    assert one_col(spark, ["14.09.2024", "1.2.2024", "30.02.2024", "2024-09-14"], parsing.play_date) == [
        dt.date(2024, 9, 14), dt.date(2024, 2, 1), None, None]
    assert one_col(spark, ["09:30 Uhr", "9:30 Uhr", "09:30", "24:00 Uhr", "9:60 Uhr"], parsing.clock_time) == [
        "09:30:00", "09:30:00", None, None, None]


def test_postcodes_and_phones(spark):
    assert one_col(spark, ["1067", "01067", "80331.0", " 80331 ", "123456", None], cleaning.postcode) == [
        "01067", "01067", "80331", "80331", "123456", None]
    assert one_col(spark, ["0999 / 12 34", "NA", None], cleaning.phone) == ["09991234", "NA", None]


def test_player_lists(spark):
    df = spark.createDataFrame(
        [("Anna  Meier- Lang ; Kim Probe; X Y",), ("Anna Muster",), ("Anna;Kim Probe",),
         ("Jo Wer",), ("A   B",)], "players string")
    from ledgerflow.operators.ingest import court_payers

    got = [tuple(r) for r in court_payers(df).collect()]
    assert got[0][2:] == ("Anna", "Meier-Lang", "Kim Probe")
    assert got[1][2:] == ("Anna", "Muster", None)
    assert got[2][2:] == (None, None, "Kim Probe")
    assert got[3][2:4] == ("Jo", "Wer")
    # Three blanks become two after one pass; the rest of the name keeps one.
    assert got[4][1] == "A  B" and got[4][2:4] == ("A", "B")


def test_group_ids_ignore_version_path(spark):
    df = spark.createDataFrame(
        [(["https://x.example.org/api/v1.7/contact-details-group/5", "https://x.example.org/api/v2.0/contact-details-group/7"],),
         ([],)], "groups array<string>")
    assert [r[0] for r in df.select(cleaning.group_ids("groups")).collect()] == [[5, 7], []]


def test_payment_information(spark):
    df = spark.range(6).select(F.col("id").cast("int").alias("m"))
    assert [r[0] for r in df.select(cleaning.payment_information("m")).collect()] == [
        "other", "debit", "account", "other", "other", "other"]


def test_payment_method_of_new_guests(spark):
    values = ["Lastschrift", "Rechnung", "Bar", None, " Lastschrift"]
    assert one_col(spark, values, cleaning.payment_method) == [2, 2, 2, 2, 2]
    rule = (("Lastschrift", 1), ("Rechnung", 2))
    assert one_col(spark, values, lambda c: cleaning.payment_method(c, rule, 4)) == [1, 2, 4, 4, 4]
