"""Unreadable ledger rows, folder-shaped exports in streams, and run tables."""

from __future__ import annotations

import os

import pytest

from compare import spark_rows
from ledgerflow import schemas
from ledgerflow.cli import main
from ledgerflow.config import BillingConfig
from ledgerflow.jobs import drinks, ledger
from ledgerflow.operators import ingest, reconcile
from ledgerflow.plans.drinks import run_drinks_billing
from ledgerflow.sources.tables import InputTables

TEXT = ", ".join(f"{c} string" for c in schemas.DRINK_COLUMNS)


def row(**values):
    """A made-up unpaid purchase with some values replaced."""
    base = dict(first_name="Anna", last_name="Meier", purchased_at="1.5.2024 10:00", product="Wasser", quantity="1", amount="2,00", paid_status="Nicht gezahlt", note=None)
    return tuple((base | values)[c] for c in schemas.DRINK_COLUMNS)


@pytest.mark.parametrize("bad", [
    {"first_name": None, "purchased_at": "kaputt"},
    {"purchased_at": None, "quantity": "zwei"},
    {"amount": "viel"},
])
def test_unreadable_unpaid_ledger_row_stops_every_use(spark, bad):
    typed = ingest.type_drink_ledger(spark.createDataFrame([row(), row(**bad)], TEXT))
    bookings = ingest.valid_drink_rows(ingest.type_drink_rows(spark.createDataFrame([row()], TEXT)))
    for use in (typed, reconcile.unbilled_drinks(bookings, typed)):
        with pytest.raises(Exception, match="unreadable"):
            use.count()


def test_paid_ledger_rows_may_be_unreadable(spark):
    rows = [row(), row(purchased_at="kaputt", paid_status="Gezahlt")]
    assert ingest.type_drink_ledger(spark.createDataFrame(rows, TEXT)).count() == 2


def test_repeats_and_orphans_of_a_few_rows(spark):
    booked = spark.createDataFrame([row(), row(), row(product="Bier")], TEXT)
    billed = spark.createDataFrame([row(), row(note="x"), row(note="x")], TEXT)
    assert [(r.product, r.copies, r.ledger_copies) for r in reconcile.repeated_rows(booked, billed).collect()] == [("Wasser", 2, 1)]
    assert [(r.note, r.copies) for r in reconcile.orphan_rows(billed, booked).collect()] == [("x", 2)]


def test_streams_read_an_export_in_many_files(spark, small_dir, tmp_root):
    for name in os.listdir(small_dir):
        if name != "drink_bookings.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(tmp_root, name))
    spark.read.parquet(f"{small_dir}/drink_bookings.parquet").repartition(3).write.parquet(f"{tmp_root}/drink_bookings.parquet")
    expected = spark_rows(drinks.unbilled_bookings(spark, small_dir))
    for folder in (small_dir, tmp_root):
        assert spark_rows(ledger.stream_unbilled_bookings(spark, folder).select(*drinks.unbilled_bookings(spark, folder).columns)) == expected


def test_a_run_keeps_typed_and_quarantined_rows(spark, small_dir, tmp_root):
    run = run_drinks_billing(spark, InputTables.in_folder(small_dir), tmp_root, BillingConfig())
    counts = [spark.read.parquet(f"{run['path']}/{t}").count() for t in ("bookings", "quarantine")]
    assert sum(counts) == spark.read.parquet(f"{small_dir}/drink_bookings.parquet").count() and counts[1]


def test_command_line_asks_for_the_runs_folder(small_dir):
    with pytest.raises(SystemExit):
        main(["drinks", "--tables", small_dir])
