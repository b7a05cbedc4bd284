"""Court and guest-fee jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.operators import ingest, reconcile
from ledgerflow.plans.guest_play import GuestPlayBilling
from ledgerflow.sources.tables import InputTables

COURT_OUT = ingest.COURT_TYPED


def _run(spark: SparkSession, tables_dir: str, **choices: bool) -> GuestPlayBilling:
    return GuestPlayBilling.from_tables(spark, InputTables.in_folder(tables_dir), **choices)


def court_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned player lists split into payer names and partner."""
    return ingest.court_payers(_run(spark, tables_dir).bookings_raw)


def ingest_court_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed court bookings that pass every check."""
    return _run(spark, tables_dir).valid.select(*COURT_OUT)


def court_booking_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Court rows that cannot be read, with the first failing reason."""
    return _run(spark, tables_dir).booking_rejects


def ingest_court_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The court ledger, typed; fails on an unreadable unpaid row."""
    return _run(spark, tables_dir).ledger.select(*COURT_OUT)


def unbilled_court_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpaid, readable court bookings no earlier run has billed."""
    return _run(spark, tables_dir).unbilled.select(*COURT_OUT)


def guest_play_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open guest fees per paying player."""
    return _run(spark, tables_dir).totals


def build_guest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One invoice item per unbilled court booking."""
    return _run(spark, tables_dir).all_items


def bill_guest_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One numbered guest-fee invoice per billable paying player."""
    return _run(spark, tables_dir).invoices.drop("seq")


def guest_play_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable unpaid court rows and payers the run leaves out."""
    return _run(spark, tables_dir).rejects


def guest_play_ledger_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw court rows the run appends to the court ledger."""
    return _run(spark, tables_dir).ledger_delta.select(*schemas.COURT_COLUMNS)


def guest_invoice_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested guest-fee invoice records, one item per booking."""
    return _run(spark, tables_dir).outbox


def preview_guest_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payers, bookings and amount per outcome, writing nothing."""
    return _run(spark, tables_dir).preview


def guest_play_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row of the guest-fee run: invoices, items, invoiced and
    open amount, rejected payers and rows, first and last number."""
    return _run(spark, tables_dir, reuse_outcomes=True).summary


def repeated_court_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Court export rows occurring more than once, with their copies in the
    court ledger: equal bookings that content matching bills or cancels
    together."""
    r = _run(spark, tables_dir)
    return reconcile.repeated_rows(
        r.bookings_raw.select(*schemas.COURT_COLUMNS),
        r.ledger_raw.select(*schemas.COURT_COLUMNS),
        schemas.COURT_COLUMNS,
    )


def court_ledger_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct court ledger rows equal to no court export row, with their
    copies: bookings changed or removed after they were billed."""
    r = _run(spark, tables_dir)
    return reconcile.orphan_rows(
        r.ledger_raw.select(*schemas.COURT_COLUMNS),
        r.bookings_raw.select(*schemas.COURT_COLUMNS),
        schemas.COURT_COLUMNS,
    )
