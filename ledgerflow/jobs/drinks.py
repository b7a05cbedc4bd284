"""Drinks jobs over a folder of input tables.

Each function takes a session and the folder holding the tables (one Parquet
file per table, named after the table) and returns a DataFrame; none collects
data.  They are thin: the work lives in :mod:`ledgerflow.operators` and
:class:`ledgerflow.plans.drinks.DrinksBilling`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.config import BillingConfig
from ledgerflow.operators import ingest, reconcile, rollup
from ledgerflow.plans.drinks import DrinksBilling
from ledgerflow.sources import exports
from ledgerflow.sources.tables import InputTables

DRINK_OUT = ingest.DRINK_TYPED


def billing(spark: SparkSession, tables_dir: str, cfg: BillingConfig | None = None,
            **choices: bool) -> DrinksBilling:
    return DrinksBilling.from_tables(spark, InputTables.in_folder(tables_dir), cfg, **choices)


def ingest_drink_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed drinks export rows that pass every check."""
    return billing(spark, tables_dir).valid.select(*DRINK_OUT)


def booking_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drinks export rows that cannot be read, with the first failing reason."""
    return billing(spark, tables_dir).booking_rejects


def ingest_billed_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of billed drinks, typed; fails on an unreadable unpaid row."""
    return billing(spark, tables_dir).ledger.select(*DRINK_OUT)


def unpaid_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows put on account, as text."""
    raw = exports.read_drink_export(spark, InputTables.in_folder(tables_dir).drink_bookings)
    return reconcile.unpaid(raw).select(*schemas.DRINK_COLUMNS)


def unbilled_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpaid, readable bookings no earlier run has billed."""
    return billing(spark, tables_dir).unbilled.select(*DRINK_OUT)


def open_balance_per_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open amount, lines, quantity and purchase span per payer."""
    return rollup.open_balances(billing(spark, tables_dir).unbilled)


def payer_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, drinks and amount per payer and purchase day."""
    return rollup.day_totals(billing(spark, tables_dir).unbilled)


def payer_day_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered unbilled lines per payer and day."""
    return rollup.day_lines(billing(spark, tables_dir).unbilled)


def payer_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested record of all unbilled days per payer."""
    return rollup.histories(billing(spark, tables_dir).unbilled)


def day_product_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products per payer-day, as used in item titles."""
    return rollup.day_products(billing(spark, tables_dir).unbilled)


def repeated_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows occurring more than once, with their ledger copies."""
    b = billing(spark, tables_dir)
    return reconcile.repeated_rows(
        b.bookings_raw.select(*schemas.DRINK_COLUMNS), b.ledger_raw.select(*schemas.DRINK_COLUMNS)
    )


def late_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbilled rows dated at or before their payer's last billed purchase."""
    b = billing(spark, tables_dir)
    return reconcile.late_rows(b.unbilled, b.ledger).select(*DRINK_OUT, "last_billed_at")


def double_billing_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings about to be billed although the ledger has one of the same payer
    and minute."""
    b = billing(spark, tables_dir)
    return reconcile.double_billing_suspects(b.unbilled.select(*DRINK_OUT), b.ledger)


def trace_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every export row, and on which new invoice it stands."""
    return billing(spark, tables_dir, reuse_outcomes=True, amounts=False).traced


def ledger_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ledger rows equal to no export row, with their copies."""
    b = billing(spark, tables_dir)
    return reconcile.orphan_rows(
        b.ledger_raw.select(*schemas.DRINK_COLUMNS), b.bookings_raw.select(*schemas.DRINK_COLUMNS)
    )


def bill_drink_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One numbered invoice per billable payer (computed, not committed)."""
    return billing(spark, tables_dir).invoices.drop("seq")


def invoice_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested invoice records with their daily items."""
    return billing(spark, tables_dir).outbox


def build_daily_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One invoice item per invoiced payer and purchase day."""
    return billing(spark, tables_dir).items


def billing_ledger_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export rows the run appends to the ledger."""
    return billing(spark, tables_dir, reuse_unbilled=True).ledger_delta


def billing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable unpaid rows and payers left out, with stage and reason."""
    return billing(spark, tables_dir, amounts=False).rejects


def preview_billing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payers, lines and amount per outcome, without writing anything."""
    return billing(spark, tables_dir).preview


def payer_match_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer: outcome, matched contact, open amount and lines."""
    return billing(spark, tables_dir).payer_outcomes


def append_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after the run: earlier rows plus the rows billed now."""
    b = billing(spark, tables_dir, reuse_unbilled=True)
    return reconcile.append_rows(b.ledger_raw.select(*schemas.DRINK_COLUMNS), b.ledger_delta)


def billing_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row of the run."""
    return billing(spark, tables_dir, reuse_outcomes=True).summary


def number_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billable payers with their gapless rank, sequence and number."""
    return billing(spark, tables_dir).numbered.select(
        *schemas.PAYER, "rank", "seq", "inv_number"
    )


def ingest_issued_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issued invoices with year and sequence parsed from the number."""
    return billing(spark, tables_dir).issued


def extract_invoice_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences used in the run year's series."""
    return billing(spark, tables_dir).sequences


def max_invoice_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest used sequence of the run year and the next number."""
    return billing(spark, tables_dir).high_water


def duplicate_invoice_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers the snapshot holds more than once."""
    from ledgerflow.operators.numbering import duplicate_numbers

    return duplicate_numbers(billing(spark, tables_dir).issued_raw)
