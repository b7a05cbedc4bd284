"""Runs over both kinds of bookings, and runs that share a folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans.combined import CombinedBilling
from ledgerflow.plans.drinks import DrinksBilling, run_drinks_billing
from ledgerflow.plans.guest_play import run_guest_play_billing
from ledgerflow.plans.ledger import import_ledger, ledger_months
from ledgerflow.session import scratch_path
from ledgerflow.sources.runs import RunStore
from ledgerflow.sources.tables import InputTables


def bill_drinks_and_guest_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One numbered invoice per payer for drinks and guest fees together."""
    return CombinedBilling.from_tables(spark, InputTables.in_folder(tables_dir)).invoices


def bill_and_onboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same, with invoices for payers who become contacts by this run."""
    return CombinedBilling.from_tables(spark, InputTables.in_folder(tables_dir), onboard=True).invoices


def bill_two_runs_at_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drinks run and the guest-fee run, started together on one run folder.

    Both read the highest used number before either commits; the one that commits
    second has to number again.  Returns what both committed.
    """
    tables, root = InputTables.in_folder(tables_dir), scratch_path(spark, "runs")
    starts = []
    for run in (run_drinks_billing, run_guest_play_billing):
        store = RunStore(spark, root)
        assert not store.seen  # looks at the folder now
        starts.append((run, store))
    with ThreadPoolExecutor(len(starts)) as pool:
        for done in [pool.submit(run, spark, tables, store) for run, store in starts]:
            done.result()
    columns = ["inv_number", *schemas.PAYER, "contact_id", "invoice_date", "total_price", "item_count", "payment_information"]
    return RunStore(spark, root).read_by_run("invoices", schemas.INVOICES).select(F.col("kind").alias("run_kind"), *columns)


def ledger_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger by purchase month in a new run folder and show what each
    month holds that is billed and unbilled."""
    tables, root = InputTables.in_folder(tables_dir), scratch_path(spark, "runs")
    import_ledger(spark, tables.billed_ledger, root)
    return ledger_months(DrinksBilling.from_tables(spark, tables.without_ledgers(), store=RunStore(spark, root)))
