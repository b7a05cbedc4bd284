"""Follow-up jobs over a folder of input tables: what became of earlier runs'
invoices and guest records, and where member data disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.operators import followup, members
from ledgerflow.plans.drinks import DrinksBilling
from ledgerflow.plans.migration import MemberMigration
from ledgerflow.sources import exports
from ledgerflow.sources.runs import RunStore
from ledgerflow.sources.tables import InputTables


def _store(spark: SparkSession, runs_root: str | None) -> RunStore | None:
    return RunStore(spark, runs_root) if runs_root else None


def committed_invoice_history(spark: SparkSession, tables_dir: str, runs_root: str | None = None) -> DataFrame:
    """All invoices that committed runs wrote, with run id, kind and date; those of
    the run folder ``runs_root`` too, if given."""
    runs = exports.read_snapshot(spark, f"{tables_dir}/billing_runs.parquet", schemas.BILLING_RUNS)
    written = exports.read_snapshot(spark, f"{tables_dir}/run_invoices.parquet", schemas.RUN_INVOICES)
    return followup.committed_invoices(runs, written, _store(spark, runs_root))


def check_invoice_delivery(spark: SparkSession, tables_dir: str, runs_root: str | None = None) -> DataFrame:
    """Each committed invoice as the accounting service holds it by now."""
    issued = exports.read_issued_invoices(spark, InputTables.in_folder(tables_dir).issued_invoices)
    return followup.invoice_delivery(committed_invoice_history(spark, tables_dir, runs_root), issued)


def contact_outbox_backlog(spark: SparkSession, tables_dir: str, runs_root: str | None = None) -> DataFrame:
    """Committed guest records the accounting service still does not show."""
    runs = exports.read_snapshot(spark, f"{tables_dir}/billing_runs.parquet", schemas.BILLING_RUNS)
    written = exports.read_snapshot(spark, f"{tables_dir}/run_contacts.parquet", schemas.RUN_CONTACTS)
    contacts = exports.read_contacts(spark, InputTables.in_folder(tables_dir).contacts)
    return followup.contacts_to_create(runs, written, contacts, _store(spark, runs_root))


def invoice_number_gaps(spark: SparkSession, tables_dir: str, runs_root: str | None = None) -> DataFrame:
    """Numbers missing from each year's series, and how many of them a run issued."""
    issued = exports.read_issued_invoices(spark, InputTables.in_folder(tables_dir).issued_invoices)
    return followup.number_gaps(issued, committed_invoice_history(spark, tables_dir, runs_root))


def direct_debit_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drinks run's direct debits with account and mandate."""
    run = DrinksBilling.from_tables(spark, InputTables.in_folder(tables_dir))
    return followup.debit_collection(run.invoices, run.contacts, run.roster)


def compare_member_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster against the contacts, name by name."""
    run = DrinksBilling.from_tables(spark, InputTables.in_folder(tables_dir))
    return members.compare(run.roster, run.match.person_contacts)


def migrate_member_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts to create and to update so that they agree with the roster."""
    return MemberMigration.from_tables(spark, InputTables.in_folder(tables_dir)).changes
