"""Onboarding of guests: new contacts for payers the accounting service lacks.

A payer with an open drinks balance and no contact at all under their names
and postcode gets a guest contact record built from their single roster row.
Payers with several roster rows, with none, or without postcode are left for a
person to resolve.  Records already written to the committed contact outbox of
an earlier run are skipped, so no guest is created twice; once the accounting
service has the contact, the next billing run invoices them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.config import BillingConfig
from ledgerflow.operators import matching
from ledgerflow.plans.drinks import DrinksBilling
from ledgerflow.sources.runs import RunStore, commit_with_retries
from ledgerflow.sources.tables import InputTables

RUN_KIND = "onboarding"


def records_for(payers: DataFrame, run: DrinksBilling) -> DataFrame:
    """Guest contact records for those of ``payers`` without any contact who have
    one roster row and a postcode."""
    unmatched = matching.unmatched(payers, run.roster, run.contacts)
    eligible = unmatched.where((F.col("roster_rows") == 1) & F.col("postcode").isNotNull())
    roster = run.roster.join(eligible.select(*schemas.PAYER), list(schemas.PAYER), "left_semi")
    return matching.guest_contact_records(
        roster, run.groups, run.cfg.payment_methods, run.cfg.payment_method_default
    )


def new_guest_records(run: DrinksBilling, committed: DataFrame | None = None) -> DataFrame:
    """:func:`records_for` all payers with an open drinks balance, minus those in
    ``committed`` (same names and zip)."""
    records = records_for(run.payer_totals.select(*schemas.PAYER), run)
    if committed is not None:
        keys = ["first_name", "family_name", "zip"]
        records = records.join(committed.select(*keys), keys, "left_anti")
    return records


def onboard_guests(
    spark: SparkSession,
    tables: InputTables,
    runs_root: str | None,
    cfg: BillingConfig | None = None,
    dry_run: bool = True,
) -> DataFrame:
    """New guest records; unless ``dry_run``, also written to the contact
    outbox of a new run and committed."""
    if not dry_run and not runs_root:
        raise ValueError("a folder of runs is needed to write new guest records")
    cfg = cfg or BillingConfig()

    def records(store: RunStore | None) -> DataFrame:
        run = DrinksBilling.from_tables(spark, tables, cfg, store)
        return new_guest_records(run, store.read("contact_outbox", schemas.CONTACT_OUTBOX) if store else None)

    def attempt(store: RunStore) -> DataFrame:
        pending = store.begin(RUN_KIND, cfg.run_date)
        store.write(pending, "contact_outbox", records(store))
        store.commit(pending, cfg.run_date, ["contact_outbox"])
        return spark.read.parquet(pending.table_path("contact_outbox"))

    store = RunStore(spark, runs_root) if runs_root else None
    return records(store) if dry_run else commit_with_retries(store, attempt)
