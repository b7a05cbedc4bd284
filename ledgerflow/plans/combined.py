"""One run for everything a person owes: drinks and guest fees on one invoice.

The run joins the drinks and the guest-fee run where both have one row per payer.
It matches and numbers each payer once, nests drinks items before court items, and
commits the rows of both ledgers under one record.

With ``onboard`` it also invoices payers the accounting service does not know yet:
those with exactly one roster row and a postcode, under whose names and postcode
there is no contact of any kind.  Their contact records are committed together
with the invoices that refer to them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.config import BillingConfig
from ledgerflow.operators import ingest, invoices, matching, numbering
from ledgerflow.plans import drinks, guest_play, onboarding
from ledgerflow.plans.drinks import DrinksBilling
from ledgerflow.plans.guest_play import GuestPlayBilling
from ledgerflow.plans.matching import PayerMatch
from ledgerflow.sources.runs import RunStore, commit_with_retries
from ledgerflow.sources.tables import InputTables

RUN_KIND = "drinks_and_guest_play"
PAYER = list(schemas.PAYER)
# Names and zip: how an invoice refers to a contact record without an id.
RECORD_KEYS = ("first_name", "family_name", "zip")


@dataclass
class CombinedBilling:
    """All tables of one run over both kinds of bookings."""

    drinks: DrinksBilling
    guest: GuestPlayBilling
    onboard: bool = False
    # Contact records that earlier runs committed.
    known_records: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: InputTables, cfg: BillingConfig | None = None,
                    store: RunStore | None = None, first_run: bool = False, onboard: bool = False,
                    **choices: bool) -> CombinedBilling:
        return cls(
            DrinksBilling.from_tables(spark, tables, cfg, store, first_run, **choices),
            GuestPlayBilling.from_tables(spark, tables, cfg, store, first_run),
            onboard,
            store.read("contact_outbox", schemas.CONTACT_OUTBOX) if store and onboard else None,
        )

    @property
    def cfg(self) -> BillingConfig:
        return self.drinks.cfg

    @cached_property
    def totals(self) -> DataFrame:
        """Per payer: drinks_amount, guest_amount, total_price, days and bookings."""
        zero = F.lit(0).cast("decimal(28,2)")
        owed = self.drinks.payer_totals.select(
            *PAYER, F.col("total_price").alias("d"), zero.alias("g"), F.col("item_count").cast("bigint").alias("days"), F.lit(0).cast("bigint").alias("bookings")
        ).unionByName(self.guest.totals.select(
            *PAYER, zero.alias("d"), F.col("total").alias("g"), F.lit(0).cast("bigint").alias("days"), F.col("bookings")
        ))
        sums = owed.groupBy(*PAYER).agg(*[F.sum(c).alias(c) for c in ("d", "g", "days", "bookings")])
        money = "decimal(28,2)"
        return sums.select(
            *PAYER, F.col("d").cast(money).alias("drinks_amount"), F.col("g").cast(money).alias("guest_amount"),
            (F.col("d") + F.col("g")).cast(money).alias("total_price"), "days", "bookings",
        )

    @cached_property
    def match(self) -> PayerMatch:
        return PayerMatch(self.totals.select(*PAYER), self.drinks.roster, self.drinks.contacts, self.drinks.groups, self.drinks.reuse_outcomes)

    @cached_property
    def new_guests(self) -> DataFrame:
        """Contact records of the payers invoiced as new guests."""
        return onboarding.records_for(self.totals.select(*PAYER), self.drinks)

    @cached_property
    def new_records(self) -> DataFrame:
        """Those of :attr:`new_guests` that no earlier run committed."""
        if self.known_records is None:
            return self.new_guests
        return self.new_guests.join(self.known_records.select(*RECORD_KEYS), list(RECORD_KEYS), "left_anti").select(*self.new_guests.columns)

    @cached_property
    def numbered(self) -> DataFrame:
        """Invoiced payers with their contact, ``new_guest`` and inv_number."""
        payers = self.match.billable.withColumn("new_guest", F.lit(False))
        if self.onboard:
            guests = self.new_guests.select(
                "first_name", F.col("family_name").alias("last_name"), F.lit(None).cast("bigint").alias("contact_id"),
                F.lit(None).cast("string").alias("label"), "method_of_payment", F.lit(True).alias("new_guest"),
            )
            payers = payers.unionByName(guests)
        return numbering.number_payers(payers, self.drinks.high_water, self.cfg.run_date)

    @cached_property
    def headers(self) -> DataFrame:
        """One row per invoiced payer, with ``new_guest`` and ``seq``."""
        totals = self.totals.withColumn("item_count", F.col("days") + F.col("bookings"))
        own = self.numbered.select(*PAYER, "new_guest").join(totals.select(*PAYER, "drinks_amount", "guest_amount"), PAYER)
        return invoices.invoice_headers(self.numbered, totals, self.cfg.run_date).join(own, PAYER)

    @cached_property
    def invoices(self) -> DataFrame:
        """One row per invoiced payer; ``new_guest`` only if the run onboards."""
        return self.headers.select(
            "inv_number", *PAYER, *(["new_guest"] if self.onboard else []), "contact_id", "invoice_date",
            "drinks_amount", "guest_amount", "total_price", "item_count", "payment_information",
        )

    @cached_property
    def items(self) -> DataFrame:
        """Daily drinks items, then court items, numbered through per payer."""
        invoiced = self.numbered.select(*PAYER)
        days = invoices.daily_items(self.drinks.days.join(invoiced, PAYER, "left_semi"), self.cfg)
        court = invoices.guest_items(self.guest.unbilled.join(invoiced, PAYER, "left_semi"), self.cfg)
        after = court.join(self.totals.select(*PAYER, "days"), PAYER)
        shifted = after.withColumn("position", (F.col("position") + F.col("days")).cast("int")).drop("days")
        return days.unionByName(shifted)

    @cached_property
    def outbox(self) -> DataFrame:
        """Nested invoice records.  A new guest's invoice has no contact id yet; it
        names its contact record in ``guest_record`` and is addressed by it."""
        out = invoices.outbox(self.headers, self.items, self.drinks.contacts, self.cfg)
        if not self.onboard:
            return out
        records = self.numbered.where("new_guest").select("inv_number", F.col("first_name"), F.col("last_name").alias("family_name")).join(
            self.new_guests.select(*RECORD_KEYS, invoices.receiver().alias("_receiver")), ["first_name", "family_name"]
        ).select("inv_number", "_receiver", F.struct(*RECORD_KEYS).alias("guest_record"))
        receiver = F.coalesce("_receiver", "receiver").alias("receiver")
        return out.join(records, "inv_number", "left").select(
            *[receiver if c == "receiver" else c for c in out.columns], "guest_record"
        )

    @cached_property
    def rejects(self) -> DataFrame:
        """Unreadable unpaid bookings of both kinds and the payers left out."""
        payers = self.match.payer_rejects()
        if self.onboard:
            payers = payers.join(self.numbered.select(*PAYER), PAYER, "left_anti").select(*payers.columns)
        return self.drinks.unreadable.unionByName(self.guest.unreadable).unionByName(payers)


def run_combined_billing(
    spark: SparkSession,
    tables: InputTables,
    runs_root: str | RunStore,
    cfg: BillingConfig | None = None,
    first_run: bool = False,
    onboard: bool = False,
) -> dict:
    """Bill drinks and guest fees in one run and commit all of it together (see
    :func:`ledgerflow.plans.drinks.run_drinks_billing`)."""
    cfg = cfg or BillingConfig()

    def attempt(store: RunStore) -> dict:
        run = CombinedBilling.from_tables(spark, tables, cfg, store, first_run, onboard, reuse_unbilled=True, reuse_outcomes=True)
        pending = store.begin(RUN_KIND, cfg.run_date)
        written = {
            "outbox": run.outbox,
            "invoices": run.invoices,
            "rejects": run.rejects,
            "bookings": ingest.valid_drink_rows(run.drinks.typed),
            "quarantine": ingest.drink_rejects(run.drinks.typed),
            "court_bookings": ingest.valid_court_rows(run.guest.typed),
            "court_quarantine": ingest.court_rejects(run.guest.typed),
        }
        if onboard:
            written["contact_outbox"] = run.new_records
        for table, rows in written.items():
            store.write(pending, table, rows)
        store.write_ledger(pending, drinks.LEDGER, run.drinks.billed_by(run.numbered), "purchase_date")
        store.write_ledger(pending, guest_play.LEDGER, run.guest.billed_by(run.numbered), "play_date")
        store.commit(pending, cfg.run_date, [*written, f"ledger/{drinks.LEDGER}", f"ledger/{guest_play.LEDGER}"])
        return {"run_id": pending.run_id, "path": pending.path}

    return commit_with_retries(runs_root if isinstance(runs_root, RunStore) else RunStore(spark, runs_root), attempt)
