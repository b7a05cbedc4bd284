"""The guest-fee run: court bookings billed to their paying player.

The first player of a court booking pays; partners are never charged.  Unpaid,
readable bookings that the court ledger does not cancel are billed with one
item per booking, after the same payer match as the drinks run.  Numbers
continue the same series, so committed drinks invoices count when finding the
highest used number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.config import BillingConfig
from ledgerflow.operators import ingest, invoices, matching, numbering, reconcile, rollup
from ledgerflow.plans.drinks import committed_ledger, issued_with_committed, numbered_after, read_ledger, with_months_of
from ledgerflow.plans.matching import PayerMatch
from ledgerflow.session import materialise
from ledgerflow.sources import exports
from ledgerflow.sources.runs import RunStore, commit_numbered, commit_with_retries
from ledgerflow.sources.tables import InputTables

RUN_KIND = "guest_play"
LEDGER = "court"  # of the run folder


@dataclass
class GuestPlayBilling:
    """All tables of one guest-fee run, built lazily from raw inputs."""

    bookings_raw: DataFrame
    ledger_raw: DataFrame
    roster_raw: DataFrame
    contacts: DataFrame
    contact_groups: DataFrame
    issued_raw: DataFrame
    cfg: BillingConfig
    # Typed rows that committed runs added to the ledger, with their month.
    ledger_committed: DataFrame | None = None
    # See DrinksBilling.
    reuse_outcomes: bool = False
    reuse_typed: bool = False

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: InputTables, cfg: BillingConfig | None = None,
                    store: RunStore | None = None, first_run: bool = False,
                    **choices: bool) -> "GuestPlayBilling":
        cfg = cfg or BillingConfig()
        ledger = read_ledger(spark, tables.court_ledger, first_run, exports.read_court_export,
                             schemas.COURT_COLUMNS, tables.fmt)
        return cls(
            bookings_raw=exports.read_court_export(spark, tables.court_bookings, tables.fmt),
            ledger_raw=ledger,
            ledger_committed=committed_ledger(
                spark, store, LEDGER, ingest.type_court_ledger, schemas.COURT_COLUMNS,
                needed=tables.court_ledger is None and not first_run,
            ),
            roster_raw=exports.read_roster(spark, tables.roster, tables.fmt),
            contacts=exports.read_contacts(spark, tables.contacts),
            contact_groups=exports.read_contact_groups(spark, tables.contact_groups),
            issued_raw=issued_with_committed(exports.read_issued_invoices(spark, tables.issued_invoices), store),
            cfg=cfg,
            **choices,
        )

    @cached_property
    def typed(self) -> DataFrame:
        rows = ingest.type_court_rows(self.bookings_raw)
        return materialise(rows, "typed-court") if self.reuse_typed else rows

    @cached_property
    def valid(self) -> DataFrame:
        return ingest.valid_court_rows(self.typed)

    @cached_property
    def booking_rejects(self) -> DataFrame:
        return ingest.court_rejects(self.typed)

    @cached_property
    def ledger(self) -> DataFrame:
        return ingest.type_court_ledger(self.ledger_raw, self.cfg.unpaid_status)

    @cached_property
    def unbilled(self) -> DataFrame:
        """Unbilled court bookings, materialised once in the shared checkpoint
        folder, since totals, items and the ledger rows all read them."""
        status = self.cfg.unpaid_status
        ledger = with_months_of(self.ledger, self.ledger_committed, reconcile.unpaid(self.valid, status), "play_date")
        return materialise(reconcile.unbilled_court(self.valid, ledger, status), "unbilled-court")

    @cached_property
    def totals(self) -> DataFrame:
        """total and bookings per paying player."""
        return rollup.guest_totals(self.unbilled)

    @cached_property
    def groups(self) -> matching.GroupIds:
        return matching.group_ids(self.contact_groups)

    @cached_property
    def match(self) -> PayerMatch:
        payers = self.totals.select(*schemas.PAYER)
        roster = matching.clean_roster(self.roster_raw)
        return PayerMatch(payers, roster, self.contacts, self.groups, self.reuse_outcomes)

    @cached_property
    def high_water(self) -> DataFrame:
        seqs = numbering.year_sequences(self.issued_raw, self.cfg.run_date, self.cfg.sequence_pattern)
        return numbering.high_water(seqs, self.cfg.run_date)

    @cached_property
    def numbered(self) -> DataFrame:
        return numbering.number_payers(self.match.billable, self.high_water, self.cfg.run_date)

    @cached_property
    def invoices(self) -> DataFrame:
        t = self.totals.select(
            *schemas.PAYER, F.col("total").alias("total_price"), F.col("bookings").alias("item_count")
        )
        return invoices.invoice_headers(self.numbered, t, self.cfg.run_date)

    @cached_property
    def all_items(self) -> DataFrame:
        """One item per unbilled booking of every payer."""
        return invoices.guest_items(self.unbilled, self.cfg)

    @cached_property
    def items(self) -> DataFrame:
        """Items of invoiced payers only."""
        return invoices.guest_items(reconcile.rows_of_payers(self.unbilled, self.numbered), self.cfg)

    @cached_property
    def outbox(self) -> DataFrame:
        return invoices.outbox(self.invoices, self.items, self.contacts, self.cfg)

    def billed_by(self, numbered: DataFrame) -> DataFrame:
        """The unbilled bookings of the invoiced payers, as a ledger holds them."""
        rows = reconcile.rows_of_payers(self.unbilled, numbered)
        return rows.select(*self.ledger.columns)

    @cached_property
    def ledger_delta(self) -> DataFrame:
        return ingest.raw_court_columns(self.billed_by(self.numbered))

    @cached_property
    def unreadable(self) -> DataFrame:
        """Unpaid bookings that cannot be read, as rows of the rejects table."""
        return reconcile.unpaid(self.typed.where(F.col("reason").isNotNull()), self.cfg.unpaid_status).select(
            F.lit("booking").alias("stage"), "reason", *schemas.PAYER,
            F.concat_ws(" | ", *[F.coalesce(F.col("raw_" + c), F.lit("")) for c in ("play_date", "start_time", "end_time", "amount")],
                        F.coalesce("players", F.lit(""))).alias("detail"),
        )

    @cached_property
    def rejects(self) -> DataFrame:
        return self.unreadable.unionByName(self.match.payer_rejects())

    @cached_property
    def preview(self) -> DataFrame:
        o = self.totals.join(self.match.outcomes, list(schemas.PAYER), "inner")
        return o.groupBy("outcome").agg(
            F.count(F.lit(1)).alias("payers"),
            F.sum("bookings").cast("bigint").alias("lines"),
            F.sum("total").cast("decimal(28,2)").alias("amount"),
        )

    @cached_property
    def summary(self) -> DataFrame:
        """One row for the treasurer: counts, amounts and the number range."""
        opened = self.totals.select(F.col("total").alias("amount"))
        return invoices.run_summary(self.invoices, opened, self.rejects)


def run_guest_play_billing(
    spark: SparkSession,
    tables: InputTables,
    runs_root: str | RunStore,
    cfg: BillingConfig | None = None,
    dry_run: bool = False,
    first_run: bool = False,
) -> dict:
    """Run the guest-fee billing end to end (see :func:`run_drinks_billing`)."""
    cfg = cfg or BillingConfig()
    issued = exports.read_issued_invoices(spark, tables.issued_invoices)

    def attempt(store: RunStore) -> dict:
        run = GuestPlayBilling.from_tables(spark, tables, cfg, store, first_run, reuse_typed=True, reuse_outcomes=True)
        if dry_run:
            return {"preview": run.preview.collect()}
        pending = store.begin(RUN_KIND, cfg.run_date)
        ledger = f"ledger/{LEDGER}"
        written = {
            "rejects": run.rejects,
            # Every export row, paid ones included, is in one of these two.
            "bookings": ingest.valid_court_rows(run.typed),
            "quarantine": ingest.court_rejects(run.typed),
        }
        for table, rows in written.items():
            store.write(pending, table, rows)
        store.write_ledger(pending, LEDGER, run.billed_by(run.match.billable), "play_date")

        def numbered(state: RunStore) -> dict[str, DataFrame]:
            last = run if state is store else numbered_after(run, issued_with_committed(issued, state))
            return {"outbox": last.outbox, "invoices": last.invoices.drop("seq")}

        commit_numbered(store, pending, cfg.run_date, [*written, ledger], [ledger], numbered)
        return {"run_id": pending.run_id, "path": pending.path}

    return commit_with_retries(runs_root if isinstance(runs_root, RunStore) else RunStore(spark, runs_root), attempt)
