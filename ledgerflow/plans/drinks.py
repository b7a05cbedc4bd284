"""The drinks billing run.

Reads the drinks export, the ledger of billed rows, the roster, the contacts
snapshot and the issued invoices; bills every payer whose unbilled purchases
match exactly one member or guest contact with one numbered invoice; and
hands over three tables that are committed together: the invoice outbox, the
raw rows appended to the ledger, and the rejects.

Everything up to the numbering is one lazy plan.  Data crosses the network at
the ledger anti join, the payer-day aggregation (partial, map-side), the
dimension joins that AQE cannot broadcast, and the range partitioning of the
numbering.  Flat rows are rolled up to payer-days before any nesting, so a
payer with a huge share of all rows costs one aggregate row per day.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.config import BillingConfig
from ledgerflow.operators import ingest, invoices, matching, numbering, reconcile, rollup
from ledgerflow.plans.matching import PayerMatch
from ledgerflow.session import materialise
from ledgerflow.sources import exports
from ledgerflow.sources.runs import RunStore, commit_numbered, commit_with_retries
from ledgerflow.sources.tables import InputTables

RUN_KIND = "drinks"
LEDGER = "drinks"  # of the run folder
# What a run derives from the invoices issued so far.
FROM_ISSUED = ("issued", "sequences", "high_water", "numbered", "invoices", "items", "outbox", "ledger_delta", "traced", "summary")
# Parts in which a payer's rows are joined to the payer.
PAYER_PARTS = 16

Billing = TypeVar("Billing")


def issued_with_committed(issued: DataFrame, store: RunStore | None) -> DataFrame:
    """The issued-invoice snapshot plus committed outbox invoices of earlier
    runs of any kind that the snapshot does not show yet."""
    if store is None:
        return issued
    committed = store.read("outbox", schemas.INVOICE_OUTBOX).select(
        F.lit(None).cast("bigint").alias("invoice_id"),
        "inv_number", "invoice_date", "contact_id",
        F.col("total_price").cast("decimal(18,2)").alias("total_price"),
        "kind",
    )
    new = committed.join(issued.select("inv_number"), "inv_number", "left_anti")
    return issued.unionByName(new)


def numbered_after(run: Billing, issued: DataFrame) -> Billing:
    """The same run, numbered after the invoices in ``issued``.  All that does not
    depend on numbers is kept as it is, tables already materialised included."""
    again = copy(run)
    again.issued_raw = issued
    for name in FROM_ISSUED:
        vars(again).pop(name, None)
    return again


def read_ledger(spark: SparkSession, path: str | None, first_run: bool, reader, columns, fmt=None) -> DataFrame:
    """The ledger file at ``path`` (None: there is none, and the run folder holds
    the whole ledger); a missing ledger is an error unless this is declared the
    first run, since an empty ledger would bill everything again."""
    if path is None:
        return spark.createDataFrame([], schemas.text_schema(columns))
    try:
        return reader(spark, path, fmt)
    except exports.MissingInputError:
        if not first_run:
            raise
        return spark.createDataFrame([], schemas.text_schema(columns))


def committed_ledger(spark: SparkSession, store: RunStore | None, name: str, type_rows, columns,
                     needed: bool = False) -> DataFrame | None:
    """Typed ledger rows of committed runs, with their ``month``."""
    schema = type_rows(spark.createDataFrame([], schemas.text_schema(columns))).schema
    rows = store.read_ledger(name, schema) if store else None
    if rows is None and needed:
        raise exports.MissingInputError(f"no ledger file and no committed {name} ledger")
    return rows


def with_months_of(ledger: DataFrame, committed: DataFrame | None, bookings: DataFrame, day: str) -> DataFrame:
    """``ledger`` and those committed rows that can equal one of ``bookings``: the
    rows of the bookings' months.

    The months are fetched first (one row each), so that the scan of the
    committed ledger leaves out all other months.
    """
    if committed is None:
        return ledger
    months = [r["month"] for r in bookings.select(F.trunc(day, "month").alias("month")).distinct().collect()]
    return ledger.unionByName(committed.where(F.col("month").isin(months)).drop("month"))


@dataclass
class DrinksBilling:
    """All tables of one drinks billing run, built lazily from raw inputs."""

    bookings_raw: DataFrame
    ledger_raw: DataFrame
    roster_raw: DataFrame
    contacts: DataFrame
    contact_groups: DataFrame
    issued_raw: DataFrame
    cfg: BillingConfig
    # Typed rows that committed runs added to the ledger, with their month.
    ledger_committed: DataFrame | None = None
    # Materialise the unbilled rows once (see :attr:`unbilled_rows`); worth it
    # when both the invoices and the billed ledger rows are produced.
    reuse_unbilled: bool = False
    # Materialise the payers' match outcomes once; worth it when both the invoices
    # and the rejects are produced.
    reuse_outcomes: bool = False
    # Materialise the typed export once; worth it when its readable and its
    # unreadable rows are both written.
    reuse_typed: bool = False
    # Whether amounts are needed; if not, payers are grouped without their days.
    amounts: bool = True

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: InputTables, cfg: BillingConfig | None = None,
                    store: RunStore | None = None, first_run: bool = False,
                    **choices: bool) -> "DrinksBilling":
        cfg = cfg or BillingConfig()
        ledger = read_ledger(spark, tables.billed_ledger, first_run, exports.read_drink_export,
                             schemas.DRINK_COLUMNS, tables.fmt)
        return cls(
            bookings_raw=exports.read_drink_export(spark, tables.drink_bookings, tables.fmt),
            ledger_raw=ledger,
            ledger_committed=committed_ledger(
                spark, store, LEDGER, ingest.type_drink_ledger, schemas.DRINK_COLUMNS,
                needed=tables.billed_ledger is None and not first_run,
            ),
            roster_raw=exports.read_roster(spark, tables.roster, tables.fmt),
            contacts=exports.read_contacts(spark, tables.contacts),
            contact_groups=exports.read_contact_groups(spark, tables.contact_groups),
            issued_raw=issued_with_committed(exports.read_issued_invoices(spark, tables.issued_invoices), store),
            cfg=cfg,
            **choices,
        )

    # -- intake -----------------------------------------------------------
    @cached_property
    def typed(self) -> DataFrame:
        rows = ingest.type_drink_rows(self.bookings_raw)
        return materialise(rows, "typed-drinks") if self.reuse_typed else rows

    @cached_property
    def valid(self) -> DataFrame:
        return ingest.valid_drink_rows(self.typed)

    @cached_property
    def booking_rejects(self) -> DataFrame:
        return ingest.drink_rejects(self.typed)

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger file, typed."""
        return ingest.type_drink_ledger(self.ledger_raw, self.cfg.unpaid_status)

    @cached_property
    def unbilled(self) -> DataFrame:
        """Valid unpaid rows that the ledger does not cancel, raw texts kept."""
        status = self.cfg.unpaid_status
        ledger = with_months_of(self.ledger, self.ledger_committed, reconcile.unpaid(self.valid, status), "purchase_date")
        return reconcile.unbilled_drinks(self.valid, ledger, status, self.cfg.ledger_match)

    @cached_property
    def unbilled_rows(self) -> DataFrame:
        """:attr:`unbilled`, materialised once in the shared checkpoint folder
        when ``reuse_unbilled`` is set.

        The day summaries and the ledger rows billed now both start from these
        rows; without that copy the export and the ledger are read, typed
        and shuffled for the anti join twice.  Once earlier runs exist, the
        unbilled rows are the small difference between two large tables, so
        writing them costs little.  A job that only needs the invoices skips
        the write.
        """
        return materialise(self.unbilled, "unbilled-drinks") if self.reuse_unbilled else self.unbilled

    # -- roll-up ----------------------------------------------------------
    @cached_property
    def days(self) -> DataFrame:
        """Payer-day summaries, materialised once in the shared checkpoint
        folder: totals, numbering, items and the outbox all read them, and
        they are far smaller than the rows they summarise."""
        return materialise(rollup.day_summaries(self.unbilled_rows), "payer-days")

    @cached_property
    def payer_totals(self) -> DataFrame:
        return rollup.payer_totals(self.days)

    # -- matching ---------------------------------------------------------
    @cached_property
    def groups(self) -> matching.GroupIds:
        return matching.group_ids(self.contact_groups)

    @cached_property
    def roster(self) -> DataFrame:
        return matching.clean_roster(self.roster_raw)

    @cached_property
    def match(self) -> PayerMatch:
        payers = self.payer_totals if self.amounts else self.unbilled_rows.select(*schemas.PAYER).distinct()
        return PayerMatch(payers.select(*schemas.PAYER), self.roster, self.contacts, self.groups, self.reuse_outcomes)

    # -- numbering --------------------------------------------------------
    @cached_property
    def issued(self) -> DataFrame:
        return numbering.parse_numbers(self.issued_raw)

    @cached_property
    def sequences(self) -> DataFrame:
        return numbering.year_sequences(self.issued_raw, self.cfg.run_date, self.cfg.sequence_pattern)

    @cached_property
    def high_water(self) -> DataFrame:
        return numbering.high_water(self.sequences, self.cfg.run_date)

    @cached_property
    def numbered(self) -> DataFrame:
        """Billable payers with rank, seq and inv_number (materialised once)."""
        return numbering.number_payers(self.match.billable, self.high_water, self.cfg.run_date)

    # -- outputs ----------------------------------------------------------
    @cached_property
    def invoices(self) -> DataFrame:
        """One row per invoiced payer."""
        return invoices.invoice_headers(self.numbered, self.payer_totals, self.cfg.run_date)

    @cached_property
    def items(self) -> DataFrame:
        """One item per invoiced payer and purchase day."""
        days = self.days.join(self.numbered.select(*schemas.PAYER), list(schemas.PAYER), "left_semi")
        return invoices.daily_items(days, self.cfg)

    @cached_property
    def outbox(self) -> DataFrame:
        return invoices.outbox(self.invoices, self.items, self.contacts, self.cfg)

    def billed_by(self, numbered: DataFrame) -> DataFrame:
        """The unbilled rows of the invoiced payers, as a ledger holds them."""
        rows = reconcile.rows_of_payers(self.unbilled_rows, numbered)
        return rows.select(*self.ledger.columns)

    @cached_property
    def ledger_delta(self) -> DataFrame:
        """Exactly the billed rows, as the export wrote them."""
        return ingest.raw_drink_columns(self.billed_by(self.numbered))

    @cached_property
    def unreadable(self) -> DataFrame:
        """Unpaid rows that cannot be read, as rows of the rejects table."""
        return reconcile.unpaid(self.booking_rejects, self.cfg.unpaid_status).select(
            F.lit("booking").alias("stage"), "reason", *schemas.PAYER,
            F.concat_ws(" | ", F.coalesce("purchased_at", F.lit("")), F.coalesce("product", F.lit("")),
                        F.coalesce("quantity", F.lit("")), F.coalesce("amount", F.lit(""))).alias("detail"),
        )

    @cached_property
    def rejects(self) -> DataFrame:
        """Unpaid unreadable rows (stage booking) and rejected payers."""
        return self.unreadable.unionByName(self.match.payer_rejects())

    @cached_property
    def payer_outcomes(self) -> DataFrame:
        """Per payer: outcome, matched contact, open amount and lines."""
        o = self.match.outcomes
        return self.payer_totals.join(o, list(schemas.PAYER), "inner").select(
            *schemas.PAYER, "outcome", "contact_id", "label",
            F.col("total_price").alias("open_amount"),
            F.col("lines").cast("bigint").alias("open_lines"),
        )

    @cached_property
    def traced(self) -> DataFrame:
        """Every export row as read, with its outcome and new invoice number.

        Outcomes: ``not_on_account``, the reason of an unreadable row,
        ``billed_before``, ``invoiced``, or the reason why its payer is rejected.
        """
        rows = ingest.raw_drink_columns(self.typed, "reason", on_account=F.col("paid_status").eqNullSafe(self.cfg.unpaid_status))
        settled = rows.where("not on_account or reason is not null").select(
            *schemas.DRINK_COLUMNS, F.when(~F.col("on_account"), "not_on_account").otherwise(F.col("reason")).alias("outcome"),
            F.lit(None).cast("string").alias("inv_number"),
        )
        candidates = reconcile.unpaid(self.valid, self.cfg.unpaid_status)
        ledger = self.ledger
        if "paid_status" in self.cfg.ledger_match:  # only unpaid rows can equal the candidates
            ledger = reconcile.unpaid(ledger, self.cfg.unpaid_status)
        marked = reconcile.mark_billed(candidates, ledger, self.cfg.ledger_match)
        payers = self.match.outcomes.select(*schemas.PAYER, "outcome").join(
            self.numbered.select(*schemas.PAYER, "inv_number"), list(schemas.PAYER), "left"
        )
        # One payer may hold a large share of all rows; in parts they fit any task.
        part = F.pmod(F.xxhash64("raw_purchased_at", "product", "note"), F.lit(PAYER_PARTS)).alias("_part")
        parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(PAYER_PARTS - 1).cast("bigint"))).alias("_part")
        open_ = marked.select("*", part).join(payers.select("*", parts), [*schemas.PAYER, "_part"], "left")
        outcome = F.when(F.col("billed"), "billed_before").otherwise(F.col("outcome"))
        number = F.when(~F.col("billed"), F.col("inv_number"))
        return settled.unionByName(ingest.raw_drink_columns(open_, outcome=outcome, inv_number=number))

    @cached_property
    def preview(self) -> DataFrame:
        """Payers, lines and amount per outcome; writes and numbers nothing."""
        return self.payer_outcomes.groupBy("outcome").agg(
            F.count(F.lit(1)).alias("payers"),
            F.sum("open_lines").cast("bigint").alias("lines"),
            F.sum("open_amount").cast("decimal(28,2)").alias("amount"),
        )

    @cached_property
    def summary(self) -> DataFrame:
        """One row for the treasurer: counts, amounts and the number range."""
        opened = self.payer_totals.select(F.col("total_price").alias("amount"))
        return invoices.run_summary(self.invoices, opened, self.rejects)


def run_drinks_billing(
    spark: SparkSession,
    tables: InputTables,
    runs_root: str | RunStore,
    cfg: BillingConfig | None = None,
    dry_run: bool = False,
    first_run: bool = False,
) -> dict:
    """Run the drinks billing end to end.

    With ``dry_run`` nothing is written or committed and the preview per
    outcome is returned.  Otherwise the outbox, the ledger rows and the
    rejects are written into a new run folder and committed together; the
    committed state of earlier runs (their invoices and ledger rows) is part of
    the input, so a rerun bills nothing twice.  If another run commits in the
    meantime, this one is numbered again, and computed again as well if the other
    one billed drinks.
    """
    cfg = cfg or BillingConfig()
    issued = exports.read_issued_invoices(spark, tables.issued_invoices)

    def attempt(store: RunStore) -> dict:
        run = DrinksBilling.from_tables(spark, tables, cfg, store, first_run, reuse_typed=True, reuse_unbilled=True, reuse_outcomes=True)
        if dry_run:
            return {"preview": run.preview.collect()}
        pending = store.begin(RUN_KIND, cfg.run_date)
        ledger = f"ledger/{LEDGER}"
        written = {
            "rejects": run.rejects,
            # Every export row, paid ones included, is in one of these two.
            "bookings": ingest.valid_drink_rows(run.typed),
            "quarantine": ingest.drink_rejects(run.typed),
        }
        for table, rows in written.items():
            store.write(pending, table, rows)
        store.write_ledger(pending, LEDGER, run.billed_by(run.match.billable), "purchase_date")

        def numbered(state: RunStore) -> dict[str, DataFrame]:
            last = run if state is store else numbered_after(run, issued_with_committed(issued, state))
            return {"outbox": last.outbox, "invoices": last.invoices.drop("seq")}

        commit_numbered(store, pending, cfg.run_date, [*written, ledger], [ledger], numbered)
        return {"run_id": pending.run_id, "path": pending.path}

    return commit_with_retries(runs_root if isinstance(runs_root, RunStore) else RunStore(spark, runs_root), attempt)
