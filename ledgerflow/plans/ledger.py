"""The ledgers kept typed and by month in the run folder.

A ledger file grows with every run and is read whole each time.  Imported once
into the run folder, its rows are typed and stored by month; every later run adds
its own rows in a part of their own, and a run reads only the months of its
export.  After the import, runs get their tables without a ledger file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import BillingConfig
from ledgerflow.operators import ingest, reconcile
from ledgerflow.plans import drinks, guest_play
from ledgerflow.sources import exports
from ledgerflow.sources.runs import RunStore, commit_with_retries

RUN_KIND = "ledger_import"
# Per ledger of the run folder: how its file is read and typed, and its day.
READERS = {
    drinks.LEDGER: (exports.read_drink_export, ingest.type_drink_ledger, "purchase_date"),
    guest_play.LEDGER: (exports.read_court_export, ingest.type_court_ledger, "play_date"),
}


def import_ledger(spark: SparkSession, path: str, runs_root: str, name: str = drinks.LEDGER,
                  cfg: BillingConfig | None = None, fmt: str | None = None) -> None:
    """Bring the ledger file at ``path`` into the run folder, once.

    Rows without a readable date are kept in a part of their own.  An unpaid row
    with an unreadable value stops the import, and so does an earlier import.
    """
    cfg = cfg or BillingConfig()
    read, type_rows, day = READERS[name]

    def attempt(store: RunStore) -> None:
        if store.committed(f"ledger/{name}", [RUN_KIND]):
            raise ValueError(f"the {name} ledger is already in {store.root}")
        pending = store.begin(RUN_KIND, cfg.run_date)
        store.write_ledger(pending, name, type_rows(read(spark, path, fmt), cfg.unpaid_status), day)
        store.commit(pending, cfg.run_date, [f"ledger/{name}"])

    commit_with_retries(RunStore(spark, runs_root), attempt)


def month_states(bookings: DataFrame, unbilled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per purchase month: ledger rows, and how many of the candidate ``bookings``
    are billed and unbilled.

    ``bookings`` are the valid unpaid rows, ``unbilled`` those that the ledger does
    not cancel, ``ledger`` has the ``month`` it is stored by (null without a date).
    The three are counted together; no rows are joined.
    """
    month = F.trunc("purchase_date", "month").alias("purchase_month")
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    counted = (
        ledger.select(F.col("month").alias("purchase_month"), one.alias("l"), none.alias("b"), none.alias("u"), F.lit(None).cast("decimal(18,2)").alias("amount"))
        .unionByName(bookings.select(month, none.alias("l"), one.alias("b"), none.alias("u"), F.lit(None).cast("decimal(18,2)").alias("amount")))
        .unionByName(unbilled.select(month, none.alias("l"), none.alias("b"), one.alias("u"), "amount"))
    )
    return counted.groupBy("purchase_month").agg(
        F.sum("l").alias("ledger_rows"),
        (F.sum("b") - F.sum("u")).alias("billed_rows"),
        F.sum("u").alias("unbilled_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("unbilled_amount"),
    )


def ledger_months(run: drinks.DrinksBilling) -> DataFrame:
    """:func:`month_states` of a run whose ledger lies in the run folder."""
    candidates = reconcile.unpaid(run.valid, run.cfg.unpaid_status)
    return month_states(candidates, run.unbilled, run.ledger_committed)
