"""Following up what billing and onboarding runs handed over.

A run only writes records; the accounting service creates invoices and contacts
from them later, sometimes by hand.  These reports compare what committed runs
wrote with what the service holds by now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import numbering
from ledgerflow.sources.runs import RunStore

INVOICING = ("drinks", "guest_play")
ONBOARDING = "onboarding"
INVOICE_FIELDS = [f.name for f in schemas.INVOICES.fields]
CONTACT_FIELDS = [f.name for f in schemas.RUN_CONTACTS.fields[1:]]
# Invoice numbers are looked through in stretches of this length.
STRETCH = 100_000


def _of_committed(rows: DataFrame, runs: DataFrame, kinds) -> DataFrame:
    """Rows of committed runs with the run's kind, run_date and committed_at."""
    committed = runs.where(F.col("committed_at").isNotNull() & F.col("kind").isin(*kinds))
    return rows.join(committed.select("run_id", "kind", "run_date", "committed_at"), "run_id", "inner")


def committed_invoices(runs: DataFrame, run_invoices: DataFrame, store: RunStore | None = None) -> DataFrame:
    """Every invoice of a committed run, repeated rows kept: those of the club's
    log and, with ``store``, those of the runs in its folder.

    Invoices of stopped runs and of runs the log lacks are left out.
    """
    columns = ["run_id", "kind", "run_date", "committed_at", *INVOICE_FIELDS]
    history = _of_committed(run_invoices, runs, INVOICING).select(*columns)
    return history if store is None else history.unionByName(store.read_by_run("invoices", schemas.INVOICES).select(*columns))


def invoice_delivery(committed: DataFrame, issued: DataFrame) -> DataFrame:
    """What became of each committed invoice in the accounting service.

    ``status`` is ``missing`` if no issued invoice has its exact number,
    ``ambiguous`` if several have, ``changed`` if the one has another total or
    contact, otherwise ``delivered``.
    """
    found = issued.where(F.col("inv_number").isNotNull()).groupBy("inv_number").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("invoice_id", "total_price", "contact_id")).alias("only"),
    )
    copies = F.coalesce("copies", F.lit(0)).cast("bigint")
    same = F.col("only.total_price").eqNullSafe(F.col("total_price")) & F.col("only.contact_id").eqNullSafe(F.col("contact_id"))
    status = (
        F.when(copies == 0, "missing").when(copies > 1, "ambiguous").when(same, "delivered").otherwise("changed")
    )
    return committed.join(found, "inv_number", "left").select(
        "run_id", "inv_number", "contact_id", "total_price", copies.alias("copies"), status.alias("status"),
        F.when(copies == 1, F.col("only.invoice_id")).alias("invoice_id"),
        F.when(copies == 1, F.col("only.total_price")).alias("issued_total"),
    )


def contacts_to_create(runs: DataFrame, run_contacts: DataFrame, contacts: DataFrame, store: RunStore | None = None) -> DataFrame:
    """Committed guest records for which no contact of any kind has the same names
    and zip, as exact text; null never matches.  With ``store``, the records of the
    runs in its folder are checked too."""
    columns = ["run_id", "run_date", *CONTACT_FIELDS]
    records = _of_committed(run_contacts, runs, [ONBOARDING]).select(*columns)
    if store is not None:
        records = records.unionByName(store.read_by_run("contact_outbox", schemas.CONTACT_OUTBOX).select(*columns))
    keys = ["first_name", "family_name", "zip"]
    return records.join(contacts.select(*keys), keys, "left_anti").select(*columns)


def number_gaps(issued: DataFrame, committed: DataFrame) -> DataFrame:
    """Stretches of unused numbers below each year's highest used one, and how many
    of these numbers ``committed`` invoices have.

    Each number needs the last used one before it.  That one is looked for in
    stretches of :data:`STRETCH` numbers, and only the last used number of each
    stretch is handed on to the next, so no task sorts a whole year.
    """
    def numbers(invoices: DataFrame) -> DataFrame:
        return numbering.parse_numbers(invoices.select("inv_number")).where("seq > 0").select("number_year", "seq")

    both = numbers(issued).withColumn("used", F.lit(True)).unionByName(numbers(committed).withColumn("used", F.lit(False)))
    points = both.groupBy("number_year", "seq").agg(F.bool_or("used").alias("used"))
    points = points.withColumn("stretch", F.floor((F.col("seq") - 1) / STRETCH))
    used = F.when(F.col("used"), F.col("seq"))
    earlier = Window.partitionBy("number_year").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = points.groupBy("number_year", "stretch").agg(F.max(used).alias("last"))
    handed_on = handed_on.select("number_year", "stretch", F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("number_year", "stretch").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = points.withColumn("last", F.max(used).over(within)).join(handed_on, ["number_year", "stretch"])
    placed = placed.withColumn("first_missing", F.coalesce("last", "before") + 1)
    # A gap ends at the next used number; the committed numbers in it have the same start.
    return placed.groupBy("number_year", "first_missing").agg(
        (F.max(used) - 1).alias("last_missing"), F.count(F.when(~F.col("used"), 1)).alias("committed")
    ).where(F.col("last_missing") >= F.col("first_missing")).select(
        "number_year", "first_missing", "last_missing",
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"), "committed",
    )


def debit_collection(invoices: DataFrame, contacts: DataFrame, roster: DataFrame) -> DataFrame:
    """The invoices paid by direct debit with account and mandate, and whether they
    can be collected.

    The account is the contact's, BIC and mandate are those of the payer's roster
    row; an invoiced payer has exactly one.  ``status`` is ``nothing_due``,
    ``no_iban``, ``no_mandate`` or ``ready``, the first that applies.
    """
    def given(c: str):
        return F.coalesce(F.col(c).rlike(r"(?U)\S"), F.lit(False))

    status = (
        F.when(F.col("total_price") <= 0, "nothing_due").when(~given("iban"), "no_iban")
        .when(~given("mandate"), "no_mandate").otherwise("ready")
    )
    payer = list(schemas.PAYER)
    return (
        invoices.where(F.col("payment_information") == "debit")
        .join(contacts.select(F.col("id").alias("contact_id"), "iban"), "contact_id", "left")
        .join(roster.select(*payer, "bic", "mandate"), payer, "left")
        .select("inv_number", *payer, "contact_id", "total_price", "iban", "bic", "mandate", status.alias("status"))
    )
