"""Invoice items and the nested invoice records handed to the accounting
service.

Items are flat rows first (one per payer-day, or one per court booking) and
are nested only at the end, per invoice, where the number of items is bounded
by the days of the billing period or the payer's bookings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.config import BillingConfig
from ledgerflow.functions import cleaning

ITEM_FIELDS = [f.name for f in schemas.ITEM.fields]


def _item_tail(description: Column, account: str) -> list:
    return [
        F.lit(1).cast("int").alias("quantity"),
        F.col("unit_price").cast("decimal(28,2)").alias("unit_price"),
        description.alias("description"),
        F.lit(0).cast("decimal(5,2)").alias("tax_rate"),
        F.lit(" ").alias("tax_name"),
        F.lit(account).alias("billing_account"),
    ]


def daily_items(days: DataFrame, cfg: BillingConfig, keys=schemas.PAYER) -> DataFrame:
    """One item per payer-day from day summaries (``purchase_date``,
    ``drinks``, ``amount``, ``products``).  The position ranks the day within
    its payer; a payer's days are at most the days of the billing period."""
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy("purchase_date"))
    title = F.format_string(
        "Getränkebuchung am %s, Anzahl Getränke: %s aus Listenposten: %s",
        F.date_format("purchase_date", "dd.MM.yyyy"),
        F.col("drinks").cast("string"),
        F.col("products"),
    )
    note = F.when(
        F.col("purchase_date") == F.lit(cfg.completion_date), F.lit(cfg.settlement_note)
    ).otherwise(F.lit(cfg.price_note))
    return days.select(
        *keys,
        pos.cast("int").alias("position"),
        title.alias("title"),
        F.col("amount").alias("unit_price"),
        note.alias("note_"),
    ).select(*keys, "position", "title", *_item_tail(F.col("note_"), cfg.drinks_account))


# Order of the court bookings of one payer on its invoice.
GUEST_ITEM_ORDER = ("play_date", "start_time", "end_time", "court", "amount", "duration")


def guest_items(unbilled_court: DataFrame, cfg: BillingConfig, keys=schemas.PAYER) -> DataFrame:
    """One item per unbilled court booking, titled with time and duration.

    The position ranks a booking within its payer.  It is computed in two
    steps so that no task has to sort all bookings of one payer: bookings per
    payer and day are counted (one row per day), each day's offset is the
    running count of the payer's earlier days, and a ``row_number`` within the
    payer and day adds the rest.
    """
    day_keys = [*keys, "play_date"]
    per_day = unbilled_court.groupBy(*day_keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_day.select(
        *day_keys,
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*keys).orderBy("play_date").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy(*day_keys).orderBy(*GUEST_ITEM_ORDER[1:]))
    title = F.concat(
        F.lit("Gastspielerposten am "), F.col("booked_at"),
        F.lit(", Dauer: "), cleaning.blank("duration"),
    )
    return unbilled_court.join(offsets, day_keys, "inner").select(
        *keys,
        (F.col("_offset") + within).cast("int").alias("position"),
        title.alias("title"),
        F.col("amount").alias("unit_price"),
    ).select(*keys, "position", "title", *_item_tail(F.lit(cfg.guest_note), cfg.guest_account))


def receiver(salutation="salutation", first="first_name", family="family_name",
             street="street", zip_="zip", city="city") -> Column:
    """Address block of the invoice: three lines joined by CR LF; a missing
    part prints as empty and keeps its separating blank."""
    b = cleaning.blank
    return F.concat(
        b(salutation), F.lit(" "), b(first), F.lit(" "), b(family), F.lit("\r\n"),
        b(street), F.lit("\r\n"),
        b(zip_), F.lit(" "), b(city),
    )


def invoice_headers(numbered: DataFrame, totals: DataFrame, run_date: dt.date, keys=schemas.PAYER) -> DataFrame:
    """One row per numbered payer: number, names, contact, date, total,
    item count and payment information."""
    return numbered.join(totals, list(keys), "inner").select(
        "inv_number", *keys, "contact_id",
        F.lit(run_date).alias("invoice_date"),
        F.col("total_price").cast("decimal(28,2)").alias("total_price"),
        F.col("item_count").cast("int").alias("item_count"),
        cleaning.payment_information("method_of_payment").alias("payment_information"),
        "seq",
    )


def outbox(headers: DataFrame, items: DataFrame, contacts: DataFrame, cfg: BillingConfig, keys=schemas.PAYER) -> DataFrame:
    """Nested invoice records: header fields plus the payer's items ordered by
    position.  The receiver comes from the matched contact, not the roster."""
    nested = items.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(*ITEM_FIELDS))).alias("items")
    )
    c = contacts.select(
        F.col("id").alias("contact_id"),
        receiver().alias("receiver"),
    )
    sel = (
        F.lit(cfg.selection_account).cast("bigint")
        if cfg.selection_account is not None else F.lit(None).cast("bigint")
    )
    return (
        headers.join(nested, list(keys), "left")
        .join(c, "contact_id", "left")
        .select(
            "inv_number", "invoice_date", "contact_id",
            F.concat(F.lit(cfg.contact_url_prefix), F.col("contact_id").cast("string")).alias("related_address"),
            "receiver", "payment_information",
            F.lit("revenue").alias("kind"),
            sel.alias("selection_acc"),
            "total_price",
            F.coalesce("items", F.array().cast(schemas.INVOICE_OUTBOX["items"].dataType)).alias("items"),
        )
    )


def run_summary(headers: DataFrame, open_amounts: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row for the treasurer: invoices, items, invoiced and open amount,
    rejected payers and rows, and the first and last number issued.

    ``headers`` are the run's invoice headers (``total_price``,
    ``item_count``, ``inv_number``, ``seq``), ``open_amounts`` one ``amount``
    per payer with an open balance, ``rejects`` the run's reject rows.  The
    three are tagged and unioned, so one global aggregate (partial on every
    task, one row per task shuffled) gives the row without any join.
    """
    inv = headers.select(
        F.lit("invoice").alias("kind"), F.col("total_price").alias("amount"),
        "item_count", "inv_number", "seq",
    )
    opened = open_amounts.select(F.lit("open").alias("kind"), "amount")
    rej = rejects.select(F.lit("reject").alias("kind"), "stage")
    u = inv.unionByName(opened, allowMissingColumns=True).unionByName(rej, allowMissingColumns=True)
    is_inv, is_open = F.col("kind") == "invoice", F.col("kind") == "open"
    money = "decimal(28,2)"
    return u.agg(
        F.count(F.when(is_inv, 1)).alias("invoices"),
        F.coalesce(F.sum(F.when(is_inv, F.col("item_count"))), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum(F.when(is_inv, F.col("amount"))), F.lit(0)).cast(money).alias("invoiced_amount"),
        F.coalesce(F.sum(F.when(is_open, F.col("amount"))), F.lit(0)).cast(money).alias("open_amount"),
        F.count(F.when(F.col("stage") == "payer", 1)).alias("rejected_payers"),
        F.count(F.when(F.col("stage") == "booking", 1)).alias("rejected_lines"),
        F.min_by("inv_number", "seq").alias("first_number"),
        F.max_by("inv_number", "seq").alias("last_number"),
    )
