"""Typing of the exports, with a quarantine for rows that cannot be read.

Every operator keeps the export's raw texts next to the typed values
(``raw_*`` columns): the ledger must receive a billed row exactly as the export
wrote it, or the row would not match itself in the next run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import config, schemas
from ledgerflow.functions import cleaning, parsing

DRINK_TYPED = (
    "first_name", "last_name", "purchased_at", "purchase_date", "product",
    "quantity", "amount", "paid_status", "note",
)
COURT_TYPED = (
    "play_date", "start_time", "end_time", "booked_at", "players", "first_name",
    "last_name", "partner", "duration", "amount", "paid_status", "court",
)


def _first_failure(checks) -> Column:
    """Name of the first failing check, or null when every check passes."""
    expr = None
    for reason, failed in checks:
        expr = (F.when if expr is None else expr.when)(failed, F.lit(reason))
    return expr


def type_drink_rows(raw: DataFrame) -> DataFrame:
    """Add typed columns and a quarantine ``reason`` to drinks export rows.

    Columns: the typed ones of :data:`DRINK_TYPED`, ``raw_purchased_at``,
    ``raw_quantity``, ``raw_amount`` and ``reason`` (null for a valid row).
    Columns the export has beyond its eight follow as text; one whose name is
    taken gets ``export_`` in front.
    """
    known = {*DRINK_TYPED, "raw_purchased_at", "raw_quantity", "raw_amount", "reason", "purchased_at_ts", "quantity_int", "amount_dec"}
    extra = {c: f"export_{c}" if c in known else c for c in raw.columns if c not in schemas.DRINK_COLUMNS}
    ts = parsing.purchase_timestamp("purchased_at")
    amt = parsing.amount("amount")
    qty = parsing.quantity("quantity")
    typed = raw.select(
        "first_name", "last_name",
        ts.alias("purchased_at_ts"),
        "product",
        qty.alias("quantity_int"),
        amt.alias("amount_dec"),
        "paid_status", "note",
        F.col("purchased_at").alias("raw_purchased_at"),
        F.col("quantity").alias("raw_quantity"),
        F.col("amount").alias("raw_amount"),
        *[F.col(f"`{c}`").alias(name) for c, name in extra.items()],
    )
    reason = _first_failure([
        ("bad_date", F.col("purchased_at_ts").isNull()),
        ("bad_amount", F.col("amount_dec").isNull()),
        ("bad_quantity", F.col("quantity_int").isNull()),
        ("bad_name", F.col("first_name").isNull() | F.col("last_name").isNull()),
    ])
    return typed.select(
        "first_name", "last_name",
        F.col("purchased_at_ts").alias("purchased_at"),
        F.to_date("purchased_at_ts").alias("purchase_date"),
        "product",
        F.col("quantity_int").alias("quantity"),
        F.col("amount_dec").alias("amount"),
        "paid_status", "note",
        "raw_purchased_at", "raw_quantity", "raw_amount",
        reason.alias("reason"),
        *[F.col(f"`{name}`") for name in extra.values()],
    )


def valid_drink_rows(typed: DataFrame) -> DataFrame:
    """Typed rows that passed every check, with their raw texts."""
    return typed.where(F.col("reason").isNull()).drop("reason")


def drink_rejects(typed: DataFrame) -> DataFrame:
    """Quarantined rows: the reason and the eight export texts unchanged."""
    return typed.where(F.col("reason").isNotNull()).select(
        "reason", "first_name", "last_name",
        F.col("raw_purchased_at").alias("purchased_at"),
        "product",
        F.col("raw_quantity").alias("quantity"),
        F.col("raw_amount").alias("amount"),
        "paid_status", "note",
    )


def raw_drink_columns(df: DataFrame, *others: str, **more: Column) -> DataFrame:
    """The eight export texts of typed rows, exactly as read, then ``others``."""
    return df.select(
        "first_name", "last_name",
        F.col("raw_purchased_at").alias("purchased_at"),
        "product",
        F.col("raw_quantity").alias("quantity"),
        F.col("raw_amount").alias("amount"),
        "paid_status", "note", *others, *[value.alias(name) for name, value in more.items()],
    )


def _readable(raw: DataFrame, parsed: dict[str, Column], unpaid: Column) -> DataFrame:
    """The ledger rows, failing the job on an unreadable value in an unpaid row.

    A filter sees every row, whichever columns are used later and whatever else
    in the row is null; paid rows are not parsed for it.
    """
    checked = F.lit(True)
    for name, value in parsed.items():
        message = F.concat(F.lit(f"unreadable {name} in an unpaid ledger row: "), F.coalesce(F.col(name), F.lit("")))
        checked = F.when(unpaid & parsing.unparsed(name, value), F.raise_error(message).cast("boolean")).otherwise(checked)
    return raw.where(checked)


def type_drink_ledger(raw: DataFrame, unpaid_status: str = config.UNPAID_STATUS) -> DataFrame:
    """Type the ledger of billed drinks like the export, dropping no row.

    Unreadable values become null, except in a row whose status is exactly the
    unpaid status: there the job fails, because ignoring the row could bill its
    booking twice.  The raw texts are kept as in :func:`type_drink_rows`.
    """
    unpaid = F.col("paid_status") == F.lit(unpaid_status)
    ts, quantity, amount = parsing.purchase_timestamp("purchased_at"), parsing.quantity("quantity"), parsing.amount("amount")
    rows = _readable(raw, {"purchased_at": ts, "quantity": quantity, "amount": amount}, unpaid)
    return rows.select(
        "first_name", "last_name",
        ts.alias("purchased_at"),
        F.to_date(ts).alias("purchase_date"),
        "product",
        quantity.alias("quantity"),
        amount.alias("amount"),
        "paid_status", "note",
        F.col("purchased_at").alias("raw_purchased_at"),
        F.col("quantity").alias("raw_quantity"),
        F.col("amount").alias("raw_amount"),
    )


def court_payer_columns(players: str | Column = "players") -> dict:
    """Cleaned player list, the payer's names and the first partner."""
    cleaned = cleaning.clean_players(players)
    payer = cleaning.list_part(cleaned, 0)
    return {
        "cleaned": cleaned,
        "first_name": cleaning.name_part(payer, 1),
        "last_name": cleaning.name_part(payer, 2),
        "partner": cleaning.list_part(cleaned, 1),
    }


def court_payers(raw: DataFrame) -> DataFrame:
    """Each court booking's player list, cleaned and split into payer names
    and partner."""
    p = court_payer_columns()
    return raw.select(
        "players",
        p["cleaned"].alias("cleaned"),
        p["first_name"].alias("first_name"),
        p["last_name"].alias("last_name"),
        p["partner"].alias("partner"),
    )


def _court_typed_columns(date: Column, start: Column, end: Column, amt: Column) -> list:
    p = court_payer_columns()
    return [
        date.alias("play_date"),
        start.alias("start_time"),
        end.alias("end_time"),
        F.concat_ws(" ", F.date_format(date, "dd.MM.yyyy"), start).alias("booked_at_"),
        "players",
        p["first_name"].alias("first_name"),
        p["last_name"].alias("last_name"),
        p["partner"].alias("partner"),
        "duration",
        amt.alias("amount"),
        "paid_status", "court",
    ] + [F.col(c).alias("raw_" + c) for c in _COURT_PARSED]


def _booked_at(df: DataFrame) -> DataFrame:
    booked = F.when(
        F.col("play_date").isNotNull() & F.col("start_time").isNotNull(), F.col("booked_at_")
    )
    cols = [c for c in df.columns if c != "booked_at_"]
    i = cols.index("end_time") + 1
    return df.select(cols[:i] + [booked.alias("booked_at")] + cols[i:])


def type_court_rows(raw: DataFrame) -> DataFrame:
    """Add typed columns, payer names and a quarantine ``reason`` to court
    export rows (first failing of bad_date, bad_time, bad_amount, bad_name)."""
    typed = _booked_at(raw.select(_court_typed_columns(
        parsing.play_date("play_date"),
        parsing.clock_time("start_time"),
        parsing.clock_time("end_time"),
        parsing.amount("amount"),
    )))
    reason = _first_failure([
        ("bad_date", F.col("play_date").isNull()),
        ("bad_time", F.col("start_time").isNull() | F.col("end_time").isNull()),
        ("bad_amount", F.col("amount").isNull()),
        ("bad_name", F.col("first_name").isNull() | F.col("last_name").isNull()),
    ])
    return typed.withColumn("reason", reason)


def valid_court_rows(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).drop("reason")


_COURT_PARSED = ("play_date", "start_time", "end_time", "amount")


def _raw_court_exprs() -> list:
    return [
        F.col("raw_" + c).alias(c) if c in _COURT_PARSED else F.col(c)
        for c in schemas.COURT_COLUMNS
    ]


def raw_court_columns(df: DataFrame) -> DataFrame:
    """The eight court export texts of typed rows, exactly as read."""
    return df.select(_raw_court_exprs())


def court_rejects(typed: DataFrame) -> DataFrame:
    """Quarantined court rows: the reason and the eight export texts."""
    return typed.where(F.col("reason").isNotNull()).select("reason", *_raw_court_exprs())


def type_court_ledger(raw: DataFrame, unpaid_status: str = config.UNPAID_STATUS) -> DataFrame:
    """Type the court ledger like the export, dropping no row; fail on an
    unreadable date, time or amount in an unpaid row."""
    unpaid = F.col("paid_status") == F.lit(unpaid_status)
    parsed = {
        "play_date": parsing.play_date("play_date"),
        "start_time": parsing.clock_time("start_time"),
        "end_time": parsing.clock_time("end_time"),
        "amount": parsing.amount("amount"),
    }
    return _booked_at(_readable(raw, parsed, unpaid).select(_court_typed_columns(*parsed.values())))
