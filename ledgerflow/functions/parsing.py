"""Column expressions that type the booking system's text exports.

Each function returns a :class:`~pyspark.sql.Column` built only from Spark's
built-in expressions, so parsing stays inside whole-stage codegen and never
leaves the JVM.  A value that does not parse gives ``NULL``; the operators in
:mod:`ledgerflow.operators.ingest` turn those nulls into quarantine reasons.

Patterns end with ``\\z`` rather than ``$`` because Java's ``$`` also matches
before a final line break, and a value such as ``"3,50\\n"`` is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Purchase time as the drinks export writes it: d.M.yyyy H:mm, zeros optional.
PURCHASE_TIME_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})\z"
# Play date of the court export: d.M.yyyy.
PLAY_DATE_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})\z"
# Clock time of the court export: H:mm followed by " Uhr".
CLOCK_TIME_PATTERN = r"^(\d{1,2}):(\d{2}) Uhr\z"
# Money: an optional minus, digits, and at most two decimals after , or .
AMOUNT_PATTERN = r"^-?\d+([.,]\d{1,2})?\z"
# Quantity: an optional minus, digits and an optional fraction after a point.
QUANTITY_PATTERN = r"^-?\d+(\.\d+)?\z"

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(c: Column) -> Column:
    return c.try_cast("int")


def purchase_timestamp(c: str | Column) -> Column:
    """``d.M.yyyy H:mm`` text to ``timestamp_ntz``; null unless a real time.

    One regular expression checks the shape; the parts are then cut out with
    plain string searches and assembled with ``try_make_timestamp_ntz``, so
    ``31.02.2024`` and hour 24 give null and the result never depends on the
    session time zone.
    """
    c = _col(c)
    date = F.substring_index(c, " ", 1)
    time = F.substring_index(c, " ", -1)
    return F.when(
        c.rlike(PURCHASE_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            _int(F.substring_index(date, ".", -1)),
            _int(F.substring_index(F.substring_index(date, ".", 2), ".", -1)),
            _int(F.substring_index(date, ".", 1)),
            _int(F.substring_index(time, ":", 1)),
            _int(F.substring_index(time, ":", -1)),
            F.lit(0),
        ),
    )


def play_date(c: str | Column) -> Column:
    """``d.M.yyyy`` text to ``date``; null unless a real calendar date."""
    c = _col(c)
    ts = F.try_make_timestamp_ntz(
        _int(F.substring_index(c, ".", -1)),
        _int(F.substring_index(F.substring_index(c, ".", 2), ".", -1)),
        _int(F.substring_index(c, ".", 1)),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(c.rlike(PLAY_DATE_PATTERN), F.to_date(ts))


def clock_time(c: str | Column) -> Column:
    """``H:mm Uhr`` text to ``HH:mm:ss``; null unless hour <= 23, minute <= 59."""
    c = _col(c)
    hm = F.substring_index(c, " ", 1)
    h, m = _int(F.substring_index(hm, ":", 1)), _int(F.substring_index(hm, ":", -1))
    return F.when(
        c.rlike(CLOCK_TIME_PATTERN) & (h <= 23) & (m <= 59),
        F.format_string("%02d:%02d:00", h, m),
    )


def amount(c: str | Column) -> Column:
    """Money text with a decimal comma or point to ``decimal(18,2)``.

    Only ``^-?\\d+([.,]\\d{1,2})?`` is accepted, so ``1.234,50``, ``2,505`` and
    ``3,50 EUR`` give null instead of a silently rounded or scaled value.  Values
    too large for the type also give null.
    """
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), F.translate(c, ",", ".").try_cast(MONEY))


def quantity(c: str | Column) -> Column:
    """Quantity text to ``int``, truncated toward zero (``2.9`` gives 2).

    Only the integer digits are cast, so no fraction is ever rounded; values
    outside the int range give null.
    """
    c = _col(c)
    return F.when(
        c.rlike(QUANTITY_PATTERN),
        F.substring_index(c, ".", 1).try_cast("int"),
    )


def unparsed(raw: str | Column, parsed: Column) -> Column:
    """True where a value is present but did not parse."""
    return _col(raw).isNotNull() & parsed.isNull()
