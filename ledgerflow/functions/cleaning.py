"""Column expressions that clean names, postcodes, phones and group lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow import config

# First word, white space, rest of the name; (?U) makes \s and \S cover all
# Unicode white space, the no-break space included.
NAME_SPLIT_PATTERN = r"(?U)^(\S+)\s+(.+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salutation(gender: str | Column, male: str = config.MALE_GENDER) -> Column:
    """``Herr`` for the male gender value, ``Frau`` for anything else, null too."""
    g = _col(gender)
    return F.when(g == F.lit(male), F.lit(config.SALUTATION_MALE)).otherwise(
        F.lit(config.SALUTATION_OTHER)
    )


def postcode(c: str | Column, width: int = 5) -> Column:
    """Trim, drop one trailing ``.0``, left-pad with zeros when shorter.

    Longer values are kept whole (``lpad`` alone would cut them), and null
    stays null so that a missing postcode never matches anything.
    """
    t = F.regexp_replace(F.trim(_col(c)), r"\.0\z", "")
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def phone(c: str | Column) -> Column:
    """Remove every blank (U+0020) and slash; only null is missing."""
    return F.translate(_col(c), " /", "")


def group_ids(groups: str | Column) -> Column:
    """Group URLs to the ids after their last ``/``, in list order, as bigint.

    The version path of the URL does not matter, so ``.../v1.7/...`` and
    ``.../v2.0/...`` give the same id.
    """
    return F.transform(
        _col(groups),
        lambda u: F.regexp_extract(u, r"([^/]*)\z", 1).try_cast("bigint"),
    )


def payment_method(payment_type: str | Column, mapping=(), default: int = 2) -> Column:
    """Payment method id for a new contact from the roster's payment type.

    ``mapping`` holds (payment type, method id) pairs compared exactly; a type
    not in it, null included, gets ``default``.  With no pairs every row gets
    ``default``, which is how guests are created today.
    """
    out = F.lit(default)
    if mapping:
        t = _col(payment_type)
        chain = None
        for kind, method in mapping:
            cond = t == F.lit(kind)
            chain = F.when(cond, F.lit(method)) if chain is None else chain.when(cond, F.lit(method))
        out = chain.otherwise(F.lit(default))
    return out.cast("int")


def clean_players(c: str | Column) -> Column:
    """Three passes over the player list, in order, each over the whole text:
    two blanks to one, ``'; '`` to ``';'``, ``' ;'`` to ``';'``."""
    x = F.replace(_col(c), F.lit("  "), F.lit(" "))
    x = F.replace(x, F.lit("; "), F.lit(";"))
    return F.replace(x, F.lit(" ;"), F.lit(";"))


def list_part(c: str | Column, index: int) -> Column:
    """Part ``index`` (from 0) of a ``;``-separated list, null when absent."""
    return F.get(F.split(_col(c), ";", -1), index)


def name_part(payer: str | Column, idx: int) -> Column:
    """First name (``idx`` 1) or last name (``idx`` 2) of a payer text.

    The first word is the first name and the rest the last name, so a
    two-word first name spills into the last name; a gap after a hyphen is
    closed.  A one-word payer gives null.
    """
    p = _col(payer)
    part = F.regexp_extract(p, NAME_SPLIT_PATTERN, idx)
    return F.when(p.rlike(NAME_SPLIT_PATTERN), F.replace(part, F.lit("- "), F.lit("-")))


def payment_information(method: str | Column) -> Column:
    """Contact payment code to the invoice's payment information text."""
    m = _col(method)
    expr = None
    for code, text in config.PAYMENT_INFORMATION.items():
        expr = (F.when if expr is None else expr.when)(m == F.lit(code), F.lit(text))
    return expr.otherwise(F.lit(config.PAYMENT_INFORMATION_OTHER))


def blank(c: str | Column) -> Column:
    """Null as the empty string, for records that need every field filled."""
    return F.coalesce(_col(c), F.lit(""))
