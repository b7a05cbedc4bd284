"""The booking system's roster against the accounting service's contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.cleaning import blank

# Compared fields: their name in reports, in the roster and in a contact.
FIELDS = (
    ("email", "email", "primary_email"),
    ("street", "street", "street"),
    ("city", "city", "city"),
    ("zip", "postcode", "zip"),
    ("iban", "iban", "iban"),
)


def by_name(roster: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per name pair of either side: ``roster_rows`` (equal rows counted
    once), ``contact_rows``, and one row of each, ``member`` and ``contact``.

    Both sides are grouped together, so a name that either repeats often is
    counted on each task first, and a null name equals a null name.
    """
    member = F.struct(*[c for c in roster.columns if c not in schemas.PAYER])
    contact = F.struct(*[c for c in contacts.columns if c not in ("first_name", "family_name")])
    left = roster.distinct().select(*schemas.PAYER, member.alias("member"))
    right = contacts.select("first_name", F.col("family_name").alias("last_name"), contact.alias("contact"))
    return left.unionByName(right, allowMissingColumns=True).groupBy(*schemas.PAYER).agg(
        F.count("member").alias("roster_rows"), F.count("contact").alias("contact_rows"),
        F.first("member", ignorenulls=True).alias("member"), F.first("contact", ignorenulls=True).alias("contact"),
    )


def differences() -> Column:
    """Names of the fields in which ``member`` and ``contact`` differ; null and
    empty text are equal."""
    return F.array_compact(F.array(*[
        F.when(blank(f"member.{ours}") != blank(f"contact.{theirs}"), F.lit(name)) for name, ours, theirs in FIELDS
    ]))


def compare(roster: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per name pair: who is missing on which side, and whose data differ.

    ``roster`` is the cleaned roster, ``contacts`` are the persons among the
    contacts.  ``differences`` is only filled for the status ``different``.
    """
    found = by_name(roster, contacts).withColumn("found", differences())
    status = (
        F.when(F.col("roster_rows") == 0, "contact_only").when(F.col("contact_rows") == 0, "roster_only")
        .when((F.col("roster_rows") > 1) | (F.col("contact_rows") > 1), "ambiguous")
        .when(F.size("found") > 0, "different").otherwise("same")
    )
    return found.withColumn("status", status).select(
        *schemas.PAYER, "roster_rows", "contact_rows", "status",
        F.when(F.col("status") == "different", F.col("found")).otherwise(F.array().cast("array<string>")).alias("differences"),
    )
