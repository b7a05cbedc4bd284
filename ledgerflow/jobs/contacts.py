"""Contact, roster and payer-match jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import matching
from ledgerflow.plans import onboarding
from ledgerflow.plans.drinks import DrinksBilling
from ledgerflow.sources.tables import InputTables

CONTACT_COLUMNS = [f.name for f in schemas.CONTACTS.fields]


def _run(spark: SparkSession, tables_dir: str) -> DrinksBilling:
    return DrinksBilling.from_tables(spark, InputTables.in_folder(tables_dir), amounts=False)


def exclude_company_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts of persons: the snapshot without the company group."""
    r = _run(spark, tables_dir)
    return matching.person_contacts(r.contacts, r.groups).select(*CONTACT_COLUMNS)


def classify_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact's group ids and member/guest label."""
    r = _run(spark, tables_dir)
    return matching.classify_contacts(r.contacts, r.groups).select("id", "group_ids", "label")


def unknown_group_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person contacts whose groups give no label."""
    r = _run(spark, tables_dir)
    return matching.unknown_group_contacts(r.contacts, r.groups)


def ingest_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person contacts, flattened and labelled."""
    r = _run(spark, tables_dir)
    return r.match.person_contacts.select(
        *[c for c in CONTACT_COLUMNS if c != "groups"], "group_ids", "label"
    )


def ingest_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster with salutation, postcode and phones cleaned."""
    return _run(spark, tables_dir).roster


def payers_with_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payers with an open balance and their roster rows."""
    return _run(spark, tables_dir).match.with_roster


def payers_with_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payers' roster rows matched to person contacts."""
    return _run(spark, tables_dir).match.matches


def billable_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payers matching exactly one member or guest contact."""
    return _run(spark, tables_dir).match.billable


def unmatched_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payers without any contact under their names and postcode."""
    r = _run(spark, tables_dir)
    return matching.unmatched(r.match.payers, r.roster, r.contacts)


def ambiguous_payer_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payers whose match is not unique."""
    r = _run(spark, tables_dir)
    return r.match.ambiguous


def guest_contact_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster row mapped to a guest contact record."""
    r = _run(spark, tables_dir)
    return matching.guest_contact_records(r.roster, r.groups, r.cfg.payment_methods, r.cfg.payment_method_default)


def onboard_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New guest records for unmatched payers (previewed, not committed)."""
    return onboarding.onboard_guests(spark, InputTables.in_folder(tables_dir), None)


def duplicate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person contacts entered more than once with the same names and zip."""
    return matching.duplicate_contacts(_run(spark, tables_dir).match.person_contacts)


def duplicate_roster_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names the roster lists more than once."""
    return matching.duplicate_roster_names(_run(spark, tables_dir).roster_raw)


def _no_contact(r: DrinksBilling) -> DataFrame:
    return r.match.outcomes.where(F.col("outcome") == matching.REASON_NO_CONTACT)


def postcode_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-contact payers with a person contact of the same names elsewhere."""
    r = _run(spark, tables_dir)
    return matching.postcode_mismatches(_no_contact(r), r.roster, r.match.person_contacts)


def near_miss_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-contact payers whose names match a contact after folding."""
    r = _run(spark, tables_dir)
    return matching.near_miss_contacts(_no_contact(r), r.match.person_contacts)
