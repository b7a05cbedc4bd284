"""Contacts, roster and the match that decides whom to invoice.

Payers are identified by their exact (first_name, last_name) texts.  A payer is
joined to its roster rows by name, and each roster row to person contacts by
both names and the normalised postcode.  A payer is billable only when this
gives exactly one row and that contact is labelled member or guest; every
other payer becomes a reject with a reason.  Ambiguity is detected with a
grouped count, never by duplicating invoices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import config, schemas
from ledgerflow.functions import cleaning

OUTCOME_INVOICED = "invoiced"
REASON_AMBIGUOUS = "ambiguous_match"
REASON_NO_CONTACT = "no_contact"
REASON_UNKNOWN_GROUP = "unknown_group"


@dataclass(frozen=True)
class GroupIds:
    member: int
    guest: int
    company: int
    guest_url: str


def group_ids(contact_groups: DataFrame) -> GroupIds:
    """Ids of the member, guest and company groups.

    The group table is a fixed list of the accounting service's groups (a
    handful of rows); only the three rows with a billing role are fetched, and
    each role must occur exactly once.
    """
    rows = (
        contact_groups.where(F.col("role").isin(config.ROLE_MEMBER, config.ROLE_GUEST, config.ROLE_COMPANY))
        .groupBy("role")
        .agg(F.count(F.lit(1)).alias("n"), F.min("group_id").alias("group_id"), F.min("url").alias("url"))
        .collect()
    )
    by_role = {r["role"]: r for r in rows}
    for role in (config.ROLE_MEMBER, config.ROLE_GUEST, config.ROLE_COMPANY):
        if role not in by_role or by_role[role]["n"] != 1:
            raise ValueError(f"contact groups must hold exactly one group with role {role!r}")
    return GroupIds(
        member=by_role[config.ROLE_MEMBER]["group_id"],
        guest=by_role[config.ROLE_GUEST]["group_id"],
        company=by_role[config.ROLE_COMPANY]["group_id"],
        guest_url=by_role[config.ROLE_GUEST]["url"],
    )


def label_expr(ids: Column, groups: GroupIds) -> Column:
    """``Mitglied`` for exactly [member], ``Gast`` for exactly [guest], else null."""
    one = F.size(ids) == 1
    first = F.get(ids, 0)
    return (
        F.when(one & (first == F.lit(groups.member)), F.lit(config.MEMBER_LABEL))
        .when(one & (first == F.lit(groups.guest)), F.lit(config.GUEST_LABEL))
    )


def classify_contacts(contacts: DataFrame, groups: GroupIds) -> DataFrame:
    """Every contact with its ``group_ids`` and ``label``."""
    ids = cleaning.group_ids("groups")
    return contacts.withColumn("group_ids", ids).withColumn(
        "label", label_expr(F.col("group_ids"), groups)
    )


def _not_company(groups: GroupIds) -> Column:
    return ~F.coalesce(F.array_contains(cleaning.group_ids("groups"), F.lit(groups.company)), F.lit(False))


def person_contacts(contacts: DataFrame, groups: GroupIds) -> DataFrame:
    """Contacts not in the company group; an empty group list is kept."""
    return contacts.where(_not_company(groups))


def labelled_person_contacts(contacts: DataFrame, groups: GroupIds) -> DataFrame:
    """Person contacts with ``group_ids`` and ``label``."""
    return classify_contacts(person_contacts(contacts, groups), groups)


def unknown_group_contacts(contacts: DataFrame, groups: GroupIds) -> DataFrame:
    """Person contacts whose groups give no label (an audit; nothing removed)."""
    return labelled_person_contacts(contacts, groups).where(F.col("label").isNull()).select(
        "id", "first_name", "family_name", "groups", "group_ids"
    )


def clean_roster(roster: DataFrame) -> DataFrame:
    """Roster with salutation, five-digit postcode and phones without blanks
    and slashes; names keep case and blanks."""
    return roster.select(
        "first_name", "last_name", "gender",
        cleaning.salutation("gender").alias("salutation"),
        cleaning.postcode("postcode").alias("postcode"),
        cleaning.phone("phone").alias("phone"),
        cleaning.phone("mobile").alias("mobile"),
        "email", "street", "city", "payment_type", "iban", "bic", "mandate",
    )


ROSTER_OUT = (
    "salutation", "postcode", "phone", "mobile", "email", "street", "city",
    "payment_type", "iban", "bic", "mandate",
)


def payers_with_roster(payers: DataFrame, roster: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Each payer left-joined to its cleaned roster rows by exact name."""
    r = roster.select(*keys, *ROSTER_OUT)
    return payers.select(*keys).join(r, list(keys), "left")


def payers_with_contacts(with_roster: DataFrame, person: DataFrame) -> DataFrame:
    """Roster rows of payers left-joined to labelled person contacts on both
    names and postcode; a null postcode or zip never matches."""
    c = person.select(
        F.col("first_name").alias("c_first_name"),
        F.col("family_name").alias("c_family_name"),
        F.col("zip").alias("c_zip"),
        F.col("id").alias("contact_id"),
        "label", "method_of_payment",
    )
    cond = (
        (with_roster["first_name"] == c["c_first_name"])
        & (with_roster["last_name"] == c["c_family_name"])
        & (with_roster["postcode"] == c["c_zip"])
    )
    return with_roster.join(c, cond, "left").select(
        "first_name", "last_name", "postcode", "contact_id", "label", "method_of_payment"
    )


def _contact_groups(person: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Person contacts per (names, zip): how many, and the largest id, label
    and payment method (the values themselves when there is one)."""
    return person.groupBy(
        F.col("first_name").alias(keys[0]),
        F.col("family_name").alias(keys[1]),
        F.col("zip").alias("postcode"),
    ).agg(
        F.count(F.lit(1)).alias("c_n"),
        F.max("id").alias("c_id"),
        F.max("label").alias("c_label"),
        F.max("method_of_payment").alias("c_method"),
    )


def match_outcomes(payers: DataFrame, roster: DataFrame, person: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """One row per payer: match row count, the single match and its outcome.

    The count is that of :func:`payers_with_contacts` (one row per roster row
    and matching contact, one row for a roster row or payer without a match),
    but the pairs are never formed: roster rows are counted per name and
    postcode, contacts per names and zip, the two counts are joined one to one
    and multiplied.  A name that the roster and the contacts both hold many
    times therefore costs one row per postcode, not one per pair.  All
    groupings are partial on each task before the shuffle.
    """
    r = roster.groupBy(*keys, "postcode").agg(F.count(F.lit(1)).alias("r_n"))
    per_postcode = (
        payers.select(*keys)
        .join(r, list(keys), "left")
        .join(_contact_groups(person, keys), [*keys, "postcode"], "left")
    )
    agg = per_postcode.groupBy(*keys).agg(
        F.sum(F.coalesce("r_n", F.lit(1)) * F.coalesce("c_n", F.lit(1))).cast("bigint").alias("match_rows"),
        F.max("c_id").alias("any_contact"),
        F.max("c_label").alias("any_label"),
        F.max("c_method").alias("any_method"),
    )
    single = F.col("match_rows") == 1
    outcome = (
        F.when(F.col("match_rows") > 1, F.lit(REASON_AMBIGUOUS))
        .when(F.col("any_contact").isNull(), F.lit(REASON_NO_CONTACT))
        .when(F.col("any_label").isNull(), F.lit(REASON_UNKNOWN_GROUP))
        .otherwise(F.lit(OUTCOME_INVOICED))
    )
    return agg.select(
        *keys,
        "match_rows",
        outcome.alias("outcome"),
        F.when(single, F.col("any_contact")).alias("contact_id"),
        F.when(single, F.col("any_label")).alias("label"),
        F.when(single, F.col("any_method")).alias("method_of_payment"),
    )


def billable(outcomes: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Payers with exactly one match, labelled member or guest."""
    return outcomes.where(F.col("outcome") == OUTCOME_INVOICED).select(
        *keys, "contact_id", "label", "method_of_payment"
    )


def roster_counts(roster: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Roster rows per name and the postcode when the name has one row."""
    return roster.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.max("postcode").alias("any_postcode"),
    ).select(
        *keys, "roster_rows",
        F.when(F.col("roster_rows") == 1, F.col("any_postcode")).alias("postcode"),
    )


def unmatched(payers: DataFrame, roster: DataFrame, contacts: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Payers for whom no contact at all (company and unlabelled included)
    carries their names and the postcode of one of their roster rows."""
    c = contacts.select(
        F.col("first_name").alias("first_name"),
        F.col("family_name").alias("last_name"),
        F.col("zip").alias("postcode"),
    )
    r = roster.select(*keys, "postcode")
    matched = r.join(c, [*keys, "postcode"], "left_semi").select(*keys)
    p = payers.select(*keys)
    return (
        p.join(matched, list(keys), "left_anti")
        .join(roster_counts(roster, keys), list(keys), "left")
        .select(*keys, F.coalesce("roster_rows", F.lit(0)).alias("roster_rows"), "postcode")
    )


def ambiguous(outcomes: DataFrame, roster: DataFrame, person: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Payers with several match rows, their roster row count and the
    distinct ids of the contacts they match.

    The ids come from the payer's distinct roster postcodes joined to the
    contacts, so each matching contact appears once however often the roster
    repeats the name.
    """
    amb = outcomes.where(F.col("match_rows") > 1).select(*keys, "match_rows")
    rc = roster.groupBy(*keys).agg(F.count(F.lit(1)).alias("roster_rows"))
    postcodes = roster.where(F.col("postcode").isNotNull()).select(*keys, "postcode").distinct()
    c = person.select(
        F.col("first_name").alias(keys[0]),
        F.col("family_name").alias(keys[1]),
        F.col("zip").alias("postcode"),
        F.col("id").alias("contact_id"),
    )
    ids = (
        amb.select(*keys)
        .join(postcodes, list(keys), "inner")
        .join(c, [*keys, "postcode"], "inner")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set("contact_id")).alias("contact_ids"))
    )
    return (
        amb.join(rc, list(keys), "left")
        .join(ids, list(keys), "left")
        .select(
            *keys, "match_rows",
            F.coalesce("roster_rows", F.lit(0)).cast("bigint").alias("roster_rows"),
            F.coalesce("contact_ids", F.array().cast("array<bigint>")).alias("contact_ids"),
        )
    )


def duplicate_contacts(labelled_person: DataFrame) -> DataFrame:
    """(first_name, family_name, zip) held by more than one person contact."""
    return (
        labelled_person.where(F.col("zip").isNotNull())
        .groupBy("first_name", "family_name", "zip")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_list(F.struct("id", "label"))).alias("entries"),
        )
        .where(F.col("copies") > 1)
        .select(
            "first_name", "family_name", "zip", "copies",
            F.col("entries.id").alias("ids"),
            F.col("entries.label").alias("labels"),
        )
    )


def duplicate_roster_names(roster: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """Names the roster lists more than once, with the number of distinct rows
    and the distinct normalised postcodes.  Two groupings: first per distinct
    row, then per name, so no group ever holds more than one row per copy."""
    distinct_rows = roster.groupBy(*schemas.ROSTER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy(*keys)
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.array_sort(F.collect_set(cleaning.postcode("postcode"))).alias("postcodes"),
        )
        .where(F.col("rows") > 1)
        .select(*keys, F.col("rows").cast("bigint"), "distinct_rows", "postcodes")
    )


def postcode_mismatches(no_contact: DataFrame, roster: DataFrame, person: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """No-contact payers paired with person contacts of the exact same names."""
    c = person.select(
        F.col("first_name"), F.col("family_name").alias("last_name"),
        F.col("id").alias("contact_id"), "zip",
    )
    rc = roster_counts(roster, keys).select(*keys, F.col("postcode").alias("roster_postcode"))
    return (
        no_contact.select(*keys)
        .join(c, list(keys), "inner")
        .join(rc, list(keys), "left")
        .select(*keys, "roster_postcode", "contact_id", "zip")
    )


def _fold_udf():
    from ledgerflow.functions.folding import fold_names

    return fold_names


def near_miss_contacts(no_contact: DataFrame, person: DataFrame, keys=schemas.PAYER) -> DataFrame:
    """No-contact payers whose names equal a person contact's once trimmed,
    NFC-normalised and lower-cased, while the exact texts differ."""
    fold = _fold_udf()
    p = no_contact.select(*keys).select(
        *keys, fold("first_name").alias("f1"), fold("last_name").alias("f2")
    )
    c = person.select(
        F.col("id").alias("contact_id"),
        F.col("first_name").alias("contact_first_name"),
        F.col("family_name").alias("contact_family_name"),
        "zip",
    ).select(
        "*", fold("contact_first_name").alias("f1"), fold("contact_family_name").alias("f2")
    )
    joined = p.join(c, ["f1", "f2"], "inner")
    differs = ~(
        F.col("first_name").eqNullSafe(F.col("contact_first_name"))
        & F.col("last_name").eqNullSafe(F.col("contact_family_name"))
    )
    return joined.where(differs).select(
        *keys, "contact_id", "contact_first_name", "contact_family_name", "zip"
    )


def guest_contact_records(roster: DataFrame, groups: GroupIds, payment_methods=(), payment_default: int = 2) -> DataFrame:
    """Cleaned roster rows mapped to new guest contact records.

    The payment method comes from :func:`cleaning.payment_method`; with no
    pairs it is ``payment_default`` for everyone.
    """
    b = cleaning.blank
    return roster.select(
        "first_name",
        F.col("last_name").alias("family_name"),
        F.col("email").alias("primary_email"),
        F.col("email").alias("private_email"),
        "salutation",
        b("street").alias("street"),
        b("city").alias("city"),
        b("postcode").alias("zip"),
        b("mobile").alias("mobile_phone"),
        b("phone").alias("private_phone"),
        b("iban").alias("iban"),
        b("bic").alias("bic"),
        b("mandate").alias("sepa_mandate"),
        cleaning.payment_method("payment_type", payment_methods, payment_default).alias("method_of_payment"),
        F.lit(1).cast("int").alias("preferred_email_field"),
        F.lit(0).cast("int").alias("preferred_communication_way"),
        F.lit(False).alias("is_company"),
        F.array(F.lit(groups.guest_url)).cast(T.ArrayType(T.StringType())).alias("groups"),
    )
