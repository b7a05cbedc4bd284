"""Ledger matching and payer matching on small rows with odd cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from builders import COMPANY, GUEST, MEMBER, OTHER, P, U, contact_row, invoice_row, roster_row, write_tables
from ledgerflow.config import BillingConfig
from ledgerflow.plans.drinks import DrinksBilling

CFG = BillingConfig(run_date=dt.date(2024, 12, 6))


def run_of(spark, tmp_root, **tables):
    t = write_tables(spark, os.path.join(tmp_root, "in"), **tables)
    return DrinksBilling.from_tables(spark, t, CFG)


def test_ledger_match_is_null_safe_typed_and_cancels_all_copies(spark, tmp_root):
    drinks = [
        ("A", "B", "01.12.2024 10:00", None, "1", "1,00", U, None),        # null product, in ledger
        ("A", "B", "01.12.2024 11:00", "Wasser", "1", "1,00", U, None),    # two copies, one in ledger
        ("A", "B", "01.12.2024 11:00", "Wasser", "1", "1,00", U, None),
        ("A", "B", "1.12.2024 12:00", "Cola", "2", "3,00", U, None),       # ledger writes 2.0 and 3.00
        ("A", "B", "01.12.2024 13:00", "Saft", "1", "2,00", U, None),      # equal copies, none in ledger
        ("A", "B", "01.12.2024 13:00", "Saft", "1", "2,00", U, None),
        ("A", "B", "01.12.2024 14:00", "Saft", "1", "2,00", U, "x"),       # note differs from ledger
        ("A", "B", "01.12.2024 15:00", "Saft", "1", "2,00", "nicht gezahlt", None),  # not unpaid
    ]
    ledger = [
        ("A", "B", "01.12.2024 10:00", None, "1", "1,00", U, None),
        ("A", "B", "01.12.2024 11:00", "Wasser", "1", "1,00", U, None),
        ("A", "B", "01.12.2024 12:00", "Cola", "2.0", "3.00", U, None),
        ("A", "B", "01.12.2024 14:00", "Saft", "1", "2,00", U, "y"),
        ("A", "B", "kaputt", "Saft", "zwei", "x", P, None),                # unreadable but paid: ignored
    ]
    r = run_of(spark, tmp_root, drinks=drinks, ledger=ledger)
    got = sorted((x["purchased_at"].hour, x["note"]) for x in r.unbilled.collect())
    assert got == [(13, None), (13, None), (14, "x")]


def test_unreadable_unpaid_ledger_row_fails(spark, tmp_root):
    drinks = [("A", "B", "01.12.2024 10:00", "W", "1", "1,00", U, None)]
    ledger = [("A", "B", "01.12.2024 10:00", "W", "1", "1.234,50", U, None)]
    r = run_of(spark, tmp_root, drinks=drinks, ledger=ledger)
    with pytest.raises(Exception, match="unreadable amount"):
        r.unbilled.collect()


def test_reject_reasons_in_order(spark, tmp_root):
    drinks = [
        ("A", "B", "31.02.2024 10:00", "W", "x", "y", U, None),
        ("A", "B", "01.02.2024 10:00", "W", "x", "2,505", U, None),
        ("A", "B", "01.02.2024 10:00", "W", "2,5", "2,50", U, None),
        (None, "B", "01.02.2024 10:00", "W", "2", "2,50", U, None),
        ("A", "B", "01.02.2024 10:00", "W", "2", "2,50", "Storniert", None),
    ]
    r = run_of(spark, tmp_root, drinks=drinks)
    assert sorted(x["reason"] for x in r.booking_rejects.collect()) == [
        "bad_amount", "bad_date", "bad_name", "bad_quantity"]
    assert r.valid.count() == 1


def test_match_outcomes(spark, tmp_root):
    rows = lambda first, last: (first, last, "01.12.2024 10:00", "W", "1", "1,00", U, None)
    drinks = [rows(f, l) for f, l in [
        ("Mem", "Ber"), ("Gu", "Est"), ("No", "Contact"), ("Two", "Contacts"), ("Both", "Groups"),
        ("Zip", "Less"), ("Short", "Zip"), ("Co", "Mpany"), ("Dup", "Roster"), ("No", "Roster"),
    ]]
    roster = [roster_row("Mem", "Ber"), roster_row("Gu", "Est"), roster_row("No", "Contact"),
              roster_row("Two", "Contacts"), roster_row("Both", "Groups"), roster_row("Zip", "Less", postcode=None),
              roster_row("Short", "Zip", postcode="1067"), roster_row("Co", "Mpany"),
              roster_row("Dup", "Roster"), roster_row("Dup", "Roster")]
    contacts = [contact_row(1, "Mem", "Ber"), contact_row(2, "Gu", "Est", groups=(GUEST,), old_url=True),
                contact_row(3, "Two", "Contacts"), contact_row(4, "Two", "Contacts"),
                contact_row(5, "Both", "Groups", groups=(MEMBER, GUEST)), contact_row(6, "Zip", "Less", zip_=None),
                contact_row(7, "Short", "Zip", zip_="01067"), contact_row(8, "Co", "Mpany", groups=(COMPANY,)),
                contact_row(9, "Dup", "Roster"), contact_row(10, "Other", "Group", groups=(OTHER,))]
    r = run_of(spark, tmp_root, drinks=drinks, roster=roster, contacts=contacts,
               invoices=[invoice_row(1, "2024-9")])
    got = {(x["first_name"], x["last_name"]): x["outcome"] for x in r.match.outcomes.collect()}
    assert got == {
        ("Mem", "Ber"): "invoiced", ("Gu", "Est"): "invoiced", ("No", "Contact"): "no_contact",
        ("Two", "Contacts"): "ambiguous_match", ("Both", "Groups"): "unknown_group",
        ("Zip", "Less"): "no_contact", ("Short", "Zip"): "invoiced", ("Co", "Mpany"): "no_contact",
        ("Dup", "Roster"): "ambiguous_match", ("No", "Roster"): "no_contact",
    }
    numbers = sorted((x["first_name"], x["inv_number"]) for x in r.invoices.collect())
    assert numbers == [("Gu", "2024-10"), ("Mem", "2024-11"), ("Short", "2024-12")]
    open_total = sum(x["total_price"] for x in r.payer_totals.collect())
    preview = sum(x["amount"] for x in r.preview.collect())
    assert open_total == preview == Decimal("10.00")


def test_match_counts_equal_the_row_pairs_without_forming_them(spark, tmp_root):
    # Repeated names on both sides: the outcome counts must equal the rows of
    # the roster-to-contact join, computed here by brute force.
    drinks = [(f, l, "01.12.2024 10:00", "W", "1", "1,00", U, None)
              for f, l in [("Rep", "Eat"), ("One", "Nul"), ("Sol", "O"), ("No", "Roster"), ("Uni", "Que")]]
    roster = [roster_row("Rep", "Eat")] * 3 + [roster_row("Rep", "Eat", postcode="1067")] + [
        roster_row("One", "Nul", postcode=None), roster_row("Sol", "O"), roster_row("Uni", "Que")]
    contacts = [contact_row(1, "Rep", "Eat"), contact_row(2, "Rep", "Eat"), contact_row(3, "Rep", "Eat", zip_="01067"),
                contact_row(4, "One", "Nul", zip_=None), contact_row(5, "Sol", "O", groups=(OTHER,)),
                contact_row(6, "Uni", "Que", groups=(GUEST,)), contact_row(7, "Uni", "Que", groups=(COMPANY,))]
    r = run_of(spark, tmp_root, drinks=drinks, roster=roster, contacts=contacts)
    pairs = {}
    for row in r.match.matches.collect():
        pairs[(row["first_name"], row["last_name"])] = pairs.get((row["first_name"], row["last_name"]), 0) + 1
    got = {(o["first_name"], o["last_name"]): (o["match_rows"], o["outcome"], o["contact_id"])
           for o in r.match.outcomes.collect()}
    assert {k: v[0] for k, v in got.items()} == pairs
    assert got == {
        ("Rep", "Eat"): (7, "ambiguous_match", None),
        ("One", "Nul"): (1, "no_contact", None),
        ("Sol", "O"): (1, "unknown_group", 5),
        ("No", "Roster"): (1, "no_contact", None),
        ("Uni", "Que"): (1, "invoiced", 6),
    }
    amb = [(a["match_rows"], a["roster_rows"], a["contact_ids"]) for a in r.match.ambiguous.collect()]
    assert amb == [(7, 4, [1, 2, 3])]


def test_near_miss_contacts_fold_case_blanks_and_composition(spark, tmp_root):
    from pyspark.sql import functions as F

    from ledgerflow.operators import matching

    decomposed = "Mu\u0308ller"   # u followed by a combining diaeresis
    drinks = [(f, l, "01.12.2024 10:00", "W", "1", "1,00", U, None)
              for f, l in [("anna", "Berg"), (" Ben", "Kurz "), ("Cem", decomposed), ("Dora", "Exakt"), ("Eva", "Fremd")]]
    roster = [roster_row("anna", "Berg"), roster_row(" Ben", "Kurz "), roster_row("Cem", decomposed),
              roster_row("Dora", "Exakt", postcode="99999"), roster_row("Eva", "Fremd")]
    contacts = [contact_row(1, "Anna", "Berg"), contact_row(2, "Ben", "Kurz"), contact_row(3, "Cem", "M\u00fcller"),
                contact_row(4, "Dora", "Exakt"), contact_row(5, "Eva", "Fremdling"),
                contact_row(6, "ANNA", "BERG", groups=(COMPANY,))]
    r = run_of(spark, tmp_root, drinks=drinks, roster=roster, contacts=contacts)
    no_contact = r.match.outcomes.where(F.col("outcome") == "no_contact")
    got = sorted((x["first_name"], x["last_name"], x["contact_id"])
                 for x in matching.near_miss_contacts(no_contact, r.match.person_contacts).collect())
    # Dora Exakt has the exact names under another postcode: a postcode
    # mismatch, not a near miss.  Eva Fremd differs in more than folding.
    # The company contact is no person contact.
    assert got == [(" Ben", "Kurz ", 2), ("Cem", decomposed, 3), ("anna", "Berg", 1)]
