"""Reports over a handful of made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from builders import COMPANY, GROUP_URL, GUEST, MEMBER, P, U, contact_row, invoice_row, roster_row, write_tables
from ledgerflow import schemas
from ledgerflow.jobs import contacts, court, drinks, followup
from ledgerflow.plans.migration import run_member_migration
from ledgerflow.sources.runs import RunStore
from ledgerflow.sources.tables import InputTables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    ann = ("Ann", "Alt")
    write_tables(
        spark, path,
        drinks=[(*ann, "2.5.2024 10:00", "Wasser", "1", "1,00", U, None), (*ann, "2.5.2024 9:00", "Bier", "2", "6,00", U, None),
                (*ann, "2.5.2024 9:00", "Bier", "2", "6,00", U, None), (*ann, "4.5.2024 9:00", None, "1", "2,00", U, None),
                (*ann, "1.5.2024 8:00", "Saft", "1", "3,00", U, None), ("Bo", "Berg", "3.5.2024 8:00", "Saft", "1", "3,00", U, None),
                ("Bo", "Berg", "x", "Saft", "1", "3,00", U, None), ("Bo", "Berg", "3.5.2024 8:00", "Saft", "1", "3,00", P, None)],
        ledger=[(*ann, "1.5.2024 8:00", "Saft", "1", "3,00", U, None), (*ann, "2.5.2024 09:00", "Bier", "3", "9,00", P, None)],
        court=[("1.5.2024", "9:00 Uhr", "10:00 Uhr", "Ann Alt; Bo Berg", "60 min", "10,00", U, "Halle"),
               ("2.5.2024", "9:00 Uhr", "10:00 Uhr", "Ann Alt", "60 min", "5,50", U, "Halle")],
        roster=[roster_row(*ann, iban="DE1", bic="B1", mandate="M1"), roster_row("Bo", "Berg", postcode="1067"), roster_row("Cy", "Clou"),
                roster_row("Cy", "Clou", postcode="1"), roster_row("Di", "Dorn", street=None), roster_row("Ed", "Eck")],
        contacts=[contact_row(1, *ann, method=1), contact_row(2, "Bo", "Berg", zip_="99999"), contact_row(3, "Di", "Dorn", groups=(GUEST,)),
                  contact_row(4, "Di", "Dorn", groups=(MEMBER, GUEST)), contact_row(5, " ED", "Eck"), contact_row(6, None, "Firma", groups=(COMPANY,))],
        invoices=[invoice_row(1, "2024-7")],
    )
    return path


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def at(day, hour):
    return dt.datetime(2024, 5, day, hour)


def test_late_bookings_and_suspects(spark, folder):
    last = at(2, 9)
    assert rows(drinks.late_bookings(spark, folder), "product", "purchased_at", "last_billed_at") == [("Bier", last, last)] * 2
    assert rows(drinks.double_billing_suspects(spark, folder), "product", "quantity", "ledger_rows", "same_product") == [("Bier", 2, 1, True)] * 2


def test_nested_reports_of_a_payer(spark, folder):
    beer, water = (at(2, 9), "Bier", 2, D("6.00")), (at(2, 10), "Wasser", 1, D("1.00"))
    days = {(r["first_name"], r["purchase_date"].day): [tuple(x) for x in r["lines"]] for r in drinks.payer_day_lines(spark, folder).collect()}
    assert days == {("Ann", 2): [beer, beer, water], ("Ann", 4): [(at(4, 9), None, 1, D("2.00"))], ("Bo", 3): [(at(3, 8), "Saft", 1, D("3.00"))]}
    ann = next(r for r in drinks.payer_histories(spark, folder).collect() if r["first_name"] == "Ann")
    assert [(d["purchase_date"].day, len(d["lines"])) for d in ann["days"]] == [(2, 3), (4, 1)]
    assert rows(drinks.day_product_lists(spark, folder), "first_name", "products", "product_count") == [("Ann", "", 0), ("Ann", "Bier, Wasser", 2), ("Bo", "Saft", 1)]


def test_totals(spark, folder):
    assert rows(court.guest_play_totals(spark, folder), "first_name", "total", "bookings") == [("Ann", D("15.50"), 2)]
    total = drinks.billing_run_totals(spark, folder).first().asDict()
    assert total == {"invoices": 1, "items": 2, "invoiced_amount": D("15.00"), "open_amount": D("18.00"), "rejected_payers": 1,
                     "rejected_lines": 1, "first_number": "2024-8", "last_number": "2024-8"}


def test_duplicates_and_moved_contacts(spark, folder):
    assert rows(contacts.duplicate_contacts(spark, folder)) == [("Di", "Dorn", "80331", 2, [3, 4], ["Gast", None])]
    assert rows(contacts.duplicate_roster_names(spark, folder)) == [("Cy", "Clou", 2, 2, ["00001", "80331"])]
    assert rows(contacts.postcode_mismatches(spark, folder)) == [("Bo", "Berg", "01067", 2, "99999")]


def test_traced_rows(spark, folder):
    found = rows(drinks.trace_bookings(spark, folder), "outcome", "inv_number")
    assert found == sorted([("invoiced", "2024-8")] * 4 + [("billed_before", None), ("no_contact", None), ("bad_date", None), ("not_on_account", None)], key=repr)


def test_direct_debits(spark, folder):
    # The contact has no account of its own, whatever the roster says.
    assert rows(followup.direct_debit_collection(spark, folder)) == [("2024-8", "Ann", "Alt", 1, D("15.00"), None, "B1", "M1", "no_iban")]


def test_member_data_side_by_side(spark, folder):
    found = {r["first_name"]: tuple(r)[2:] for r in followup.compare_member_data(spark, folder).collect()}
    assert found == {
        "Ann": (1, 1, "different", ["email", "iban"]), "Bo": (1, 1, "different", ["email", "zip"]), "Cy": (2, 0, "roster_only", []),
        "Di": (1, 2, "ambiguous", []), "Ed": (1, 0, "roster_only", []), " ED": (0, 1, "contact_only", []),
    }


def test_member_data_carried_over(spark, folder, tmp_root):
    new = spark.createDataFrame([roster_row("Flo", "Neu", postcode="1067", city=None)], schemas.text_schema(schemas.ROSTER_COLUMNS))
    new.unionByName(spark.read.parquet(f"{folder}/roster.parquet")).write.parquet(f"{tmp_root}/roster.parquet")
    tables = InputTables(**{**vars(InputTables.in_folder(folder)), "roster": f"{tmp_root}/roster.parquet"})
    found = rows(followup.migrate_member_data(spark, folder), "action", "contact_id", "first_name", "zip", "iban", "groups")
    member = [GROUP_URL + str(MEMBER)]
    assert found == [("update", 1, "Ann", "80331", "DE1", member), ("update", 2, "Bo", "01067", None, member)]
    runs = f"{tmp_root}/runs"
    done = run_member_migration(spark, tables, runs)["path"]
    assert rows(spark.read.parquet(f"{done}/contact_outbox"), "first_name", "zip", "city") == [("Flo", "01067", "")]
    assert rows(spark.read.parquet(f"{done}/contact_updates"), "contact_id", "zip", "old_zip") == [(1, "80331", "80331"), (2, "01067", "99999")]
    assert rows(spark.read.parquet(f"{done}/left_alone"), "first_name", "reason") == [("Cy", "ambiguous"), ("Di", "ambiguous"), ("Ed", "spelled_differently")]
    again = run_member_migration(spark, tables, runs)["path"]
    assert spark.read.parquet(f"{again}/contact_outbox").count() == 0 and len(RunStore(spark, runs).seen) == 2
