"""Small input tables built in the tests, written as Parquet table sets.

Every name, address and bank value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from ledgerflow import schemas
from ledgerflow.sources.tables import InputTables

GROUP_URL = "https://accounts.example.org/api/v2.0/contact-details-group/"
OLD_GROUP_URL = "https://accounts.example.org/api/v1.7/contact-details-group/"
MEMBER, GUEST, COMPANY, OTHER = 11, 12, 13, 14

GROUPS = [
    (MEMBER, "Mitglieder", "member", GROUP_URL + str(MEMBER)),
    (GUEST, "Gastspieler", "guest", GROUP_URL + str(GUEST)),
    (COMPANY, "Firmen", "company", GROUP_URL + str(COMPANY)),
    (OTHER, "Vorstand", "other", GROUP_URL + str(OTHER)),
]


def roster_row(first, last, gender="Männlich", postcode="80331", **kw):
    row = dict(first_name=first, last_name=last, gender=gender, postcode=postcode, phone="089 / 12 34",
               mobile=None, email=f"{first.lower()}@example.org", street="Weg 1", city="München",
               payment_type="Rechnung", iban=None, bic=None, mandate=None)
    row.update(kw)
    return tuple(row[c] for c in schemas.ROSTER_COLUMNS)


def contact_row(cid, first, family, zip_="80331", groups=(MEMBER,), method=2, salutation="Herr",
                street="Weg 1", city="München", old_url=False):
    base = OLD_GROUP_URL if old_url else GROUP_URL
    return (cid, first, family, f"{cid}@example.org", salutation, street, city, zip_, None, method, False,
            [base + str(g) for g in groups])


def write_tables(spark, folder, drinks=(), ledger=(), court=(), court_ledger=(), roster=(), contacts=(),
                 groups=GROUPS, invoices=()) -> InputTables:
    text = schemas.text_schema
    spark.createDataFrame(list(drinks), text(schemas.DRINK_COLUMNS)).write.parquet(os.path.join(folder, "drink_bookings.parquet"))
    spark.createDataFrame(list(ledger), text(schemas.DRINK_COLUMNS)).write.parquet(os.path.join(folder, "billed_ledger.parquet"))
    spark.createDataFrame(list(court), text(schemas.COURT_COLUMNS)).write.parquet(os.path.join(folder, "court_bookings.parquet"))
    spark.createDataFrame(list(court_ledger), text(schemas.COURT_COLUMNS)).write.parquet(os.path.join(folder, "court_ledger.parquet"))
    spark.createDataFrame(list(roster), text(schemas.ROSTER_COLUMNS)).write.parquet(os.path.join(folder, "roster.parquet"))
    spark.createDataFrame(list(contacts), schemas.CONTACTS).write.parquet(os.path.join(folder, "contacts.parquet"))
    spark.createDataFrame(list(groups), schemas.CONTACT_GROUPS).write.parquet(os.path.join(folder, "contact_groups.parquet"))
    spark.createDataFrame(list(invoices), schemas.ISSUED_INVOICES).write.parquet(os.path.join(folder, "issued_invoices.parquet"))
    return InputTables.in_folder(folder)


def invoice_row(iid, number, date=dt.date(2024, 11, 30), kind="revenue"):
    return (iid, number, date, None, Decimal("1.00"), kind)


U, P = "Nicht gezahlt", "Gezahlt"

# The worked example: three payers, one row already billed.
GOLDEN_DRINKS = [
    ("Jörg", "Beispiel", "01.11.2024 18:00", "Wasser", "1", "1,50", U, None),
    ("Jörg", "Beispiel", "05.12.2024 18:05", "Weißbier", "2", "6,00", U, None),
    ("Jörg", "Beispiel", "05.12.2024 19:30", "Wasser", "1", "1,50", U, None),
    ("Jörg", "Beispiel", "05.12.2024 19:30", "Wasser", "1", "1,50", U, None),
    ("Jörg", "Beispiel", "06.12.2024 12:00", "Spezi", "3", "7,50", U, None),
    ("Anna", "Muster", "02.12.2024 17:00", "Wasser", "1", "1,50", P, None),
    ("Anna", "Muster", "03.12.2024 17:00", "Spezi", "1", "2,50", U, None),
    ("Kim", "Probe", "04.12.2024 20:00", "Wasser", "2", "3,00", U, None),
]


def golden_tables(spark, folder) -> InputTables:
    return write_tables(
        spark, folder,
        drinks=GOLDEN_DRINKS,
        ledger=GOLDEN_DRINKS[:1],
        roster=[roster_row("Jörg", "Beispiel"), roster_row("Anna", "Muster", "Weiblich"),
                roster_row("Kim", "Probe")],
        contacts=[contact_row(1, "Jörg", "Beispiel", method=1),
                  contact_row(2, "Anna", "Muster", groups=(GUEST,), method=2, salutation="Frau")],
        invoices=[invoice_row(100, "2024-631"), invoice_row(101, "GS-900", kind="credit"),
                  invoice_row(102, None)],
    )
