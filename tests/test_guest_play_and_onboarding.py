"""Guest-fee run after a drinks run, and guest onboarding without repeats."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from builders import GUEST, U, contact_row, invoice_row, roster_row, write_tables
from ledgerflow.config import BillingConfig
from ledgerflow.plans.drinks import run_drinks_billing
from ledgerflow.plans.guest_play import GuestPlayBilling, run_guest_play_billing
from ledgerflow.plans.onboarding import onboard_guests
from ledgerflow.sources.runs import RunStore

CFG = BillingConfig(run_date=dt.date(2024, 12, 6))

COURT = [
    ("14.09.2024", "09:30 Uhr", "10:30 Uhr", "Gu  Est ; Kim Probe", "60 min", "10,00", U, "Platz 1"),
    ("14.09.2024", "9:30 Uhr", "10:30 Uhr", "Gu Est;Kim Probe", None, "0,00", U, "Platz 2"),
    ("15.09.2024", "18:00 Uhr", "19:30 Uhr", "Gu Est", "90 min", "15,00", U, "Halle"),
    ("16.09.2024", "18:00", "19:00 Uhr", "Gu Est", "60 min", "10,00", U, "Halle"),
    ("16.09.2024", "18:00 Uhr", "19:00 Uhr", "Solo", "60 min", "10,00", U, "Halle"),
    ("17.09.2024", "18:00 Uhr", "19:00 Uhr", "Ne U", "60 min", "10,00", U, "Platz 3"),
]


def tables(spark, tmp_root):
    return write_tables(
        spark, os.path.join(tmp_root, "in"),
        drinks=[("Mem", "Ber", "01.12.2024 10:00", "W", "1", "1,00", U, None),
                ("Ne", "U", "02.12.2024 10:00", "W", "1", "4,00", U, None)],
        court=COURT,
        court_ledger=[COURT[2]],
        roster=[roster_row("Mem", "Ber"), roster_row("Gu", "Est"), roster_row("Ne", "U", postcode="1067")],
        contacts=[contact_row(1, "Mem", "Ber"), contact_row(2, "Gu", "Est", groups=(GUEST,), method=1)],
        invoices=[invoice_row(1, "2024-41")],
    )


def test_guest_run_items_and_numbers_after_drinks_run(spark, tmp_root):
    t = tables(spark, tmp_root)
    runs = os.path.join(tmp_root, "runs")
    run_drinks_billing(spark, t, runs, CFG)
    store = RunStore(spark, runs)
    g = GuestPlayBilling.from_tables(spark, t, CFG, store)
    inv = g.invoices.collect()
    assert [(r["first_name"], r["inv_number"], r["total_price"], r["item_count"]) for r in inv] == [
        ("Gu", "2024-43", Decimal("10.00"), 2)]
    items = g.outbox.collect()[0]["items"]
    assert [i["title"] for i in items] == [
        "Gastspielerposten am 14.09.2024 09:30:00, Dauer: 60 min",
        "Gastspielerposten am 14.09.2024 09:30:00, Dauer: ",
    ]
    reasons = sorted((r["stage"], r["reason"]) for r in g.rejects.collect())
    assert reasons == [("booking", "bad_name"), ("booking", "bad_time"), ("payer", "no_contact")]
    total = g.summary.collect()
    assert [tuple(r) for r in total] == [
        (1, 2, Decimal("10.00"), Decimal("20.00"), 1, 2, "2024-43", "2024-43")]
    run_guest_play_billing(spark, t, runs, CFG)
    again = GuestPlayBilling.from_tables(spark, t, CFG, RunStore(spark, runs))
    assert again.invoices.count() == 0


def test_onboarding_creates_each_guest_once(spark, tmp_root):
    t = tables(spark, tmp_root)
    runs = os.path.join(tmp_root, "runs")
    first = onboard_guests(spark, t, runs, CFG, dry_run=False).collect()
    assert [(r["first_name"], r["family_name"], r["zip"], r["method_of_payment"]) for r in first] == [
        ("Ne", "U", "01067", 2)]
    assert first[0]["groups"][0].endswith("/12") and first[0]["street"] == "Weg 1"
    assert onboard_guests(spark, t, runs, CFG, dry_run=False).count() == 0
