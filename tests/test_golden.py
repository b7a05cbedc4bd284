"""The worked example end to end, and the run store's commit protocol."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from builders import golden_tables
from ledgerflow.config import BillingConfig, PRICE_NOTE, SETTLEMENT_NOTE
from ledgerflow.plans.drinks import DrinksBilling, run_drinks_billing
from ledgerflow.sources.runs import RunStore

CFG = BillingConfig(run_date=dt.date(2024, 12, 6), completion_date=dt.date(2024, 12, 6))


@pytest.fixture
def golden(spark, tmp_root):
    return golden_tables(spark, os.path.join(tmp_root, "in"))


def test_invoices_of_worked_example(spark, golden):
    run = DrinksBilling.from_tables(spark, golden, CFG)
    inv = {r["inv_number"]: r for r in run.invoices.collect()}
    assert set(inv) == {"2024-632", "2024-633"}
    anna, jorg = inv["2024-632"], inv["2024-633"]
    assert (anna["first_name"], anna["payment_information"], anna["total_price"], anna["item_count"]) == (
        "Anna", "account", Decimal("2.50"), 1)
    assert (jorg["first_name"], jorg["payment_information"], jorg["total_price"], jorg["item_count"]) == (
        "Jörg", "debit", Decimal("16.50"), 2)


def test_items_of_worked_example(spark, golden):
    run = DrinksBilling.from_tables(spark, golden, CFG)
    out = {r["inv_number"]: r for r in run.outbox.collect()}
    items = out["2024-633"]["items"]
    assert [i["position"] for i in items] == [1, 2]
    assert items[0]["title"] == "Getränkebuchung am 05.12.2024, Anzahl Getränke: 4 aus Listenposten: Wasser, Weißbier"
    assert items[0]["unit_price"] == Decimal("9.00") and items[0]["description"] == PRICE_NOTE
    assert items[1]["title"] == "Getränkebuchung am 06.12.2024, Anzahl Getränke: 3 aus Listenposten: Spezi"
    assert items[1]["description"] == SETTLEMENT_NOTE
    assert sum(i["unit_price"] for i in items) == out["2024-633"]["total_price"]
    assert out["2024-633"]["receiver"] == "Herr Jörg Beispiel\r\nWeg 1\r\n80331 München"
    assert out["2024-633"]["kind"] == "revenue"
    assert out["2024-633"]["related_address"].endswith("/1")


def test_rejects_and_ledger_rows(spark, golden):
    run = DrinksBilling.from_tables(spark, golden, CFG)
    rej = [(r["stage"], r["reason"], r["first_name"]) for r in run.rejects.collect()]
    assert rej == [("payer", "no_contact", "Kim")]
    delta = run.ledger_delta.collect()
    assert len(delta) == 5
    assert {r["paid_status"] for r in delta} == {"Nicht gezahlt"}
    assert sorted(r["purchased_at"] for r in delta if r["first_name"] == "Jörg") == [
        "05.12.2024 18:05", "05.12.2024 19:30", "05.12.2024 19:30", "06.12.2024 12:00"]


def test_preview_writes_nothing_and_sums_up(spark, golden, tmp_root):
    runs = os.path.join(tmp_root, "runs")
    res = run_drinks_billing(spark, golden, runs, CFG, dry_run=True)
    by = {r["outcome"]: r for r in res["preview"]}
    assert by["invoiced"]["payers"] == 2 and by["invoiced"]["amount"] == Decimal("19.00")
    assert by["no_contact"]["lines"] == 1
    assert not os.path.exists(runs)


def test_commit_then_rerun_bills_nothing(spark, golden, tmp_root):
    runs = os.path.join(tmp_root, "runs")
    run_drinks_billing(spark, golden, runs, CFG)
    store = RunStore(spark, runs)
    assert store.commits().count() == 1
    again = DrinksBilling.from_tables(spark, golden, CFG, store)
    assert again.invoices.count() == 0
    # Kim is still open and still rejected; nobody is billed twice.
    assert [r["first_name"] for r in again.rejects.collect()] == ["Kim"]


def test_numbers_continue_after_committed_run(spark, golden, tmp_root):
    runs = os.path.join(tmp_root, "runs")
    run_drinks_billing(spark, golden, runs, CFG)
    store = RunStore(spark, runs)
    again = DrinksBilling.from_tables(spark, golden, CFG, store)
    assert again.high_water.collect()[0]["high_water"] == 633


def test_stopped_run_is_invisible_and_retry_gives_same_numbers(spark, golden, tmp_root):
    runs = os.path.join(tmp_root, "runs")
    store = RunStore(spark, runs)
    first = DrinksBilling.from_tables(spark, golden, CFG, store)
    pending = store.begin("drinks", CFG.run_date)
    store.write(pending, "outbox", first.outbox)
    store.write(pending, "ledger_delta", first.ledger_delta)
    # The run stops here, before its commit record.
    assert store.commits().count() == 0
    retry = DrinksBilling.from_tables(spark, golden, CFG, store)
    numbers = lambda r: sorted((x["first_name"], x["inv_number"]) for x in r.invoices.collect())
    assert numbers(retry) == numbers(first)


def test_missing_ledger_needs_first_run(spark, golden, tmp_root):
    import dataclasses

    from ledgerflow.sources.exports import MissingInputError

    t = dataclasses.replace(golden, billed_ledger=os.path.join(tmp_root, "nowhere.parquet"))
    with pytest.raises(MissingInputError):
        DrinksBilling.from_tables(spark, t, CFG)
    run = DrinksBilling.from_tables(spark, t, CFG, first_run=True)
    # With an empty ledger the first row of Jörg is billed too.
    totals = {r["first_name"]: r["total_price"] for r in run.invoices.collect()}
    assert totals["Jörg"] == Decimal("18.00")
