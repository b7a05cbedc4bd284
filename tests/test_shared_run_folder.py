"""Several runs on one run folder: conflicts, combined runs, monthly ledgers."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace
from decimal import Decimal

import pytest

from builders import GUEST, U, contact_row, golden_tables, invoice_row, roster_row, write_tables
from compare import spark_rows
from ledgerflow import schemas
from ledgerflow.config import PAYER_AND_TIME, BillingConfig
from ledgerflow.jobs import combined as jobs
from ledgerflow.jobs import court, drinks
from ledgerflow.operators import followup
from ledgerflow.plans.combined import CombinedBilling, run_combined_billing
from ledgerflow.plans.drinks import DrinksBilling, run_drinks_billing
from ledgerflow.plans.guest_play import run_guest_play_billing
from ledgerflow.plans.ledger import import_ledger
from ledgerflow.sources.runs import CommitConflict, RunStore

CFG = BillingConfig(run_date=dt.date(2024, 12, 6))


def made_up_tables(spark, folder):
    """Mem owes drinks and fees, Gu fees only, Ne drinks but is no contact yet."""
    return write_tables(
        spark, folder,
        drinks=[("Mem", "Ber", "01.12.2024 10:00", "Wasser", "1", "1,00", U, None),
                ("Mem", "Ber", "02.12.2024 10:00", "Wasser", "2", "2,00", U, None),
                ("Ne", "U", "02.12.2024 10:00", "Wasser", "1", "4,00", U, None),
                ("Ne", "U", "kaputt", "Wasser", "1", "4,00", U, None)],
        court=[("14.09.2024", "09:30 Uhr", "10:30 Uhr", "Mem Ber", "60 min", "10,00", U, "Platz 1"),
               ("15.09.2024", "09:30 Uhr", "10:30 Uhr", "Gu Est;Mem Ber", "60 min", "12,00", U, "Platz 1")],
        roster=[roster_row("Mem", "Ber"), roster_row("Gu", "Est"), roster_row("Ne", "U", postcode="1067")],
        contacts=[contact_row(1, "Mem", "Ber"), contact_row(2, "Gu", "Est", groups=(GUEST,), method=1)],
        invoices=[invoice_row(1, "2024-41")],
    )


def test_only_one_of_two_runs_from_the_same_state_commits(spark, tmp_root):
    first, second = RunStore(spark, tmp_root), RunStore(spark, tmp_root)
    assert first.seen == second.seen == []
    for store in (first, second):
        run = store.begin("drinks", CFG.run_date)
        store.write(run, "outbox", spark.range(1))
        if store is first:
            store.commit(run, CFG.run_date, ["outbox"])
        else:
            with pytest.raises(CommitConflict):
                store.commit(run, CFG.run_date, ["outbox"])
    assert [c["position"] for c in RunStore(spark, tmp_root).seen] == [1]


def test_two_runs_at_once_share_the_numbers(spark, small_dir):
    rows = jobs.bill_two_runs_at_once(spark, small_dir).drop("inv_number")
    apart = [drinks.bill_drink_purchases(spark, small_dir), court.bill_guest_play(spark, small_dir)]
    numbers = sorted(int(r["inv_number"].split("-")[1]) for r in jobs.bill_two_runs_at_once(spark, small_dir).select("inv_number").collect())
    mark = drinks.max_invoice_sequence(spark, small_dir).first()["high_water"]
    assert numbers == list(range(mark + 1, mark + 1 + len(numbers)))
    assert spark_rows(rows.drop("run_kind")) == sorted((r for df in apart for r in spark_rows(df.drop("inv_number"))), key=repr)


def test_two_drinks_runs_at_once_bill_once(spark, tmp_root):
    tables, runs = golden_tables(spark, os.path.join(tmp_root, "in")), os.path.join(tmp_root, "runs")
    early = RunStore(spark, runs)
    assert not early.seen
    run_drinks_billing(spark, tables, runs, CFG)
    run_drinks_billing(spark, tables, early, CFG)  # started before the other's commit
    assert RunStore(spark, runs).read("invoices", schemas.INVOICES).count() == 2


def test_a_refused_run_is_numbered_again_but_not_computed_again(spark, tmp_root):
    tables, runs = made_up_tables(spark, os.path.join(tmp_root, "in")), os.path.join(tmp_root, "runs")
    early = RunStore(spark, runs)
    assert not early.seen
    run_guest_play_billing(spark, tables, runs, CFG)
    done = run_drinks_billing(spark, tables, early, CFG)  # started before the other's commit
    assert os.listdir(os.path.join(runs, "drinks")) == [done["run_id"]]
    for table in ("outbox", "invoices"):
        assert [r["inv_number"] for r in spark.read.parquet(f"{done['path']}/{table}").collect()] == ["2024-44"]
    assert DrinksBilling.from_tables(spark, tables, CFG, RunStore(spark, runs)).invoices.count() == 0


def test_a_run_types_its_export_once(spark, tmp_root):
    tables = made_up_tables(spark, os.path.join(tmp_root, "in"))
    run = DrinksBilling.from_tables(spark, tables, CFG, reuse_typed=True)
    assert not {f for f in run.unbilled.inputFiles() if "/drink_bookings" in f}
    assert spark_rows(run.typed) == spark_rows(DrinksBilling.from_tables(spark, tables, CFG).typed)


def test_combined_run_bills_each_payer_once(spark, tmp_root):
    tables, runs = made_up_tables(spark, os.path.join(tmp_root, "in")), os.path.join(tmp_root, "runs")
    done = run_combined_billing(spark, tables, runs, CFG)
    out = spark.read.parquet(f"{done['path']}/outbox").orderBy("inv_number").collect()
    assert [(r["inv_number"], r["total_price"], [i["position"] for i in r["items"]]) for r in out] == [
        ("2024-42", Decimal("12.00"), [1]), ("2024-43", Decimal("13.00"), [1, 2, 3])]
    assert [i["unit_price"] for i in out[1]["items"]] == [Decimal("1.00"), Decimal("2.00"), Decimal("10.00")]
    assert sorted((r["reason"], r["first_name"]) for r in spark.read.parquet(f"{done['path']}/rejects").collect()) == [
        ("bad_date", "Ne"), ("no_contact", "Ne")]
    # Both ledgers know the rows now, whichever run comes next.
    run_combined_billing(spark, tables, runs, CFG)
    run_drinks_billing(spark, tables, runs, CFG)
    run_guest_play_billing(spark, tables, runs, CFG)
    assert RunStore(spark, runs).read("invoices", schemas.INVOICES).count() == 2


def test_new_guests_are_invoiced_with_their_record(spark, tmp_root):
    tables, runs = made_up_tables(spark, os.path.join(tmp_root, "in")), os.path.join(tmp_root, "runs")
    done = run_combined_billing(spark, tables, runs, CFG, onboard=True)
    out = {r["inv_number"]: r for r in spark.read.parquet(f"{done['path']}/outbox").collect()}
    assert set(out) == {"2024-42", "2024-43", "2024-44"}
    guest = out["2024-44"]
    assert (guest["contact_id"], guest["related_address"], guest["guest_record"]["zip"]) == (None, None, "01067")
    assert guest["receiver"] == "Herr Ne U\r\nWeg 1\r\n01067 München" and out["2024-42"]["guest_record"] is None
    assert [r["first_name"] for r in spark.read.parquet(f"{done['path']}/contact_outbox").collect()] == ["Ne"]
    assert [r["stage"] for r in spark.read.parquet(f"{done['path']}/rejects").collect()] == ["booking"]
    # A later purchase is invoiced without a second record.
    more = spark.createDataFrame([("Ne", "U", "05.12.2024 10:00", "Wasser", "1", "3,00", U, None)], schemas.text_schema(schemas.DRINK_COLUMNS))
    more.write.mode("append").parquet(tables.drink_bookings)
    again = CombinedBilling.from_tables(spark, tables, CFG, RunStore(spark, runs), onboard=True)
    assert [(r["inv_number"], r["new_guest"]) for r in again.invoices.collect()] == [("2024-45", True)]
    assert again.new_records.count() == 0


def test_a_run_reads_only_its_months_of_the_ledger(spark, small_dir, tmp_root):
    tables = golden_tables(spark, os.path.join(tmp_root, "in"))
    old = spark.createDataFrame([("Jörg", "Beispiel", "01.01.2020 18:00", "Wasser", "1", "1,50", U, None),
                                 ("Jörg", "Beispiel", None, "Wasser", "1", "1,50", "Gezahlt", None)], schemas.text_schema(schemas.DRINK_COLUMNS))
    old.write.mode("append").parquet(tables.billed_ledger)
    runs = os.path.join(tmp_root, "runs")
    import_ledger(spark, tables.billed_ledger, runs)
    with pytest.raises(ValueError, match="already"):
        import_ledger(spark, tables.billed_ledger, runs)
    plain = DrinksBilling.from_tables(spark, tables, CFG)
    monthly = DrinksBilling.from_tables(spark, tables.without_ledgers(), CFG, RunStore(spark, runs))
    assert spark_rows(monthly.invoices) == spark_rows(plain.invoices)
    assert monthly.ledger_committed.count() == 3
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = monthly.unbilled._jdf.queryExecution().executedPlan().toString()
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line and "month" in line)
    assert "2024-11-01" in filters and "2020" not in filters
    run_drinks_billing(spark, tables.without_ledgers(), runs, CFG)
    assert DrinksBilling.from_tables(spark, tables.without_ledgers(), CFG, RunStore(spark, runs)).invoices.count() == 0


def test_narrow_match_leaves_out_the_suspects(spark, small_dir):
    wide = drinks.unbilled_bookings(spark, small_dir)
    narrow = drinks.billing(spark, small_dir, replace(CFG, ledger_match=PAYER_AND_TIME)).unbilled.select(*wide.columns)
    suspects = drinks.double_billing_suspects(spark, small_dir).select(*wide.columns)
    assert suspects.count() and spark_rows(wide) == spark_rows(narrow.unionByName(suspects))


def test_committed_runs_of_a_folder_join_the_history(spark, tmp_root):
    tables, runs = made_up_tables(spark, os.path.join(tmp_root, "in")), os.path.join(tmp_root, "runs")
    run_combined_billing(spark, tables, runs, CFG, onboard=True)
    log = spark.createDataFrame([(7, "drinks", dt.date(2024, 7, 9), dt.datetime(2024, 7, 9, 12)), (8, "drinks", dt.date(2024, 7, 9), None)], schemas.BILLING_RUNS)
    invoice = ("2024-41", dt.date(2024, 7, 9), 1, "Mem", "Ber", "debit", Decimal("1.00"), 1)
    written = spark.createDataFrame([(run, *invoice) for run in (7, 8, 9)], schemas.RUN_INVOICES)
    history = followup.committed_invoices(log, written, RunStore(spark, runs))
    assert sorted((r["run_id"], r["inv_number"]) for r in history.collect()) == [(-1, "2024-42"), (-1, "2024-43"), (-1, "2024-44"), (7, "2024-41")]
    issued = spark.createDataFrame([(1, "2024-41", dt.date(2024, 8, 1), 1, Decimal("1.00"), "revenue"), (2, "2024-42", None, 2, Decimal("99.00"), "revenue"),
                                    (3, "2024-43", None, 1, Decimal("13.00"), "revenue"), (4, "2024-43", None, 1, Decimal("13.00"), "revenue")], schemas.ISSUED_INVOICES)
    states = followup.invoice_delivery(history, issued).collect()
    assert {r["inv_number"]: (r["status"], r["copies"], r["invoice_id"]) for r in states} == {
        "2024-41": ("delivered", 1, 1), "2024-42": ("changed", 1, 2), "2024-43": ("ambiguous", 2, None), "2024-44": ("missing", 0, None)}
    gaps = followup.number_gaps(issued, history).collect()
    assert [tuple(r) for r in gaps] == [(2024, 1, 40, 40, 0)]
    records = spark.createDataFrame([], schemas.RUN_CONTACTS)
    backlog = followup.contacts_to_create(log, records, spark.read.parquet(tables.contacts), RunStore(spark, runs))
    assert [(r["run_id"], r["first_name"]) for r in backlog.collect()] == [(-1, "Ne")]
