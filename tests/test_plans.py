"""Physical plans: no pair-forming joins, no Python in billing, filters and
column pruning at the scan."""

from __future__ import annotations

import inspect

import pytest

from ledgerflow.jobs import contacts, court, drinks
from ledgerflow.operators import reconcile

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython")
# The one audit that folds Unicode names with an Arrow-batched pandas UDF.
FOLDING = {"near_miss_contacts"}


def batch_jobs():
    out = {}
    for mod in (drinks, contacts, court):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(batch_jobs()))
def test_no_pair_joins_and_python_only_where_needed(spark, small_dir, name):
    p = plan(batch_jobs()[name](spark, small_dir))
    assert not [k for k in PAIR_JOINS if k in p]
    if name not in FOLDING:
        assert not [k for k in PYTHON if k in p]


def test_paid_status_filter_reaches_the_scan(spark, small_dir):
    p = plan(drinks.open_balance_per_payer(spark, small_dir))
    assert "EqualTo(paid_status,Nicht gezahlt)" in p


def test_scan_reads_only_needed_columns(spark, small_dir):
    p = plan(drinks.duplicate_invoice_numbers(spark, small_dir))
    schemas = [line for line in p.splitlines() if "ReadSchema" in line]
    assert schemas and all("total_price" not in s for s in schemas)


@pytest.mark.parametrize("name", ["ledger_orphans", "repeated_bookings"])
def test_rows_are_dealt_out_before_they_are_counted(spark, small_dir, monkeypatch, name):
    whole = getattr(drinks, name)(spark, small_dir)
    monkeypatch.setattr(reconcile, "ROWS_PER_TASK", 1000)
    parts = getattr(drinks, name)(spark, small_dir)
    p = plan(parts)
    assert p.index("partial_sum") < p.index("Exchange hashpartitioning")
    assert parts.rdd.getNumPartitions() > whole.rdd.getNumPartitions()
    assert sorted(map(repr, parts.collect())) == sorted(map(repr, whole.collect()))


def test_many_rows_are_dealt_out_without_sorting_them(spark, monkeypatch):
    monkeypatch.setattr(reconcile, "ROWS_PER_TASK", 1)
    rows = spark.createDataFrame([(str(i),) for i in range(300)], "note string")
    assert "200), REPARTITION_BY_NUM" in plan(reconcile.repeated_rows(rows, rows, ["note"]))


def test_ledger_keys_are_dealt_out_before_they_are_grouped(spark):
    rows = "first_name string, note string"
    bookings = spark.createDataFrame([("A", None), ("A", None), ("A", "x"), ("B", None)], rows)
    ledger = spark.createDataFrame([("A", None), ("A", None), ("B", "x")], rows)
    marked = reconcile.mark_billed(bookings, ledger, ("first_name", "note"))
    p = plan(marked)
    assert "Aggregate" in p and "Aggregate" not in p[p.rindex("Exchange hashpartitioning(_first_name"):]
    assert sorted((r["first_name"], r["note"] or "", r["billed"]) for r in marked.collect()) == [
        ("A", "", True), ("A", "", True), ("A", "x", False), ("B", "", False)]
