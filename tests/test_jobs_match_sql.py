"""Every job that has a DuckDB statement returns exactly what it states."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from ledgerflow.jobs import combined, contacts, court, drinks, followup, ledger, oracle

STATEMENTS = oracle.oracle_statements()


def job(name):
    for mod in (drinks, contacts, court, ledger, combined, followup):
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(n for n in STATEMENTS if job(n)))
def test_job_matches_sql(spark, small_dir, con, name):
    assert_same(job(name)(spark, small_dir), con, STATEMENTS[name])


def test_reject_reasons_match_sql(spark, small_dir, con):
    df = drinks.billing_rejects(spark, small_dir).drop("detail")
    assert_same(df, con, STATEMENTS["billing_reject_reasons"])


def test_guest_reject_reasons_match_sql(spark, small_dir, con):
    df = court.guest_play_rejects(spark, small_dir).drop("detail")
    assert_same(df, con, STATEMENTS["guest_play_reject_reasons"])


def odd_dir():
    import os

    from conftest import data_root

    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_con():
    import os

    if not os.path.isdir(odd_dir()):
        pytest.skip("no odd table set beside the scale factors")
    return duck(odd_dir())


@pytest.mark.parametrize("name", sorted(n for n in STATEMENTS if job(n)))
def test_odd_tables(spark, odd_con, name):
    # Nulls, repeated rows and repeated keys.
    assert_same(job(name)(spark, odd_dir()), odd_con, STATEMENTS[name])


def test_odd_reject_reasons(spark, odd_con):
    assert_same(drinks.billing_rejects(spark, odd_dir()).drop("detail"), odd_con, STATEMENTS["billing_reject_reasons"])
    assert_same(court.guest_play_rejects(spark, odd_dir()).drop("detail"), odd_con, STATEMENTS["guest_play_reject_reasons"])
