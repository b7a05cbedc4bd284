"""Folders of CSV exports whose files differ in column order and columns."""

from __future__ import annotations

import os

import pytest

from builders import golden_tables
from ledgerflow.config import DRINK_HEADERS, BillingConfig
from ledgerflow.plans.drinks import run_drinks_billing
from ledgerflow.sources import exports
from ledgerflow.sources.runs import RunStore

HEADER = list(DRINK_HEADERS)


def write_csv(folder, name, header, *rows):
    """One export file; rows are given as {header: text}."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as file:
        for cells in [{h: h for h in header}, *rows]:
            file.write(";".join(cells.get(h, "") for h in header) + "\r\n")


def purchase(name, **cells):
    """A made-up purchase of one drink."""
    return {"Vorname": name, "Nachname": "Muster", "Kaufdatum": "1.12.2024 10:00", "Getränk": "Spezi", "Anzahl": "1",
            "Preis": "2,50", "Gezahlt": "Nicht gezahlt", **cells}


def test_each_file_is_bound_by_its_own_header(spark, tmp_root):
    folder = os.path.join(tmp_root, "drink [1].csv")
    write_csv(folder, "a b%20c.csv", HEADER, purchase("Anna", Bemerkung='"zwei\r\nZeilen; ""so"""'))
    write_csv(folder, "b.csv", HEADER[::-1], purchase("Jörg", Getränk=" NA ", Bemerkung='""'))
    write_csv(folder, "c.csv", ["Kasse", *HEADER], purchase("Kim", Kasse="2"))
    rows = {r["first_name"]: r for r in exports.read_drink_export(spark, folder.replace("[", "\\[").replace("]", "\\]"), "csv").collect()}
    assert set(rows) == {"Anna", "Jörg", "Kim"}
    assert rows["Anna"]["note"] == 'zwei\r\nZeilen; "so"' or rows["Anna"]["note"] == 'zwei\nZeilen; "so"'
    assert (rows["Jörg"]["product"], rows["Jörg"]["note"], rows["Jörg"]["Kasse"]) == (" NA ", None, None)
    assert (rows["Kim"]["Kasse"], rows["Kim"]["amount"]) == ("2", "2,50")


def test_a_missing_column_stops_the_run_before_its_commit(spark, tmp_root):
    tables = golden_tables(spark, os.path.join(tmp_root, "in"))
    folder = os.path.join(tmp_root, "drinks.csv")
    write_csv(folder, "a.csv", HEADER, purchase("Anna"))
    write_csv(folder, "b.csv", HEADER[:-2], purchase("Anna"))
    runs = os.path.join(tmp_root, "runs")
    with pytest.raises(ValueError, match="paid_status"):
        run_drinks_billing(spark, type(tables)(**{**vars(tables), "drink_bookings": folder}), runs, BillingConfig())
    assert not RunStore(spark, runs).seen


def test_unknown_columns_reach_the_written_bookings(spark, tmp_root):
    tables = golden_tables(spark, os.path.join(tmp_root, "in"))
    folder = os.path.join(tmp_root, "drinks.csv")
    write_csv(folder, "a.csv", [*HEADER, "Kasse", "reason"], purchase("Anna", Kasse="2", reason="Fest"))
    run = run_drinks_billing(spark, type(tables)(**{**vars(tables), "drink_bookings": folder}), os.path.join(tmp_root, "runs"), BillingConfig())
    row = spark.read.parquet(f"{run['path']}/bookings").first()
    assert (row["Kasse"], row["export_reason"]) == ("2", "Fest")
