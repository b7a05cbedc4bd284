"""Ledger CSV export: exact round trip, refusal of non-Latin-1 text."""

from __future__ import annotations

import os

import pytest

from ledgerflow import schemas
from ledgerflow.sources import csv_export, exports


def test_round_trip_keeps_every_value(spark, tmp_root):
    rows = [
        ("Jörg", "Beispiel ", "05.12.2024 18:05", "Weißbier; groß", "2", "6,00", "Nicht gezahlt", 'sagt "Prost"'),
        ("Anna", "Muster", "5.1.2024 8:05", None, "2.0", "1,50", "Gezahlt", "Zeile 1\nZeile 2"),
        ("Anna", "Muster", "5.1.2024 8:05", None, "2.0", "1,50", "Gezahlt", "Zeile 1\nZeile 2"),
        ("  Kim", "Probe", None, "Wasser", "1", "1", "Nicht gezahlt", "x" * 5000),
    ]
    df = spark.createDataFrame(rows, schemas.text_schema(schemas.DRINK_COLUMNS))
    path = os.path.join(tmp_root, "ledger_csv")
    csv_export.write_drink_ledger_csv(df, path)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="latin-1").readline()
    assert header.strip() == "Vorname;Nachname;Kaufdatum;Getränk;Anzahl;Preis;Gezahlt;Bemerkung"
    back = csv_export.read_drink_ledger_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    # The reader of the export reads the same file by its German header.
    again = exports.read_drink_export(spark, path, fmt="csv")
    assert again.count() == 4


def test_non_latin1_fails_without_output(spark, tmp_root):
    rows = [("Ayşe", "Test", "05.12.2024 18:05", "Tee", "1", "2,00", "Nicht gezahlt", None)]
    df = spark.createDataFrame(rows, schemas.text_schema(schemas.DRINK_COLUMNS))
    path = os.path.join(tmp_root, "bad_csv")
    with pytest.raises(Exception, match="outside ISO-8859-1"):
        csv_export.write_drink_ledger_csv(df, path)
    written = [f for f in os.listdir(path) if f.endswith(".csv")] if os.path.exists(path) else []
    assert written == []
