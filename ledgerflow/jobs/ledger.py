"""Ledger export and streaming intake jobs over a folder of input tables.

These jobs write: their output goes to a fresh folder under the session's
shared checkpoint folder, and the returned DataFrame reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.operators import ingest
from ledgerflow.session import scratch_path
from ledgerflow.sources import csv_export, exports
from ledgerflow.sources.tables import InputTables
from ledgerflow.streaming import intake


def export_ledger_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the drinks ledger as the booking tools' CSV and read it back."""
    t = InputTables.in_folder(tables_dir)
    ledger = exports.read_drink_export(spark, t.billed_ledger).select(*schemas.DRINK_COLUMNS)
    path = scratch_path(spark, "ledger-csv")
    csv_export.write_drink_ledger_csv(ledger, path)
    return csv_export.read_drink_ledger_csv(spark, path)


def _export_stream(spark: SparkSession, t: InputTables) -> DataFrame:
    """The whole export, be it a file or a folder of files, as a stream.

    A stream's path must be a folder or a pattern; this pattern matches the
    table's own name only.
    """
    return intake.read_drink_stream(spark, f"{t.drink_bookings[:-1]}[{t.drink_bookings[-1]}]")


def _typed_ledger(spark: SparkSession, t: InputTables, path: str) -> DataFrame:
    """The ledger, typed once and written to ``path`` for all batches to read."""
    typed = ingest.type_drink_ledger(exports.read_drink_export(spark, t.billed_ledger))
    typed.write.parquet(path)
    return spark.read.schema(typed.schema).parquet(path)


def stream_unbilled_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the drinks export through the intake and read the sink back."""
    t = InputTables.in_folder(tables_dir)
    root = scratch_path(spark, "intake")
    stream = _export_stream(spark, t)
    for q in intake.start_unbilled_intake(
        stream, _typed_ledger(spark, t, f"{root}/ledger"), f"{root}/unbilled", f"{root}/rejects", f"{root}/checkpoint"
    ):
        q.awaitTermination()
    return spark.read.schema(schemas.DRINK_ROWS).parquet(f"{root}/unbilled")


def stream_open_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the drinks export into running balances and read them back."""
    t = InputTables.in_folder(tables_dir)
    root = scratch_path(spark, "balances")
    stream = _export_stream(spark, t)
    q = intake.start_open_balances(stream, _typed_ledger(spark, t, f"{root}/ledger"), f"{root}/balances", f"{root}/checkpoint")
    q.awaitTermination()
    return intake.read_open_balances(spark, f"{root}/balances")
