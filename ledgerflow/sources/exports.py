"""Readers for the booking system's exports and the accounting snapshots.

Exports arrive either as Parquet or as the booking system's own CSV files
(German header, ``;`` separator, ISO-8859-1; see :mod:`csv_folder`).  Both are
read as text and selected **by column name**, never by position, so a reordered
export still lands in the right columns.  Columns the job does not know are passed through
as text.  Snapshots of the accounting service are read with declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerflow import config, schemas
from ledgerflow.sources.csv_folder import read_csv_folder

class MissingInputError(FileNotFoundError):
    """An input table that the run needs does not exist."""


def _is_csv(path: str, fmt: str | None) -> bool:
    if fmt:
        return fmt.lower() == "csv"
    return path.lower().rstrip("/").endswith(".csv")


def read_text_table(
    spark: SparkSession,
    path: str,
    columns,
    headers: dict | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Read an export with every column as text, declared columns first.

    ``headers`` maps the CSV header names to the engine's column names.  A
    declared column that the file lacks is an error; unknown columns follow the
    declared ones, as text.
    """
    try:
        if _is_csv(path, fmt):
            raw = read_csv_folder(spark, path, columns, headers or {})
        else:
            raw = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(path) from exc
        raise
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    extra = [c for c in raw.columns if c not in columns]
    return raw.select(
        [F.col(f"`{c}`").cast("string").alias(c) for c in list(columns) + extra]
    )


def read_drink_export(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The drinks export (or the ledger of billed drinks), all text."""
    return read_text_table(spark, path, schemas.DRINK_COLUMNS, config.DRINK_HEADERS, fmt)


def read_court_export(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The court export (or the court ledger), all text."""
    return read_text_table(spark, path, schemas.COURT_COLUMNS, config.COURT_HEADERS, fmt)


def read_roster(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The member roster, all text: postcodes and phones stay strings."""
    return read_text_table(spark, path, schemas.ROSTER_COLUMNS, config.ROSTER_HEADERS, fmt)


def read_snapshot(spark: SparkSession, path: str, schema, fmt: str | None = None) -> DataFrame:
    """A snapshot of the accounting service (Parquet or JSON lines)."""
    try:
        if (fmt or "").lower() == "json" or path.lower().rstrip("/").endswith((".json", ".jsonl")):
            df = spark.read.schema(schema).json(path)
        else:
            df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(path) from exc
        raise
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_contacts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_snapshot(spark, path, schemas.CONTACTS, fmt)


def read_contact_groups(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_snapshot(spark, path, schemas.CONTACT_GROUPS, fmt)


def read_issued_invoices(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_snapshot(spark, path, schemas.ISSUED_INVOICES, fmt)
