"""Export of a ledger as the booking tools' CSV file.

The booking tools read ``;``-separated ISO-8859-1 files with a German header.
Java's encoder would silently turn a character that Latin-1 cannot hold into
``?``, and an altered row would no longer match its booking, so every value is
checked inside the write job itself: one such character fails the job before
any file is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import config, schemas
from ledgerflow.sources.csv_folder import read_csv_folder

# A character outside ISO-8859-1 (code points above U+00FF).
NON_LATIN1 = r"[^\x{0}-\x{FF}]"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ";",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def latin1_guarded(df: DataFrame) -> DataFrame:
    """``df`` with every string value checked for characters outside Latin-1;
    such a value fails the job that evaluates it."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.simpleString() == "string":
            msg = F.concat(F.lit(f"character outside ISO-8859-1 in {f.name}: "), c)
            c = F.when(c.rlike(NON_LATIN1), F.raise_error(msg)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def write_drink_ledger_csv(ledger: DataFrame, path: str, headers: dict | None = None) -> None:
    """Write the ledger's eight text columns under the export's German header."""
    headers = headers or config.DRINK_HEADERS
    back = {v: k for k, v in headers.items()}
    out = latin1_guarded(ledger.select(*schemas.DRINK_COLUMNS))
    out = out.select([F.col(c).alias(back.get(c, c)) for c in schemas.DRINK_COLUMNS])
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_drink_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read such a file back as text, English column names."""
    return read_csv_folder(spark, path, schemas.DRINK_COLUMNS, config.DRINK_HEADERS).select(*schemas.DRINK_COLUMNS)
