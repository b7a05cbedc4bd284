"""Folders of CSV files whose headers name the same columns in different orders.

Spark binds the columns of a CSV folder by the first file's header.  Here every
file is bound by its own: files are sorted by header first, and each header gives
one scan.  Files without line breaks inside quotes are split among tasks like any
text file; only a file that has such a line break is read by one task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import text_schema

# Options of the booking system's CSV files.  Spark refuses the alias
# "latin1", so the canonical charset name is used; doubled quotes escape a
# quote; white space is data and must never be trimmed.
CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
# Headers are looked up by this many small jobs at a time.
LOOKUPS = 16


def _literal(uri: str) -> str:
    """A listed file as a path that Spark takes literally, wildcards included, and
    with one form of the root: listings write ``file:/`` or ``file:///``."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", re.sub(r"^(\w+):///", r"\1:/", unquote(uri)))


def _with_line_breaks(spark: SparkSession, files: list[str]) -> set[str]:
    """The files in which a quoted value runs over several lines: some line then
    has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(files).select("value", F.col("_metadata.file_path").alias("file"))
    return {_literal(r["file"]) for r in lines.where(quotes % 2 == 1).select("file").distinct().collect()}


def read_csv_folder(spark: SparkSession, path: str, columns, headers: dict[str, str]) -> DataFrame:
    """All files of ``path`` (one file or a folder) as text columns, named by
    ``headers`` (header name to column name).

    A file whose header lacks one of ``columns`` is an error.  A column that only
    some files have is null for the others.  Empty fields are null.  What reaches
    the driver are file names and headers.
    """
    files = [_literal(uri) for uri in spark.read.text(path).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        return tuple(spark.read.options(**CSV_OPTIONS).csv(file).columns)

    with ThreadPoolExecutor(LOOKUPS) as pool:
        found = dict(zip(files, pool.map(header, files), strict=True))
    for file, names in found.items():
        missing = set(columns) - {headers.get(n, n) for n in names}
        if missing:
            raise ValueError(f"{file} lacks the columns {sorted(missing)}")
    broken = _with_line_breaks(spark, files) if files else set()
    scans = defaultdict(list)
    for file, names in found.items():
        scans[names, file in broken].append(file)
    tables = []
    for (names, multi_line), group in scans.items():
        raw = spark.read.schema(text_schema(names)).options(**CSV_OPTIONS, multiLine=multi_line).csv(group)
        tables.append(raw.select([F.nullif(F.col(f"`{n}`"), F.lit("")).alias(headers.get(n, n)) for n in names]))
    if not tables:
        raise ValueError(f"{path} has no files")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
