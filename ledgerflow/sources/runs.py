"""Committed runs: the only state kept between billing runs.

No transactional table format is assumed.  A run writes its tables (invoice
outbox, rejects, contact outbox) into a folder of its own,
``<root>/<kind>/<run id>/<table>``, and the rows it billed into the ledgers,
``<root>/ledger/<name>/run_id=<run id>/month=<month>``.  Only then does it write
a commit record, ``<root>/_commits/<position>.json``.  Readers see only runs with
a commit record, so a run that stops before its commit leaves nothing visible,
and its retry sees the same state and issues the same numbers.

Several runs may work at once.  A :class:`RunStore` reads the commit records
once and acts on that state; its commit takes the next position after the last
record it saw, and a position can be taken only once.  Of two runs that started
from the same state the second one to commit therefore gets a
:class:`CommitConflict`.  If the other run only took invoice numbers, this one
numbers again (see :func:`commit_numbered`); if it changed anything else this run
has read, all tables are computed again (see :func:`commit_with_retries`).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
])

Result = TypeVar("Result")


class CommitConflict(RuntimeError):
    """Another run committed since this one read the state it builds on."""


@dataclass(frozen=True)
class PendingRun:
    run_id: str
    kind: str
    path: str

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}"


def create_once(spark: SparkSession, path: str, draft: str, text: str) -> bool:
    """Write ``text`` to ``path`` in one step; False if ``path`` exists already.

    The text goes to ``draft`` first, a new file, which then takes the name
    ``path``.  That step is atomic and never replaces a file: by a hard link on a
    local or mounted disk, elsewhere by the store's rename, so the store must have
    an atomic one (HDFS and hierarchical object stores do).
    """
    jvm = spark._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(draft), jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    out = fs.create(source, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.getUri().getScheme() != "file":
        return fs.rename(source, target)
    try:
        os.link(source.toUri().getPath(), target.toUri().getPath())
    except FileExistsError:
        return False
    return True


class RunStore:
    """Folder of committed runs under ``root`` (any Hadoop-compatible path), in
    the state of the first look at it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        """One row per committed run (empty when there is none), as of now."""
        try:
            return (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("mode", "FAILFAST")
                .json(f"{self.root}/_commits")
            )
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise  # only a missing folder means that no run was committed
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    @cached_property
    def seen(self) -> list[Row]:
        """The commit records this store acts on, in order: one small row per run."""
        return sorted(self.commits().collect(), key=lambda c: c["position"])

    def latest(self) -> RunStore:
        """The same folder in its present state."""
        return RunStore(self.spark, self.root)

    def committed(self, table: str, kinds=None) -> list[Row]:
        """Commit records of runs that wrote ``table``, of the given kinds."""
        return [c for c in self.seen if table in c["tables"] and (not kinds or c["kind"] in kinds)]

    def read(self, table: str, schema: T.StructType, kinds=None) -> DataFrame:
        """Union of ``table`` over committed runs, with a declared schema."""
        paths = [f"{self.root}/{c['kind']}/{c['run_id']}/{table}" for c in self.committed(table, kinds)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])

    def read_by_run(self, table: str, schema: T.StructType) -> DataFrame:
        """``table`` of all committed runs with each run's ``run_id`` (minus its
        position in the folder: ids of the service's own log are positive), kind,
        run_date and committed_at."""
        runs = self.committed(table)
        about = self.spark.createDataFrame(
            [(c["run_id"], -c["position"], c["kind"], c["run_date"], c["committed_at"].replace(tzinfo=None)) for c in runs],
            "folder string, run_id long, kind string, run_date date, committed_at timestamp_ntz",
        )
        if not runs:
            rows = self.spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("folder", T.StringType())]))
        else:
            paths = [f"{self.root}/{c['kind']}/{c['run_id']}/{table}" for c in runs]
            folder = F.regexp_extract(F.col("_metadata.file_path"), f"([^/]+)/{table}/[^/]+$", 1)
            rows = self.spark.read.schema(schema).parquet(*paths).select("*", folder.alias("folder"))
        return rows.join(about, "folder").drop("folder")

    def read_ledger(self, name: str, schema: T.StructType) -> DataFrame | None:
        """The typed rows that committed runs added to a ledger, with the ``month``
        they are stored by; None if there are none.

        A filter on ``month`` makes Spark list and read those months only.
        """
        runs = [c["run_id"] for c in self.committed(f"ledger/{name}")]
        if not runs:
            return None
        stored = T.StructType([*schema.fields, T.StructField("run_id", T.StringType()), T.StructField("month", T.DateType())])
        rows = self.spark.read.schema(stored).parquet(f"{self.root}/ledger/{name}")
        return rows.where(F.col("run_id").isin(runs)).drop("run_id")

    def begin(self, kind: str, run_date: dt.date) -> PendingRun:
        """A fresh folder for a new run; nothing in it is visible yet."""
        run_id = f"{run_date.isoformat()}-{uuid.uuid4().hex}"
        return PendingRun(run_id=run_id, kind=kind, path=f"{self.root}/{kind}/{run_id}")

    def write(self, run: PendingRun, table: str, df: DataFrame, again: bool = False) -> None:
        """Write one table of a pending run (Parquet, a new folder).  With ``again``
        it takes the place of the one this run wrote before a refused commit."""
        df.write.mode("overwrite" if again else "errorifexists").parquet(run.table_path(table))

    def write_ledger(self, run: PendingRun, name: str, rows: DataFrame, day: str) -> None:
        """Add a pending run's typed rows to a ledger, stored by the month of
        ``day``; rows without a day are kept in a part of their own.  No earlier
        row is read or written again."""
        monthly = rows.withColumn("month", F.trunc(day, "month")).hint("rebalance", F.col("month"))
        monthly.write.partitionBy("month").mode("errorifexists").parquet(f"{self.root}/ledger/{name}/run_id={run.run_id}")

    def commit(self, run: PendingRun, run_date: dt.date, tables) -> None:
        """Make the run's tables visible in one step: the commit record.

        Raises :class:`CommitConflict` if another run committed since this store
        looked at the folder; the run's tables then stay invisible.
        """
        position = self.seen[-1]["position"] + 1 if self.seen else 1
        record = {
            "position": position, "run_id": run.run_id, "kind": run.kind, "run_date": run_date.isoformat(),
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(timespec="milliseconds"), "tables": list(tables),
        }
        path = f"{self.root}/_commits/{position:09d}.json"
        if not create_once(self.spark, path, f"{run.path}/commit-{position}.json", json.dumps(record)):
            raise CommitConflict(f"another run took position {position} of {self.root}")


def commit_numbered(store: RunStore, run: PendingRun, run_date: dt.date, tables, reads,
                    numbered: Callable[[RunStore], dict[str, DataFrame]], tries: int = 10) -> None:
    """Write the tables that hold invoice numbers and commit them with ``tables``,
    which the run has written already.

    ``numbered(store)`` gives those tables, numbered after all invoices the store
    knows.  When other runs commit first, only these tables are made again.  If one
    of the others added to a table in ``reads``, what is written already is out of
    date too, and the :class:`CommitConflict` goes to the caller.
    """
    for left in reversed(range(tries)):
        written = numbered(store)
        for table, rows in written.items():
            store.write(run, table, rows, again=left < tries - 1)
        try:
            return store.commit(run, run_date, [*written, *tables])
        except CommitConflict:
            known, store = len(store.seen), store.latest()
            if not left or any(set(reads) & set(c["tables"]) for c in store.seen[known:]):
                raise


def commit_with_retries(store: RunStore, attempt: Callable[[RunStore], Result], tries: int = 10) -> Result:
    """``attempt(store)``, repeated on the folder's new state while other runs
    commit first.  ``attempt`` reads, computes and commits one run."""
    for _ in range(tries - 1):
        try:
            return attempt(store)
        except CommitConflict:
            store = store.latest()
    return attempt(store)
