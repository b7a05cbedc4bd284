"""Incremental intake of drinks export rows with Structured Streaming.

New export files land in a folder; each micro-batch is typed, quarantined and
checked against the static ledger with a stream-static ``left_anti`` join, so
late rows (bought long before rows already seen) are treated like any other:
matching is on content, not on time, and no watermark may drop them.

Two queries are offered:

* :func:`start_unbilled_intake` appends unbilled rows and quarantined rows to
  Parquet file sinks; the file sink's log and the checkpoint make every row
  land exactly once across stops and restarts.
* :func:`start_open_balances` keeps per-payer balances in the streaming state
  store and appends each micro-batch's updated balances tagged with the batch
  id; :func:`read_open_balances` takes each payer's row of the highest batch.
  A replayed batch writes the same values again, so the read stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerflow import config, schemas
from ledgerflow.schemas import OPEN_BALANCES
from ledgerflow.operators import ingest, reconcile

PAYER = list(schemas.PAYER)


def read_drink_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The drinks export as a stream of Parquet files arriving in ``folder``
    (only names matching ``file_pattern`` when given), all columns text."""
    r = spark.readStream.schema(schemas.text_schema(schemas.DRINK_COLUMNS))
    if file_pattern:
        r = r.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def typed_stream(stream: DataFrame) -> DataFrame:
    return ingest.type_drink_rows(stream.select(*schemas.DRINK_COLUMNS))


def unbilled_stream(stream: DataFrame, typed_ledger: DataFrame, status: str = config.UNPAID_STATUS) -> DataFrame:
    """Unbilled rows of a stream of export rows (stream-static anti join)."""
    valid = ingest.valid_drink_rows(typed_stream(stream))
    return reconcile.unbilled_drinks(valid, typed_ledger, status).select(*ingest.DRINK_TYPED)


def start_unbilled_intake(
    stream: DataFrame,
    typed_ledger: DataFrame,
    sink: str,
    rejects_sink: str,
    checkpoint: str,
    available_now: bool = True,
    status: str = config.UNPAID_STATUS,
) -> list[StreamingQuery]:
    """Start the intake: unbilled rows to ``sink``, quarantined rows to
    ``rejects_sink``; checkpoints under ``checkpoint``."""
    typed = typed_stream(stream)
    unbilled = reconcile.unbilled_drinks(
        ingest.valid_drink_rows(typed), typed_ledger, status
    ).select(*ingest.DRINK_TYPED)
    rejects = ingest.drink_rejects(typed)
    queries = []
    for df, path, name in ((unbilled, sink, "unbilled"), (rejects, rejects_sink, "rejects")):
        w = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", f"{checkpoint.rstrip('/')}/{name}"
        ).outputMode("append")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries


def balances_stream(unbilled: DataFrame) -> DataFrame:
    """Running open balance per payer over a stream of unbilled rows."""
    return unbilled.groupBy(*PAYER).agg(
        F.sum("amount").cast("decimal(28,2)").alias("open_amount"),
        F.count(F.lit(1)).alias("open_lines"),
        F.sum("quantity").cast("bigint").alias("open_quantity"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
    )


def start_open_balances(
    stream: DataFrame,
    typed_ledger: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    status: str = config.UNPAID_STATUS,
) -> StreamingQuery:
    """Keep per-payer balances in streaming state; append each batch's
    updated rows to ``sink`` with their batch id."""
    balances = balances_stream(unbilled_stream(stream, typed_ledger, status))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    w = balances.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


BALANCE_COLUMNS = ("open_amount", "open_lines", "open_quantity", "first_purchase", "last_purchase")


def read_open_balances(spark: SparkSession, sink: str) -> DataFrame:
    """Current balance per payer: the row of the latest batch."""
    try:
        df = spark.read.parquet(sink)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise  # only a missing sink means that there are no balances yet
        return spark.createDataFrame([], OPEN_BALANCES)
    latest = df.groupBy(*PAYER).agg(
        F.max_by(F.struct(*BALANCE_COLUMNS), F.col("batch_id")).alias("b")
    )
    return latest.select(*PAYER, *[F.col("b." + c).alias(c) for c in BALANCE_COLUMNS])
