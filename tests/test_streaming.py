"""Streaming intake: batches in any order, restart from the checkpoint."""

from __future__ import annotations

import os

from compare import spark_rows
from ledgerflow.operators import ingest, reconcile, rollup
from ledgerflow.sources import exports
from ledgerflow.streaming import intake


def split_export(spark, src, folder, parts):
    """Write the export as several files, in an order unrelated to time."""
    df = spark.read.parquet(src)
    df.repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_stream_equals_batch_after_restart(spark, small_dir, tmp_root):
    staged = os.path.join(tmp_root, "staged")
    files = split_export(spark, os.path.join(small_dir, "drink_bookings.parquet"), staged, 6)
    incoming = os.path.join(tmp_root, "incoming")
    os.makedirs(incoming)
    ledger_raw = exports.read_drink_export(spark, os.path.join(small_dir, "billed_ledger.parquet"))
    ledger = ingest.type_drink_ledger(ledger_raw)
    sink, rej, ckpt = (os.path.join(tmp_root, n) for n in ("unbilled", "rejects", "ckpt"))
    bal_sink, bal_ckpt = os.path.join(tmp_root, "balances"), os.path.join(tmp_root, "bal_ckpt")

    def run_available():
        stream = intake.read_drink_stream(spark, incoming, max_files_per_trigger=1)
        for q in intake.start_unbilled_intake(stream, ledger, sink, rej, ckpt):
            q.awaitTermination()
        stream = intake.read_drink_stream(spark, incoming, max_files_per_trigger=2)
        intake.start_open_balances(stream, ledger, bal_sink, bal_ckpt).awaitTermination()

    # First half arrives, the queries stop, the rest arrives, they restart.
    for f in files[:3]:
        os.link(os.path.join(staged, f), os.path.join(incoming, f))
    run_available()
    for f in files[3:]:
        os.link(os.path.join(staged, f), os.path.join(incoming, f))
    run_available()

    raw = exports.read_drink_export(spark, os.path.join(small_dir, "drink_bookings.parquet"))
    batch = reconcile.unbilled_drinks(ingest.valid_drink_rows(ingest.type_drink_rows(raw)), ledger)
    batch = batch.select(*ingest.DRINK_TYPED)
    assert spark_rows(spark.read.parquet(sink).select(*ingest.DRINK_TYPED)) == spark_rows(batch)
    assert spark.read.parquet(rej).count() == ingest.drink_rejects(ingest.type_drink_rows(raw)).count()
    assert spark_rows(intake.read_open_balances(spark, bal_sink)) == spark_rows(rollup.open_balances(batch))
