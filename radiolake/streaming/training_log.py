"""The epoch log of training runs, kept up to date from a growing batch loss log.

Rows arrive in any order, late rows included, and restarted runs re-log
whole epochs under a higher attempt. Exact repeats are dropped by streaming
deduplication on the batch key. State per (run_id, epoch) is the highest
attempt seen and running weighted sums for its train and val batches, so a
restart replaces the partial attempt and state stays small however large an
epoch is.

Every micro-batch emits the epoch rows it changed. ``foreachBatch`` writes
them under ``updates/batch_id=<n>``; rewriting one micro-batch after a
failure replaces the same folder, so no row is lost or doubled. The log is
the latest row per (run_id, epoch). The checkpoint folder holds offsets and
state, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from radiolake.streaming.tables import stream_table

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("phase", T.StringType()),
        T.StructField("batch_idx", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("train_loss", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("attempt", T.IntegerType()),
        T.StructField("train_num", T.DoubleType()),
        T.StructField("train_den", T.DoubleType()),
        T.StructField("train_n", T.LongType()),
        T.StructField("val_num", T.DoubleType()),
        T.StructField("val_den", T.DoubleType()),
        T.StructField("val_n", T.LongType()),
    ]
)

BATCH_KEY = ["run_id", "epoch", "phase", "batch_idx", "attempt"]


def _update(key, pdfs: Iterator[pd.DataFrame], state: GroupState):
    """Fold new (already deduplicated) batches of one run and epoch into running sums."""
    run_id, epoch = key
    if state.exists:
        attempt, tn, td, tc, vn, vd, vc = state.get
    else:
        attempt, tn, td, tc, vn, vd, vc = -1, 0.0, 0.0, 0, 0.0, 0.0, 0
    for pdf in pdfs:
        top = int(pdf["attempt"].max())
        if top > attempt:
            # A restart re-logs the epoch: earlier attempts stop counting.
            attempt, tn, td, tc, vn, vd, vc = top, 0.0, 0.0, 0, 0.0, 0.0, 0
        rows = pdf[(pdf["attempt"] == attempt) & ~pdf["loss_is_null"]]
        weighted = rows["loss"] * rows["batch_size"]
        train = rows["phase"] == "train"
        val = rows["phase"] == "val"
        # Plain sums keep NaN, so a NaN loss makes its value NaN.
        tn += float(weighted[train].sum(skipna=False))
        td += float(rows["batch_size"][train].sum())
        tc += int(train.sum())
        vn += float(weighted[val].sum(skipna=False))
        vd += float(rows["batch_size"][val].sum())
        vc += int(val.sum())
    state.update((attempt, tn, td, tc, vn, vd, vc))
    if vc == 0:
        return
    train_loss = tn / td if tc > 0 and td > 0 else None
    yield pd.DataFrame({"run_id": [run_id], "epoch": [epoch], "train_loss": [train_loss], "val_loss": [vn / vd if vd > 0 else None]})


def epoch_updates(batches: DataFrame) -> DataFrame:
    """Streaming epoch rows (update mode) from a streaming batch loss DataFrame.

    Exact repeats are removed by Spark's streaming deduplication, whose state
    is spread over partitions by the batch key; the per-epoch state is then
    seven numbers, however many batches an epoch has.
    """
    prepared = batches.dropDuplicates(BATCH_KEY).select(
        "run_id", "attempt", "epoch", "phase", "batch_idx", "batch_size",
        F.coalesce(F.col("loss"), F.lit(0.0)).alias("loss"),
        F.col("loss").isNull().alias("loss_is_null"),
    )
    return prepared.groupBy("run_id", "epoch").applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def start_epoch_log(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the stream from Parquet files under ``source`` (a folder, or one file) into ``out_dir``.

    ``out_dir`` holds ``checkpoint/`` and ``updates/``; starting again with
    the same folder resumes from the recorded progress.
    """
    stream = stream_table(spark, source, BATCH_SCHEMA, max_files_per_trigger)
    out = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    writer = stream.transform(epoch_updates).writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", f"{out}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_epoch_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current epoch log: the latest emitted row per (run_id, epoch)."""
    updates = spark.read.parquet(f"{out_dir.rstrip('/')}/updates")
    latest = updates.groupBy("run_id", "epoch").agg(F.max_by(F.struct("train_loss", "val_loss"), "batch_id").alias("r"))
    return latest.select("run_id", "epoch", "r.train_loss", "r.val_loss")


def training_log_stream(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Run the stream over everything available under ``source`` and return the epoch log."""
    query = start_epoch_log(spark, source, out_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_epoch_log(spark, out_dir)
