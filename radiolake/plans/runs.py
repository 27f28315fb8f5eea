"""Jobs over the batch loss log of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiolake.findings import DEFAULT_LR, DEFAULT_PATIENCE
from radiolake.operators import runs
from radiolake.session import read_table


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_losses")


def dedupe_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch loss log with only each epoch's final attempt and without exact repeats."""
    return runs.dedupe_training_log(_batches(spark, data_dir))


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-size-weighted loss per run, epoch and phase."""
    return runs.epoch_loss(_batches(spark, data_dir))


def epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and val loss per run and epoch with val rows."""
    return runs.epoch_log(_batches(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best validation loss so far and the epoch that reached it, per run and epoch."""
    return runs.best_epoch(epoch_log(spark, data_dir))


def lr_plateau_schedule(spark: SparkSession, data_dir: str, lr0: float = DEFAULT_LR) -> DataFrame:
    """Learning rate per run and epoch under plateau decay."""
    return runs.lr_plateau_schedule(epoch_log(spark, data_dir), lr0)


def early_stop(spark: SparkSession, data_dir: str, patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """The epoch at which each run stops early, if it does."""
    return runs.early_stop(epoch_log(spark, data_dir), patience)


def run_summary(spark: SparkSession, data_dir: str, lr0: float = DEFAULT_LR, patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """One summary row per training run."""
    return runs.run_summary(epoch_log(spark, data_dir), lr0, patience)


def append_training_log(spark: SparkSession, data_dir: str, run_id: int = 4242424242, out_dir: str | None = None) -> DataFrame:
    """Append a run's epoch rows one by one to a CSV log (header once) and read the log back.

    Only the run's epoch rows reach the driver: one per epoch.
    """
    from pyspark.sql import functions as F

    from radiolake.session import scratch_dir
    from radiolake.sources.models import EpochLogFile

    log = EpochLogFile(f"{(out_dir or scratch_dir(spark, 'epoch-log')).rstrip('/')}/log_train.csv")
    rows = runs.epoch_log(_batches(spark, data_dir)).where(F.col("run_id") == run_id).orderBy("epoch").collect()
    for r in rows:
        log.append(r["epoch"], r["train_loss"], r["val_loss"])
    return log.read(spark)


def training_log_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow the batch loss log as a stream and return the epoch log it keeps."""
    from radiolake.session import scratch_dir, table_path
    from radiolake.streaming.training_log import training_log_stream as follow

    return follow(spark, table_path(data_dir, "batch_losses"), out_dir or scratch_dir(spark, "epoch-stream"))
