"""Training-run logs: restarts, epoch losses and the validation-loss schedule.

A run logs one row per mini-batch. A restarted run logs its interrupted epoch
again under a higher ``attempt``; only the highest attempt of each run and
epoch counts. The schedule rules (best epoch, plateau decay, early stop) are
windows over the epochs of one run, so each window holds at most the run's
epoch count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.findings import DEFAULT_LR, DEFAULT_PATIENCE, INITIAL_BEST_LOSS

BATCH_KEY = ["run_id", "epoch", "phase", "batch_idx", "attempt"]


def dedupe_training_log(batches: DataFrame) -> DataFrame:
    """Rows of each run and epoch's highest attempt, exact repeats once, null and NaN losses kept.

    The highest attempt comes from an aggregate (combined map-side, so one
    very large epoch does not land in one task) joined back on
    (run_id, epoch, attempt); repeats then collapse on the full batch key.
    """
    latest = batches.groupBy("run_id", "epoch").agg(F.max("attempt").alias("attempt"))
    kept = batches.join(latest, ["run_id", "epoch", "attempt"], "left_semi")
    return kept.dropDuplicates(BATCH_KEY).select(
        "run_id", "epoch", "phase", "batch_idx", "attempt", "batch_size", "loss", "logged_at"
    )


def _weighted(phase: str | None) -> tuple[Column, Column]:
    cond = F.lit(True) if phase is None else F.col("phase") == phase
    num = F.sum(F.when(cond, F.col("loss") * F.col("batch_size")))
    den = F.sum(F.when(cond, F.col("batch_size")))
    return num, den


def epoch_loss(batches: DataFrame) -> DataFrame:
    """Batch-size-weighted loss per run, epoch and phase over counted rows (non-null loss).

    A NaN loss makes its group's loss NaN.
    """
    rows = dedupe_training_log(batches).where(F.col("loss").isNotNull())
    return rows.groupBy("run_id", "epoch", "phase").agg(
        F.max("attempt").alias("attempt"),
        (F.sum(F.col("loss") * F.col("batch_size")) / F.sum("batch_size")).alias("loss"),
        F.sum("batch_size").cast("long").alias("n_examples"),
        F.count(F.lit(1)).alias("n_batches"),
    )


def epoch_log(batches: DataFrame, deduped: bool = False) -> DataFrame:
    """One row per run and epoch with val rows: weighted train and val loss.

    ``train_loss`` is null without train rows; a NaN loss makes its value NaN.
    """
    rows = (batches if deduped else dedupe_training_log(batches)).where(F.col("loss").isNotNull())
    tn, td = _weighted("train")
    vn, vd = _weighted("val")
    return (
        rows.groupBy("run_id", "epoch")
        .agg((tn / td).alias("train_loss"), (vn / vd).alias("val_loss"), F.count_if(F.col("phase") == "val").alias("_n_val"))
        .where(F.col("_n_val") > 0)
        .drop("_n_val")
    )


def _run_window():
    return Window.partitionBy("run_id").orderBy("epoch")


def best_epoch(epochs: DataFrame, initial_best: float = INITIAL_BEST_LOSS) -> DataFrame:
    """Per run and epoch: best loss before, whether the epoch improved, best loss and epoch so far.

    Improvement is strictly lower; a NaN loss never improves; the first epoch of a tie stays best.
    """
    w = _run_window()
    prev = F.min(F.when(~F.isnan("val_loss"), F.col("val_loss"))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    best_before = F.coalesce(F.least(prev, F.lit(initial_best)), F.lit(initial_best))
    staged = epochs.select("run_id", "epoch", "val_loss").withColumn("best_before", best_before)
    improved = (F.col("val_loss") < F.col("best_before")) & ~F.isnan("val_loss")
    staged = staged.withColumn("improved", F.coalesce(improved, F.lit(False)))
    return staged.select(
        "run_id",
        "epoch",
        "val_loss",
        "best_before",
        "improved",
        F.when(F.col("improved"), F.col("val_loss")).otherwise(F.col("best_before")).alias("best_loss"),
        F.coalesce(
            F.max(F.when(F.col("improved"), F.col("epoch"))).over(w.rowsBetween(Window.unboundedPreceding, 0)),
            F.lit(-1),
        ).cast("int").alias("best_epoch"),
    )


def lr_plateau_schedule(epochs: DataFrame, lr0: float = DEFAULT_LR) -> DataFrame:
    """Rate during and after each epoch: divided by ten after every epoch strictly worse than the best.

    Equal is neither better nor worse; NaN is never worse.
    """
    w = _run_window()
    staged = best_epoch(epochs)
    worse = F.coalesce((F.col("val_loss") > F.col("best_before")) & ~F.isnan("val_loss"), F.lit(False))
    staged = staged.withColumn("worse", worse)
    n_before = F.coalesce(F.sum(F.col("worse").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    n_upto = F.sum(F.col("worse").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return staged.select(
        "run_id",
        "epoch",
        "worse",
        (F.lit(lr0) / F.pow(F.lit(10.0), n_before)).alias("lr"),
        (F.lit(lr0) / F.pow(F.lit(10.0), n_upto)).alias("next_lr"),
    )


def schedule(epochs: DataFrame, lr0: float = DEFAULT_LR, patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """Per run and epoch every schedule column: best so far, worse, decays so far and the stop flag."""
    w = _run_window()
    staged = best_epoch(epochs)
    worse = F.coalesce((F.col("val_loss") > F.col("best_before")) & ~F.isnan("val_loss"), F.lit(False))
    staged = staged.withColumn("worse", worse).withColumn(
        "n_decays", F.sum(F.col("worse").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return staged.withColumn("stop_here", (F.col("epoch") - F.col("best_epoch")) >= patience).withColumn(
        "lr_after", F.lit(lr0) / F.pow(F.lit(10.0), F.col("n_decays"))
    )


def _at_stop(s: DataFrame) -> DataFrame:
    """The schedule row of each run's stop epoch: the first one flagged to stop, else the last.

    Adds ``stop_epoch``, ``stopped``, ``epochs`` and ``epochs_after_stop``. All
    windows share the run's partition, so the log is read and shuffled once.
    """
    run = Window.partitionBy("run_id")
    first = F.min(F.when(F.col("stop_here"), F.col("epoch"))).over(run)
    staged = s.withColumn("_first", first).withColumn("stop_epoch", F.coalesce("_first", F.max("epoch").over(run)).cast("int"))
    counted = staged.withColumn("epochs", F.count(F.lit(1)).over(run).cast("int")).withColumn(
        "epochs_after_stop", F.count_if(F.col("epoch") > F.col("stop_epoch")).over(run).cast("int")
    )
    return counted.where(F.col("epoch") == F.col("stop_epoch")).withColumn("stopped", F.col("_first").isNotNull())


def early_stop(epochs: DataFrame, patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """Per run: the first epoch at least ``patience`` past the best so far, else the last epoch."""
    best = F.col("best_epoch").cast("int").alias("best_epoch")
    return _at_stop(schedule(epochs, patience=patience)).select("run_id", "stop_epoch", "stopped", best, "epochs_after_stop")


def run_summary(epochs: DataFrame, lr0: float = DEFAULT_LR, patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """Per run: epochs logged, best epoch and loss, decays and final rate up to the stop, stop epoch."""
    best = F.col("best_epoch").cast("int")
    return _at_stop(schedule(epochs, lr0=lr0, patience=patience)).select(
        "run_id",
        "epochs",
        best.alias("best_epoch"),
        F.when(best >= 0, F.col("best_loss")).alias("best_val_loss"),
        F.col("n_decays").cast("int").alias("n_decays"),
        (F.lit(lr0) / F.pow(F.lit(10.0), F.col("n_decays"))).alias("final_lr"),
        "stop_epoch",
        F.col("stopped").alias("stopped_early"),
    )
