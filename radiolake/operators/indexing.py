"""Gap-free row numbering without a single-task window.

A global ``row_number()`` over an unpartitioned window sends every row to one
task. Instead rows are range-partitioned on the ordering columns, the
partitioned keys are materialised once in the checkpoint folder (so counts and
numbers see the same partitions), each partition is counted, the counts are
turned into offsets on a table with one row per partition, and rows are
numbered within their partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.session import cut_lineage


def numbered_copies(df: DataFrame, number: str) -> DataFrame:
    """Every row with a ``number`` that tells equal rows apart: 1 to the count of its copies.

    Rows are counted and repeated again, so the numbers don't depend on how
    the table is partitioned, and copies of one row never meet in one task.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(number))
    return counted.withColumn(number, F.explode(F.sequence(F.lit(1).cast("long"), number)))


def dense_index(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str = "row_id",
    num_partitions: int | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Number rows 0..n-1 in ascending order of ``order_cols`` (nulls first).

    With ``group_cols`` numbering restarts at 0 in every group. Rows that tie
    on every ordering column get consecutive numbers in an unspecified order.
    Keep ``df`` narrow (keys only): it is checkpointed.
    """
    if group_cols:
        numbered = dense_index(df, [*group_cols, *order_cols], "_global", num_partitions)
        starts = numbered.groupBy(*group_cols).agg(F.min("_global").alias("_start"))
        return (
            numbered.join(starts, list(group_cols))
            .withColumn(id_col, F.col("_global") - F.col("_start"))
            .drop("_global", "_start")
        )
    # A per-row tiebreaker lets range partitioning split a run of equal keys
    # (for example many copies of one row) over several partitions.
    df = df.withColumn("_tie", F.monotonically_increasing_id())
    order: list[Column] = [F.col(c).asc_nulls_first() for c in [*order_cols, "_tie"]]
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # of a small input; merged ranges stay in order, so numbering is unchanged.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_part", "_offset", "_tie")
    )


def assign_batches(
    rows: DataFrame,
    order_cols: Sequence[str],
    batch_size: int,
    shuffle_seed: int | None = None,
    epoch: int | str = 1,
) -> DataFrame:
    """Number rows into ``position`` and ``batch = position div batch_size``.

    Without a seed positions follow ``order_cols``; with one they follow a
    seeded hash of the epoch and the row, so each epoch gets its own order.
    ``epoch`` is a number or the name of an epoch column; with a column,
    positions restart in every epoch and all epochs share one numbering job.
    The last batch keeps the remainder.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    groups = [epoch] if isinstance(epoch, str) else []
    if shuffle_seed is None:
        numbered = dense_index(rows, list(order_cols), "position", group_cols=groups)
    else:
        e = F.col(epoch) if isinstance(epoch, str) else F.lit(epoch)
        draw = F.xxhash64(F.lit(shuffle_seed), e, F.lit("batch"), "_copy", *[F.col(c) for c in rows.columns if c != epoch])
        drawn = numbered_copies(rows, "_copy").withColumn("_draw", draw)
        numbered = dense_index(drawn, ["_draw", *order_cols], "position", group_cols=groups).drop("_draw", "_copy")
    return numbered.withColumn("batch", F.floor(F.col("position") / batch_size).cast("long"))
