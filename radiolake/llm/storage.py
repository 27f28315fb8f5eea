"""Intermediate tables in the shared checkpoint folder, and joins that broadcast only what was counted."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.session import as_uri, scratch_dir

#: Rows of two or three numbers that may be broadcast: about 30 MB.
BROADCAST_ROWS = 1_000_000


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files behind.

    Otherwise these stay until the driver happens to collect garbage, and a job
    of many steps fills the executors' disks with those of all its steps.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet beside the checkpoints and read it back.

    Cuts the lineage so that a lost executor costs no recomputation of earlier
    stages, lets later reads take single columns, and gives the optimiser the
    table's true size. The shuffles that made it are removed at once.
    """
    path = scratch_dir(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a stored table for the exports inside the block; its files are removed afterwards.

    For wide rows that several exports read: unlike a cache it takes no memory
    of the executors, and a lost one costs no recomputation.
    """
    path = scratch_dir(df.sparkSession, name)
    filesystem, folder = fs.FileSystem.from_uri(as_uri(path))
    try:
        with brief_shuffles(df.sparkSession):
            df.write.option("compression", "zstd").parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        if filesystem.get_file_info(folder).type != fs.FileType.NotFound:
            filesystem.delete_dir(folder)


def small_or_shuffled(narrow: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``narrow`` with a broadcast hint if it has at most ``limit`` rows, else unchanged.

    For tables of ids and numbers: joining them to whole texts by broadcast
    saves a shuffle of the texts. A larger table joins by shuffle.
    """
    return F.broadcast(narrow) if narrow.count() <= limit else narrow


#: Bytes of texts that a join may broadcast.
BROADCAST_BYTES = 10_000_000


def brief_or_shuffled(df: DataFrame, size: Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its rows, of ``size`` bytes each and some overhead, stay within ``limit``."""
    return F.broadcast(df) if (df.agg(F.sum(size + 50)).first()[0] or 0) <= limit else df
