"""Session-level helpers: table paths, the shared checkpoint folder, scratch output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table, stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it in ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode (tests, a
    laptop), a fresh folder is created and registered. On a cluster the
    setting is required: a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="radiolake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing, uniquely named folder beside the checkpoints.

    Jobs that write exports use it when the caller passes no output folder.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a later step must see exactly the same rows and partitions
    as an earlier one (dense numbering), and to keep long plans short.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release(result: DataFrame, *persisted: DataFrame) -> DataFrame:
    """Materialise ``result`` in the checkpoint folder, then drop the cached inputs it came from.

    Jobs that persist a large table to feed several exports return a small
    result; checkpointing it lets the large table leave the cache without the
    result being recomputed from it.
    """
    kept = cut_lineage(result)
    for df in persisted:
        df.unpersist()
    return kept


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs accept the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def as_uri(path: str) -> str:
    """A URI for ``path``: plain local paths become absolute ``file://`` URIs."""
    if "://" in path:
        return path
    if path.startswith("file:"):
        return "file://" + os.path.abspath(path[len("file:"):])
    return "file://" + os.path.abspath(path)


def path_exists(path: str) -> bool:
    """Whether a file or folder exists on the (possibly remote) file system."""
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(as_uri(path))
    return filesystem.get_file_info(inner).type != fs.FileType.NotFound


def require_absent(path: str) -> None:
    """Refuse to write into an output that already exists."""
    if path_exists(path):
        raise FileExistsError(f"output already exists: {path}")
