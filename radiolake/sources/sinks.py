"""Writers of exports: CSV tables, text lines and one file per row on a shared file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.session import as_uri, require_absent
from radiolake.sources.file_folder import FileFolder


# Spark's CSV writer trims outer spaces unless told otherwise.
_AS_IT_IS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_single_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as exactly one CSV part with a header; fail when ``folder`` exists.

    The single part is made by a shuffle into one partition, so the stages
    before it keep their parallelism; only the final write is one task.
    """
    require_absent(folder)
    df.repartition(1).write.mode("errorifexists").options(**_AS_IT_IS).csv(folder)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV parts with headers; fail when ``folder`` exists."""
    require_absent(folder)
    df.write.mode("errorifexists").options(**_AS_IT_IS).csv(folder)


def read_csv_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV export back with its header, every column as text."""
    return spark.read.options(**_AS_IT_IS).option("inferSchema", False).csv(folder)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write one text line per row of the single string column; any number of parts."""
    require_absent(folder)
    lines.write.mode("errorifexists").text(folder)


def write_files(df: DataFrame, folder: str, name_col: str, data_col: str) -> None:
    """Write each row's bytes to ``<folder>/<name>`` from the executors, all files or none.

    ``folder`` must be on a file system every executor reaches (a URI such as
    ``hdfs://`` or ``s3://``, or a shared mount). It must not exist yet, and
    appears once every file is written.
    """
    require_absent(folder)
    df.sparkSession.dataSource.register(FileFolder)
    df.select(F.col(name_col).alias("name"), F.col(data_col).alias("data")).write.format(FileFolder.name()).mode("append").save(as_uri(folder))
