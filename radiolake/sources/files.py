"""File listings of the image tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.text import last_segment


def read_file_listing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """List files under ``root`` without reading their contents (``binaryFile`` source, path only)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "modificationTime", "length")
        .withColumnRenamed("modificationTime", "modification_time")
    )


def list_image_files(files: DataFrame, extension: str = ".png") -> DataFrame:
    """Listed files whose path ends in ``extension`` (exact case), with their file name."""
    return files.where(F.col("path").endswith(extension)).select(
        "path", last_segment(F.col("path")).alias("file_name"), "length"
    )
