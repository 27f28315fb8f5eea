"""Data-quality jobs over the image table and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiolake.operators import quality
from radiolake.session import read_table
from radiolake.sources.images import valid_images


def duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid image's pixel-duplicate group size and first origin; groups above one are repeats."""
    return quality.duplicate_images(valid_images(read_table(spark, data_dir, "radiographs")))


def patients_across_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with images in more than one clean fold, which would leak between training and test."""
    return quality.patients_across_folds(read_table(spark, data_dir, "manifest"))
