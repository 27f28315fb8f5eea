"""Data-quality checks that guard the evaluation: repeated pixels and patients split across folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.session import cut_lineage


def duplicate_images(images: DataFrame) -> DataFrame:
    """Every valid image with the size of its pixel-duplicate group and the group's first origin.

    Images are grouped by a SHA-256 of size, channels and pixel bytes; only
    the hash, not the pixels, is shuffled. The group summary (map-side
    combined, so a very large group costs one row per task) is joined back,
    so no pairs are formed however large a group is. It is stored before the
    join, which lets Spark split the rows of a very large group.
    """
    # Checkpointed, so that pixels are read and hashed once for both uses.
    hashed = images.select(
        "origin",
        F.sha2(F.concat(F.concat_ws("x", "width", "height", "n_channels").cast("binary"), F.lit(":").cast("binary"), F.col("data")), 256).alias("pixel_hash"),
    )
    keyed = cut_lineage(hashed)
    groups = cut_lineage(keyed.groupBy("pixel_hash").agg(F.count(F.lit(1)).alias("group_size"), F.min("origin").alias("first_origin")))
    return keyed.join(groups, "pixel_hash").select("origin", "pixel_hash", "group_size", "first_origin")


def patients_across_folds(manifest: DataFrame, folds=("train", "val", "test")) -> DataFrame:
    """Patients whose images sit in more than one clean fold, with their per-fold image counts."""
    rows = manifest.where(F.col("fold").isin(list(folds))).select("patient_id", "fold", "image_index").distinct()
    counts = rows.groupBy("patient_id").agg(
        *[F.count_if(F.col("fold") == f).alias(f"n_{f}") for f in folds],
    )
    n_folds = sum((F.when(F.col(f"n_{f}") > 0, 1).otherwise(0) for f in folds), F.lit(0))
    return counts.withColumn("n_folds", n_folds.cast("int")).where(F.col("n_folds") > 1)
