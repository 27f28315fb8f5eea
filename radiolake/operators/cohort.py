"""Cohort selection over the fold manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.findings import MANIFEST_FINDINGS
from radiolake.functions.labels import label_vector
from radiolake.functions.text import last_segment
from radiolake.operators.indexing import numbered_copies


def filter_fold(manifest: DataFrame, fold: str) -> DataFrame:
    """Rows whose fold equals ``fold`` exactly (case and spaces count); repeats stay."""
    return manifest.where(F.col("fold") == F.lit(fold))


def filter_positive_finding(rows: DataFrame, finding: str, findings: Sequence[str] = MANIFEST_FINDINGS) -> DataFrame:
    """Rows with exactly 1.0 in ``finding``; all rows when none has, or the name is 'any' or unknown.

    Adds ``value``, the row's value in the finding (null when it is not a column).
    The existence test is a scalar subquery: one aggregate row, no join of rows.
    """
    if finding == "any" or finding not in findings or finding not in rows.columns:
        return rows.withColumn("value", F.lit(None).cast("double"))
    value = F.col(finding).cast("double")
    n_pos = rows.select(F.count_if(value == 1.0).alias("n")).scalar()
    return rows.where((n_pos == 0) | (value == 1.0)).withColumn("value", value)


def join_subset(manifest: DataFrame, subset: DataFrame) -> DataFrame:
    """Inner join on exact ``image_index``: a name listed twice gives two rows."""
    return manifest.join(subset.select("image_index"), "image_index", "inner")


def semi_join_available(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest rows whose ``image_index`` is the file name of some listed file; each kept once per row."""
    names = files.select(last_segment(F.col("path")).alias("image_index"))
    return manifest.join(names, "image_index", "left_semi")


#: Ranges of the hash that are counted to find where a sample ends: 12 bits.
_RANGE_BITS = 12


def sample_exact_n(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows drawn without replacement when 0 < n < count, else every row.

    Each row gets a seeded hash of its contents and of its number among equal
    rows, so copies are drawn independently; the ``n`` smallest win. Rows are
    counted by ranges of the hash. Only the range that holds the n-th row is
    sorted; all rows before it are in the sample. The same seed gives the same
    rows.
    """
    if n <= 0:
        return rows
    cols = rows.columns
    draw = F.xxhash64(F.lit(seed), F.lit("sample"), "_copy", *[F.col(c) for c in cols])
    drawn = numbered_copies(rows, "_copy").withColumn("_draw", draw).withColumn("_range", F.shiftright("_draw", 64 - _RANGE_BITS))
    before = 0
    for r in sorted(drawn.groupBy("_range").count().collect()):
        if before + r["count"] >= n:
            last = drawn.where(F.col("_range") == r["_range"]).orderBy("_draw", *cols, "_copy").limit(n - before)
            return drawn.where(F.col("_range") < r["_range"]).union(last).select(*cols)
        before += r["count"]
    return rows


def with_label_vector(rows: DataFrame, findings: Sequence[str] = MANIFEST_FINDINGS) -> DataFrame:
    """Add ``labels``: the ordered integer vector of the findings."""
    return rows.withColumn("labels", label_vector(findings))


def fold_counts(manifest: DataFrame) -> DataFrame:
    """Rows and distinct images per fold value as stored; null is its own group."""
    return manifest.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("image_index").alias("n_images")
    )


def attach_images(cohort: DataFrame, images: DataFrame, on_missing: str = "error") -> DataFrame:
    """Attach decoded images to cohort rows by file name.

    ``images`` carries ``image_index`` (the decoded origin's file name) next to
    its fields. With ``on_missing='error'`` the job fails when a cohort row has
    no image; with ``'drop'`` such rows drop. Two images with the same file
    name give two rows.
    """
    if on_missing not in ("error", "drop"):
        raise ValueError("on_missing must be 'error' or 'drop'")
    if on_missing == "drop":
        return cohort.join(images, "image_index", "inner")
    joined = cohort.join(images, "image_index", "left")
    # The check is a filter: a column nobody reads would be dropped, and the check with it.
    found = F.when(F.col("origin").isNotNull(), True).otherwise(F.raise_error(F.concat(F.lit("no image for "), F.col("image_index"))).cast("boolean"))
    return joined.where(found)
