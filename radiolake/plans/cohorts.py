"""Cohort jobs over the manifest, the file listing and the subset list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.findings import DEFAULT_BATCH_SIZE
from radiolake.functions.labels import label_vector, n_positive
from radiolake.operators import cohort
from radiolake.operators.indexing import assign_batches
from radiolake.session import read_table
from radiolake.sources.files import list_image_files as list_png
from radiolake.sources.images import valid_images, with_file_name
from radiolake.sources.labels import scan_manifest as manifest_vectors

MANIFEST_KEY = ["image_index", "fold", "patient_id"]


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row with its findings as an ordered vector and a missing count."""
    return manifest_vectors(read_table(spark, data_dir, "manifest"))


def filter_fold(spark: SparkSession, data_dir: str, fold: str = "test") -> DataFrame:
    """Manifest rows of one fold, exact text."""
    return cohort.filter_fold(read_table(spark, data_dir, "manifest"), fold).select(*MANIFEST_KEY, "follow_up")


def filter_positive_finding(spark: SparkSession, data_dir: str, fold: str = "test", finding: str = "atelectasis") -> DataFrame:
    """Rows of a fold positive for a finding, or all of them when none is (or 'any', or unknown)."""
    rows = cohort.filter_fold(read_table(spark, data_dir, "manifest"), fold)
    return cohort.filter_positive_finding(rows, finding).select("image_index", "fold", "value")


def label_vector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row's ordered integer label vector and its positive count."""
    rows = read_table(spark, data_dir, "manifest").select("image_index", label_vector().alias("labels"))
    return rows.withColumn("n_positive", n_positive(F.col("labels")))


def join_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows named in the subset list; list repeats multiply."""
    m = read_table(spark, data_dir, "manifest")
    return cohort.join_subset(m, read_table(spark, data_dir, "subset_list")).select(*MANIFEST_KEY)


def semi_join_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows whose image file is listed."""
    m = read_table(spark, data_dir, "manifest")
    return cohort.semi_join_available(m, read_table(spark, data_dir, "image_files")).select(*MANIFEST_KEY)


def sample_exact_n(spark: SparkSession, data_dir: str, fold: str = "test", n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly n rows of a fold drawn without replacement, or all when n is 0 or not below the count."""
    rows = cohort.filter_fold(read_table(spark, data_dir, "manifest"), fold)
    return cohort.sample_exact_n(rows, n, seed).select(*MANIFEST_KEY)


def select_cohort(
    spark: SparkSession,
    data_dir: str,
    fold: str = "test",
    use_subset: bool = False,
    n: int = 0,
    finding: str = "any",
    seed: int = 42,
) -> DataFrame:
    """Fold, available files, subset, sample, finding, in that order; with label vectors."""
    rows = cohort.filter_fold(read_table(spark, data_dir, "manifest"), fold)
    rows = cohort.semi_join_available(rows, read_table(spark, data_dir, "image_files"))
    if use_subset:
        rows = cohort.join_subset(rows, read_table(spark, data_dir, "subset_list"))
    rows = cohort.sample_exact_n(rows, n, seed)
    rows = cohort.filter_positive_finding(rows, finding)
    return rows.select(*MANIFEST_KEY, label_vector().alias("labels"))


def assign_minibatches(
    spark: SparkSession,
    data_dir: str,
    fold: str = "test",
    batch_size: int = DEFAULT_BATCH_SIZE,
    epoch: int = 1,
    shuffle: bool = False,
    seed: int = 42,
) -> DataFrame:
    """Mini-batches of a fold: in key order for scoring, or reshuffled per epoch for training."""
    rows = cohort.filter_fold(read_table(spark, data_dir, "manifest"), fold).select("image_index", "patient_id", "follow_up")
    batched = assign_batches(rows, ["image_index", "patient_id", "follow_up"], batch_size, seed if shuffle else None, epoch)
    return batched.select("image_index", F.lit(epoch).alias("epoch"), "position", "batch")


def augmented_epoch_batches(
    spark: SparkSession, data_dir: str, epochs: int = 3, seed: int = 42, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Per epoch: the listed train rows reshuffled into batches, with a seeded mirror flag per row."""
    rows = cohort.filter_fold(read_table(spark, data_dir, "manifest"), "train")
    rows = cohort.semi_join_available(rows, read_table(spark, data_dir, "image_files"))
    keys = rows.select("image_index", "patient_id", "follow_up").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))
    )
    batched = assign_batches(keys, ["image_index", "patient_id", "follow_up"], batch_size, seed, "epoch")
    flip = F.pmod(F.xxhash64(F.lit(seed), F.col("epoch"), F.lit("flip"), F.col("image_index"), F.col("position")), F.lit(2)) == 1
    return batched.select(F.col("epoch").cast("int").alias("epoch"), "position", "batch", "image_index", flip.alias("flipped"))


def fetch_examples(spark: SparkSession, data_dir: str, fold: str = "test", on_missing: str = "drop") -> DataFrame:
    """Cohort rows of a fold with the decoded image matching their file name."""
    rows = cohort.filter_fold(read_table(spark, data_dir, "manifest"), fold).select("image_index")
    images = with_file_name(valid_images(read_table(spark, data_dir, "radiographs"))).select(
        "image_index", "origin", "width", "height", "n_channels"
    )
    return cohort.attach_images(rows, images, on_missing).select("image_index", "origin", "width", "height", "n_channels")


def list_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """PNG files of the image tree with their file names."""
    return list_png(read_table(spark, data_dir, "image_files"))
