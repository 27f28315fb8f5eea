"""Reports over the manifest and stored model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiolake.findings import MODEL_NAMES
from radiolake.operators import cohort, metrics
from radiolake.session import read_table


def fold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct images per stored fold value: the data set size report."""
    return cohort.fold_counts(read_table(spark, data_dir, "manifest"))


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive count and share of each finding over distinct manifest rows (the priors)."""
    return metrics.label_prevalence(read_table(spark, data_dir, "manifest")).drop("label_idx")


def prevalence_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive count, share and positive patients per clean fold and finding."""
    return metrics.prevalence_by_fold(read_table(spark, data_dir, "manifest"))


def predictions_truth(spark: SparkSession, data_dir: str, fold: str = "test") -> DataFrame:
    """Long (model, image, finding) pairs of stored scores with the manifest truth."""
    return metrics.predictions_truth(read_table(spark, data_dir, "model_scores"), read_table(spark, data_dir, "manifest"), fold)


def join_predictions_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and truth per model, test image and finding."""
    return predictions_truth(spark, data_dir).select("model_name", "image_index", "label", "y", "score")


def auc_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each stored model per finding on the test fold."""
    return metrics.auc_exact(predictions_truth(spark, data_dir))


def auc_per_label_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """Histogram-based ROC AUC of each stored model per finding, for very large test sets."""
    return metrics.auc_binned(predictions_truth(spark, data_dir), bins=bins)


def bce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of each stored model on the test fold."""
    return metrics.bce_loss(predictions_truth(spark, data_dir))


def compare_model_aucs(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC by finding and model, the best own model per finding and its margin over the baseline."""
    return metrics.compare_model_aucs(auc_per_label(spark, data_dir), MODEL_NAMES)


def top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top finding of each stored score row and its softmax share."""
    return metrics.top_class(read_table(spark, data_dir, "model_scores"))


def auc_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each own model's test AUC truly differs from the external baseline's, per finding."""
    return metrics.auc_vs_baseline(read_table(spark, data_dir, "model_scores"), read_table(spark, data_dir, "manifest"))
