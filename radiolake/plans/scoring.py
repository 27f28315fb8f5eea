"""Scoring jobs: pooled features, a saved head's probabilities, test-fold AUC and exports."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radiolake.findings import DEFAULT_BATCH_SIZE, DEFAULT_HEAD, MANIFEST_FINDINGS, MODEL_NAMES, prob_column
from radiolake.functions.labels import finding_truth, label_vector
from radiolake.operators import features as feat
from radiolake.operators import metrics
from radiolake.operators.indexing import assign_batches
from radiolake.session import cut_lineage, read_table, require_absent, scratch_dir
from radiolake.sources import models, sinks


def head_from_table(spark: SparkSession, data_dir: str, head_id: str) -> feat.Head:
    return feat.load_head(read_table(spark, data_dir, "classifier_heads"), head_id)


def global_avg_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled feature vector of every distinct feature map."""
    return feat.global_avg_pool(read_table(spark, data_dir, "feature_maps"))


def sigmoid_head(spark: SparkSession, data_dir: str, head_id: str = DEFAULT_HEAD) -> DataFrame:
    """Probability per finding for every pooled feature vector under a saved head."""
    head = head_from_table(spark, data_dir, head_id)
    return feat.head_scores(read_table(spark, data_dir, "feature_maps"), head)


def _model_fn(head: feat.Head):
    """Batch scorer for predict_batch_udf: pools flat feature maps and applies the head."""
    w = np.asarray(head.weights)
    b = np.asarray(head.bias)
    channels = head.n_features

    def make():
        def predict(batch: np.ndarray) -> np.ndarray:
            maps = batch.reshape(batch.shape[0], channels, -1).astype(np.float64)
            x = np.maximum(maps, 0).mean(axis=2)
            return (1.0 / (1.0 + np.exp(-(x @ w.T + b)))).astype(np.float32)

        return predict

    return make


def batch_predict(spark: SparkSession, data_dir: str, head_id: str = DEFAULT_HEAD, fold: str = "test", batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Score a fold's feature maps in fixed-size Arrow batches with a saved head, in inference mode."""
    from pyspark.ml.functions import predict_batch_udf

    head = head_from_table(spark, data_dir, head_id)
    fmaps = read_table(spark, data_dir, "feature_maps")
    size = fmaps.select((F.col("channels") * F.col("height") * F.col("width")).alias("n")).distinct().limit(2).collect()
    if len(size) > 1:
        raise ValueError("feature maps must share one shape")
    scorer = predict_batch_udf(
        _model_fn(head),
        return_type=T.ArrayType(T.FloatType()),
        batch_size=batch_size,
        input_tensor_shapes=[[size[0]["n"]]] if size else None,
    )
    # Maps are scored where they are read; only keys and scores are shuffled.
    names = read_table(spark, data_dir, "manifest").where(F.col("fold") == F.lit(fold)).select("image_index")
    images = fmaps.select("image_index").distinct().join(names, "image_index", "left_semi")
    keys = assign_batches(images, ["image_index"], batch_size)
    scored = fmaps.select("image_index", scorer(F.col("fmap")).alias("probs")).dropDuplicates(["image_index"])
    return keys.join(scored, "image_index").select("image_index", "position", "batch", "probs")


def scored_folds(spark: SparkSession, data_dir: str, head: feat.Head, *folds: str, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct manifest rows of the folds with the head's ``probs``, integer ``labels`` and 0/1 ``truths``; ``keep`` names further columns."""
    manifest = read_table(spark, data_dir, "manifest").where(F.col("fold").isin(*folds)).distinct()
    scores = feat.head_scores(read_table(spark, data_dir, "feature_maps"), head)
    truths = F.array(*[finding_truth(F.col(f).cast("double")) for f in MANIFEST_FINDINGS])
    return manifest.join(scores, "image_index").select("image_index", "fold", "probs", label_vector().alias("labels"), truths.alias("truths"), *keep)


def predictions_wide(spark: SparkSession, data_dir: str, head_id: str = DEFAULT_HEAD) -> DataFrame:
    """Test-fold scores and truths of a saved head, one column per finding, as exported."""
    head = head_from_table(spark, data_dir, head_id)
    scored = scored_folds(spark, data_dir, head, "test")
    return scored.select(
        "image_index",
        *[F.get("probs", k).alias(prob_column(f)) for k, f in enumerate(MANIFEST_FINDINGS)],
        *[F.get("labels", k).alias(f) for k, f in enumerate(MANIFEST_FINDINGS)],
    )


def scored_pairs(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per scored example and finding: its truth ``y`` and ``score``."""
    structs = [
        F.struct(F.lit(f).alias("label"), F.get("truths", k).alias("y"), F.get("probs", k).alias("score"))
        for k, f in enumerate(MANIFEST_FINDINGS)
    ]
    return scored.select("image_index", "fold", *keep, F.inline(F.array(*structs)))


def _ordered(aucs: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(f) for f in MANIFEST_FINDINGS]), F.col("label"))
    return aucs.orderBy(order)


def score_test_fold(spark: SparkSession, data_dir: str, head_id: str = DEFAULT_HEAD, out_dir: str | None = None) -> DataFrame:
    """Score the test fold with a saved head, export predictions and AUCs as CSV, return the AUCs."""
    out_dir = (out_dir or scratch_dir(spark, "scores")).rstrip("/")
    for target in ("predictions", "aucs"):
        require_absent(f"{out_dir}/{target}")
    head = head_from_table(spark, data_dir, head_id)
    scored = scored_folds(spark, data_dir, head, "test").cache()
    preds = scored.select("image_index", *[F.get("probs", k).alias(prob_column(f)) for k, f in enumerate(MANIFEST_FINDINGS)])
    sinks.write_csv(preds, f"{out_dir}/predictions")
    aucs = _ordered(metrics.auc_exact(scored_pairs(scored), ["label"]).select("label", "auc"))
    sinks.write_single_csv(aucs, f"{out_dir}/aucs")
    scored.unpersist()
    return spark.read.option("header", True).schema("label string, auc double").csv(f"{out_dir}/aucs")


def operating_points(spark: SparkSession, data_dir: str, head_id: str = DEFAULT_HEAD) -> DataFrame:
    """A decision threshold per finding, chosen on the val fold, and how a saved head does with it on the test fold."""
    head = head_from_table(spark, data_dir, head_id)
    pairs = cut_lineage(scored_pairs(scored_folds(spark, data_dir, head, "val", "test")))
    points = metrics.operating_points(pairs.where("fold = 'val'"), pairs.where("fold = 'test'"))
    every = spark.createDataFrame([(f,) for f in MANIFEST_FINDINGS], "label string")
    return _ordered(every.join(points, "label", "left"))


AUDITED = ("patient_sex", "view_position", "patient_age")


def audit_patient_groups(spark: SparkSession, data_dir: str, head_id: str = DEFAULT_HEAD) -> DataFrame:
    """Whether a saved head misses findings more often in one patient group than in all others, by sex, view and age.

    Test examples are called positive at the thresholds of
    :func:`operating_points`. Ages count by decade. The interval is that of a
    difference of two shares, each with one more miss and one more hit.
    """
    head = head_from_table(spark, data_dir, head_id)
    pairs = cut_lineage(scored_pairs(scored_folds(spark, data_dir, head, "val", "test", keep=AUDITED), AUDITED))
    test = pairs.where("fold = 'test'")
    # One row per finding.
    cuts = F.broadcast(metrics.operating_points(pairs.where("fold = 'val'"), test).select("label", "threshold"))
    age = F.when(F.col("patient_age").between(0, 120), (F.floor(F.col("patient_age") / 10) * 10).cast("string"))
    groups = {"sex": F.col("patient_sex"), "view": F.col("view_position"), "age": age}
    members = F.array(*[F.struct(F.lit(a).alias("attribute"), F.coalesce(g, F.lit("unknown")).alias("group_name")) for a, g in groups.items()])
    missed = F.count_if((F.col("y") == 1) & (F.col("score") < F.col("threshold")))
    counts = (
        test.join(cuts, "label", "left")
        .select("label", "y", "score", "threshold", F.inline(members))
        .groupBy("attribute", "group_name", "label")
        .agg(F.sum("y").cast("long").alias("n_pos"), missed.alias("n_missed"), F.max("threshold").alias("threshold"))
    )
    everyone = Window.partitionBy("attribute", "label")
    return metrics.missed_more(
        counts.withColumn("other_pos", F.sum("n_pos").over(everyone) - F.col("n_pos")).withColumn("other_missed", F.sum("n_missed").over(everyone) - F.col("n_missed")),
        F.col("threshold").isNotNull(),
    ).select("attribute", "group_name", "label", "n_pos", "n_missed", "other_pos", "other_missed", "diff", "ci_low", "ci_high", "differs")


def export_results_csv(spark: SparkSession, data_dir: str, model_name: str = "sgd_noflip", out_dir: str | None = None) -> DataFrame:
    """Export one stored model's test predictions (wide) and AUC table as CSV; return the AUCs read back."""
    if model_name not in MODEL_NAMES:
        raise ValueError(f"unknown model {model_name!r}")
    out_dir = (out_dir or scratch_dir(spark, "results")).rstrip("/")
    for target in ("predictions", "aucs"):
        require_absent(f"{out_dir}/{target}")
    scores = read_table(spark, data_dir, "model_scores").where(F.col("model_name") == model_name)
    preds = scores.select("image_index", *[prob_column(f) for f in MANIFEST_FINDINGS]).distinct()
    sinks.write_csv(preds, f"{out_dir}/predictions")
    pairs = metrics.predictions_truth(scores, read_table(spark, data_dir, "manifest"))
    aucs = _ordered(metrics.auc_exact(pairs).select("label", "auc"))
    sinks.write_single_csv(aucs, f"{out_dir}/aucs")
    return spark.read.option("header", True).schema("label string, auc double").csv(f"{out_dir}/aucs")


def checkpoint_head(spark: SparkSession, data_dir: str, head_id: str = DEFAULT_HEAD, out_dir: str | None = None) -> DataFrame:
    """Save a head with its checkpoint data as a model table and read it back."""
    folder = out_dir or scratch_dir(spark, "heads")
    head = head_from_table(spark, data_dir, head_id)
    models.save_head(spark, head, folder)
    return models.load_saved_head(spark, folder, head_id)
