"""One classifier for frontal and one for lateral images, and what both say together about a study."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.findings import STUDY_FINDINGS, STUDY_LABEL_COLUMNS, prob_column
from radiolake.functions.labels import finding_number, finding_truth
from radiolake.functions.text import last_segment
from radiolake.operators import features as feat
from radiolake.operators import metrics
from radiolake.operators.training import TrainResult, train_head
from radiolake.plans.prepare import folds_by_patient
from radiolake.session import read_table, require_absent, scratch_dir
from radiolake.sources import models, sinks

VIEWS = ("Frontal", "Lateral")
AUC_COLUMNS = ("auc", "auc_frontal", "auc_lateral", "auc_both")


def study_examples(labels: DataFrame, fmaps: DataFrame, shares: Sequence[float] = (0.7, 0.1, 0.2), seed: int = 42) -> DataFrame:
    """Distinct study label rows whose file has a feature map: ``study``, ``view``, ``fold``, ``key``, pooled ``features``, 0/1 ``targets``.

    A study is the folder of its files. All images of a patient share a fold.
    A finding that is uncertain, empty or no number counts as absent.
    """
    rows = labels.select(*STUDY_LABEL_COLUMNS).where(F.col("path").contains("/")).distinct()
    targets = F.array(*[finding_truth(finding_number(F.col(f))) for f in STUDY_FINDINGS])
    named = rows.select(
        last_segment(F.col("path")).alias("image_index"),
        F.regexp_replace("path", "/[^/]*$", "").alias("study"),
        F.col("frontal_lateral").alias("view"),
        F.xxhash64(*STUDY_LABEL_COLUMNS).alias("key"),
        targets.alias("targets"),
    )
    fold = folds_by_patient(F.substring_index("image_index", "_", 1), shares, seed)
    return named.withColumn("fold", fold).join(feat.global_avg_pool(fmaps), "image_index").drop("image_index")


def fit_views(examples: DataFrame, seed: int = 42, **options) -> dict[str, TrainResult]:
    """A fit for each view that has both train and val examples; ``options`` go to the fits."""
    counts = examples.where(F.col("fold") != "test").groupBy("view", "fold").agg(F.max(F.size("features")).alias("width")).collect()
    widths = {(r.view, r.fold): r.width for r in counts}
    fits = {}
    for view in VIEWS:
        if (view, "train") in widths and (view, "val") in widths:
            own = examples.where(F.col("view") == view)
            fits[view] = train_head(
                own.where("fold = 'train'"), own.where("fold = 'val'"), STUDY_FINDINGS, widths[view, "train"], seed=seed, head_id=view.lower(), **options
            )
    if not fits:
        raise ValueError("no view has both train and val examples")
    return fits


def study_scores(examples: DataFrame, heads: dict[str, feat.Head]) -> DataFrame:
    """One row per ``study`` and finding (``label``): truth ``y``, the mean score of each view, and ``combined``, the mean of those.

    A finding is present in a study when any of its images has it. A view
    that the study or ``heads`` lacks has a null score, and ``combined`` is
    then the other view's. Studies without any score are left out.
    """
    probs = F.lit(None).cast("array<double>")
    for view, head in heads.items():
        probs = F.when(F.col("view") == view, feat.head_probs(head, F.col("features"))).otherwise(probs)
    scored = examples.select("study", "view", "targets", probs.alias("probs"))
    # Sums per finding and view, not lists of images: one study may hold very many.
    places = range(len(STUDY_FINDINGS))
    means = [F.avg(F.when(F.col("view") == view, F.get("probs", k))).alias(f"{view}_{k}") for view in VIEWS for k in places]
    studies = scored.groupBy("study").agg(*[F.max(F.get("targets", k)).alias(f"y_{k}") for k in places], *means)
    findings = [
        F.struct(F.lit(f).alias("label"), F.col(f"y_{k}").alias("y"), *[F.col(f"{view}_{k}").alias(view.lower()) for view in VIEWS])
        for k, f in enumerate(STUDY_FINDINGS)
    ]
    both = (F.col("frontal") + F.col("lateral")) / 2
    rows = studies.select("study", F.inline(F.array(*findings)))
    return rows.withColumn("combined", F.coalesce(both, "frontal", "lateral")).where("combined is not null")


def view_aucs(scores: DataFrame) -> DataFrame:
    """ROC AUC per finding: ``auc`` of the combined score over all studies; the others over studies with both views."""
    in_both = F.col("frontal").isNotNull() & F.col("lateral").isNotNull()
    ways = [("auc", F.col("combined")), *[(name, F.when(in_both, F.col(c))) for name, c in zip(AUC_COLUMNS[1:], ("frontal", "lateral", "combined"))]]
    pairs = scores.select("label", "y", F.inline(F.array(*[F.struct(F.lit(name).alias("way"), score.alias("score")) for name, score in ways])))
    found = metrics.auc_exact(pairs.where("score is not null"), ["label", "way"])
    wide = found.groupBy("label").agg(*[F.max(F.when(F.col("way") == name, F.col("auc"))).alias(name) for name in AUC_COLUMNS])
    every = scores.sparkSession.createDataFrame(list(enumerate(STUDY_FINDINGS)), "place int, label string")
    return every.join(wide, "label", "left").orderBy("place").select("label", *AUC_COLUMNS)


def train_view_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42, **options) -> DataFrame:
    """Fit a head on frontal and one on lateral images, and report how well they rank the findings of test studies, alone and together.

    ``out_dir`` gets ``checkpoint`` with both heads, the ``log`` of their
    epochs, ``predictions`` with the combined scores of every test study, and
    ``aucs``. A view without train or val images has no head. ``options``
    such as ``max_epochs`` and ``fit_rows`` go to both fits.
    """
    out_dir = (out_dir or scratch_dir(spark, "view-ensemble")).rstrip("/")
    for target in ("checkpoint", "log", "predictions", "aucs"):
        require_absent(f"{out_dir}/{target}")
    examples = study_examples(read_table(spark, data_dir, "study_labels"), read_table(spark, data_dir, "feature_maps"), seed=seed)
    examples = examples.persist(StorageLevel.MEMORY_AND_DISK)
    fits = fit_views(examples, seed, **options)
    for fit in fits.values():
        models.save_head(spark, fit.head, f"{out_dir}/checkpoint")
    epochs = [(view, *epoch) for view, fit in fits.items() for epoch in fit.log]
    sinks.write_single_csv(spark.createDataFrame(epochs, f"view string, {models.EPOCH_SCHEMA}"), f"{out_dir}/log")

    scores = study_scores(examples.where("fold = 'test'"), {view: fit.head for view, fit in fits.items()}).persist(StorageLevel.MEMORY_AND_DISK)
    columns = [F.max(F.when(F.col("label") == f, F.col("combined"))).alias(prob_column(f)) for f in STUDY_FINDINGS]
    sinks.write_csv(scores.groupBy("study").agg(*columns), f"{out_dir}/predictions")
    sinks.write_single_csv(view_aucs(scores), f"{out_dir}/aucs")
    scores.unpersist()
    examples.unpersist()
    return spark.read.option("header", True).schema(", ".join(["label string", *[f"{c} double" for c in AUC_COLUMNS]])).csv(f"{out_dir}/aucs")
