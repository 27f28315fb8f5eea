"""Training straight from decoded images, with a backbone that the caller supplies."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.findings import DEFAULT_BATCH_SIZE, DEFAULT_LR, MANIFEST_FINDINGS
from radiolake.functions.labels import finding_truth
from radiolake.operators import backbone as nets
from radiolake.operators import features as feat
from radiolake.operators import images as ops
from radiolake.operators.cohort import sample_exact_n
from radiolake.operators.training import FIT_ROWS, drawn_keys, train_head
from radiolake.plans.training import OUTPUTS, test_report
from radiolake.session import cut_lineage, read_table, require_absent, scratch_dir
from radiolake.sources import models, sinks
from radiolake.sources.images import valid_images, with_file_name

FOLDS = ("train", "val", "test")


def cohorts(manifest: DataFrame, sizes: tuple[int, int, int] = (0, 0, 0), seed: int = 42) -> DataFrame:
    """``image_index``, ``fold``, ``key`` and 0/1 ``targets`` of the folds' distinct rows, or of a sample of each."""
    rows = [sample_exact_n(manifest.where(F.col("fold") == fold).distinct(), n, seed) for fold, n in zip(FOLDS, sizes)]
    targets = F.array(*[finding_truth(F.col(f).cast("double")) for f in MANIFEST_FINDINGS])
    chosen = rows[0].union(rows[1]).union(rows[2])
    return chosen.select("image_index", "fold", F.xxhash64(*[F.col(c) for c in manifest.columns]).alias("key"), targets.alias("targets"))


def feature_table(images: DataFrame, cohort: DataFrame, backbone: nets.BackboneFactory, out_shape: tuple[int, int, int], size: int) -> DataFrame:
    """Feature maps of the cohort's images; those of the train fold also ``mirrored``.

    A train image is mirrored or not in each epoch, so two maps serve any number of epochs.
    """
    names = cohort.groupBy("image_index").agg(F.max(F.col("fold") == "train").alias("train"))
    ways = F.when(F.col("train"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    wanted = images.select("image_index", *ops.IMAGE_FIELDS).join(names, "image_index").withColumn("flipped", F.explode(ways)).drop("train")
    maps = nets.images_to_feature_maps(wanted, ops.chain_steps("train", size), size, backbone, out_shape, extra_inputs=["flipped"])
    return maps.withColumnRenamed("flipped", "mirrored")


def train_from_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backbone: nets.BackboneFactory | None = None,
    out_shape: tuple[int, int, int] = (3, 7, 7),
    size: int = 224,
    sizes: tuple[int, int, int] = (0, 0, 0),
    epochs: int = 8,
    batch_size: int = DEFAULT_BATCH_SIZE,
    lr0: float = DEFAULT_LR,
    seed: int = 42,
    fit_rows: int | None = FIT_ROWS,
) -> DataFrame:
    """Fit a head on images seen through ``backbone``, pick the best epoch on val and report test AUCs.

    ``backbone`` turns tensors of side ``size`` into maps of ``out_shape``;
    without one, a parameter-free block mean stands in. ``sizes`` are sample
    sizes of train, val and test, 0 for all rows. In every epoch each train
    image is mirrored with probability one half. The head is fitted on at most
    ``fit_rows`` train examples, drawn before any image is read; None takes
    all of them, in full-batch steps.

    ``out_dir`` gets ``feature_maps``, ``log``, ``checkpoint``, ``predictions``,
    ``aucs`` and ``missing``, the cohort's images without a decodable file.
    Returns one row per finding: ``label``, ``auc``, ``n_pos``, ``n_neg``.
    """
    out_dir = (out_dir or scratch_dir(spark, "image-training")).rstrip("/")
    for target in (*OUTPUTS, "feature_maps", "log", "missing"):
        require_absent(f"{out_dir}/{target}")
    images = with_file_name(valid_images(read_table(spark, data_dir, "radiographs")))
    cohort = cut_lineage(cohorts(read_table(spark, data_dir, "manifest"), sizes, seed))
    there = images.select("image_index").distinct()
    sinks.write_csv(cohort.join(there, "image_index", "left_anti").select("image_index").distinct(), f"{out_dir}/missing")
    cohort = cut_lineage(cohort.join(there, "image_index", "left_semi"))
    if fit_rows is not None:
        train = cohort.where("fold = 'train'")
        cohort = cohort.where("fold <> 'train'").union(train.join(F.broadcast(drawn_keys(train, fit_rows, seed).select("key")), "key", "left_semi").select(*cohort.columns))
    made = feature_table(images, cohort, backbone or nets.block_mean_backbone(size // out_shape[1]), out_shape, size)
    made.write.parquet(f"{out_dir}/feature_maps")

    maps = spark.read.parquet(f"{out_dir}/feature_maps")
    pooled = [feat.global_avg_pool(maps.where(F.col("mirrored") == way)).withColumn("mirrored", F.lit(way)) for way in (False, True)]
    examples = cohort.join(pooled[0].union(pooled[1]), "image_index").persist(StorageLevel.MEMORY_AND_DISK)
    train, plain = examples.where("fold = 'train'"), examples.where("not mirrored")
    log = models.EpochLogParts(spark, f"{out_dir}/log")
    fit = train_head(
        lambda epoch: train.where(F.col("mirrored") == ops.flip_flag(seed, epoch, "image_index")),
        plain.where("fold = 'val'"), MANIFEST_FINDINGS, out_shape[0], lr0=lr0, batch_size=batch_size, max_epochs=epochs, seed=seed, on_epoch=log.append, fit_rows=fit_rows,
    )
    models.save_head(spark, fit.head, f"{out_dir}/checkpoint")
    report = test_report(spark, models.read_checkpoint(spark, f"{out_dir}/checkpoint"), plain.where("fold = 'test'"), out_dir)
    examples.unpersist()
    return report
