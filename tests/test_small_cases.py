"""Worked small cases, built by the tests themselves."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from radiolake.functions.labels import label_vector
from radiolake.functions.text import bytes_to_signed_text, path_key
from radiolake.operators import cohort, metrics, pixels, runs
from radiolake.operators.features import Head, cam_log_ratio, cam_minmax, cam_raw, global_avg_pool, head_probs
from radiolake.operators.indexing import assign_batches, dense_index


def pairs_df(spark, ys, scores, group="g"):
    return spark.createDataFrame([(group, y, s) for y, s in zip(ys, scores)], "label string, y int, score double")


@pytest.mark.parametrize(
    "ys,scores,expected",
    [
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 0.75),
        ([0, 0, 1, 1], [0.2, 0.5, 0.5, 0.9], 0.875),
        ([0, 1, 0, 1], [0.5, 0.5, 0.5, 0.5], 0.5),
        ([1, 1, 1], [0.1, 0.2, 0.3], None),
        ([0, 1], [0.3, float("nan")], None),
    ],
)
def test_auc_small(spark, ys, scores, expected):
    row = metrics.auc_exact(pairs_df(spark, ys, scores), ["label"]).first()
    if expected is None:
        assert row.auc is None
    else:
        assert row.auc == pytest.approx(expected)


def test_auc_matches_pairwise_count_over_several_partitions(spark):
    rng = random.Random(7)
    rows = []
    for g in range(3):
        for _ in range(300):
            rows.append((f"g{g}", rng.randint(0, 1), round(rng.random(), 2)))
    df = spark.createDataFrame(rows, "label string, y int, score double")
    got = {r.label: r.auc for r in metrics.auc_exact(df, ["label"], partitions=4).collect()}
    for g in range(3):
        pos = [s for lab, y, s in rows if lab == f"g{g}" and y == 1]
        neg = [s for lab, y, s in rows if lab == f"g{g}" and y == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert got[f"g{g}"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_bce_small(spark):
    df = spark.createDataFrame([("m", y, p) for y, p in zip([1, 0, 1, 0], [0.9, 0.2, 0.6, 0.3])], "model_name string, y int, score double")
    assert metrics.bce_loss(df).first().loss == pytest.approx(0.299001, abs=1e-6)


def test_epoch_loss_weights_by_batch_size(spark):
    rows = [(1, 1, 1, "train", 0, 16, 0.5), (1, 1, 1, "train", 1, 4, 1.0), (1, 1, 1, "val", 0, 4, 0.2)]
    df = spark.createDataFrame(rows, "run_id long, attempt int, epoch int, phase string, batch_idx int, batch_size int, loss double").withColumn(
        "logged_at", F.current_timestamp()
    )
    out = {r.phase: r.loss for r in runs.epoch_loss(df).collect()}
    assert out["train"] == pytest.approx(0.6)


def test_restart_replaces_partial_epoch(spark):
    # Made-up log: attempt 1 of epoch 2 was interrupted and re-logged as attempt 2.
    rows = [
        (7, 1, 2, "train", 0, 10, 9.0),
        (7, 2, 2, "train", 0, 10, 1.0),
        (7, 2, 2, "train", 0, 10, 1.0),
        (7, 2, 2, "val", 0, 10, 0.5),
        (7, 2, 2, "val", 1, 10, None),
    ]
    df = spark.createDataFrame(rows, "run_id long, attempt int, epoch int, phase string, batch_idx int, batch_size int, loss double").withColumn(
        "logged_at", F.current_timestamp()
    )
    assert runs.dedupe_training_log(df).count() == 3
    log = runs.epoch_log(df).first()
    assert (log.train_loss, log.val_loss) == (1.0, 0.5)


def test_schedule_on_published_log(spark):
    losses = [0.157778, 0.151229, 0.150899, 0.150951, 0.149517, 0.152749, 0.153030, 0.153042]
    df = spark.createDataFrame([(1, e + 1, v) for e, v in enumerate(losses)], "run_id long, epoch int, val_loss double")
    best = {r.epoch: r.best_epoch for r in runs.best_epoch(df).collect()}
    assert [best[e] for e in range(1, 9)] == [1, 2, 3, 3, 5, 5, 5, 5]
    lrs = {r.epoch: r.next_lr for r in runs.lr_plateau_schedule(df).collect()}
    assert [lrs[e] for e in range(1, 9)] == pytest.approx([1e-2, 1e-2, 1e-2, 1e-3, 1e-3, 1e-4, 1e-5, 1e-6])
    stop = runs.early_stop(df).first()
    assert (stop.stop_epoch, stop.stopped, stop.best_epoch) == (8, True, 5)
    summary = runs.run_summary(df).first()
    assert (summary.best_epoch, summary.stop_epoch, summary.n_decays) == (5, 8, 4)


def test_label_vector_and_positive_filter(spark):
    values = [1.0, 0.0, -1.0, None, 2.0, 0.9, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "f double")
    got = [r[0][0] for r in df.select(label_vector(["f"])).collect()]
    assert got == [1, 0, 0, 0, 2, 0, 0]
    m = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("c", 2.0)], "image_index string, f double")
    assert [r.image_index for r in cohort.filter_positive_finding(m, "f", ["f"]).collect()] == ["a"]
    m2 = spark.createDataFrame([("a", 0.0), ("b", 0.0), ("c", 2.0)], "image_index string, f double")
    assert cohort.filter_positive_finding(m2, "f", ["f"]).count() == 3
    assert cohort.filter_positive_finding(m, "unknown", ["f"]).count() == 3


def test_dense_index_and_batches(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "d", "c"]], "k string")
    assert sorted((r.k, r.i) for r in dense_index(df, ["k"], "i", num_partitions=3).collect()) == [("a", 0), ("b", 1), ("c", 2), ("d", 3)]
    rows = spark.range(35).withColumnRenamed("id", "k")
    sizes = sorted(r["count"] for r in assign_batches(rows, ["k"], 16).groupBy("batch").count().collect())
    assert sizes == [3, 16, 16]
    shuffled = assign_batches(rows, ["k"], 16, shuffle_seed=1, epoch=2)
    assert sorted(r.position for r in shuffled.collect()) == list(range(35))


def test_sample_exact_n(spark):
    df = spark.range(5)
    assert [cohort.sample_exact_n(df, n, 3).count() for n in (0, 3, 5, 9)] == [5, 3, 5, 5]
    assert sorted(r.id for r in cohort.sample_exact_n(df, 3, 3).collect()) == sorted(r.id for r in cohort.sample_exact_n(df, 3, 3).collect())


def test_top_of_array(spark):
    df = spark.createDataFrame([([0.2, 0.9, 0.9],)], "v array<double>")
    r = df.select(*metrics.top_of(F.col("v"), ["a", "b", "c"])).first()
    assert (r.top_idx, r.top_label) == (1, "b")
    assert r.top_softmax == pytest.approx(0.400547, abs=1e-6)


def test_path_key_and_bytes_text(spark):
    df = spark.createDataFrame([("x/input/train/a/input/train/b.jpg",)], "p string")
    assert df.select(path_key(F.col("p"))).first()[0] == "a/b.jpg"
    bad = spark.createDataFrame([("x/b.jpg",)], "p string")
    with pytest.raises(Exception):
        bad.select(path_key(F.col("p"))).collect()
    raw = spark.createDataFrame([(bytes([0xFF, 0xD8, 0x00, 0x7F, 0x80]),)], "b binary")
    assert raw.select(bytes_to_signed_text(F.col("b"))).first()[0] == "-1 -40 0 127 -128"


def test_resampling_kernels():
    row = np.array([[0, 40, 80, 120]], dtype=np.uint8)[..., None]
    assert pixels.resample(row, 2, 1, False)[0, :, 0].tolist() == [20, 100]
    assert pixels.resample(row, 2, 1, True)[0, :, 0].tolist() == [29, 91]
    two = np.array([[0, 255]], dtype=np.uint8)[..., None]
    assert pixels.resample(two, 4, 1, False)[0, :, 0].tolist() == [0, 64, 191, 255]
    assert pixels.upsample_corners(np.array([[0.0, 255.0]]), 4, 1)[0].tolist() == pytest.approx([0, 85, 170, 255])
    img = np.array([[1, 2, 3], [4, 5, 6]], dtype=np.uint8)[..., None]
    assert pixels.hflip(img)[..., 0].tolist() == [[3, 2, 1], [6, 5, 4]]
    assert pixels.short_side_size(390, 320, 224) == (273, 224)
    assert pixels.crop_offsets(273, 224, 224) == (24, 0)
    assert pixels.crop_offsets(51, 49, 24) == (14, 12)
    white = np.full((1, 1, 3), 255, dtype=np.uint8)
    assert pixels.normalize(pixels.to_tensor(white)).reshape(-1).tolist() == pytest.approx([2.248908, 2.428571, 2.64], abs=1e-6)


def test_gray_conversion_weights():
    bgr = np.array([[[30, 20, 10]]], dtype=np.uint8)
    assert int(pixels.to_gray(bgr)[0, 0, 0]) == (299 * 10 + 587 * 20 + 114 * 30 + 500) // 1000


def test_activation_maps(spark):
    fmap = [1.0, -2.0, 3.0, 0.0, 0.0, 1.0, -1.0, 2.0]
    df = spark.createDataFrame([("i", 2, 2, 2, fmap)], "image_index string, channels int, height int, width int, fmap array<float>")
    head = Head("h", ["atelectasis"], [[0.5, -1.0]], [0.25])
    assert cam_raw(df, head).first().cam == pytest.approx([0.5, -2, 2.5, -2])
    assert cam_minmax(df, head, "atelectasis").first().cam == [141, 0, 255, 0]
    assert cam_log_ratio(df, head, "atelectasis", 0.1).first().cam == pytest.approx([1.915714, 1.165714, 2.142361, 0.392361], abs=1e-6)
    pooled = global_avg_pool(df)
    assert pooled.first().features == pytest.approx([1.0, 0.75])
    assert pooled.select(head_probs(head, F.col("features"))).first()[0] == pytest.approx([0.5])


def test_random_flip_share(spark):
    from radiolake.operators.images import flip_flag

    df = spark.range(4000).select(F.col("id").cast("string").alias("origin"))
    share = df.select(F.avg(flip_flag(5, 1).cast("int"))).first()[0]
    assert abs(share - 0.5) < 4 * math.sqrt(0.25 / 4000)


def test_extract_feature_maps_with_stand_in_backbone(spark):
    from radiolake.operators.backbone import block_mean_backbone, extract_feature_maps

    tensor = np.arange(3 * 4 * 4, dtype=np.float32)
    df = spark.createDataFrame([("i", tensor.tolist(), [3, 4, 4])], "image_index string, tensor array<float>, shape array<int>")
    out = extract_feature_maps(df, block_mean_backbone(2), 4, (3, 2, 2)).first()
    want = tensor.reshape(1, 3, 2, 2, 2, 2).mean(axis=(3, 5)).reshape(-1)
    assert (out.channels, out.height, out.width) == (3, 2, 2)
    assert np.allclose(out.fmap, want)


def test_fused_feature_maps_equal_the_two_stage_path(spark, sf0001):
    from radiolake.operators import images as ops
    from radiolake.operators.backbone import block_mean_backbone, extract_feature_maps, images_to_feature_maps
    from radiolake.sources.images import valid_images

    imgs = valid_images(spark.read.parquet(f"{sf0001}/radiographs.parquet"))
    two = extract_feature_maps(ops.transform_chain(imgs, "cam", 32), block_mean_backbone(8), 32, (3, 4, 4))
    one = images_to_feature_maps(imgs.select("origin", *ops.IMAGE_FIELDS), ops.chain_steps("cam", 32), 32, block_mean_backbone(8), (3, 4, 4))
    a = {r.origin: r.fmap for r in two.collect()}
    b = {r.origin: r.fmap for r in one.collect()}
    assert a.keys() == b.keys()
    assert all(np.allclose(a[k], b[k], atol=1e-5) for k in a)


def test_duplicate_images_against_brute_force(spark, sf001):
    from radiolake.plans import quality

    rows = quality.duplicate_images(spark, sf001).collect()
    imgs = [(r.image.origin, bytes(r.image.data), r.image.width, r.image.height, r.image.nChannels)
            for r in spark.read.parquet(f"{sf001}/radiographs.parquet").collect() if r.image.width > 0]
    for r in rows:
        mine = next(i for i in imgs if i[0] == r.origin)
        same = [i[0] for i in imgs if i[1:] == mine[1:]]
        assert r.group_size == len(same) and r.first_origin == min(same)
    assert len(rows) == len(imgs)


def test_patients_across_folds_against_brute_force(spark, sf001):
    from radiolake.plans import quality

    got = {r.patient_id: r.n_folds for r in quality.patients_across_folds(spark, sf001).collect()}
    folds = {}
    for r in spark.read.parquet(f"{sf001}/manifest.parquet").collect():
        if r.fold in ("train", "val", "test"):
            folds.setdefault(r.patient_id, set()).add(r.fold)
    assert got == {p: len(f) for p, f in folds.items() if len(f) > 1}


def test_cohort_samples_before_the_finding_filter(spark, sf001):
    from radiolake.plans import cohorts

    full = cohorts.select_cohort(spark, sf001, fold="train", finding="atelectasis").collect()
    assert all(r.labels[0] == 1 for r in full)
    sampled = cohorts.select_cohort(spark, sf001, fold="train", n=20, finding="atelectasis", seed=5).collect()
    drawn = cohorts.select_cohort(spark, sf001, fold="train", n=20, seed=5).collect()
    assert len(drawn) == 20
    positives = [r for r in drawn if r.labels[0] == 1]
    # The finding filter sees only the drawn rows, so fewer than n may remain.
    assert len(sampled) == (len(positives) if positives else 20)


def test_dense_index_with_a_hot_key(spark):
    from pyspark.sql import functions as F

    # One key holds a third of the rows.
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"))
    rows = dense_index(df, ["k"], "i", num_partitions=4).collect()
    assert sorted(r.i for r in rows) == list(range(3000))
    ordered = [r.k for r in sorted(rows, key=lambda r: r.i)]
    assert ordered == sorted(ordered, key=lambda s: s.encode())


def test_cohort_with_subset_keeps_list_repeats(spark, sf001):
    from radiolake.plans import cohorts, reference_sql
    from tests.helpers import assert_same_rows, duck

    sql = reference_sql.SELECT_COHORT_SQL.replace(
        "FROM manifest m", "FROM manifest m JOIN subset_list s ON m.image_index = s.image_index"
    ).replace("SELECT image_index, fold", "SELECT m.image_index, fold").replace("= m.image_index)", "= m.image_index)")
    got = cohorts.select_cohort(spark, sf001, fold="train", use_subset=True).collect()
    want = duck(sf001, sql.replace("fold = 'test'", "fold = 'train'"), ["manifest", "image_files", "subset_list"])
    assert_same_rows(got, want)


def test_fetch_examples_error_and_drop(spark, sf001):
    from radiolake.plans import cohorts

    dropped = cohorts.fetch_examples(spark, sf001, fold="test", on_missing="drop").collect()
    images = {r.image.origin.split("/")[-1] for r in spark.read.parquet(f"{sf001}/radiographs.parquet").collect() if r.image.width > 0}
    test_rows = [r.image_index for r in spark.read.parquet(f"{sf001}/manifest.parquet").where("fold = 'test'").collect()]
    assert sorted(r.image_index for r in dropped) == sorted(i for i in test_rows if i in images)
    if any(i not in images for i in test_rows):
        with pytest.raises(Exception):
            cohorts.fetch_examples(spark, sf001, fold="test", on_missing="error").collect()


def test_finding_names_are_exact(spark, sf001):
    from radiolake.plans import cohorts

    n_fold = cohorts.filter_fold(spark, sf001, "test").count()
    assert cohorts.filter_positive_finding(spark, sf001, "test", "Atelectasis").count() == n_fold
    assert cohorts.filter_positive_finding(spark, sf001, "test", "any").count() == n_fold
    positives = cohorts.filter_positive_finding(spark, sf001, "test", "atelectasis").collect()
    assert positives and all(r.value == 1.0 for r in positives)
