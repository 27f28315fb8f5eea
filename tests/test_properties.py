"""Property tests on generated inputs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from radiolake.operators import metrics, pixels
from radiolake.operators.indexing import dense_index

rasters = st.tuples(st.integers(1, 9), st.integers(1, 9), st.sampled_from([1, 3, 4]), st.integers(0, 2**31 - 1)).map(
    lambda t: np.random.default_rng(t[3]).integers(0, 256, size=(t[0], t[1], t[2]), dtype=np.uint8)
)


@given(rasters)
def test_mirror_twice_is_identity(img):
    assert np.array_equal(pixels.hflip(pixels.hflip(img)), img)


@given(rasters, st.integers(1, 12), st.integers(1, 12))
def test_resample_stays_within_source_range(img, w, h):
    for antialias in (False, True):
        out = pixels.resample(img, w, h, antialias)
        assert out.shape == (h, w, img.shape[2])
        assert out.min() >= img.min() and out.max() <= img.max()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 6)), min_size=2, max_size=40), st.integers(1, 5))
def test_auc_equals_pairwise_count(spark, rows, partitions):
    df = spark.createDataFrame([("g", y, s / 6) for y, s in rows], "label string, y int, score double")
    got = metrics.auc_exact(df, ["label"], partitions=partitions).first().auc
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        assert got is None
        return
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=3), min_size=1, max_size=30, unique=True), st.integers(1, 6))
def test_numbering_does_not_depend_on_partitions(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = sorted((r.k, r.i) for r in dense_index(df, ["k"], "i", num_partitions=parts).collect())
    assert got == sorted(zip(sorted(keys, key=lambda k: k.encode("utf-8")), range(len(keys))))


@pytest.mark.parametrize("job_name", ["auc_per_label", "dense_row_index", "epoch_log", "prevalence_by_fold"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, job_name):
    from radiolake.plans import images, reports, runs
    from tests.helpers import norm_rows

    job = {"auc_per_label": reports.auc_per_label, "dense_row_index": images.dense_row_index,
           "epoch_log": runs.epoch_log, "prevalence_by_fold": reports.prevalence_by_fold}[job_name]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(norm_rows([tuple(r) for r in job(spark, sf001).collect()]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Floating sums may differ in the last bit with the addition order; values are compared to 6 places.
    assert results[0] == results[1]
