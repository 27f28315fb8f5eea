"""Jobs without reference SQL, checked against direct per-pixel or per-row computations written here."""

import glob
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from radiolake.plans import cohorts, images, scoring, tensors
from radiolake.sources.images import read_image_folder, valid_images

MEANS = [0.485, 0.456, 0.406]
STDS = [0.229, 0.224, 0.225]


def _lerp(points, x):
    for (x0, y0), (x1, y1) in zip(points, points[1:]):
        if x <= x1:
            return y0 + (y1 - y0) * (x - x0) / (x1 - x0) if x1 > x0 else y1
    return points[-1][1]


JET = (
    [(0, 0), (0.35, 0), (0.66, 1), (0.89, 1), (1, 0.5)],
    [(0, 0), (0.125, 0), (0.375, 1), (0.64, 1), (0.91, 0), (1, 0)],
    [(0, 0.5), (0.11, 1), (0.34, 1), (0.65, 0), (1, 0)],
)


def _corner(cam, h, w, out_h, out_w, y, x):
    sy = y * (h - 1) / (out_h - 1) if out_h > 1 else 0
    sx = x * (w - 1) / (out_w - 1) if out_w > 1 else 0
    y0, x0 = int(math.floor(sy)), int(math.floor(sx))
    y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
    fy, fx = sy - y0, sx - x0
    top = cam[y0][x0] * (1 - fx) + cam[y0][x1] * fx
    bottom = cam[y1][x0] * (1 - fx) + cam[y1][x1] * fx
    return top * (1 - fy) + bottom * fy


def _aa_taps(n_in, n_out):
    s = n_in / n_out
    sup = max(s, 1.0)
    taps = []
    for x in range(n_out):
        ws = [(j, max(0.0, 1 - abs(j + 0.5 - (x + 0.5) * s) / sup)) for j in range(n_in)]
        t = sum(w for _, w in ws)
        taps.append([(j, w / t) for j, w in ws if w > 0])
    return taps


def test_scale_short_side_and_normalised_tensors(spark, sf0001):
    src = {r.image.origin: r.image for r in spark.read.parquet(f"{sf0001}/radiographs.parquet").collect() if r.image.width > 0}
    scaled = {r.origin: r for r in images.image_scale_short_side(spark, sf0001, size=12).collect()}
    norm = {r.origin: r for r in images.tensor_normalize(spark, sf0001).collect()}
    for o in sorted(src)[:4]:
        img = src[o]
        c = img.nChannels
        px = np.frombuffer(img.data, np.uint8).reshape(img.height, img.width, c)
        bgr = np.repeat(px, 3, axis=2) if c == 1 else px[..., :3]
        short, long_ = min(img.width, img.height), max(img.width, img.height)
        w, h = (12, 12 * img.height // img.width) if img.width <= img.height else (12 * img.width // img.height, 12)
        assert (scaled[o].width, scaled[o].height) == (w, h) and max(w, h) == 12 * long_ // short
        tx, ty = _aa_taps(img.width, w), _aa_taps(img.height, h)
        got = np.frombuffer(scaled[o].data, np.uint8).reshape(h, w, 3)
        for y in range(h):
            for x in range(w):
                for ch in range(3):
                    exact = sum(wy * wx * bgr[j, i, ch] for j, wy in ty[y] for i, wx in tx[x])
                    assert abs(int(got[y, x, ch]) - math.floor(exact + 0.5)) <= 1
        t = np.asarray(norm[o].tensor).reshape(3, img.height, img.width)
        for ch, stored in enumerate((2, 1, 0)):
            want = (bgr[..., stored] / 255.0 - MEANS[ch]) / STDS[ch]
            assert np.allclose(t[ch], want, atol=1e-5)


def test_image_encode_round_trip(spark, sf0001):
    encoded = images.image_encode(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="run-") + "/jpg"
    named = encoded.select(F.concat(F.sha2("origin", 256).substr(1, 16), F.lit(".jpg")).alias("f"), "jpeg", "origin")
    from radiolake.sources.sinks import write_files

    write_files(named, folder, "f", "jpeg")
    back = {os.path.basename(r.origin): r for r in valid_images(read_image_folder(spark, folder + "/*.jpg")).collect()}
    gray = {r.origin: r for r in images.image_to_gray(spark, sf0001).collect()}
    rows = named.collect()
    assert len(back) == len(rows) == len(gray)
    for r in rows:
        assert r.jpeg[:2] == b"\xff\xd8" and r.jpeg[-2:] == b"\xff\xd9"
        d, g = back[r.f], gray[r.origin]
        assert (d.width, d.height, d.n_channels) == (g.width, g.height, 1)
        diff = np.abs(np.frombuffer(d.data, np.uint8).astype(int) - np.frombuffer(g.data, np.uint8).astype(int))
        assert diff.mean() < 8 and diff.max() < 64


def test_augmented_epoch_batches(spark, sf001):
    plan = cohorts.augmented_epoch_batches(spark, sf001, epochs=3, seed=9).collect()
    again = cohorts.augmented_epoch_batches(spark, sf001, epochs=3, seed=9).collect()
    assert sorted(map(tuple, plan)) == sorted(map(tuple, again))
    manifest = spark.read.parquet(f"{sf001}/manifest.parquet").where("fold = 'train'")
    names = {p.split("/")[-1] for p in (r.path for r in spark.read.parquet(f"{sf001}/image_files.parquet").collect())}
    expected = sorted(r.image_index for r in manifest.collect() if r.image_index in names)
    orders = []
    for e in (1, 2, 3):
        rows = sorted((r for r in plan if r.epoch == e), key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(len(expected)))
        assert sorted(r.image_index for r in rows) == expected
        sizes = {}
        for r in rows:
            sizes[r.batch] = sizes.get(r.batch, 0) + 1
        assert all(v == 16 for b, v in sizes.items() if b < max(sizes))
        orders.append([r.image_index for r in rows])
    assert orders[0] != orders[1]
    share = sum(r.flipped for r in plan) / len(plan)
    assert abs(share - 0.5) < 4 * math.sqrt(0.25 / len(plan))


def test_build_example_tensors(spark, sf0001):
    out_dir = tempfile.mkdtemp(prefix="run-") + "/ex"
    rows = {r.image_index: r for r in tensors.build_example_tensors(spark, sf0001, size=16, out_dir=out_dir).collect()}
    chain = {r.origin.split("/")[-1]: r.tensor for r in images.transform_chain(spark, sf0001, size=16).collect()}
    cohort = {r.image_index: r.labels for r in cohorts.select_cohort(spark, sf0001).collect()}
    missing = {r.image_index for r in spark.read.option("header", True).csv(f"{out_dir}/missing").collect()}
    test_rows = {r.image_index for r in spark.read.parquet(f"{sf0001}/manifest.parquet").where("fold = 'test'").collect()}
    assert set(rows) | missing == test_rows and not set(rows) & missing
    for k, r in rows.items():
        assert r.shape == [3, 16, 16]
        assert np.allclose(r.tensor, chain[k], atol=1e-6)
        if k in cohort:
            assert r.labels == cohort[k]
