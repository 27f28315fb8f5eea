"""Image jobs against plain per-pixel loops written here, on the smallest tables."""

import math

import numpy as np
import pytest

from radiolake.plans import images


def _sources(spark, data_dir, limit=None):
    rows = [r.image for r in spark.read.parquet(f"{data_dir}/radiographs.parquet").collect() if r.image.width > 0]
    rows.sort(key=lambda r: r.origin)
    return {r.origin: r for r in (rows[:limit] if limit else rows)}


def _pixel(img, x, y):
    c = img.nChannels
    start = (y * img.width + x) * c
    return list(img.data[start : start + c])


def _gray(img, x, y):
    p = _pixel(img, x, y)
    if img.nChannels == 1:
        return p[0]
    b, g, r = p[0], p[1], p[2]
    return (299 * r + 587 * g + 114 * b + 500) // 1000


def test_gray_rgb_flip(spark, sf0001):
    src = _sources(spark, sf0001)
    gray = {r.origin: r for r in images.image_to_gray(spark, sf0001).collect()}
    rgb = {r.origin: r for r in images.image_to_rgb(spark, sf0001).collect()}
    flip = {r.origin: r for r in images.image_hflip(spark, sf0001).collect()}
    assert gray.keys() == rgb.keys() == flip.keys() == src.keys()
    for o, img in src.items():
        w, h, c = img.width, img.height, img.nChannels
        assert list(gray[o].data) == [_gray(img, x, y) for y in range(h) for x in range(w)]
        want_rgb = []
        for y in range(h):
            for x in range(w):
                p = _pixel(img, x, y)
                want_rgb += p * 3 if c == 1 else p[:3]
        assert list(rgb[o].data) == want_rgb and (rgb[o].n_channels, rgb[o].mode) == (3, 16)
        assert list(flip[o].data) == [v for y in range(h) for x in range(w) for v in _pixel(img, w - 1 - x, y)]


def _plain_axis(n_in, n_out):
    s = n_in / n_out
    taps = []
    for x in range(n_out):
        u = min(max((x + 0.5) * s - 0.5, 0.0), n_in - 1.0)
        i0 = int(math.floor(u))
        i1 = min(i0 + 1, n_in - 1)
        taps.append([(i0, 1 - (u - i0)), (i1, u - i0)])
    return taps


def _aa_axis(n_in, n_out):
    s = n_in / n_out
    support = max(s, 1.0)
    taps = []
    for x in range(n_out):
        ws = [(j, max(0.0, 1 - abs(j + 0.5 - (x + 0.5) * s) / support)) for j in range(n_in)]
        total = sum(w for _, w in ws)
        taps.append([(j, w / total) for j, w in ws if w > 0])
    return taps


@pytest.mark.parametrize("antialias", [False, True])
def test_resize_within_one_of_exact(spark, sf0001, antialias):
    src = _sources(spark, sf0001, limit=4)
    out = {r.origin: r for r in images.image_resize(spark, sf0001, 20, 12, antialias).collect()}
    axis = _aa_axis if antialias else _plain_axis
    for o, img in src.items():
        tx, ty = axis(img.width, 20), axis(img.height, 12)
        got = out[o].data
        for y in range(12):
            for x in range(20):
                exact = sum(wy * wx * _gray(img, i, j) for j, wy in ty[y] for i, wx in tx[x])
                assert abs(got[y * 20 + x] - math.floor(exact + 0.5)) <= 1


def test_center_crop_offsets_and_pixels(spark, sf0001):
    src = _sources(spark, sf0001)
    crops = {r.origin: r for r in images.image_center_crop(spark, sf0001, 24).collect()}
    for o, img in src.items():
        if img.width < 24 or img.height < 24:
            assert o not in crops
            continue
        r = crops[o]
        assert (r.left, r.top) == (round((img.width - 24) / 2), round((img.height - 24) / 2))
        want = []
        for y in range(24):
            for x in range(24):
                p = _pixel(img, r.left + x, r.top + y)
                want += p * 3 if img.nChannels == 1 else p[:3]
        assert list(r.data) == want


def test_augment_union_and_random_flip(spark, sf0001):
    src = _sources(spark, sf0001)
    rows = images.augment_union(spark, sf0001).collect()
    assert len(rows) == 2 * len(src)
    flipped = {r.origin: r for r in images.image_hflip(spark, sf0001).collect()}
    for r in rows:
        want = src[r.origin].data if r.variant == 0 else flipped[r.origin].data
        assert bytes(r.data) == bytes(want)
    a = {r.origin: r.flipped for r in images.image_random_hflip(spark, sf0001, seed=3, epoch=1).collect()}
    b = {r.origin: r.flipped for r in images.image_random_hflip(spark, sf0001, seed=3, epoch=1).collect()}
    c = {r.origin: r.flipped for r in images.image_random_hflip(spark, sf0001, seed=3, epoch=2).collect()}
    assert a == b and a != c


def test_tensor_layout(spark, sf0001):
    src = _sources(spark, sf0001, limit=5)
    tens = {r.origin: r for r in images.image_to_tensor(spark, sf0001).collect()}
    for o, img in src.items():
        t = np.asarray(tens[o].tensor).reshape(3, img.height, img.width)
        assert tens[o].shape == [3, img.height, img.width]
        for y in range(img.height):
            for x in range(img.width):
                p = _pixel(img, x, y)
                bgr = p * 3 if img.nChannels == 1 else p[:3]
                assert np.allclose(t[:, y, x], [bgr[2] / 255, bgr[1] / 255, bgr[0] / 255], atol=1e-6)
