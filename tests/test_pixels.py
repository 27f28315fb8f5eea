"""Kernels on rasters against the plain formulas they shorten."""

import tracemalloc

import numpy as np
import pytest

from radiolake.operators import pixels


@pytest.mark.parametrize("antialias", [False, True])
def test_repeated_gray_is_resampled_once(antialias):
    gray = np.random.default_rng(3).integers(0, 256, (33, 21, 1), dtype=np.uint8)
    repeated = pixels.to_bgr(gray)
    out = pixels.resample(repeated, 40, 50, antialias)
    assert out.strides[2] == 0
    assert np.array_equal(out, pixels.resample(np.repeat(gray, 3, axis=2), 40, 50, antialias))


def test_normalized_bytes_equal_the_formula():
    img = np.random.default_rng(4).integers(0, 256, (9, 7, 3), dtype=np.uint8)
    assert np.array_equal(pixels.to_normalized_tensor(img), pixels.normalize(pixels.to_tensor(img)).astype(np.float32))


def test_signed_text():
    assert pixels.signed_text(bytes(range(256))) == "".join(f" {b - 256 if b > 127 else b}" for b in range(256))
    assert pixels.signed_text(b"") == ""
