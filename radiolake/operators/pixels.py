"""NumPy kernels for one raster; Spark stages apply them to Arrow batches of images.

Rasters are ``(height, width, channels)`` uint8 arrays, row-major, with colour
channels in the stored B, G, R (alpha) order unless a kernel says otherwise.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from radiolake.findings import CHANNEL_MEANS, CHANNEL_STDS, JET_BLUE, JET_GREEN, JET_RED


def as_raster(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


def to_gray(img: np.ndarray) -> np.ndarray:
    """8-bit gray: one channel kept, else (299 R + 587 G + 114 B + 500) div 1000."""
    if img.shape[2] == 1:
        return img
    b = img[..., 0].astype(np.int32)
    g = img[..., 1].astype(np.int32)
    r = img[..., 2].astype(np.int32)
    return ((299 * r + 587 * g + 114 * b + 500) // 1000).astype(np.uint8)[..., None]


def to_bgr(img: np.ndarray) -> np.ndarray:
    """Three channels in stored order: gray repeated (as a view), alpha dropped."""
    c = img.shape[2]
    if c == 1:
        return np.broadcast_to(img, (*img.shape[:2], 3))
    if c == 4:
        return img[..., :3]
    return img


def hflip(img: np.ndarray) -> np.ndarray:
    """Mirror left to right; the channels of a pixel move together."""
    return img[:, ::-1, :]


def axis_weights(n_in: int, n_out: int, antialias: bool) -> np.ndarray:
    """``(n_out, n_in)`` bilinear weights for one axis, with ``s = n_in / n_out``.

    Plain: output x reads source position ``(x + 0.5) s - 0.5`` clamped to the
    edges and mixes its two neighbours. Antialiased: source pixel j weighs
    ``max(0, 1 - |j + 0.5 - (x + 0.5) s| / max(s, 1))``, normalised.
    """
    s = n_in / n_out
    centers = (np.arange(n_out) + 0.5) * s
    if antialias:
        support = max(s, 1.0)
        j = np.arange(n_in) + 0.5
        w = np.maximum(0.0, 1.0 - np.abs(j[None, :] - centers[:, None]) / support)
        total = w.sum(axis=1, keepdims=True)
        return w / np.where(total == 0, 1.0, total)
    u = np.clip(centers - 0.5, 0, n_in - 1)
    i0 = np.floor(u).astype(np.int64)
    i1 = np.minimum(i0 + 1, n_in - 1)
    frac = u - i0
    w = np.zeros((n_out, n_in))
    rows = np.arange(n_out)
    np.add.at(w, (rows, i0), 1.0 - frac)
    np.add.at(w, (rows, i1), frac)
    return w


def corner_weights(n_in: int, n_out: int) -> np.ndarray:
    """``(n_out, n_in)`` linear weights with the corners aligned: x reads ``x (n_in - 1) / (n_out - 1)``."""
    if n_out == 1 or n_in == 1:
        w = np.zeros((n_out, n_in))
        w[:, 0] = 1.0
        return w
    u = np.arange(n_out) * (n_in - 1) / (n_out - 1)
    i0 = np.minimum(np.floor(u).astype(np.int64), n_in - 1)
    i1 = np.minimum(i0 + 1, n_in - 1)
    frac = u - i0
    w = np.zeros((n_out, n_in))
    rows = np.arange(n_out)
    np.add.at(w, (rows, i0), 1.0 - frac)
    np.add.at(w, (rows, i1), frac)
    return w


def band(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Source indexes and weights ``(n_out, K)`` of the contiguous non-zero band of each row.

    Each output pixel reads only a few neighbours (2 for plain bilinear,
    about twice the scale for antialiasing), so gathering the band costs a
    small fraction of a dense matrix product on full-size images.
    """
    nz = weights != 0
    start = nz.argmax(axis=1)
    width = nz.sum(axis=1)
    k = max(1, int(width.max()))
    offsets = np.arange(k)[None, :]
    idx = np.minimum(start[:, None] + offsets, weights.shape[1] - 1)
    vals = np.take_along_axis(weights, idx, axis=1) * (offsets < width[:, None])
    return idx, vals


@lru_cache(maxsize=512)
def axis_band(n_in: int, n_out: int, antialias: bool) -> tuple[np.ndarray, np.ndarray]:
    """:func:`band` of an axis, kept for the next image of that size."""
    return band(axis_weights(n_in, n_out, antialias))


def _resample_plane(plane: np.ndarray, iy: np.ndarray, wy: np.ndarray, ix: np.ndarray, wx: np.ndarray) -> np.ndarray:
    """One channel with few taps: a shifted copy is added for each tap. Columns are gathered as rows, which lie together."""
    f = plane.astype(np.float64)
    rows = f[iy[:, 0]] * wy[:, :1]
    for k in range(1, iy.shape[1]):
        rows += f[iy[:, k]] * wy[:, k, None]
    columns = np.ascontiguousarray(rows.T)
    out = columns[ix[:, 0]] * wx[:, :1]
    for k in range(1, ix.shape[1]):
        out += columns[ix[:, k]] * wx[:, k, None]
    out += 0.5
    # Weighted means of bytes: cutting the fraction off stays within a byte.
    return out.astype(np.uint8).T


def resample(img: np.ndarray, out_w: int, out_h: int, antialias: bool) -> np.ndarray:
    """Separable bilinear resampling of every channel, rounded half up to bytes."""
    if img.shape[2] > 1 and img.strides[2] == 0:
        # A repeated gray channel is resampled once.
        return np.broadcast_to(resample(img[..., :1], out_w, out_h, antialias), (out_h, out_w, img.shape[2]))
    iy, wy = axis_band(img.shape[0], out_h, antialias)
    ix, wx = axis_band(img.shape[1], out_w, antialias)
    if max(iy.shape[1], ix.shape[1]) <= 4:
        return np.stack([_resample_plane(img[..., c], iy, wy, ix, wx) for c in range(img.shape[2])], axis=-1)
    f = img.astype(np.float64)
    rows = np.einsum("okwc,ok->owc", f[iy], wy)
    out = np.einsum("opkc,pk->opc", rows[:, ix], wx)
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def short_side_size(width: int, height: int, size: int) -> tuple[int, int]:
    """(width, height) with the short side ``size`` and the long side ``floor(size * long / short)``."""
    if width <= height:
        return size, (size * height) // width
    return (size * width) // height, size


def scale_short_side(img: np.ndarray, size: int) -> np.ndarray:
    w, h = short_side_size(img.shape[1], img.shape[0], size)
    return resample(img, w, h, antialias=True)


def crop_offsets(width: int, height: int, size: int) -> tuple[int, int]:
    """(left, top) of the central square, halves rounded to even."""
    return int(round((width - size) / 2)), int(round((height - size) / 2))


def center_crop(img: np.ndarray, size: int) -> np.ndarray | None:
    """The central ``size`` square, or None when a side is shorter."""
    h, w = img.shape[:2]
    if w < size or h < size:
        return None
    left, top = crop_offsets(w, h, size)
    return img[top : top + size, left : left + size, :]


def to_tensor(bgr: np.ndarray) -> np.ndarray:
    """Channel-major R, G, B floats in [0, 1] from stored B, G, R bytes (float64)."""
    return bgr[..., ::-1].transpose(2, 0, 1).astype(np.float64) / 255.0


_MEANS = np.array(CHANNEL_MEANS)[:, None, None]
_STDS = np.array(CHANNEL_STDS)[:, None, None]


def normalize(tensor: np.ndarray) -> np.ndarray:
    """Per channel (v - mean) / std."""
    return (tensor - _MEANS) / _STDS


#: The normalised value of each byte in each channel (R, G, B).
_NORMALIZED = normalize(np.broadcast_to(np.arange(256) / 255.0, (3, 1, 256)))[:, 0].astype(np.float32)


def to_normalized_tensor(bgr: np.ndarray) -> np.ndarray:
    """``normalize(to_tensor(bgr))`` as float32, looked up by byte."""
    # In memory the channels of a pixel stay together, as in the image: backbones then add up in the same order.
    return np.stack([_NORMALIZED[c].take(bgr[..., 2 - c]) for c in range(3)], axis=-1).transpose(2, 0, 1)


def upsample_corners(cam: np.ndarray, out_w: int, out_h: int) -> np.ndarray:
    """Enlarge a 2-D map by linear interpolation along both axes, corners aligned."""
    wy = corner_weights(cam.shape[0], out_h)
    wx = corner_weights(cam.shape[1], out_w)
    return wy @ cam.astype(np.float64) @ wx.T


def _interp(points, x):
    xs = [p[0] for p in points]
    ys = [p[1] for p in points]
    return np.interp(x, xs, ys)


def jet(x: np.ndarray) -> np.ndarray:
    """Jet colours (R, G, B in [0, 1]) of values in [0, 1]; shape ``x.shape + (3,)``."""
    return np.stack([_interp(JET_RED, x), _interp(JET_GREEN, x), _interp(JET_BLUE, x)], axis=-1)


def minmax_unit(x: np.ndarray) -> np.ndarray:
    """Rescale to [0, 1] by the array's own minimum and maximum; all 0 when constant."""
    lo, hi = float(x.min()), float(x.max())
    if hi == lo:
        return np.zeros_like(x, dtype=np.float64)
    return (x - lo) / (hi - lo)


def overlay(gray: np.ndarray, cam: np.ndarray) -> np.ndarray:
    """Blend a jet-coloured map over a gray image, half and half; R, G, B bytes."""
    h, w = gray.shape[:2]
    big = minmax_unit(upsample_corners(cam, w, h))
    colour = jet(big) * 255.0
    g = gray.reshape(h, w, 1).astype(np.float64)
    return np.clip(np.floor(0.5 * g + 0.5 * colour + 0.5), 0, 255).astype(np.uint8)


_BYTE_TEXT = np.array([f" {b - 256 if b > 127 else b}".encode() for b in range(256)], dtype="S5").view(np.uint8).reshape(256, 5)
_BYTE_TEXT_USED = _BYTE_TEXT != 0


def signed_text(data: bytes) -> str:
    """Every byte as a signed decimal with a space before it."""
    values = np.frombuffer(data, dtype=np.uint8)
    return _BYTE_TEXT[values][_BYTE_TEXT_USED[values]].tobytes().decode("ascii")


def signed_bytes(text: str) -> bytes:
    """The bytes that :func:`signed_text` rendered."""
    return np.fromstring(text, dtype=np.int16, sep=" ").astype(np.uint8).tobytes()
