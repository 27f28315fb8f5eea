"""Words of UTF-8 texts and hashes of word windows, on NumPy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

#: Lower-cases A-Z, keeps a-z, 0-9 and every byte of a non-ASCII character, and blanks the rest.
_ALPHANUMERIC = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_ALPHANUMERIC).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _grown(table: np.ndarray, factor: int, n: int) -> np.ndarray:
    if len(table) >= n:
        return table
    steps = np.full(2 * n, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash for each run of ``length`` consecutive words, by a rolling polynomial.

    The polynomial's running sum gives every window by one subtraction; the
    inverse power moves it to a common origin, so equal windows hash alike.
    """
    global _powers, _inverse_powers
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    _powers = _grown(_powers, _BASE, len(hashes))
    _inverse_powers = _grown(_inverse_powers, _INVERSE, len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers[: len(hashes)], dtype=np.uint64, out=sums[1:])
    mixed = (sums[length:] - sums[:-length]) * _inverse_powers[:n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def shingles(text: bytes, length: int) -> np.ndarray:
    """Distinct hashes of the text's ``length``-word shingles in ascending order.

    A text of fewer words is one shingle; a text without words has none.
    """
    hashes = word_hashes(spaced_words(text))
    return np.unique(window_hashes(hashes, min(length, max(len(hashes), 1))))
