"""Quality classifier: a text is good if it compresses better beside good texts than beside bad ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class that the model is fitted on, and the longest such text in code points.
SAMPLE = 3000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 110_000
#: Texts are compressed in pieces of this many bytes, so long texts depend on the dictionary as short ones do.
PIECE = 1000
THRESHOLD = 0.3
_LEVEL = 3


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE] for i in range(0, len(text), PIECE)]


class Gauge:
    """Compressed sizes of a text under the two dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d), level=_LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
            )
            for d in (good, bad)
        ]

    def features(self, text: bytes) -> list[float]:
        """Constant, normalised size difference, good-dictionary ratio, its square, and the weight of short texts."""
        n = max(len(text), 1)
        good, bad = (sum(len(c.compress(p)) for p in _pieces(text)) / n for c in self.compressors)
        good, bad = min(good, 2.0), min(bad, 2.0)
        return [1.0, 10 * (bad - good), good, good * good, 1 / (1 + n / 50)]


@dataclass(frozen=True)
class QualityModel:
    """Two zstandard dictionaries and the logistic calibration of their sizes."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, gauge: Gauge, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(gauge.features(text), self.weights), -30, 30))))


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts' own end where there is too little to train on."""
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b" " * 8


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, with a light ridge."""
    w = np.zeros(x.shape[1])
    ridge = 1e-3 * weight.sum() / len(weight) * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, sample_chars: int = SAMPLE_CHARS) -> QualityModel:
    """Fit on at most ``sample`` labelled texts of each class, none longer than ``sample_chars``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The sample is
    drawn by hash of ``doc_id``. Half of it makes the dictionaries, the other
    half the calibration, weighted to the classes' shares among all labels.
    With one class only, every text gets that class's share.
    """
    spark = documents.sparkSession
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    short = documents.where(F.char_length("text") <= sample_chars).select("doc_id", "text")
    for quality in texts:
        ids = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()
        chosen = F.broadcast(spark.createDataFrame([(r["doc_id"],) for r in ids], "doc_id long"))
        texts[quality] = [r["text"].encode() for r in short.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(sample).collect()]
    good, bad = (_dictionary(texts[q][::2]) for q in (1, 0))
    if not texts[0][1::2] or not texts[1][1::2]:
        share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        return QualityModel(good, bad, (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0, 0.0))
    gauge = Gauge(good, bad)
    rows = [(gauge.features(t), q, counts[q] / len(texts[q][1::2])) for q in texts for t in texts[q][1::2]]
    x, y, weight = (np.array(c, float) for c in zip(*rows))
    return QualityModel(good, bad, tuple(_logistic(x, y, weight / weight.mean()).tolist()))


def quality_score(documents: DataFrame, model: QualityModel) -> Column:
    """Column expression: the score of ``text``, from 0 to 1; a null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own: QualityModel = shared.value
        gauge = Gauge(own.good, own.bad)
        for texts in batches:
            yield pa.array([own.score(gauge, (t.as_py() or "").encode()) for t in texts], pa.float64())

    return _arrow(score)(F.col("text"))


def _arrow(function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]]):
    return F.arrow_udf(function, "double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id, that fitting never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score at least ``threshold``, with all their columns."""
    model = fit_quality(documents, labels)
    return documents.where(quality_score(documents, model) >= threshold)
