"""Pooled features, the multi-label sigmoid head and activation maps.

A head is 14 weight rows and biases: small and fixed by the label count, so
it is read once on the driver and inlined as literals; no join is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.findings import MANIFEST_FINDINGS
from radiolake.functions.math import dot, sigmoid


@dataclass(frozen=True)
class Head:
    """A saved multi-label head: ``weights[k]`` and ``bias[k]`` belong to finding ``labels[k]``."""

    head_id: str
    labels: list[str]
    weights: list[list[float]]
    bias: list[float]
    best_loss: float | None = None
    best_epoch: int | None = None
    lr: float | None = None
    seed: int | None = None

    @property
    def n_features(self) -> int:
        return len(self.weights[0])


def load_head(heads: DataFrame, head_id: str) -> Head:
    """Read one head (one row per label index) from a head table; fails when it is incomplete."""
    rows = heads.where(F.col("head_id") == head_id).dropDuplicates(["head_id", "label_idx"]).orderBy("label_idx").collect()
    if not rows:
        raise ValueError(f"unknown head {head_id!r}")
    idx = [r["label_idx"] for r in rows]
    if idx != list(range(len(rows))):
        raise ValueError(f"head {head_id!r} has label indexes {idx}")
    first = rows[0]
    return Head(
        head_id,
        [r["label"] for r in rows],
        [list(map(float, r["weights"])) for r in rows],
        [float(r["bias"]) for r in rows],
        first["best_loss"],
        first["best_epoch"],
        first["lr"],
        first["seed"],
    )


def _vec(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def reduced_maps(fmaps: DataFrame, head: Head | None = None, weights: Sequence[Sequence[float]] = (), relu: bool = False, chunk_rows: int = 256) -> DataFrame:
    """What scoring and explaining need of every feature map, computed where the map is read.

    Returns ``image_index``, ``height``, ``width``; ``features``, per channel
    the mean over cells of max(0, value); ``logits`` of ``head``; and
    ``cams``, for every row w of ``weights`` the map ``sum_k w[k] * F[k, i]``
    over the cells i (``relu`` clips F at zero first). Repeated maps give
    repeated rows: these are far smaller than the maps, so callers remove the
    repeats from them and no map is ever shuffled.
    """
    w = np.asarray(weights, dtype=np.float64)
    head_w = np.asarray(head.weights, dtype=np.float64).T if head else None
    bias = np.asarray(head.bias, dtype=np.float64) if head else None
    doubles = pa.list_(pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                col = chunk.column("fmap")
                offsets, values = col.offsets.to_numpy(), col.values.to_numpy(zero_copy_only=False)
                features, logit, cams = [], [], []
                for i, channels in enumerate(chunk.column("channels").to_pylist()):
                    m = values[offsets[i] : offsets[i + 1]].astype(np.float64).reshape(channels, -1)
                    positive = np.maximum(m, 0.0)
                    # All sums run over a first axis, which adds in order; a BLAS product
                    # may reorder the additions and break exact ties.
                    x = np.ascontiguousarray(positive.T).sum(axis=0) / m.shape[1]
                    features.append(x)
                    logit.append((x[:, None] * head_w).sum(axis=0) + bias if head else None)
                    cams.append([(v[:, None] * (positive if relu else m)).sum(axis=0) for v in w])
                arrays = [pa.array(features, doubles), pa.array(logit, doubles), pa.array(cams, pa.list_(doubles))]
                names = ["image_index", "height", "width"]
                yield pa.RecordBatch.from_arrays([*(chunk.column(c) for c in names), *arrays], [*names, "features", "logits", "cams"])

    schema = "image_index string, height int, width int, features array<double>, logits array<double>, cams array<array<double>>"
    return fmaps.select("image_index", "channels", "height", "width", "fmap").mapInArrow(run, schema)


def _one_per_image(rows: DataFrame) -> DataFrame:
    """Maps equal in image_index are copies."""
    return rows.dropDuplicates(["image_index"])


def global_avg_pool(fmaps: DataFrame) -> DataFrame:
    """One pooled feature vector per distinct image."""
    return _one_per_image(reduced_maps(fmaps).select("image_index", "features"))


def head_scores(fmaps: DataFrame, head: Head) -> DataFrame:
    """``probs`` of every distinct image under a head."""
    return _one_per_image(reduced_maps(fmaps, head).select("image_index", F.transform("logits", sigmoid).alias("probs")))


def logits(head: Head, x: Column) -> list[Column]:
    return [dot(_vec(w), x) + F.lit(b) for w, b in zip(head.weights, head.bias)]


def head_probs(head: Head, x: Column) -> Column:
    """``p_k = sigmoid(w_k . x + b_k)`` for every finding, as a double array."""
    return F.array(*[sigmoid(z) for z in logits(head, x)])


def cam_raw(fmaps: DataFrame, head: Head) -> DataFrame:
    """Raw class activation map per distinct image and finding: no ReLU and no bias."""
    rows = _one_per_image(reduced_maps(fmaps, weights=head.weights).select("image_index", "height", "width", "cams"))
    names = F.array(*[F.lit(n) for n in head.labels])
    return rows.select("image_index", "height", "width", F.posexplode("cams").alias("label_idx", "cam")).select(
        "image_index", F.col("label_idx").cast("int").alias("label_idx"), F.get(names, F.col("label_idx")).alias("label"), "cam", "height", "width"
    )


def finding_map(fmaps: DataFrame, head: Head, label: str, relu: bool = False) -> DataFrame:
    """The raw activation map ``cam`` of one finding per distinct image."""
    rows = reduced_maps(fmaps, weights=[head.weights[label_position(head, label)]], relu=relu)
    return _one_per_image(rows.select("image_index", F.get("cams", 0).alias("cam"), "height", "width"))


def minmax_bytes(cam: Column) -> Column:
    """``floor(255 * (v - min) / (max - min))`` per cell; all zeros for a constant map.

    Pass a column reference: an expression here would be re-evaluated per cell.
    """
    lo, hi = F.array_min(cam), F.array_max(cam)
    return F.transform(cam, lambda v: F.when(hi == lo, F.lit(0)).otherwise(F.floor(F.lit(255.0) * (v - lo) / (hi - lo)).cast("int")))


def label_position(head: Head, label: str, findings: Sequence[str] = MANIFEST_FINDINGS) -> int:
    if label not in findings or label not in head.labels:
        raise ValueError(f"unknown finding {label!r}")
    return head.labels.index(label)


def cam_minmax(fmaps: DataFrame, head: Head, label: str) -> DataFrame:
    """Byte map of one finding per distinct image, scaled by its own minimum and maximum."""
    return finding_map(fmaps, head, label).select("image_index", F.lit(label).alias("label"), minmax_bytes(F.col("cam")).alias("cam"), "height", "width")


def cam_log_ratio(fmaps: DataFrame, head: Head, label: str, prior: float) -> DataFrame:
    """Per cell ``ln(sigmoid(sum_k w_k max(0, F[k]) + b) / prior)`` for one finding."""
    b = F.lit(head.bias[label_position(head, label)])
    cam = F.transform("cam", lambda z: F.log(sigmoid(z + b) / F.lit(prior)))
    return finding_map(fmaps, head, label, relu=True).select("image_index", F.lit(label).alias("label"), cam.alias("cam"), "height", "width")


def top_finding(head: Head, fmaps: DataFrame) -> DataFrame:
    """Probabilities, top finding, its softmax share and its byte map for each distinct image.

    Only the top finding's map leaves the stage that reads the feature maps.
    """
    rows = reduced_maps(fmaps, head, head.weights).select("image_index", "height", "width", F.transform("logits", sigmoid).alias("probs"), "cams")
    top = (F.array_position("probs", F.array_max("probs")) - 1).cast("int")
    picked = _one_per_image(rows.withColumn("top_idx", top).select("image_index", "height", "width", "probs", "top_idx", F.get("cams", "top_idx").alias("_raw")))
    names = F.array(*[F.lit(n) for n in head.labels])
    share = F.exp(F.array_max("probs")) / F.aggregate("probs", F.lit(0.0).cast("double"), lambda acc, v: acc + F.exp(v))
    return picked.select(
        "image_index", "probs", "top_idx", F.get(names, "top_idx").alias("top_label"), F.array_max("probs").alias("top_prob"),
        share.alias("top_softmax"), minmax_bytes(F.col("_raw")).alias("cam"), "height", "width",
    )
