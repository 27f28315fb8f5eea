"""Feature-map extraction: a user-supplied backbone applied to tensor batches on the executors.

The backbone is a factory returning a function from a float32 batch
``(B, 3, S, S)`` to feature maps ``(B, C, h, w)``; it is built once per Python
worker by ``predict_batch_udf`` and fed Arrow batches of fixed size. An ONNX
file can serve as the backbone through onnxruntime. ``relu`` chooses whether
the maps are clipped at zero, as the two activation-map variants need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BackboneFactory = Callable[[], Callable[[np.ndarray], np.ndarray]]


def block_mean_backbone(block: int = 32) -> BackboneFactory:
    """A parameter-free stand-in: the mean of every ``block`` x ``block`` tile per channel."""

    def make():
        def run(batch: np.ndarray) -> np.ndarray:
            b, c, h, w = batch.shape
            return batch.reshape(b, c, h // block, block, w // block, block).mean(axis=(3, 5))

        return run

    return make


def onnx_backbone(model_path: str, input_name: str | None = None) -> BackboneFactory:
    """A backbone read from an ONNX file, run with onnxruntime on the CPU of each executor."""

    def make():
        import onnxruntime as ort

        session = ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])
        name = input_name or session.get_inputs()[0].name

        def run(batch: np.ndarray) -> np.ndarray:
            return np.asarray(session.run(None, {name: batch.astype(np.float32)})[0])

        return run

    return make


def extract_feature_maps(
    tensors: DataFrame,
    backbone: BackboneFactory,
    size: int,
    out_shape: tuple[int, int, int],
    relu: bool = False,
    batch_size: int = 16,
) -> DataFrame:
    """Replace ``tensor`` (3 x size x size, channel-major) by the backbone's flat map ``fmap``.

    Adds ``channels``, ``height`` and ``width`` from ``out_shape``.
    """
    from pyspark.ml.functions import predict_batch_udf

    channels, height, width = out_shape

    def make():
        run = backbone()

        def predict(batch: np.ndarray) -> np.ndarray:
            maps = run(batch.reshape(-1, 3, size, size).astype(np.float32))
            if relu:
                maps = np.maximum(maps, 0)
            return maps.reshape(maps.shape[0], -1).astype(np.float32)

        return predict

    udf = predict_batch_udf(
        make, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size, input_tensor_shapes=[[3 * size * size]]
    )
    return tensors.select(
        *[c for c in tensors.columns if c not in ("tensor", "shape")],
        F.lit(channels).alias("channels"),
        F.lit(height).alias("height"),
        F.lit(width).alias("width"),
        udf(F.col("tensor")).alias("fmap"),
    )


def images_to_feature_maps(
    images: DataFrame,
    steps,
    size: int,
    backbone: BackboneFactory,
    out_shape: tuple[int, int, int],
    relu: bool = False,
    extra_inputs: Sequence[str] = (),
) -> DataFrame:
    """Transform chain, tensor, normalisation and backbone fused in one Python stage.

    Tensors never leave the worker: each chunk of images becomes one
    backbone batch and only the flat maps are returned. Pixel columns are
    replaced by ``channels``, ``height``, ``width`` and ``fmap``. The steps see
    the columns ``extra_inputs`` of each row.
    """
    import pyarrow as pa

    from radiolake.operators import images as ops
    from radiolake.operators import pixels

    channels, height, width = out_shape
    keep = [c for c in images.columns if c not in ops.IMAGE_FIELDS]
    schema = T.StructType(
        [images.schema[c] for c in keep]
        + [
            T.StructField("channels", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("fmap", T.ArrayType(T.FloatType())),
        ]
    )

    def run(batches):
        model = backbone()
        for batch in batches:
            for start in range(0, batch.num_rows, ops.CHUNK_ROWS):
                chunk = batch.slice(start, ops.CHUNK_ROWS)
                cols = {c: chunk.column(c).to_pylist() for c in ("height", "width", "n_channels", "data", *extra_inputs)}
                take, tensors = [], []
                for i in range(chunk.num_rows):
                    img = pixels.as_raster(cols["data"][i], cols["height"][i], cols["width"][i], cols["n_channels"][i])
                    row = {c: cols[c][i] for c in extra_inputs}
                    for step in steps:
                        img = step(img, row)
                        if img is None:
                            break
                    if img is None:
                        continue
                    take.append(i)
                    tensors.append(pixels.to_normalized_tensor(img))
                if not take:
                    continue
                maps = model(np.stack(tensors))
                if relu:
                    maps = np.maximum(maps, 0)
                flat = maps.reshape(len(take), -1).astype(np.float32)
                idx = pa.array(take, type=pa.int64())
                n = len(take)
                arrays = [chunk.column(c).take(idx) for c in keep] + [
                    pa.array([channels] * n, pa.int32()),
                    pa.array([height] * n, pa.int32()),
                    pa.array([width] * n, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.reshape(-1))),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=keep + ["channels", "height", "width", "fmap"])

    return ops.spread(images).mapInArrow(run, schema)
