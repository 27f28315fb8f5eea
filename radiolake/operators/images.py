"""Image operators: fused per-image NumPy steps inside one Arrow-batched Python stage.

Relational work (filters, joins, numbering) stays in the JVM. Pixel work runs
in ``mapInArrow``: each stage receives Arrow batches, cut into small chunks so
wide outputs (tensors are twelve times larger than gray bytes) stay bounded,
and applies every step of a chain to one image before moving to the next.
Columns other than the pixel fields pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radiolake.operators import codecs, pixels

IMAGE_FIELDS = ["height", "width", "n_channels", "mode", "data"]
CHUNK_ROWS = 32
MODE_BY_CHANNELS = {1: 0, 3: 16, 4: 24}

RowFn = Callable[[dict], list[dict]]


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    return {
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.DoubleType: pa.float64(),
        T.FloatType: pa.float32(),
        T.BinaryType: pa.binary(),
        T.StringType: pa.string(),
        T.BooleanType: pa.bool_(),
    }[type(dt)]


def _column(values: list, dt: T.DataType) -> pa.Array:
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, (T.FloatType, T.DoubleType)):
        np_type = np.float32 if isinstance(dt.elementType, T.FloatType) else np.float64
        arrays = [np.asarray(v, dtype=np_type).reshape(-1) for v in values]
        offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
        if arrays:
            offsets[1:] = np.cumsum([a.size for a in arrays])
        flat = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np_type)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
    return pa.array(values, type=_arrow_type(dt))


def _has_shuffle(df: DataFrame) -> bool | None:
    """Whether the prepared physical plan has an exchange; None when the plan cannot be read.

    Reading the plan runs nothing. Sessions without a JVM handle (Spark
    Connect) cannot be asked, and their inputs are left as they are.
    """
    try:
        return "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    except AttributeError:
        return None


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before a Python stage when a scan gives fewer partitions.

    A small table stored as one row group scans as one partition, which would
    run all pixel work in one task. Inputs that come out of a shuffle, and
    large scans, already have enough partitions and pass through unchanged.
    Only shuffle-free plans are asked for their partition count: for those
    the question starts no job.
    """
    if _has_shuffle(df) is not False:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def map_rows(df: DataFrame, fn: RowFn, inputs: Sequence[str], outputs: Sequence[T.StructField], drop: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to every row inside Arrow batches.

    ``fn`` gets a dict of the ``inputs`` columns and returns zero or more dicts
    of the ``outputs`` columns; the other columns (minus ``drop``) are copied
    to each output row of their input row.
    """
    out_names = [f.name for f in outputs]
    keep = [c for c in df.columns if c not in drop and c not in out_names]
    schema = T.StructType([df.schema[c] for c in keep] + list(outputs))
    inputs = list(inputs)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                chunk = batch.slice(start, CHUNK_ROWS)
                cols = {c: chunk.column(c).to_pylist() for c in inputs}
                take: list[int] = []
                produced: dict[str, list] = {n: [] for n in out_names}
                for i in range(chunk.num_rows):
                    for out in fn({c: cols[c][i] for c in inputs}):
                        take.append(i)
                        for n in out_names:
                            produced[n].append(out[n])
                idx = pa.array(take, type=pa.int64())
                arrays = [chunk.column(c).take(idx) for c in keep]
                arrays += [_column(produced[f.name], f.dataType) for f in outputs]
                yield pa.RecordBatch.from_arrays(arrays, names=keep + out_names)

    return spread(df).mapInArrow(run, schema)


def _raster(row: dict) -> np.ndarray:
    return pixels.as_raster(row["data"], row["height"], row["width"], row["n_channels"])


IMAGE_OUT = [
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
]


def _image_row(img: np.ndarray) -> dict:
    img = np.ascontiguousarray(img)
    h, w, c = img.shape
    return {"height": h, "width": w, "n_channels": c, "mode": MODE_BY_CHANNELS.get(c, -1), "data": img.tobytes()}


Step = Callable[[np.ndarray, dict], np.ndarray | None]


def map_images(df: DataFrame, steps: Sequence[Step], extra_inputs: Sequence[str] = ()) -> DataFrame:
    """Apply a chain of raster steps in one stage; a step returning None drops the row."""

    def fn(row):
        img = _raster(row)
        for step in steps:
            img = step(img, row)
            if img is None:
                return []
        return [_image_row(img)]

    return map_rows(df, fn, ["height", "width", "n_channels", "data", *extra_inputs], IMAGE_OUT, drop=["mode"])


def gray_step(img, row):
    return pixels.to_gray(img)


def bgr_step(img, row):
    return pixels.to_bgr(img)


def hflip_step(img, row):
    return pixels.hflip(img)


def random_hflip_step(img, row):
    return pixels.hflip(img) if row["flipped"] else img


def resize_step(width: int, height: int, antialias: bool) -> Step:
    return lambda img, row: pixels.resample(img, width, height, antialias)


def short_side_step(size: int) -> Step:
    return lambda img, row: pixels.scale_short_side(img, size)


def crop_step(size: int) -> Step:
    return lambda img, row: pixels.center_crop(img, size)


def flip_flag(seed: int, epoch, key: str = "origin"):
    """Seeded coin per image and epoch: true with probability one half."""
    e = F.col(epoch) if isinstance(epoch, str) else F.lit(epoch)
    return F.pmod(F.xxhash64(F.lit(seed), e, F.lit("hflip"), F.col(key)), F.lit(2)) == 1


def to_gray(images: DataFrame) -> DataFrame:
    """8-bit gray rasters, honouring the channel count."""
    return map_images(images, [gray_step])


def to_rgb(images: DataFrame) -> DataFrame:
    """Three channels in stored B, G, R order (mode 16)."""
    return map_images(images, [bgr_step])


def hflip(images: DataFrame) -> DataFrame:
    """Mirror left to right without loss."""
    return map_images(images, [hflip_step])


def random_hflip(images: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Mirror each image with probability one half per seed, epoch and origin; adds ``flipped``."""
    flagged = images.withColumn("epoch", F.lit(epoch)).withColumn("flipped", flip_flag(seed, epoch))
    return map_images(flagged, [random_hflip_step], ["flipped"])


def resize(images: DataFrame, width: int = 224, height: int = 224, antialias: bool = False) -> DataFrame:
    """Bilinear resize to an exact size, ignoring the aspect ratio."""
    return map_images(images, [resize_step(width, height, antialias)])


def scale_short_side(images: DataFrame, size: int = 224) -> DataFrame:
    """Antialiased scaling of the short side to ``size``, keeping the aspect ratio."""
    return map_images(images, [short_side_step(size)])


def center_crop(images: DataFrame, size: int = 224) -> DataFrame:
    """The central square of side ``size``; images with a shorter side drop. Adds left and top."""
    staged = images.withColumn("left", F.bround((F.col("width") - size) / 2).cast("int")).withColumn(
        "top", F.bround((F.col("height") - size) / 2).cast("int")
    ).where((F.col("width") >= size) & (F.col("height") >= size))
    return map_images(staged, [crop_step(size)])


TENSOR_OUT = [T.StructField("tensor", T.ArrayType(T.FloatType())), T.StructField("shape", T.ArrayType(T.IntegerType()))]

PRESETS = ("val", "train", "cam", "none")


def chain_steps(preset: str, size: int) -> list[Step]:
    """Raster steps of a transform preset, after the conversion to three channels.

    'val': scale the short side, crop the centre. 'train': a seeded mirror,
    then 'val'. 'cam': antialiased resize to a square. 'none': no raster step.
    """
    if preset == "val":
        return [bgr_step, short_side_step(size), crop_step(size)]
    if preset == "train":
        return [bgr_step, random_hflip_step, short_side_step(size), crop_step(size)]
    if preset == "cam":
        return [bgr_step, resize_step(size, size, True)]
    if preset == "none":
        return [bgr_step]
    raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")


def to_tensors(images: DataFrame, steps: Sequence[Step], normalize: bool = True, extra_inputs: Sequence[str] = ()) -> DataFrame:
    """Run raster steps, then make a channel-major R, G, B float tensor (normalised or in [0, 1]).

    All steps run fused in one Python stage; pixel columns are replaced by
    ``tensor`` and ``shape``.
    """

    def fn(row):
        img = _raster(row)
        for step in steps:
            img = step(img, row)
            if img is None:
                return []
        t = pixels.to_normalized_tensor(img) if normalize else pixels.to_tensor(img).astype(np.float32)
        return [{"tensor": t, "shape": list(t.shape)}]

    return map_rows(images, fn, ["height", "width", "n_channels", "data", *extra_inputs], TENSOR_OUT, drop=IMAGE_FIELDS)


def transform_chain(images: DataFrame, preset: str = "val", size: int = 224, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Model-ready normalised tensors from a preset chain, in one pass."""
    extra: list[str] = []
    if preset == "train":
        images = images.withColumn("flipped", flip_flag(seed, epoch))
        extra = ["flipped"]
    out = to_tensors(images, chain_steps(preset, size), True, extra)
    return out.drop("flipped") if preset == "train" else out


def encode_jpeg(images: DataFrame, quality: int = 90) -> DataFrame:
    """Baseline JPEG of every gray image in column ``jpeg``; pixel columns other than size drop."""

    def fn(row):
        img = _raster(row)
        return [{"jpeg": codecs.encode_jpeg_gray(pixels.to_gray(img), quality)}]

    return map_rows(images, fn, ["height", "width", "n_channels", "data"], [T.StructField("jpeg", T.BinaryType())], drop=["n_channels", "mode", "data"])


def mirrored_pairs(images: DataFrame, quality: int | None = None, steps: Sequence[Step] = ()) -> DataFrame:
    """Two rows per image: variant 0 as it is and variant 1 mirrored.

    ``steps`` run first, in the same stage (for example gray and resize). With
    ``quality`` each row has a gray ``jpeg`` in place of the pixel columns, so
    pixels never leave the stage.
    """
    variant = T.StructField("variant", T.IntegerType())
    outputs = [variant, *IMAGE_OUT] if quality is None else [variant, T.StructField("jpeg", T.BinaryType())]

    def fn(row):
        img = _raster(row)
        for step in steps:
            img = step(img, row)
        pair = (img, pixels.hflip(img))
        if quality is None:
            return [{"variant": k, **_image_row(raster)} for k, raster in enumerate(pair)]
        return [{"variant": k, "jpeg": codecs.encode_jpeg_gray(pixels.to_gray(raster), quality)} for k, raster in enumerate(pair)]

    return map_rows(images, fn, ["height", "width", "n_channels", "data"], outputs, drop=["mode"] if quality is None else IMAGE_FIELDS)


def signed_text_lines(df: DataFrame, id_col: str, bytes_col: str) -> DataFrame:
    """One text line per row: the id, a space, then every byte as a signed decimal, space-separated.

    Whole JPEG files run to thousands of bytes, so the rendering is done with
    NumPy on Arrow batches rather than by splitting hex text in the JVM.
    """

    def fn(row):
        return [{"value": str(row[id_col]) + (pixels.signed_text(row[bytes_col]) or " ")}]

    out = map_rows(df.select(id_col, bytes_col), fn, [id_col, bytes_col], [T.StructField("value", T.StringType())])
    return out.select("value")
