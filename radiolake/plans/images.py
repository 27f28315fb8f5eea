"""Jobs over the decoded image table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.text import bytes_to_signed_text
from radiolake.operators import images as ops
from radiolake.operators.indexing import dense_index
from radiolake.session import read_table
from radiolake.sources import images as src


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.valid_images(read_table(spark, data_dir, "radiographs"))


def scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable images with their fields and byte count."""
    return src.scan_images(read_table(spark, data_dir, "radiographs"))


def image_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image row's fields and the path key matching label paths."""
    return src.image_fields(read_table(spark, data_dir, "radiographs"))


def image_to_gray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid image as an 8-bit gray raster."""
    return ops.to_gray(_valid(spark, data_dir)).select("origin", "height", "width", "n_channels", "data")


def image_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid image with three channels in stored order."""
    return ops.to_rgb(_valid(spark, data_dir)).select("origin", "height", "width", "n_channels", "mode", "data")


def image_hflip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid image mirrored left to right."""
    return ops.hflip(_valid(spark, data_dir)).select("origin", "height", "width", "n_channels", "mode", "data")


def image_random_hflip(spark: SparkSession, data_dir: str, seed: int = 42, epoch: int = 1) -> DataFrame:
    """Every valid image, mirrored with probability one half for the seed and epoch."""
    return ops.random_hflip(_valid(spark, data_dir), seed, epoch).select("origin", "epoch", "flipped", "height", "width", "data")


def image_resize(spark: SparkSession, data_dir: str, width: int = 224, height: int = 224, antialias: bool = False) -> DataFrame:
    """Gray images resized to an exact size by bilinear interpolation."""
    gray_small = ops.map_images(_valid(spark, data_dir), [ops.gray_step, ops.resize_step(width, height, antialias)])
    return gray_small.select("origin", "height", "width", "data")


def image_scale_short_side(spark: SparkSession, data_dir: str, size: int = 224) -> DataFrame:
    """Colour images with the short side scaled to ``size``."""
    out = ops.map_images(_valid(spark, data_dir), [ops.bgr_step, ops.short_side_step(size)])
    return out.select("origin", "height", "width", "data")


def image_center_crop(spark: SparkSession, data_dir: str, size: int = 24) -> DataFrame:
    """The central square of every colour image with sides of at least ``size``."""
    rgb = ops.to_rgb(_valid(spark, data_dir))
    return ops.center_crop(rgb, size).select("origin", "left", "top", "height", "width", "data")


def image_to_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel-major R, G, B floats in [0, 1] of every valid image."""
    out = ops.to_tensors(_valid(spark, data_dir), ops.chain_steps("none", 0), normalize=False)
    return out.select("origin", "tensor", "shape")


def tensor_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised channel-major tensors of every valid image."""
    out = ops.to_tensors(_valid(spark, data_dir), ops.chain_steps("none", 0), normalize=True)
    return out.select("origin", "tensor", "shape")


def transform_chain(spark: SparkSession, data_dir: str, preset: str = "val", size: int = 224, seed: int = 42, epoch: int = 1) -> DataFrame:
    """Model-ready tensors of every valid image under a preset chain."""
    return ops.transform_chain(_valid(spark, data_dir), preset, size, seed, epoch).select("origin", "tensor", "shape")


def image_encode(spark: SparkSession, data_dir: str, quality: int = 90) -> DataFrame:
    """Baseline JPEG of every gray image."""
    return ops.encode_jpeg(ops.to_gray(_valid(spark, data_dir)), quality).select("origin", "jpeg", "height", "width")


def bytes_to_text(spark: SparkSession, data_dir: str, max_bytes: int = 32) -> DataFrame:
    """The first bytes of every valid image as signed decimal text."""
    return _valid(spark, data_dir).select("origin", bytes_to_signed_text(F.col("data"), max_bytes).alias("text"))


def augment_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid image twice: as it is (variant 0) and mirrored (variant 1)."""
    return ops.mirrored_pairs(_valid(spark, data_dir)).select("origin", "variant", "height", "width", "n_channels", "data")


def dense_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free ids for every valid image and its mirror: originals by origin, then mirrors.

    Only origins are numbered (once); the mirror's id is the original's plus N.
    """
    keys = _valid(spark, data_dir).select("origin")
    numbered = dense_index(keys, ["origin"], "idx")
    n = numbered.count()
    variants = F.explode(F.array(F.lit(0), F.lit(1))).alias("variant")
    return numbered.select("origin", variants, "idx").select(
        "origin", "variant", (F.col("idx") + F.col("variant") * F.lit(n)).cast("long").alias("image_id")
    )


def extract_feature_maps(spark: SparkSession, data_dir: str, size: int = 224, block: int = 32, relu: bool = False) -> DataFrame:
    """Feature maps of every valid image: the 'cam' chain, then a backbone on tensor batches.

    Chain, tensors and backbone run fused in one Python stage. The default
    backbone is the parameter-free block-mean stand-in; pass a real one
    (callable or ONNX file) through :mod:`radiolake.operators.backbone`.
    """
    from radiolake.operators import backbone

    images = src.with_file_name(_valid(spark, data_dir)).select("image_index", *ops.IMAGE_FIELDS)
    steps = ops.chain_steps("cam", size)
    maps = backbone.images_to_feature_maps(images, steps, size, backbone.block_mean_backbone(block), (3, size // block, size // block), relu)
    return maps.select("image_index", "channels", "height", "width", "fmap")
