"""Image tables as Spark's image source produces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.text import decoded_origin, last_segment, path_key


def read_image_folder(spark: SparkSession, glob: str, drop_invalid: bool = True) -> DataFrame:
    """Decode the image files under ``glob`` with Spark's built-in image source.

    Only 8-bit images are supported: the source keeps the low byte of 16-bit
    gray pixels. Colour bytes come in B, G, R (and alpha) order.
    """
    return spark.read.format("image").option("dropInvalid", drop_invalid).load(glob)


def image_columns(images: DataFrame) -> DataFrame:
    """Flatten the ``image`` struct into plain columns (all rows, invalid ones included)."""
    return images.select(
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"),
        F.col("image.mode").alias("mode"),
        F.col("image.data").alias("data"),
    )


def valid_images(images: DataFrame) -> DataFrame:
    """Flattened images that decoded (width above 0)."""
    return image_columns(images).where(F.col("width") > 0)


def scan_images(images: DataFrame) -> DataFrame:
    """Decodable images with their fields and byte count; undecodable files drop."""
    return valid_images(images).withColumn("n_bytes", F.octet_length("data"))


def image_fields(images: DataFrame) -> DataFrame:
    """Every image row's fields, its byte count and the path key that matches label paths.

    The key is null when the decoded origin lacks the folder marker.
    """
    flat = image_columns(images)
    return flat.select(
        "origin",
        "height",
        "width",
        "n_channels",
        "mode",
        F.octet_length("data").alias("n_bytes"),
        path_key(decoded_origin(F.col("origin")), strict=False).alias("key"),
    )


def with_file_name(images: DataFrame) -> DataFrame:
    """Add ``image_index``: the file name of the percent-decoded origin."""
    return images.withColumn("image_index", last_segment(decoded_origin(F.col("origin"))))
