"""Model-ready example tensors of a fold, with label vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.labels import label_vector
from radiolake.operators import images as ops
from radiolake.session import read_table, scratch_dir
from radiolake.sources import sinks
from radiolake.sources.images import valid_images, with_file_name


def build_example_tensors(spark: SparkSession, data_dir: str, fold: str = "test", size: int = 224, out_dir: str | None = None) -> DataFrame:
    """Normalised 3-channel tensors ('val' chain) and label vectors of a fold's decodable images.

    Rows without a decodable image are set aside: their ``image_index`` is
    written as CSV under ``out_dir/missing``. Cohort keys are joined to the
    images before the pixel stage, so only the fold's images are transformed.
    """
    cohort = read_table(spark, data_dir, "manifest").where(F.col("fold") == F.lit(fold)).distinct()
    cohort = cohort.select("image_index", label_vector().alias("labels"))
    images = with_file_name(valid_images(read_table(spark, data_dir, "radiographs")))
    missing = cohort.join(images.select("image_index"), "image_index", "left_anti").select("image_index")
    sinks.write_csv(missing, f"{(out_dir or scratch_dir(spark, 'example-tensors')).rstrip('/')}/missing")
    joined = cohort.join(images, "image_index", "inner")
    out = ops.to_tensors(joined, ops.chain_steps("val", size), normalize=True)
    return out.select("image_index", "tensor", "shape", "labels")
