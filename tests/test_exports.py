"""Round trips of every export, each into a fresh folder."""

import glob
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from radiolake.operators.features import Head
from radiolake.plans import  runs, scoring
from radiolake.sources.images import valid_images
from radiolake.sources.sinks import write_files


def _fresh():
    return tempfile.mkdtemp(prefix="run-")


def test_score_exports_refuse_existing_targets(spark, sf0001):
    out = _fresh()
    scoring.score_test_fold(spark, sf0001, out_dir=out).collect()
    assert glob.glob(f"{out}/predictions/part-*.csv")
    with pytest.raises(FileExistsError):
        scoring.score_test_fold(spark, sf0001, out_dir=out)


def test_fused_chain_equals_steps(spark, sf0001):
    from radiolake.plans import images

    fused = {r.origin: r.tensor for r in images.transform_chain(spark, sf0001, size=24).collect()}
    src = valid_images(spark.read.parquet(f"{sf0001}/radiographs.parquet"))
    from radiolake.operators import images as ops

    rgb = ops.to_rgb(src)
    scaled = ops.scale_short_side(rgb, 24)
    cropped = ops.center_crop(scaled, 24).drop("left", "top")
    split = {r.origin: r.tensor for r in ops.to_tensors(cropped, [], normalize=True).collect()}
    assert fused.keys() == split.keys()
    for k in fused:
        assert np.allclose(fused[k], split[k], atol=1e-6)


def test_failed_job_leaves_no_files(spark, tmp_path):
    rows = spark.range(8).select(F.concat(F.col("id").cast("string"), F.lit(".bin")).alias("name"), F.col("id").cast("string").cast("binary").alias("data"))
    bad = rows.where(F.when(F.col("name") == "5.bin", F.raise_error(F.lit("no such image")).cast("boolean")).otherwise(True))
    with pytest.raises(Exception, match="no such image"):
        write_files(bad, str(tmp_path / "out"), "name", "data")
    assert not (tmp_path / "out").exists()
    write_files(rows, str(tmp_path / "out"), "name", "data")
    assert {p.name: p.read_bytes() for p in (tmp_path / "out").glob("*.bin")} == {f"{k}.bin": str(k).encode() for k in range(8)}
    write_files(rows.where("false"), str(tmp_path / "none"), "name", "data")
    assert (tmp_path / "none").is_dir()
