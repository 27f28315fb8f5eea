"""What the physical plans of large jobs must not do."""

import numpy as np
from pyspark.sql import functions as F
from radiolake.operators import images as ops
from radiolake.operators.cohort import sample_exact_n
from radiolake.plans import  runs
from radiolake.session import read_table
from radiolake.sources.images import valid_images


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pixels_of_encoded_pairs_stay_in_their_task(spark, sf0001):
    images = valid_images(read_table(spark, sf0001, "radiographs"))
    assert ops.mirrored_pairs(images, quality=90).columns == ["origin", "variant", "jpeg"]


def test_run_reports_read_the_log_once_or_twice(spark, sf0001):
    for report in (runs.early_stop, runs.run_summary):
        assert 1 <= plan(report(spark, sf0001)).count("FileScan parquet") <= 2


def test_sampling_sorts_one_range_of_the_hash(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 7).alias("x"))
    sample = sample_exact_n(rows, 5_000, 1)
    text = plan(sample)
    assert text.count("TakeOrderedAndProject") == 1 and "rangepartitioning" not in text
    ids = [r.id for r in sample.collect()]
    assert len(ids) == len(set(ids)) == 5_000
