"""Repeated rows, repeated runs and odd text, on small rows made up for the tests."""

import pytest
from pyspark.errors import PySparkException

from radiolake.operators.cohort import attach_images, sample_exact_n
from radiolake.sources import sinks


def test_copies_are_drawn_independently(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "x string").cache()
    draws = [[r.x for r in sample_exact_n(rows, 2, seed).collect()] for seed in range(60)]
    assert all(len(d) == 2 for d in draws)
    # Both copies together: one draw in six.
    assert 2 <= sum(d == ["a", "a"] for d in draws) <= 20


def test_csv_keeps_outer_spaces_quotes_and_nulls(spark, tmp_path):
    rows = [(" 1.0", 'say "x"', None), ("1.0 ", "a,b", "-1")]
    sinks.write_single_csv(spark.createDataFrame(rows, "a string, b string, c string"), f"{tmp_path}/out")
    assert sorted(map(tuple, sinks.read_csv_text(spark, f"{tmp_path}/out").collect())) == sorted(rows)


def test_missing_image_fails_under_count(spark):
    cohort = spark.createDataFrame([("x.png",)], "image_index string")
    images = spark.createDataFrame([("y.png", "file:/y.png")], "image_index string, origin string")
    with pytest.raises(PySparkException):
        attach_images(cohort, images, "error").count()
