import time
from pathlib import Path

from pyspark.sql import functions as F

from radiolake.llm.storage import stored


def _shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for f in Path(folder).rglob("shuffle_*.data")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = stored(spark.range(10_000).groupBy((F.col("id") % 1000).alias("k")).count(), "counts")
    until = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert counts.count() == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
