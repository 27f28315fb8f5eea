"""Study label rows and the fold manifest."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.findings import MANIFEST_FINDINGS, PATH_MARKER, STUDY_LABEL_COLUMNS


def _snake(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_study_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a study label CSV with a header as text columns bound by name.

    Header names are matched after normalisation (``Frontal/Lateral`` becomes
    ``frontal_lateral``); an explicit CSV schema would bind by position instead.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    by_name = {_snake(c): c for c in raw.columns}
    missing = [c for c in STUDY_LABEL_COLUMNS if c not in by_name]
    if missing:
        raise ValueError(f"study label file lacks columns: {missing}")
    return raw.select(*[F.col(f"`{by_name[c]}`").cast("string").alias(c) for c in STUDY_LABEL_COLUMNS])


def check_path_marker(labels: DataFrame, marker: str = PATH_MARKER) -> None:
    """Fail when any label path lacks the folder marker (one pass over the path column)."""
    bad = labels.select(F.count_if(F.instr("path", marker) == 0).alias("n")).first()["n"]
    if bad:
        raise ValueError(f"{bad} label paths lack the marker '{marker}'")


def scan_study_labels(labels: DataFrame, marker: str = PATH_MARKER) -> DataFrame:
    """The 19 study label columns by name, unchanged, after validating every path."""
    selected = labels.select(*STUDY_LABEL_COLUMNS)
    check_path_marker(selected, marker)
    return selected


def read_manifest_csv(spark: SparkSession, path: str, findings=MANIFEST_FINDINGS) -> DataFrame:
    """Read a manifest CSV: text columns from the header, findings converted to doubles.

    No inference pass is made; unreadable finding cells become null.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    renamed = raw.select(*[F.col(f"`{c}`").alias(_snake(c)) for c in raw.columns])
    return renamed.select(
        *[F.col(c) for c in renamed.columns if c not in findings],
        *[F.expr(f"try_cast({f} AS double)").alias(f) for f in findings],
    )


def scan_manifest(manifest: DataFrame, findings=MANIFEST_FINDINGS) -> DataFrame:
    """Every manifest row with its findings as an ordered double vector and a missing count."""
    values = [F.col(f).cast("double") for f in findings]
    missing = sum((F.when(v.isNull() | F.isnan(v), 1).otherwise(0) for v in values), F.lit(0))
    return manifest.select(
        "image_index",
        "fold",
        "patient_id",
        F.array(*values).alias("findings"),
        missing.cast("int").alias("n_missing"),
    )
