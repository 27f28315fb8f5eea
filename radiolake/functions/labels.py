"""Finding values as integers and truth flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiolake.findings import MANIFEST_FINDINGS


def _positive(value: Column) -> Column:
    # NaN compares above every number in Spark, so it is excluded explicitly.
    return (value > 0) & ~F.isnan(value)


def finding_value_int(value: Column) -> Column:
    """Integer part of a finding when above 0, else 0; null and NaN give 0."""
    return F.when(_positive(value), F.floor(value).cast("int")).otherwise(F.lit(0))


def finding_truth(value: Column) -> Column:
    """1 when a finding is above 0, else 0; null and NaN give 0."""
    return F.when(_positive(value), F.lit(1)).otherwise(F.lit(0))


def label_vector(findings: Sequence[str] = MANIFEST_FINDINGS) -> Column:
    """Ordered integer vector of the findings; entry k belongs to finding k."""
    return F.array(*[finding_value_int(F.col(f).cast("double")) for f in findings])


def n_positive(labels: Column) -> Column:
    """How many entries of a label vector are above 0."""
    return F.size(F.filter(labels, lambda v: v > 0))


def finding_number(text: Column) -> Column:
    """The number that a finding's text stands for, outer white space ignored; null for any other text."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), trimmed.try_cast("double"))
