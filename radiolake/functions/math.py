"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(z: Column) -> Column:
    """Logistic function 1 / (1 + exp(-z))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def floored_log(p: Column, floor: float = -100.0) -> Column:
    """ln(p) floored at ``floor``; ln(0) gives the floor, NaN stays NaN."""
    return F.when(p <= 0, F.lit(floor)).otherwise(F.greatest(F.log(p), F.lit(floor)))


def is_missing(v: Column) -> Column:
    """Null or NaN."""
    return v.isNull() | F.isnan(v)
