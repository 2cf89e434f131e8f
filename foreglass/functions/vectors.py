"""Vector operations on numeric array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with

from foreglass.functions.columns import ColumnOrName
from foreglass.functions.numeric import safe_divide


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine similarity of two arrays, or 0 if either is a zero vector."""
    return safe_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
