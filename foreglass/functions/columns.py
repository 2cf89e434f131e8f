"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    from_json,
    lit,
    md5,
    substring,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length. It is sent to the JVM as one JSON string and constant-folded."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def seeded_hash(seed: int, *columns: ColumnOrName) -> Column:
    """Return the hex MD5 of ``seed:column:...``, for use as a reproducible random sort key."""
    parts = [as_column(column).cast("string") for column in columns]
    return md5(concat_ws(":", lit(str(seed)), *parts))


def checksum(*columns: ColumnOrName) -> Column:
    """Aggregate rows into a 16-digit hex checksum that is independent of row order and partitioning."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(28)"))
    return substring(md5(concat_ws(":", count("*"), hash_sum)), 1, 16)
