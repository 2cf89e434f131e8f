"""Helpers for selecting, filtering, reshaping and unioning DataFrames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from foreglass.functions.columns import constant_array, quoted


def select_by_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``, in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def filter_status(df: DataFrame, column: str, status: str) -> DataFrame:
    """Keep the rows where ``column`` equals ``status``."""
    return df.filter(col(column) == status)


def time_slice(
    df: DataFrame, column: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Filter rows to a date range. Both bounds are inclusive and optional."""
    if start is not None:
        df = df.filter(col(column) >= lit(start.isoformat()))
    if end is not None:
        df = df.filter(col(column) <= lit(end.isoformat()))
    return df


def missing_value_conditions(
    df: DataFrame, columns: Sequence[str], empty_is_missing: bool = True
) -> dict[str, str]:
    """Build a SQL condition for each column that matches null, NaN and, optionally, empty strings."""
    dtypes = dict(df.dtypes)
    conditions = {}
    for name in columns:
        conditions[name] = f"{quoted(name)} IS NULL"
        if dtypes[name] in ("double", "float"):
            conditions[name] += f" OR isnan({quoted(name)})"
        elif dtypes[name] == "string" and empty_is_missing:
            conditions[name] += f" OR {quoted(name)} = ''"
    return conditions


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or empty string in any of ``columns`` (all columns by default)."""
    conditions = missing_value_conditions(df, columns or df.columns)
    return df.filter(
        " AND ".join(f"NOT ({condition})" for condition in conditions.values())
    )


def nans_to_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in the given numeric columns."""
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in columns}
    )


def melt_numbers(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into rows of ``id_cols``, ``column_no`` and ``value``, dropping nulls and NaNs.

    Grouping by column index is much cheaper than by name; use :func:`restore_column_names` afterwards.
    """
    values = expr(f"array({', '.join(map(quoted, columns))})")
    melted = df.select(*id_cols, posexplode(values).alias("column_no", "value"))
    return melted.filter("value IS NOT NULL AND NOT isnan(value)")


def restore_column_names(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Replace the ``column_no`` index from :func:`melt_numbers` with the original column name, in ``output_col``."""
    with_names = df.withColumn(
        "column_no", constant_array(columns, "string")[col("column_no")]
    )
    return with_names.withColumnRenamed("column_no", output_col)


def harmonise_source(
    df: DataFrame, column_mapping: Mapping[str, str], **tags: str
) -> DataFrame:
    """Rename a source's columns to the common schema and add literal columns identifying the source."""
    return df.withColumnsRenamed(dict(column_mapping)).withColumns(
        {name: lit(tag) for name, tag in tags.items()}
    )


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
