"""Data-quality metrics. Each uses partial aggregation to reduce the data before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    posexplode,
    row_number,
    try_divide,
    var_samp,
    when,
)

from foreglass.functions.columns import quoted
from foreglass.functions.temporal import seconds_between
from foreglass.operators.selection import (
    melt_numbers,
    missing_value_conditions,
    restore_column_names,
)
from foreglass.sources.files import UNNAMED_COLUMN

# The percentage of missing values above which a column falls into each tier.
DROP_ABOVE, HIGH_ABOVE, LOW_ABOVE = 99, 20, 0

# A class with less than this fraction of the rows is too rare to learn without class weights.
RARE_SHARE = 0.01

# Column names that an exported row index gets when the CSV is read back.
EXPORTED_INDEX_NAMES = ("Unnamed: 0", UNNAMED_COLUMN)


def exceeds_percent(count: Column, total: Column, percent: int) -> Column:
    """Check whether ``100 * count / total``, rounded half to even to two decimals, exceeds ``percent``.

    Uses integer arithmetic, so the comparison is exact.
    """
    return 20_000 * count > (200 * percent + 1) * total


def missing_tier(n_missing: Column, n_rows: Column) -> Column:
    """Classify the missing-value rate as 'drop', 'high', 'low' or 'none'."""
    return (
        when(exceeds_percent(n_missing, n_rows, DROP_ABOVE), "drop")
        .when(exceeds_percent(n_missing, n_rows, HIGH_ABOVE), "high")
        .when(exceeds_percent(n_missing, n_rows, LOW_ABOVE), "low")
        .otherwise("none")
    )


def missing_aggregates(
    df: DataFrame, columns: Sequence[str], empty_is_missing: bool = False
) -> list[Column]:
    """Build the aggregates ``n_rows`` and ``missing``, an array of missing-value counts per column."""
    conditions = missing_value_conditions(df, columns, empty_is_missing).values()
    counts = expr(
        f"array({', '.join(f'count(if({condition}, 1, NULL))' for condition in conditions)})"
    )
    return [F.count("*").alias("n_rows"), counts.alias("missing")]


def missing_counts(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    empty_is_missing: bool = False,
) -> DataFrame:
    """Return one row per key with the :func:`missing_aggregates`."""
    return df.groupBy(*keys).agg(*missing_aggregates(df, columns, empty_is_missing))


def profile_from_counts(
    counts_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Explode :func:`missing_counts` into one row per key and column, with the missing percentage and tier."""
    exploded_df = counts_df.select(
        *keys, "n_rows", posexplode("missing").alias("column_no", "n_missing")
    )
    return restore_column_names(exploded_df, columns, "column_name").select(
        *keys,
        "column_name",
        "n_rows",
        "n_missing",
        try_divide(100 * col("n_missing"), col("n_rows")).alias("missing_pct"),
        missing_tier(col("n_missing"), col("n_rows")).alias("tier"),
    )


def null_profile(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    empty_is_missing: bool = False,
) -> DataFrame:
    """Return the missing-value count, percentage and tier for each key and column."""
    return profile_from_counts(
        missing_counts(df, keys, columns, empty_is_missing), keys, columns
    )


def find_exported_index_columns(df: DataFrame) -> list[str]:
    """Return the row index columns left over from a previous export."""
    return [name for name in df.columns if name in EXPORTED_INDEX_NAMES]


def duplicate_count(
    df: DataFrame, keys: Sequence[str], identity: Sequence[str] | None = None
) -> DataFrame:
    """Count rows (``n_rows``) and duplicates beyond the first occurrence (``n_repeats``) per key.

    Rows are compared on all columns, unless ``identity`` names columns known to identify a row. Nulls compare as equal.
    """
    compare_cols = [quoted(name) for name in identity or df.columns if name not in keys]
    counts_df = df.groupBy(*keys, *compare_cols).agg(F.count("*").alias("_copies"))
    n_rows = coalesce(F.sum("_copies"), lit(0))
    return counts_df.groupBy(*keys).agg(
        n_rows.alias("n_rows"), (n_rows - F.count("*")).alias("n_repeats")
    )


def continuity_gap(time_col: str, step_seconds: int = 60) -> list[Column]:
    """Build the aggregates ``expected_rows``, for a complete time series, and ``gap``, expected minus actual rows.

    Duplicate rows can mask a gap.
    """
    expected_rows = (
        floor(seconds_between(F.min(time_col), F.max(time_col)) / step_seconds) + 1
    )
    return [
        expected_rows.alias("expected_rows"),
        (expected_rows - F.count("*")).alias("gap"),
    ]


def distinct_values(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return each distinct value of a column, including null, with its row count ``n_rows``."""
    return df.groupBy(*keys, column).agg(F.count("*").alias("n_rows"))


def class_distribution(
    df: DataFrame, label_col: str, keys: Sequence[str] = (), of_all_rows: bool = False
) -> DataFrame:
    """Return ``n_rows``, ``row_share`` and ``is_rare`` for each non-null class.

    ``row_share`` is relative to the labelled rows, or to all rows if ``of_all_rows`` is set.
    """
    is_labelled = col(label_col).isNotNull()
    counts_df = distinct_values(
        df if of_all_rows else df.filter(is_labelled), label_col, keys
    )
    shares_df = counts_df.withColumn(
        "row_share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*keys))
    )
    return shares_df.filter(is_labelled).withColumn(
        "is_rare", col("row_share") < RARE_SHARE
    )


def top_variance_columns(
    df: DataFrame, columns: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` columns by sample variance, ranked from 1, with ties broken by name."""
    # The melted values are aggregated before the shuffle. One aggregate per column is too wide for codegen, and slower.
    variances_df = (
        melt_numbers(df, [], columns)
        .groupBy("column_no")
        .agg(var_samp("value").alias("sample_variance"), F.count("*").alias("n_values"))
        .filter("n_values >= 2")
    )
    sort_order = [desc("sample_variance"), col("column_name")]
    top_df = (
        restore_column_names(variances_df, columns, "column_name")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*"
    )
