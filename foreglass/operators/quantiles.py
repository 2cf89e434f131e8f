"""Distributed percentiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's distinct values in one task. This module instead counts the values,
computes cumulative counts in value order block by block, and derives each value's percentiles from its rank range.

For ungrouped columns, a quantile sketch first brackets each percentile. Only values inside a bracket are counted
individually; each interval between two brackets is collapsed into a single count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    max_by,
    min_by,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from foreglass.functions.columns import constant_array
from foreglass.operators.joins import lookup_join
from foreglass.operators.ordered import OrderedRows
from foreglass.operators.selection import melt_numbers, restore_column_names
from foreglass.runtime import materialise
from foreglass.sources.files import create_small_dataframe

PERCENTS = range(1, 100)
IQR_MULTIPLIER = 1.5

# At this sketch size, a rank error of 0.1% is about nine standard deviations.
SKETCH_SIZE = 10_000
SKETCHES_PER_MERGE = 1000

# A bracket extends BRACKET_MARGIN / sketch size in rank on each side, which is over five standard deviations.
BRACKET_MARGIN = 6

Bracket = tuple[float, float]
UNBOUNDED_BRACKETS = [(-math.inf, math.inf)]
GRID_SCHEMA = "column_name string, pct_no int, pct_value double, n_values bigint"


def value_counts(
    df: DataFrame, keys: Sequence[str], value: str = "value", **tallies: Column
) -> DataFrame:
    """Materialise one row per key and distinct ``value``, with its count ``n`` and the aggregates in ``tallies``."""
    grouped = df.groupBy(*keys, col(value).alias("value"))
    return materialise(
        grouped.agg(
            count("*").alias("n"), *[expr.alias(name) for name, expr in tallies.items()]
        )
    )


def percentiles_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = PERCENTS,
    tallies: Sequence[str] = (),
) -> DataFrame:
    """Compute exact percentiles (1 to 99) from a :func:`value_counts` table, using linear interpolation.

    Returns ``keys``, ``pct_no`` and ``pct_value``. For ``n`` and each of ``tallies``, also adds ``<name>_total`` and
    the subtotals strictly below and above the percentile, ``<name>_below`` and ``<name>_above``.
    """
    count_cols = ["n", *tallies]
    cumulative_df = (
        OrderedRows.of(counts_df, keys, ["value"])
        .with_running_sums(**{f"{name}_through": name for name in count_cols})
        .with_totals(**{f"{name}_total": name for name in count_cols})
        .with_next_value("next_value", "value")
        .only_near_percentiles("n", percentiles)
        .rows
    )

    # Percentile k is at position k * (n_total - 1) / 100; a value covers the positions [n_through - n, n_through).
    span = "greatest(n_total - 1, 1)"
    first_pct = F.expr(f"int((100 * (n_through - n) + {span} - 1) div {span})")
    last_pct = F.expr(f"int((100 * n_through - 1) div {span})")
    matched_df = cumulative_df.filter(first_pct <= last_pct).withColumn(
        "pct_no", explode(sequence(first_pct, last_pct))
    )

    offset_pct = col("pct_no") * (col("n_total") - 1) - 100 * (col("n_through") - 1)
    interpolated = col("value") + (col("next_value") - col("value")) * (
        offset_pct / 100
    )
    count_exprs = []
    for name in count_cols:
        cumulative = col(f"{name}_through")
        total = col(f"{name}_total")
        below = when(offset_pct > 0, cumulative).otherwise(cumulative - col(name))
        count_exprs += [
            total,
            below.alias(f"{name}_below"),
            (total - cumulative).alias(f"{name}_above"),
        ]
    value = when(offset_pct > 0, interpolated).otherwise(col("value"))
    return matched_df.filter(col("pct_no").isin(list(percentiles))).select(
        *keys, "pct_no", value.alias("pct_value"), *count_exprs
    )


def percentile_grid(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute each column's exact percentiles as ``column_name``, ``pct_no``, ``pct_value`` and ``n_values``.

    Takes two passes, and shuffles about an eighth of the distinct values for all 99 percentiles, or about 1% for one.
    The sketches are only an optimisation: a column with a percentile outside its brackets is recounted without them.
    """
    brackets = sketched_brackets(df, columns, percentiles)
    grid_rows = _select(df, columns, percentiles, brackets)
    retry_cols = sorted(
        {
            name
            for name, _, value, _ in grid_rows
            if not _is_in_brackets(value, brackets[columns.index(name)])
        }
    )
    if retry_cols:
        grid_rows = [row for row in grid_rows if row[0] not in retry_cols]
        grid_rows += _select(
            df, retry_cols, percentiles, [UNBOUNDED_BRACKETS] * len(retry_cols)
        )
    return create_small_dataframe(df.sparkSession, grid_rows, GRID_SCHEMA)


def sketched_brackets(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> list[list[Bracket]]:
    """Return ascending (low, high) value pairs per column that contain the percentiles with high probability.

    Larger sketches give tighter brackets but must be shuffled too. The total shuffle is smallest when the sketch size
    grows with the square root of the number of brackets. A column with no more values than the sketch size gets a
    single unbounded bracket.
    """
    size = round(SKETCH_SIZE * math.sqrt(len(percentiles) / 100))
    ranks = [
        pct / 100 + sign * BRACKET_MARGIN / size
        for pct in sorted(percentiles)
        for sign in (-1, 1)
    ]
    brackets = [UNBOUNDED_BRACKETS] * len(columns)
    for column_no, values, n_values in _sketch_quantiles(
        df, columns, ranks, size
    ).collect():
        if n_values > size:
            brackets[column_no] = list(zip(values[::2], values[1::2]))
    return brackets


def bracketed_counts(
    df: DataFrame, columns: Sequence[str], brackets: Sequence[Sequence[Bracket]]
) -> DataFrame:
    """Compute :func:`value_counts` per ``column_no``, collapsing the values between two brackets to their minimum."""
    n_bits = max(map(len, brackets)).bit_length()
    value = col("value")
    # Pad with NaN brackets, which no value reaches because Spark orders NaN above all numbers.
    padded = [
        [*bounds, *[(math.nan, math.nan)] * (2**n_bits - 1 - len(bounds))]
        for bounds in brackets
    ]

    # Binary search for the number of brackets with low <= value. Each step appends one bit of it to the column index.
    binned_df = melt_numbers(df, [], columns).withColumns(
        {"value": value.cast("double"), "stretch": col("column_no")}
    )
    for bit in reversed(range(n_bits)):
        lows = constant_array(
            [
                low
                for bounds in padded
                for low, _ in bounds[2**bit - 1 :: 2 ** (bit + 1)]
            ],
            "double",
        )
        binned_df = binned_df.withColumn(
            "stretch", 2 * col("stretch") + (lows[col("stretch")] <= value).cast("int")
        )
    highs = constant_array(
        [high for bounds in padded for _, high in [(None, None), *bounds]], "double"
    )
    grouped = binned_df.groupBy(
        "column_no", "stretch", when(value <= highs[col("stretch")], value).alias("own")
    )
    counts_df = grouped.agg(F.min("value").alias("value"), count("*").alias("n"))
    return materialise(counts_df.select("column_no", "value", "n"))


def _select(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    brackets: Sequence[Sequence[Bracket]],
) -> list[tuple[str, int, float, int]]:
    grid_df = percentiles_from_counts(
        bracketed_counts(df, columns, brackets), ["column_no"], percentiles
    )
    return [
        (columns[i], *rest)
        for i, *rest in grid_df.select(
            "column_no", "pct_no", "pct_value", "n_total"
        ).collect()
    ]


def _is_in_brackets(value: float, brackets: Sequence[Bracket]) -> bool:
    return any(low <= value <= high for low, high in brackets)


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no values."""
    median_by_column = {
        row.column_name: row.pct_value
        for row in percentile_grid(df, columns, [50]).collect()
    }
    return {column: median_by_column.get(column) for column in columns}


def approx_percentile_grid(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate :func:`percentile_grid` in a single pass using KLL sketches, with a rank error below 0.1%."""
    quantiles_df = _sketch_quantiles(
        df, columns, [pct / 100 for pct in PERCENTS], SKETCH_SIZE
    )
    named_df = restore_column_names(quantiles_df, columns, "column_name")
    grid_df = named_df.select("*", posexplode("values").alias("place", "pct_value"))
    return grid_df.select(
        "column_name", (col("place") + 1).alias("pct_no"), "pct_value", "n_values"
    )


def _sketch_quantiles(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[float], size: int
) -> DataFrame:
    """Return the approximate quantile ``values`` at the given ranks (0 to 1) and ``n_values`` per ``column_no``.

    Per-partition sketches are merged in two stages, so no single task has to merge all of a column's sketches.
    """
    merge_group = (spark_partition_id() / SKETCHES_PER_MERGE).cast("int")
    sketches_df = (
        melt_numbers(df.withColumn("_bundle", merge_group), ["_bundle"], columns)
        .groupBy("column_no", "_bundle")
        .agg(kll_sketch_agg_double(col("value").cast("double"), size).alias("sketch"))
        .groupBy("column_no")
        .agg(kll_merge_agg_double("sketch", size).alias("sketch"))
    )
    values = kll_sketch_get_quantile_double(
        "sketch", F.expr(f"array({', '.join(f'{rank!r}D' for rank in ranks)})")
    )
    return sketches_df.select(
        "column_no",
        values.alias("values"),
        kll_sketch_get_n_double("sketch").alias("n_values"),
    )


def outlier_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper IQR bounds (Tukey's fences) for outlier detection."""
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


def column_outliers(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Compute the quartiles per key and column, and count the values more than ``tolerance`` beyond each IQR bound."""
    group_cols = [*keys, "column_no"]
    counts_df = value_counts(melt_numbers(df, keys, columns), group_cols)
    quartiles_df = (
        percentiles_from_counts(counts_df, group_cols, [25, 75])
        .groupBy(*group_cols)
        .agg(
            min_by("pct_value", "pct_no").alias("q1"),
            max_by("pct_value", "pct_no").alias("q3"),
        )
    )
    low, high = outlier_bounds(col("q1"), col("q3"))
    outlier_counts_df = (
        lookup_join(counts_df, quartiles_df, group_cols)
        .groupBy(*group_cols, "q1", "q3")
        .agg(
            F.sum("n").alias("n_values"),
            F.sum(when(col("value") < low - tolerance, col("n")).otherwise(0)).alias(
                "n_low"
            ),
            F.sum(when(col("value") > high + tolerance, col("n")).otherwise(0)).alias(
                "n_high"
            ),
        )
    )
    outlier_pct = 100 * (col("n_low") + col("n_high")) / col("n_values")
    return restore_column_names(outlier_counts_df, columns, "column_name").select(
        *keys,
        "column_name",
        "n_values",
        "q1",
        "q3",
        "n_low",
        "n_high",
        outlier_pct.alias("outlier_pct"),
    )
