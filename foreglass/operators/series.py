"""Operators for daily time series with one row per key and day.

A series' length is bounded by its date range regardless of raw data volume, so each key fits in one window partition.
These operators all partition by the same keys and therefore share a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    lead,
    lit,
    percentile,
    skewness,
    sqrt,
    stddev_samp,
    try_divide,
    weekday,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from foreglass.functions.numeric import snap_to_zero
from foreglass.operators.quantiles import outlier_bounds
from foreglass.runtime import partition_for_fitting

DAY = "ds"
SERIES_KIND = "series_kind"
WEEK = 7


def to_minor_units(series: DataFrame, value_col: str) -> tuple[Column, int]:
    """Return ``value_col`` as a double, along with the scale factor applied to it.

    Decimals are converted to minor units so that sums, quartiles and IQR fences have no rounding error.
    """
    dtype = series.schema[value_col].dataType
    factor = 10 ** dtype.scale if isinstance(dtype, DecimalType) else 1
    return (col(value_col) * factor).cast("double"), factor


def fill_missing_days(
    series: DataFrame, keys: Sequence[str], zero_columns: Sequence[str]
) -> DataFrame:
    """Fill date gaps between each key's first and last day, with 0 in ``zero_columns`` and null elsewhere."""
    gap_end = coalesce(
        date_sub(lead(DAY).over(Window.partitionBy(*keys).orderBy(DAY)), 1), col(DAY)
    )
    with_gaps = series.withColumn("_gap", datediff(gap_end, DAY))
    exploded = with_gaps.withColumn("_after", expr("explode(sequence(0, _gap))"))
    fill_exprs = {
        name: when(col("_after") == 0, col(name)).otherwise(
            lit(0 if name in zero_columns else None).cast(dtype)
        )
        for name, dtype in series.dtypes
        if name not in (*keys, DAY)
    }
    return exploded.withColumns({**fill_exprs, DAY: date_add(DAY, "_after")}).drop(
        "_gap", "_after"
    )


def first_difference(keys: Sequence[str], value_col: str) -> Column:
    """Return the day-over-day difference, which is null on the first day."""
    return col(value_col) - lag(value_col).over(Window.partitionBy(*keys).orderBy(DAY))


def stack_raw_and_differenced(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Stack each series and its first difference as ``series_kind`` 'raw' and 'diff'. The first 'diff' is null."""
    with_diff = series.select(
        *keys,
        DAY,
        col(value_col).alias("raw"),
        first_difference(keys, value_col).alias("diff"),
    )
    stack_expr = expr(
        f"stack(2, 'raw', cast(raw AS {dict(with_diff.dtypes)['diff']}), 'diff', diff)"
    )
    return with_diff.select(*keys, DAY, stack_expr.alias(SERIES_KIND, value_col))


def shape_moments(value: Column) -> tuple[Column, Column]:
    """Return aggregates for bias-corrected skewness and excess kurtosis. Both are 0 for a constant series."""
    n = count(value)
    has_variance = F.min(value) < F.max(value)
    skew = skewness(value) * sqrt(n * (n - 1)) / (n - 2)
    kurtosis = ((n + 1) * F.kurtosis(value) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return when(n >= 3, when(has_variance, skew).otherwise(0.0)), when(
        n >= 4, when(has_variance, kurtosis).otherwise(0.0)
    )


def describe_series(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Summarise each series: length, zero count, mean, sample stddev, min, max, exact quartiles, skew and kurtosis."""
    minor_units, factor = to_minor_units(series, value_col)
    quartiles = percentile(minor_units, [0.25, 0.5, 0.75])
    skew, kurtosis = shape_moments(minor_units)
    return series.groupBy(*keys).agg(
        count(minor_units).alias("n_days"),
        count_if(minor_units == 0).alias("zero_days"),
        (avg(minor_units) / factor).alias(f"mean_{value_col}"),
        (stddev_samp(minor_units) / factor).alias(f"std_{value_col}"),
        (F.min(minor_units) / factor).alias(f"min_{value_col}"),
        *[(quartiles[i] / factor).alias(f"q{i + 1}") for i in range(3)],
        (F.max(minor_units) / factor).alias(f"max_{value_col}"),
        skew.alias("skew"),
        kurtosis.alias("excess_kurtosis"),
    )


def iqr_outliers(series: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each series' IQR fences and the count and percentage of days strictly outside them."""
    minor_units, factor = to_minor_units(series, value_col)
    with_quartiles = series.withColumn(
        "_quartiles",
        percentile(minor_units, [0.25, 0.75]).over(Window.partitionBy(*keys)),
    )
    lower_fence, upper_fence = outlier_bounds(
        col("_quartiles")[0], col("_quartiles")[1]
    )
    n_outliers = count_if((minor_units < lower_fence) | (minor_units > upper_fence))
    return with_quartiles.groupBy(*keys).agg(
        count(minor_units).alias("n_days"),
        (F.min(lower_fence) / factor).alias("low_fence"),
        (F.max(upper_fence) / factor).alias("high_fence"),
        n_outliers.alias("n_outliers"),
        try_divide(100 * n_outliers, count(minor_units)).alias("outlier_pct"),
    )


def weekday_profile(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each series' mean by ``weekday_no`` (Monday is 0)."""
    minor_units, factor = to_minor_units(series, value_col)
    return series.groupBy(*keys, weekday(DAY).alias("weekday_no")).agg(
        count(minor_units).alias("n_days"),
        (avg(minor_units) / factor).alias(f"mean_{value_col}"),
    )


def seasonal_decompose(
    series: DataFrame, keys: Sequence[str], value_col: str, period: int = WEEK
) -> DataFrame:
    """Decompose gap-free series into additive ``trend``, ``seasonal`` and ``residual`` components.

    The trend is a centred moving average over one period, and is null where the window is incomplete. The seasonal
    component is the mean detrended value of each phase, centred on zero. Series shorter than two periods are dropped.
    """
    minor_units, factor = to_minor_units(series, value_col)
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy(DAY)
    half_period = period // 2
    rolling_sum = F.sum(minor_units).over(
        ordered_window.rowsBetween(-half_period, half_period)
    )
    if period % 2 == 0:
        rolling_sum -= (
            lag(minor_units, half_period).over(ordered_window)
            + lead(minor_units, half_period).over(ordered_window)
        ) / 2
    row_number = F.row_number().over(ordered_window)
    length = count("*").over(series_window)
    with_trend = series.select(
        *keys,
        DAY,
        minor_units.alias("y"),
        row_number.alias("place"),
        length.alias("length"),
        when(
            (row_number > half_period) & (row_number <= length - half_period),
            rolling_sum / period,
        ).alias("trend"),
    ).where(col("length") >= 2 * period)

    detrended = col("y") - col("trend")
    with_phase_means = with_trend.withColumn(
        "effect", avg(detrended).over(Window.partitionBy(*keys, col("place") % period))
    )
    seasonal = col("effect") - avg(when(col("place") <= period, col("effect"))).over(
        series_window
    )
    components = {
        "trend": col("trend"),
        "seasonal": col("seasonal"),
        "residual": detrended - col("seasonal"),
    }
    return with_phase_means.withColumn("seasonal", seasonal).select(
        *keys,
        DAY,
        (col("y") / factor).alias(value_col),
        *[
            snap_to_zero(component / factor, 1e-6).alias(name)
            for name, component in components.items()
        ],
    )


def fit_each_series(
    series: DataFrame,
    keys: Sequence[str],
    order_col: str,
    fit_fn: Callable[[pa.Table], Mapping[str, Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``fit_fn`` to each series, sorted by ``order_col``, and prepend the key columns to its output."""
    output_schema = StructType(
        [series.schema[key] for key in keys] + StructType.fromDDL(schema).fields
    ).toNullable()
    result_fields = list(to_arrow_schema(output_schema))[len(keys) :]

    def fit_group(group: pa.Table) -> pa.Table:
        with np.errstate(all="ignore"):
            columns = fit_fn(group.sort_by(order_col))
        result_arrays = [
            pa.array(columns[field.name], field.type) for field in result_fields
        ]
        return pa.table(
            [pa.repeat(group[key][0], len(result_arrays[0])) for key in keys]
            + result_arrays,
            names=output_schema.names,
        )

    return (
        partition_for_fitting(series, keys)
        .groupBy(*keys)
        .applyInArrow(fit_group, output_schema)
    )
