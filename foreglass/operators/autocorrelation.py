"""Autocorrelation and partial autocorrelation of gap-free daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    collect_list,
    count,
    expr,
    posexplode,
    reverse,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from foreglass.functions.numeric import snap_to_zero
from foreglass.functions.vectors import dot
from foreglass.operators.series import DAY, to_minor_units

MAX_LAG = 40
Z_95 = 1.96
ZERO_TOLERANCE = 1e-9


def _correlations(
    series: DataFrame, keys: Sequence[str], value: str, max_lag: int
) -> DataFrame:
    """One row per varying series: its length ``n`` and the array ``r`` of correlations at lags 1 to ``max_lag``.

    All lags share the mean and the sum of squares of the whole series.
    """
    units, _ = to_minor_units(series, value)
    whole = Window.partitionBy(*keys)
    centred = series.filter(units.isNotNull()).select(
        *keys, DAY, (units - avg(units).over(whole)).alias("z")
    )
    recent_first = reverse(
        collect_list("z").over(whole.orderBy(DAY).rowsBetween(-max_lag, -1))
    )
    products = expr(
        f"array({', '.join(f'sum(z * get(before, {place}))' for place in range(max_lag))})"
    )
    sums = (
        centred.withColumn("before", recent_first)
        .groupBy(*keys)
        .agg(
            count("z").alias("n"),
            expr("min(z) < max(z)").alias("varies"),
            expr("sum(z * z)").alias("squares"),
            products.alias("products"),
        )
    )
    correlations = transform("products", lambda product: try_divide(product, "squares"))
    return sums.filter("varies").select(*keys, "n", correlations.alias("r"))


def acf(
    series: DataFrame, keys: Sequence[str], value: str, max_lag: int = MAX_LAG
) -> DataFrame:
    """The ``correlation`` at each of ``lag_days``, with Bartlett's 95% ``band``. Constant series give no rows."""
    lags = _correlations(series, keys, value, max_lag).select(
        "*", posexplode("r").alias("shorter", "correlation")
    )
    shorter_lags = F.slice("r", 1, col("shorter"))
    return lags.filter(col("shorter") + 1 < col("n")).select(
        *keys,
        (col("shorter") + 1).alias("lag_days"),
        snap_to_zero(col("correlation"), ZERO_TOLERANCE).alias("correlation"),
        (Z_95 * sqrt((1 + 2 * dot(shorter_lags, shorter_lags)) / col("n"))).alias(
            "band"
        ),
    )


def pacf(
    series: DataFrame, keys: Sequence[str], value: str, max_lag: int = MAX_LAG
) -> DataFrame:
    """The Yule-Walker ``partial_correlation`` at lags up to half the series' length, with its 95% ``band``."""

    def raise_order(state: Column, correlation: Column) -> Column:
        """One step of the Durbin-Levinson recursion."""
        weights = state["weights"]
        known = F.slice("r", 1, size(weights))
        newest = try_divide(
            correlation - dot(weights, reverse(known)), 1 - dot(weights, known)
        )

        def extended(last: Column) -> Column:
            adjusted = zip_with(
                weights, reverse(weights), lambda own, mirrored: own - last * mirrored
            )
            return struct(
                array_append(adjusted, last).alias("weights"),
                array_append(state["partials"], last).alias("partials"),
            )

        # Passing the new coefficient as a lambda argument has it computed once.
        return transform(array(newest), extended)[0]

    start = expr("named_struct('weights', array(), 'partials', array())").cast(
        "struct<weights: array<double>, partials: array<double>>"
    )
    usable = F.slice("r", 1, expr("int(n div 2)"))
    partials = posexplode(aggregate(usable, start, raise_order)["partials"])
    lags = _correlations(series, keys, value, max_lag).select(
        *keys, "n", partials.alias("shorter", "partial")
    )
    return lags.select(
        *keys,
        (col("shorter") + 1).alias("lag_days"),
        snap_to_zero(col("partial"), ZERO_TOLERANCE).alias("partial_correlation"),
        (Z_95 / sqrt("n")).alias("band"),
    )
