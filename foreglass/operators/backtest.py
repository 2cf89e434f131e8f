"""Time series backtesting: holdout splits, baseline forecasts, error metrics and model selection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from foreglass.functions.columns import ColumnOrName, as_column
from foreglass.functions.numeric import finite_or_null, snap_to_zero
from foreglass.operators.series import DAY, WEEK, to_minor_units, fit_each_series
from foreglass.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    holdout_by_days,
    is_test,
    is_train,
)

HOLDOUT_DAYS = 30
MIN_TRAINING_DAYS = 28
BASELINES = ("last_value", "last_week", "train_mean")

# Percentage reduction in sMAPE that a challenger must exceed to justify its added complexity.
REQUIRED_GAIN = 5


def split_holdout(
    series: DataFrame, keys: Sequence[str], days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Assign the last ``days`` days of each series to the test split, dropping series with too little training data."""
    return holdout_by_days(series, keys, DAY, days).filter(
        col("n_train") >= MIN_TRAINING_DAYS
    )


def with_future_days(
    series: DataFrame, keys: Sequence[str], value_col: str, days: int
) -> DataFrame:
    """Assign each series to the training split and append ``days`` future test rows that repeat its last value.

    The future rows also have a 1-based ``step_no`` and the series length, ``n_days``.
    """
    latest_aggs = F.max(DAY).alias(DAY), max_by(value_col, DAY).alias(value_col)
    latest = series.groupBy(*keys).agg(*latest_aggs, count("*").alias("n_days"))
    steps = latest.filter("n_days > 0").withColumn(
        "step_no", explode(sequence(lit(1), lit(days)))
    )
    future = steps.withColumns({DAY: date_add(DAY, "step_no"), SPLIT: lit(TEST)})
    return series.select(*keys, DAY, value_col, lit(TRAIN).alias(SPLIT)).unionByName(
        future, allowMissingColumns=True
    )


def forecast_held_out(
    split_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    forecaster: Callable[[np.ndarray, int], Mapping[str, Sequence]],
    schema: str,
) -> DataFrame:
    """Return one row per holdout day with ``step_no``, ``actual`` and the output of ``forecaster(history, steps)``.

    The forecaster sees only the training values of a single series.
    """

    def forecast_series(group: pa.Table) -> dict[str, Sequence]:
        history = group.filter(pc.equal(group[SPLIT], TRAIN))["y"].to_numpy()
        holdout = group.filter(pc.equal(group[SPLIT], TEST))
        base_columns = {
            DAY: holdout[DAY],
            "step_no": range(1, holdout.num_rows + 1),
            "actual": holdout["y"],
        }
        return {**base_columns, **forecaster(history, holdout.num_rows)}

    input_df = split_df.select(
        *keys, DAY, SPLIT, col(value_col).cast("double").alias("y")
    )
    return fit_each_series(
        input_df,
        keys,
        DAY,
        forecast_series,
        f"{DAY} date, step_no int, actual double, {schema}",
    )


def baseline_forecasts(
    split_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per holdout day and ``baseline``, repeating the training split's last value, last week or mean."""
    units, factor = to_minor_units(split_df, value_col)
    series_window = Window.partitionBy(*keys)
    last_train_value = max_by(units, when(is_train(), col(DAY)))
    forecasts = split_df.select(
        *keys,
        DAY,
        SPLIT,
        (units / factor).alias("actual"),
        (last_train_value.over(series_window) / factor).alias("last_value"),
        (avg(when(is_train(), units)).over(series_window) / factor).alias("train_mean"),
        (
            last_train_value.over(Window.partitionBy(*keys, pmod(unix_date(DAY), WEEK)))
            / factor
        ).alias("last_week"),
    )
    by_name = create_map(
        *[expr for name in BASELINES for expr in (lit(name), col(name))]
    )
    return forecasts.filter(is_test()).select(
        *keys, DAY, "actual", explode(by_name).alias("baseline", "forecast")
    )


def add_forecast_band(forecasts: DataFrame, width: float = 0.2) -> DataFrame:
    """Add a fixed-percentage planning band around ``forecast``. This is not a confidence interval."""
    forecast = col("forecast")
    return forecasts.withColumns(
        {"band_low": (1 - width) * forecast, "band_high": (1 + width) * forecast}
    )


def mape(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the mean absolute percentage error aggregate. Skips zero actuals and is null if no rows remain."""
    actual = as_column(actual)
    return 100 * avg(F.abs(try_divide(actual - as_column(forecast), actual)))


def forecast_metrics(
    forecasts: DataFrame,
    keys: Sequence[str],
    actual_col: str = "actual",
    forecast_col: str = "forecast",
) -> DataFrame:
    """Compute ``mae``, ``rmse``, ``smape``, ``mape`` and ``zero_actuals`` per key.

    sMAPE skips rows where both actual and forecast are zero, and is infinite if every row is skipped.
    """
    actual = col(actual_col).cast("double")
    forecast = col(forecast_col).cast("double")
    abs_error = F.abs(actual - forecast)
    smape = 100 * avg(try_divide(abs_error, (F.abs(actual) + F.abs(forecast)) / 2))
    return forecasts.groupBy(*keys).agg(
        avg(abs_error).alias("mae"),
        sqrt(avg(abs_error * abs_error)).alias("rmse"),
        coalesce(smape, lit(float("inf"))).alias("smape"),
        mape(actual, forecast).alias("mape"),
        count_if(actual == 0).alias("zero_actuals"),
    )


def select_forecaster(
    metrics: DataFrame,
    keys: Sequence[str],
    model_col: str,
    models: Sequence[str],
    places: int | None = None,
) -> DataFrame:
    """Select a model per key from :func:`forecast_metrics` output. The first of ``models`` is the incumbent.

    Returns one row per key with ``best_mae``, ``best_rmse`` and ``best_smape`` (ties go to the earlier model), each
    ``<model>_smape``, each challenger's percentage ``<model>_gain``, and ``recommended``. The best challenger (ties go
    to the later one) is recommended if any gain exceeds ``REQUIRED_GAIN``, and the incumbent otherwise. If ``places``
    is given, errors are rounded to that many decimal places before comparison.
    """
    incumbent, *challengers = models
    position = array_position(array(*map(lit, models)), col(model_col))

    def round_metric(metric: str) -> Column:
        return col(metric) if places is None else F.round(metric, places)

    def get_smape(name: str) -> Column:
        return F.max(when(col(model_col) == name, col("smape")))

    def compute_gain(name: str) -> Column:
        gain_pct = finite_or_null(
            try_divide(
                100 * (get_smape(incumbent) - get_smape(name)), get_smape(incumbent)
            )
        )
        return gain_pct if places is None else snap_to_zero(gain_pct, 10.0**-places)

    challenger_order = when(
        col(model_col) != incumbent, struct(round_metric("smape"), -position)
    )
    has_required_gain = (
        array_max(array(*map(compute_gain, challengers))) > REQUIRED_GAIN
    )
    return metrics.groupBy(*keys).agg(
        *[
            min_by(model_col, struct(round_metric(name), position)).alias(
                f"best_{name}"
            )
            for name in ("mae", "rmse", "smape")
        ],
        *[get_smape(name).alias(f"{name}_smape") for name in models],
        *[compute_gain(name).alias(f"{name}_gain") for name in challengers],
        when(has_required_gain, min_by(model_col, challenger_order))
        .otherwise(incumbent)
        .alias("recommended"),
    )
