"""Select a model for each series by holdout error and use it to forecast future days."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from foreglass.models.arima import (
    ARIMA_ORDERS,
    SARIMA_ORDERS,
    Order,
    arima_forecast,
    sarima_forecast,
)
from foreglass.models.trend import trend_seasonal_forecast
from foreglass.operators.backtest import (
    MIN_TRAINING_DAYS,
    add_forecast_band,
    select_forecaster,
    with_future_days,
)
from foreglass.operators.joins import join_on_keys
from foreglass.operators.selection import union_sources
from foreglass.operators.series import DAY
from foreglass.operators.splits import is_test
from foreglass.plans.revenue.series import REVENUE
from foreglass.runtime import materialise

Forecasters = Mapping[str, Callable[[DataFrame, Sequence[str], str], DataFrame]]

LAST_VALUE = "last_value"


def build_forecasters(order: Order, seasonal_order: Order) -> Forecasters:
    """Return the candidate forecasters by name. The first is the baseline that the others must outperform."""
    return {
        "arima": partial(arima_forecast, orders=(order, ARIMA_ORDERS[1])),
        "sarima": partial(sarima_forecast, orders=(seasonal_order, SARIMA_ORDERS[1])),
        "trend": trend_seasonal_forecast,
    }


def recommend_models(
    diagnostics: DataFrame,
    errors: DataFrame,
    keys: Sequence[str],
    model_names: Sequence[str],
    holdout_days: int,
) -> DataFrame:
    """Return one row per series with each model's sMAPE and the recommended model, or status 'too_short' and nulls."""
    n_train = greatest(col("n_days") - holdout_days, lit(0))
    return join_on_keys(
        keys, diagnostics, select_forecaster(errors, keys, "model", model_names)
    ).select(
        *keys,
        n_train.alias("n_train"),
        "zero_days",
        when(n_train >= MIN_TRAINING_DAYS, "ok").otherwise("too_short").alias("status"),
        *[f"{name}_smape" for name in model_names],
        *[f"{name}_gain" for name in model_names[1:]],
        "recommended",
    )


def get_selected_models(
    recommendations: DataFrame, keys: Sequence[str], model_names: Sequence[str]
) -> DataFrame:
    """Return ``model_name`` and ``holdout_smape`` per series. Series too short to evaluate use the last-value model."""
    holdout_smape = coalesce(
        *[
            when(col("recommended") == name, col(f"{name}_smape"))
            for name in model_names
        ]
    )
    model_name = coalesce("recommended", lit(LAST_VALUE))
    return recommendations.select(
        *keys, model_name.alias("model_name"), holdout_smape.alias("holdout_smape")
    )


def forecast_outlook(
    series: DataFrame,
    selected_models: DataFrame,
    keys: Sequence[str],
    forecasters: Forecasters,
    horizon_days: int,
) -> DataFrame:
    """Refit only the selected model on each series' full history and forecast ``horizon_days`` with a planning band."""
    extended_df = materialise(
        join_on_keys(
            keys, with_future_days(series, keys, REVENUE, horizon_days), selected_models
        )
    )
    model_forecasts = [
        forecaster(extended_df.filter(col("model_name") == name), keys, REVENUE)
        for name, forecaster in forecasters.items()
    ]
    forecasts_df = union_sources(
        [df.select(*keys, DAY, "forecast") for df in model_forecasts]
    )
    future_df = join_on_keys([*keys, DAY], extended_df.filter(is_test()), forecasts_df)
    forecast = when(
        col("model_name") == LAST_VALUE, col(REVENUE).cast("double")
    ).otherwise(col("forecast"))
    outlook_df = future_df.select(
        *keys,
        DAY,
        "step_no",
        "n_days",
        "model_name",
        "holdout_smape",
        forecast.alias("forecast"),
    )
    return add_forecast_band(outlook_df)
