"""Entry points for the revenue jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foreglass.models.arima import ARIMA_ORDERS, SARIMA_ORDERS, Order
from foreglass.operators.backtest import HOLDOUT_DAYS, forecast_metrics, split_holdout
from foreglass.operators.selection import union_sources
from foreglass.plans.revenue.forecasts import (
    get_selected_models,
    build_forecasters,
    forecast_outlook,
    recommend_models,
)
from foreglass.plans.revenue.loads import RevenueTable
from foreglass.plans.revenue.series import (
    REVENUE,
    SHOP_KEYS,
    RevenueLedger,
    compute_series_diagnostics,
)
from foreglass.sources import schemas
from foreglass.sources.files import read_input
from foreglass.sources.outputs import OutputStore

OUTLOOK_DAYS = 30


def _read_orders_and_payments(
    spark: SparkSession, orders: str, payments: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, orders, schemas.SHOP_ORDERS), read_input(
        spark, payments, schemas.ORDER_PAYMENTS
    )


def build_daily_revenue(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    keys: Sequence[str] = SHOP_KEYS,
) -> DataFrame:
    """Write the daily revenue series and a report of the loaded, joined and delivered row counts."""
    ledger = RevenueLedger(*_read_orders_and_payments(spark, orders, payments), keys)
    store = OutputStore(spark, output)
    store.report("load_counts", ledger.load_counts())
    return store.table("daily_revenue", ledger.series())


def update_daily_revenue(
    spark: SparkSession, orders: str, payments: str, output: str
) -> DataFrame:
    """Upsert new or changed quarterly payment loads into the stored daily revenue table."""
    table = RevenueTable(spark, output)
    table.add_quarterly_loads(*_read_orders_and_payments(spark, orders, payments))
    return table.series()


def forecast_revenue(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    keys: Sequence[str] = SHOP_KEYS,
    holdout_days: int = HOLDOUT_DAYS,
    plain_model: Order = ARIMA_ORDERS[0],
    seasonal_model: Order = SARIMA_ORDERS[0],
) -> DataFrame:
    """Compute revenue diagnostics, backtest three forecasters on the holdout period and recommend one per shop."""
    store = OutputStore(spark, output)
    models = build_forecasters(plain_model, seasonal_model)
    series = build_daily_revenue(spark, orders, payments, output, keys)
    split_df = split_holdout(series, keys, holdout_days)
    forecast_dfs = [
        fit(split_df, keys, REVENUE).withColumn("model", lit(name))
        for name, fit in models.items()
    ]
    diagnostics, forecasts = store.tables(
        findings=compute_series_diagnostics(series, keys),
        forecasts=union_sources(forecast_dfs),
    )
    metrics = store.table(
        "forecast_errors", forecast_metrics(forecasts, [*keys, "model"])
    )
    return store.report(
        "recommendations",
        recommend_models(diagnostics, metrics, keys, list(models), holdout_days),
    )


def publish_outlook(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    keys: Sequence[str] = SHOP_KEYS,
    holdout_days: int = HOLDOUT_DAYS,
    plain_model: Order = ARIMA_ORDERS[0],
    seasonal_model: Order = SARIMA_ORDERS[0],
    outlook_days: int = OUTLOOK_DAYS,
) -> DataFrame:
    """Select a model per shop, refit it on the full history and write its forecast for the next ``outlook_days``."""
    store = OutputStore(spark, output)
    models = build_forecasters(plain_model, seasonal_model)
    recommendations = forecast_revenue(
        spark, orders, payments, output, keys, holdout_days, plain_model, seasonal_model
    )
    selected_models = store.report(
        "chosen_models", get_selected_models(recommendations, keys, list(models))
    )
    return store.table(
        "outlook",
        forecast_outlook(
            store.read("daily_revenue"), selected_models, keys, models, outlook_days
        ),
    )
