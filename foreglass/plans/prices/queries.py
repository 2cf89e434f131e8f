"""Price queries over the ``stock_prices`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreglass.models.autoregression import autoregression
from foreglass.models.lstm import Lstm
from foreglass.operators.sequences import next_step_forecasts
from foreglass.operators.splits import SPLIT
from foreglass.plans.prices import job
from foreglass.plans.prices.job import DATE, TICKER_KEYS
from foreglass.runtime import new_scratch_dir
from foreglass.sources.files import read_table, table_path

TABLE = "stock_prices"


def _load_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return job.build_price_windows(read_table(spark, data_dir, TABLE))


def sequence_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's scaled 21-day windows and next-day targets, with a chronological train/test split."""
    return _load_price_windows(spark, data_dir).selectExpr(
        *TICKER_KEYS,
        DATE,
        "history",
        "target",
        SPLIT,
        "low AS min_price",
        "high AS max_price",
    )


def ar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day prices with one linear autoregression per ticker."""
    return next_step_forecasts(
        _load_price_windows(spark, data_dir), TICKER_KEYS, DATE, forecast=autoregression
    )


def lstm_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day prices with one LSTM per ticker."""
    return next_step_forecasts(
        _load_price_windows(spark, data_dir), TICKER_KEYS, DATE, forecast=Lstm()
    )


def pooled_ar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day prices with one autoregression pooled across all tickers."""
    return job.forecast_prices_pooled(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "pooled-prices")
    )


def pooled_ar_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and 21 lag coefficients of the pooled autoregression."""
    return job.fit_pooled_model(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "pooled-model")
    )


def price_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return each ticker's MAPE per model and its best model."""
    return job.forecast_prices(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "price-forecast")
    )


def price_outlook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next close, using its best model refitted on its full history."""
    return job.publish_price_outlook(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "price-outlook")
    )
