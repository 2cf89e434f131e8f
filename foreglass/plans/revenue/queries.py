"""Revenue queries over the ``shop_orders`` and ``order_payments`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreglass.models import arima, trend
from foreglass.operators import autocorrelation, backtest, splits
from foreglass.operators import series as daily
from foreglass.plans.revenue import job, series
from foreglass.plans.revenue.series import REVENUE, SHOP_KEYS
from foreglass.runtime import materialise, new_scratch_dir
from foreglass.sources.files import read_table, table_path
from foreglass.sources.outputs import OutputStore

TABLES = ("shop_orders", "order_payments")
SHOP_KIND_KEYS = (*SHOP_KEYS, daily.SERIES_KIND)


def _get_table_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in TABLES]


def _read_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in TABLES]


def _load_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_daily_revenue(*_read_tables(spark, data_dir))


def _load_raw_and_differenced(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.stack_raw_and_differenced(
        _load_daily_revenue(spark, data_dir), SHOP_KEYS, REVENUE
    )


def _load_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.split_holdout(_load_daily_revenue(spark, data_dir), SHOP_KEYS)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's gap-filled daily revenue from delivered orders."""
    return job.build_daily_revenue(
        spark, *_get_table_paths(data_dir), new_scratch_dir(spark, "daily-revenue")
    )


def total_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue summed across all shops."""
    return series.build_daily_revenue(*_read_tables(spark, data_dir), keys=())


def revenue_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded orders and payments, and the payments matched to any order and to a delivered order."""
    return series.RevenueLedger(*_read_tables(spark, data_dir), keys=()).load_counts()


def daily_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payments into the daily revenue table one quarter at a time and return the resulting series."""
    return job.update_daily_revenue(
        spark, *_get_table_paths(data_dir), new_scratch_dir(spark, "revenue-table")
    )


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of each shop's daily revenue, including quartiles, skewness and kurtosis."""
    return daily.describe_series(
        _load_daily_revenue(spark, data_dir), SHOP_KEYS, REVENUE
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each shop's outlier days using the interquartile range (IQR) rule."""
    return daily.iqr_outliers(_load_daily_revenue(spark, data_dir), SHOP_KEYS, REVENUE)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's mean revenue by day of the week."""
    return daily.weekday_profile(
        _load_daily_revenue(spark, data_dir), SHOP_KEYS, REVENUE
    )


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each shop's revenue into trend, weekly seasonality and residual."""
    return daily.seasonal_decompose(
        _load_daily_revenue(spark, data_dir), SHOP_KEYS, REVENUE
    )


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the autocorrelation of each shop's raw and differenced revenue."""
    return autocorrelation.acf(
        _load_raw_and_differenced(spark, data_dir), SHOP_KIND_KEYS, REVENUE
    )


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partial autocorrelation of each shop's raw and differenced revenue."""
    return autocorrelation.pacf(
        _load_raw_and_differenced(spark, data_dir), SHOP_KIND_KEYS, REVENUE
    )


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each shop's raw and differenced revenue for stationarity.

    The written report also includes the 1% and 10% critical values.
    """
    store = OutputStore(spark, new_scratch_dir(spark, "stationarity"))
    report = store.report(
        "stationarity", series.check_stationarity(_load_daily_revenue(spark, data_dir))
    )
    return report.drop("critical_1pct", "critical_10pct")


def series_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's series diagnostics: stationarity, outliers and zero-revenue days."""
    return series.compute_series_diagnostics(
        materialise(_load_daily_revenue(spark, data_dir))
    )


def holdout_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each shop's daily revenue rows as train or test, holding out the last 30 days."""
    split_df = splits.holdout_by_days(
        _load_daily_revenue(spark, data_dir),
        SHOP_KEYS,
        daily.DAY,
        backtest.HOLDOUT_DAYS,
    )
    return split_df.drop("n_payments", "n_train")


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 30-day holdout with one ARIMA model per shop and add a forecast band for planning."""
    forecasts = backtest.add_forecast_band(
        arima.arima_forecast(_load_holdout_split(spark, data_dir), SHOP_KEYS, REVENUE)
    )
    fit_cols = ["model_used", "aic", "bic"]
    return forecasts.select(*forecasts.drop(*fit_cols).columns, *fit_cols)


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 30-day holdout with one weekly seasonal ARIMA model per shop."""
    return arima.sarima_forecast(
        _load_holdout_split(spark, data_dir), SHOP_KEYS, REVENUE
    )


def trend_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's 30-day holdout using a trend with multiplicative weekly and yearly seasonality."""
    return trend.trend_seasonal_forecast(
        _load_holdout_split(spark, data_dir), SHOP_KEYS, REVENUE
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for three naive baselines on each shop's 30-day holdout."""
    forecasts = backtest.baseline_forecasts(
        _load_holdout_split(spark, data_dir), SHOP_KEYS, REVENUE
    )
    return backtest.forecast_metrics(forecasts, [*SHOP_KEYS, "baseline"])


def select_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's best naive baseline and whether it improves enough on ``last_value`` to replace it."""
    recommendations = backtest.select_forecaster(
        forecast_metrics(spark, data_dir),
        SHOP_KEYS,
        "baseline",
        backtest.BASELINES,
        places=6,
    )
    return recommendations.selectExpr(
        *SHOP_KEYS,
        "best_mae",
        "best_rmse",
        "best_smape",
        "last_week_gain AS week_gain",
        "train_mean_gain AS mean_gain",
        "recommended",
    )


def revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full forecasting job and return each shop's recommended model with the supporting error metrics."""
    return job.forecast_revenue(
        spark, *_get_table_paths(data_dir), new_scratch_dir(spark, "revenue-forecast")
    )


def revenue_outlook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shop's next 30 days of revenue with its recommended model, refitted on the full history."""
    return job.publish_outlook(
        spark, *_get_table_paths(data_dir), new_scratch_dir(spark, "revenue-outlook")
    )
