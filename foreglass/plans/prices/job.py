"""Entry points for price forecasting."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, max_by, when

from foreglass.models.autoregression import (
    COEFFICIENT_SCHEMA,
    PooledAutoregression,
    autoregression,
)
from foreglass.models.lstm import Lstm
from foreglass.operators.backtest import mape
from foreglass.operators.joins import join_on_keys
from foreglass.operators.selection import drop_null_rows
from foreglass.operators.sequences import (
    TRAIN_SHARE,
    WINDOW,
    Learner,
    future_forecasts,
    next_step_forecasts,
    build_sequence_dataset,
)
from foreglass.operators.splits import is_test
from foreglass.runtime import partition_for_fitting
from foreglass.sources import schemas
from foreglass.sources.files import read_input, create_small_dataframe
from foreglass.sources.outputs import OutputStore

TICKER_KEYS = ("ticker",)
DATE, PRICE = "trade_date", "close_price"
FORECAST_SCHEMA = "ticker string, trade_date date, actual double, forecast double"


def deduplicate_daily_prices(prices: DataFrame) -> DataFrame:
    """Drop missing prices and deduplicate by ticker and date, keeping the highest price."""
    return (
        drop_null_rows(prices, [PRICE])
        .groupBy(*TICKER_KEYS, DATE)
        .agg(F.max(PRICE).alias(PRICE))
    )


def build_price_windows(
    prices: DataFrame, window: int = WINDOW, train_share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Build the sequence dataset of closing prices, with each target's unscaled ``previous`` price.

    Prices are first deduplicated to one row per ticker and date. They are then partitioned for fitting before
    windowing, so that the much wider window rows are never shuffled.
    """
    previous_price = lag(PRICE).over(Window.partitionBy(*TICKER_KEYS).orderBy(DATE))
    partitioned_df = partition_for_fitting(
        deduplicate_daily_prices(prices), TICKER_KEYS
    ).withColumn("previous", previous_price)
    return build_sequence_dataset(
        partitioned_df, TICKER_KEYS, DATE, PRICE, window, train_share
    )


def forecast_prices(
    spark: SparkSession,
    prices: str,
    output: str,
    window: int = WINDOW,
    train_share: Fraction = TRAIN_SHARE,
) -> DataFrame:
    """Compare LSTM, linear autoregression and random-walk (previous close) forecasts for each ticker."""
    store = OutputStore(spark, output)
    prices_df = drop_null_rows(_read_prices(spark, prices), [PRICE])
    windows_df = build_price_windows(prices_df, window, train_share)
    _, forecasts_df = store.tables(
        scaling_bounds=prices_df.groupBy(*TICKER_KEYS).agg(
            F.min(PRICE).alias("min_price"), F.max(PRICE).alias("max_price")
        ),
        forecasts=next_step_forecasts(
            windows_df, TICKER_KEYS, DATE, ar=autoregression, lstm=Lstm()
        ),
    )
    random_walk_metrics_df = (
        windows_df.filter(is_test())
        .groupBy(*TICKER_KEYS, "n_train")
        .agg(
            count("*").alias("n_test"),
            count_if(col("actual") == 0).alias("zero_actuals"),
            mape("actual", "previous").alias("walk_mape"),
        )
    )
    model_metrics_df = forecasts_df.groupBy(*TICKER_KEYS).agg(
        mape("actual", "ar").alias("ar_mape"), mape("actual", "lstm").alias("lstm_mape")
    )
    best_model = when(col("lstm_mape") < col("ar_mape"), "lstm").otherwise("ar")
    return store.report(
        "comparison",
        random_walk_metrics_df.join(model_metrics_df, list(TICKER_KEYS)).withColumn(
            "winner", best_model
        ),
    )


def publish_price_outlook(
    spark: SparkSession,
    prices: str,
    output: str,
    window: int = WINDOW,
    train_share: Fraction = TRAIN_SHARE,
) -> DataFrame:
    """Publish each ticker's next-close forecast, using its best model refitted on its full history.

    The refitted autoregression's forecast is included as a baseline. Tickers with too little history to compare
    the models fall back to their last close, under the model name ``walk``.
    """
    comparison_df = forecast_prices(spark, prices, output, window, train_share)
    prices_df = _read_prices(spark, prices)
    is_lstm = col("winner") == "lstm"

    def refit_and_forecast(df: DataFrame, **learners: Learner) -> DataFrame:
        return future_forecasts(
            build_price_windows(df, window), TICKER_KEYS, DATE, **learners
        )

    latest_df = (
        deduplicate_daily_prices(prices_df)
        .groupBy(*TICKER_KEYS)
        .agg(
            count("*").alias("n_prices"),
            F.max(DATE).alias("last_date"),
            max_by(PRICE, DATE).alias("last_close"),
        )
    )
    lstm_forecasts_df = refit_and_forecast(
        prices_df.join(comparison_df.filter(is_lstm), list(TICKER_KEYS), "semi"),
        lstm=Lstm(),
    )
    baseline = when(col("winner").isNull(), col("last_close")).otherwise(col("ar"))
    outlook_df = join_on_keys(
        TICKER_KEYS,
        latest_df,
        comparison_df,
        refit_and_forecast(prices_df, ar=autoregression),
        lstm_forecasts_df,
    ).select(
        *latest_df.columns,
        coalesce("winner", lit("walk")).alias("model_name"),
        when(is_lstm, col("lstm_mape")).otherwise(col("ar_mape")).alias("test_mape"),
        when(is_lstm, col("lstm")).otherwise(baseline).alias("forecast"),
        baseline.alias("ar_baseline"),
    )
    return OutputStore(spark, output).report("outlook", outlook_df)


def fit_pooled_model(
    spark: SparkSession,
    prices: str,
    output: str,
    window: int = WINDOW,
    train_share: Fraction = TRAIN_SHARE,
) -> DataFrame:
    """Fit a pooled autoregression and write its coefficients (empty if no ticker has a training window)."""
    windows_df = build_price_windows(_read_prices(spark, prices), window, train_share)
    return _report_coefficients(
        PooledAutoregression.fit(windows_df), OutputStore(spark, output)
    )


def forecast_prices_pooled(
    spark: SparkSession,
    prices: str,
    output: str,
    window: int = WINDOW,
    train_share: Fraction = TRAIN_SHARE,
) -> DataFrame:
    """Forecast all tickers with one pooled autoregression, and report its coefficients."""
    windows_df = build_price_windows(_read_prices(spark, prices), window, train_share)
    model = PooledAutoregression.fit(windows_df)
    store = OutputStore(spark, output)
    _report_coefficients(model, store)
    forecasts_df = (
        model.forecast(windows_df, TICKER_KEYS, DATE)
        if model
        else create_small_dataframe(spark, [], FORECAST_SCHEMA)
    )
    return store.table("forecasts", forecasts_df)


def _read_prices(spark: SparkSession, prices: str) -> DataFrame:
    return read_input(spark, prices, schemas.STOCK_PRICES)


def _report_coefficients(
    model: PooledAutoregression | None, store: OutputStore
) -> DataFrame:
    return store.report(
        "coefficients",
        create_small_dataframe(
            store.spark, model.coefficients() if model else [], COEFFICIENT_SCHEMA
        ),
    )
