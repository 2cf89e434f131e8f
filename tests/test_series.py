"""Tests for daily time series diagnostics and forecasters."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from foreglass.models.arima import Order, arima_forecast, sarima_forecast
from foreglass.models.trend import trend_seasonal_forecast
from foreglass.operators import backtest, series
from foreglass.operators.autocorrelation import pacf
from foreglass.operators.stationarity import adf_test
from foreglass.plans.revenue import queries, sql
from foreglass.plans.revenue.series import (
    build_daily_revenue,
    compute_series_diagnostics,
    check_stationarity,
)
from foreglass.sources import schemas
from foreglass.sources.files import create_small_dataframe
from tests.support import day, collect_pandas, run_sql, collect_tuples

WEEKLY_SERIES = np.tile([50.0, 60, 70, 80, 120, 30, 20], 30)
FORECASTERS = (arima_forecast, sarima_forecast, trend_seasonal_forecast)


def daily(spark, **values):
    rows = [
        (key, day(offset), float(y))
        for key, ys in values.items()
        for offset, y in enumerate(ys)
    ]
    return create_small_dataframe(
        spark, reversed(rows), "key string, ds date, y double"
    )


def forecast(spark, forecaster, **values):
    result = collect_pandas(
        forecaster(
            backtest.split_holdout(daily(spark, **values), ["key"]), ["key"], "y"
        ),
        "ds",
    )
    return dict(list(result.groupby("key")))


def gaussian_noise(n, seed=0):
    return np.random.default_rng(seed).normal(size=n)


def test_missing_dates_are_filled_before_date_range_filter(spark):
    orders = [
        ("a", 1, "delivered", "2016-12-30 10:00:00"),
        ("b", 1, "delivered", "2017-01-02 23:59:59"),
    ]
    payments = [
        (order, 1, None, amount, dt.datetime(2017, 1, 3))
        for order, amount in (("a", 5.0), ("b", 7.005))
    ]
    result = build_daily_revenue(
        create_small_dataframe(spark, orders, schemas.SHOP_ORDERS),
        create_small_dataframe(spark, payments, schemas.ORDER_PAYMENTS),
    )
    assert collect_tuples(result) == [
        (1, dt.date(2017, 1, 1), 0, 0),
        (1, dt.date(2017, 1, 2), Decimal("7.01"), 1),
    ]


def test_summary_statistics_match_known_values(spark):
    series_df = daily(spark, a=[1, 2, 4, 8, 16, 100])
    stats = series.describe_series(series_df, [], "y").first()
    assert (stats.q1, stats.q2, stats.q3) == (2.5, 6, 14)
    assert (
        stats.std_y,
        stats.skew,
        stats.excess_kurtosis,
    ) == pytest.approx((38.680314, 2.344335, 5.574863))
    assert series.iqr_outliers(series_df, [], "y").first()[1:4] == (-14.75, 31.25, 1)


def test_decomposition_with_even_period_recovers_components(spark):
    trend = 10 + 0.5 * np.arange(24)
    seasonal = np.tile([3.0, -1, -4, 2], 6)
    components = collect_pandas(
        series.seasonal_decompose(
            daily(spark, a=trend + seasonal, short=range(7)), ["key"], "y", period=4
        ),
        "ds",
    )
    assert set(components["key"]) == {"a"}
    np.testing.assert_allclose(components["seasonal"], seasonal)
    np.testing.assert_allclose(
        components["trend"], [np.nan] * 2 + list(trend[2:-2]) + [np.nan] * 2
    )


def test_partial_autocorrelation_solves_yule_walker(spark):
    values = {
        "long": gaussian_noise(200).cumsum(),
        "short": gaussian_noise(9, 1),
        "pair": [1, 2],
    }
    result = collect_pandas(
        pacf(daily(spark, **values, constant=[4] * 30, single=[1]), ["key"], "y"),
        "lag_days",
    )
    assert set(result["key"]) == set(values)
    for key, y in values.items():
        z = y - np.mean(y)
        acf = np.correlate(z, z, "full")[len(z) - 1 :] / (z @ z)
        lag_ranges = [np.arange(k) for k in range(1, min(40, len(z) // 2) + 1)]
        expected = [
            np.linalg.solve(acf[abs(lags[:, None] - lags)], acf[lags + 1])[-1]
            for lags in lag_ranges
        ]
        np.testing.assert_allclose(
            result[result["key"] == key]["partial_correlation"], expected, atol=1e-9
        )


def reference_dickey_fuller(y):
    """Return the ADF lag order, sample size and statistic, selecting by AIC from one OLS fit per candidate order."""
    diffs = np.diff(y)

    def fit_ols(lags, start):
        design = np.array(
            [[1, y[t], *diffs[t - lags : t]] for t in range(start, len(diffs))]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design, diffs[start:])
        variance = (
            rss / (len(design) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return len(design) * math.log(rss / len(design)) + 2 * lags, coefficients[
            1
        ] / math.sqrt(variance)

    max_lags = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    lags = min(
        range(max_lags + 1), key=lambda candidate: fit_ols(candidate, max_lags)[0]
    )
    return lags, len(y) - 1 - lags, fit_ols(lags, lags)[1]


def test_adf_matches_ols_reference(spark):
    testable = {
        "noise": gaussian_noise(300),
        "walk": gaussian_noise(300, 3).cumsum(),
        "weekly": WEEKLY_SERIES + 5 * gaussian_noise(210),
        "brief": gaussian_noise(20),
    }
    degenerate = {"line": range(100), "few_values": WEEKLY_SERIES, "single": [1]}
    result = collect_pandas(
        adf_test(daily(spark, **testable, **degenerate), ["key"], "y")
    ).set_index("key")
    for key, y in testable.items():
        assert tuple(
            result.loc[key, ["n_lags", "n_obs", "statistic"]]
        ) == pytest.approx(reference_dickey_fuller(y))
    assert list(result.loc[["noise", "walk"], "stationary"]) == [True, False]
    assert tuple(
        result.loc["noise", ["critical_1pct", "critical_5pct", "critical_10pct"]]
    ) == pytest.approx((-3.452, -2.871, -2.572), abs=1e-3)
    assert result.loc[list(degenerate)].isna().all(axis=None)


def test_single_day_series_has_raw_and_diff_stationarity_rows(spark):
    stationarity_df = check_stationarity(
        daily(spark, single=[3]).withColumnRenamed("y", "revenue"), ["key"]
    )
    assert collect_tuples(stationarity_df, "series_kind", "stationary") == [
        ("diff", None),
        ("raw", None),
    ]


def test_diagnostics_summarise_each_series(spark):
    random_walk = 100 + gaussian_noise(300, 3).cumsum()
    diagnostics_df = compute_series_diagnostics(
        daily(
            spark, walk=random_walk, spiky=[0, 0, 0, 0, 9], single=[3]
        ).withColumnRenamed("y", "revenue"),
        ["key"],
    )
    assert collect_tuples(diagnostics_df) == [
        ("single", 1, 0, 0, None, None),
        ("spiky", 5, 4, 1, None, None),
        ("walk", 300, 0, 0, False, True),
    ]


@pytest.mark.parametrize("forecaster", FORECASTERS)
def test_forecasters_have_no_leakage_from_holdout_or_other_series(spark, forecaster):
    history = WEEKLY_SERIES[:180] + 5 * gaussian_noise(180)
    edge_cases = {
        "zeros": [0] * 58,
        "spike": [0] * 40 + [1e12] + [0] * 40,
        "infinite": [np.inf] + [1] * 60,
    }
    result = forecast(
        spark,
        forecaster,
        a=[*history, *[0] * 30],
        b=[*history, *[1e6] * 30],
        constant=[42] * 90,
        too_short=[1] * 57,
        **edge_cases,
    )
    assert set(result) == {"a", "b", "constant", *edge_cases}
    assert all(
        list(rows["step_no"]) == list(range(1, 31))
        and np.isfinite(rows["forecast"]).all()
        for rows in result.values()
    )
    np.testing.assert_array_equal(result["a"]["forecast"], result["b"]["forecast"])
    np.testing.assert_allclose(result["constant"]["forecast"], 42, rtol=0.01)


@pytest.mark.parametrize("forecaster", [sarima_forecast, trend_seasonal_forecast])
def test_seasonal_forecasters_capture_weekly_seasonality(spark, forecaster):
    for rows in forecast(
        spark, forecaster, long=WEEKLY_SERIES, shortest=WEEKLY_SERIES[:58]
    ).values():
        np.testing.assert_allclose(rows["forecast"], rows["actual"], rtol=0.01)


def test_arima_forecast_matches_simulated_process(spark):
    shocks = np.append(gaussian_noise(1999), 8.0)
    diffs = np.zeros(2000)
    for t in range(1, 2000):
        diffs[t] = 0.6 * diffs[t - 1] + shocks[t] + 0.4 * shocks[t - 1]
    expected = np.cumsum((0.6 * diffs[-1] + 0.4 * shocks[-1]) * 0.6 ** np.arange(30))
    rows = forecast(spark, arima_forecast, a=[*diffs.cumsum(), *[0] * 30])["a"]
    np.testing.assert_allclose(rows["forecast"] - diffs.sum(), expected, rtol=0.1)
    assert set(rows["model_used"]) == {"full"} and (rows["aic"] < rows["bic"]).all()


def test_arima_falls_back_when_history_is_too_short_for_model_order(spark):
    def forecast_with_long_periods(split_df, keys, value_col):
        return arima_forecast(
            split_df,
            keys,
            value_col,
            [Order((1, 1, 1), (0, 1, 0), period) for period in (100, 40)],
        )

    result = forecast(
        spark,
        forecast_with_long_periods,
        long=gaussian_noise(200),
        medium=gaussian_noise(100),
        short=range(60),
    )
    assert {key: rows["model_used"].iloc[0] for key, rows in result.items()} == {
        "long": "full",
        "medium": "fallback",
        "short": "last_value",
    }
    assert (
        set(result["short"]["forecast"]) == {29} and result["short"]["aic"].isna().all()
    )


def test_trend_fits_changepoint_and_extrapolates_linearly(spark):
    days = np.arange(420)
    level = 100 + np.maximum(days - 200, 0)
    rows = forecast(
        spark,
        trend_seasonal_forecast,
        a=level * (1 + 0.2 * np.sin(2 * np.pi * days / 7)) + gaussian_noise(420),
    )["a"]
    np.testing.assert_allclose(rows["forecast"], rows["actual"], rtol=0.05)
    np.testing.assert_allclose(np.diff(rows["trend"], 2), 0, atol=1e-8)
    np.testing.assert_allclose(
        rows["forecast"], rows["trend"] * (1 + rows["weekly"] + rows["yearly"])
    )


@pytest.mark.parametrize(
    "query",
    [queries.arima_forecast, queries.sarima_forecast, queries.trend_seasonal_forecast],
)
def test_shop_forecast_mae_is_comparable_to_trailing_mean_baseline(
    spark, data_root, query
):
    data_dir = str(data_root / "sf0.1")
    revenue = (
        run_sql(data_dir, sql.DAILY_CENTS + " ORDER BY ds")
        .to_pandas()
        .groupby("shop_id")["y"]
    )
    mae_ratios = []
    for shop, rows in collect_pandas(query(spark, data_dir)).groupby("shop_id"):
        train = revenue.get_group(shop).to_numpy()[:-30] / 100
        if len(train) >= 365:
            mae_ratios.append(
                (rows["actual"] - rows["forecast"]).abs().mean()
                / (rows["actual"] - train[-28:].mean()).abs().mean()
            )
    assert len(mae_ratios) >= 8 and np.median(mae_ratios) < 1.15


def test_forecast_metrics_match_known_values(spark):
    metrics_df = backtest.forecast_metrics(
        create_small_dataframe(spark, [(0, 0), (100, 50)], "actual int, forecast int"),
        [],
    )
    assert metrics_df.first() == pytest.approx((25, 35.355339, 66.666667, 50, 1))


def test_challenger_must_beat_baseline_by_more_than_five_percent(spark):
    errors = {
        "close": (100, 95, 96),
        "clear": (100, 80, 90),
        "tied": (100, 80, 80),
        "perfect": (0, 5, 5),
        "blank": (math.inf, 5, 5),
    }
    rows = [
        (key, model, *[float(error)] * 3)
        for key, scores in errors.items()
        for model, error in zip("abc", scores)
    ]
    metrics_df = create_small_dataframe(
        spark, rows, "key string, model string, mae double, rmse double, smape double"
    )
    selected_df = backtest.select_forecaster(
        metrics_df, ["key"], "model", ["a", "b", "c"]
    )
    assert dict(collect_tuples(selected_df, "key", "recommended")) == {
        "close": "a",
        "clear": "b",
        "tied": "c",
        "perfect": "a",
        "blank": "a",
    }


def test_arima_forecast_band_is_plus_or_minus_twenty_percent(spark, awkward_tables):
    rows = collect_pandas(queries.arima_forecast(spark, awkward_tables))
    np.testing.assert_allclose(
        rows[["band_low", "band_high"]], np.outer(rows["forecast"], [0.8, 1.2])
    )


def test_adf_p_values_match_both_mackinnon_approximations(spark):
    random_walks = {
        f"walk{seed}": gaussian_noise(100, seed).cumsum() for seed in range(12)
    }
    growth = 1.05 ** np.arange(100) + 0.01 * gaussian_noise(100)
    result = collect_pandas(
        adf_test(
            daily(spark, **random_walks, noise=gaussian_noise(900), growth=growth),
            ["key"],
            "y",
        )
    ).set_index("key")
    t = result.loc[list(random_walks), "statistic"]
    z = np.where(
        t <= -1.61,
        2.1659 + 1.4412 * t + 0.038269 * t**2,
        1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3,
    )
    assert t.min() < -1.61 < t.max() and list(
        result.loc[["noise", "growth"], "p_value"]
    ) == [0, 1]
    np.testing.assert_allclose(
        result.loc[list(random_walks), "p_value"],
        [math.erfc(-x / math.sqrt(2)) / 2 for x in z],
    )


def test_arima_fits_eighty_years_of_daily_data(spark):
    shocks = np.append(gaussian_noise(29_999), 8.0)
    levels = np.convolve(shocks, [1, 0.5])[:30_000].cumsum()
    rows = forecast(
        spark,
        lambda *args: arima_forecast(*args, [Order((0, 1, 1))]),
        a=[*levels, *[0] * 30],
    )["a"]
    np.testing.assert_allclose(rows["forecast"] - levels[-1], 4, rtol=0.03)
    np.testing.assert_allclose(
        rows["aic"], 30_000 * (math.log(2 * math.pi * np.mean(shocks**2)) + 1), atol=10
    )
