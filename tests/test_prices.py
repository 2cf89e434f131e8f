from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from foreglass.models.autoregression import autoregression
from foreglass.models.lstm import Lstm, squared_error_gradient, unroll
from foreglass.models.optimisers import flatten, unflatten
from foreglass.plans.prices import job, queries, sql
from tests.support import (
    day,
    export_csv,
    collect_pandas,
    numeric_gradient,
    read,
    run_sql,
)


@pytest.fixture(scope="module")
def windows(awkward_tables) -> pd.DataFrame:
    return run_sql(
        awkward_tables, sql.SEQUENCE_DATASET + " ORDER BY ticker, trade_date"
    ).to_pandas()


def least_squares_forecast(rows: pd.DataFrame) -> np.ndarray:
    train = rows[rows["split_name"] == "train"]
    test = rows[rows["split_name"] == "test"]
    if train.empty:
        return np.array([])
    histories = np.stack(train["history"])
    slopes = np.linalg.pinv(histories - histories.mean(axis=0), rcond=1e-10) @ (
        train["target"] - train["target"].mean()
    )
    scaled = (
        train["target"].mean()
        + (np.stack(test["history"]) - histories.mean(axis=0)) @ slopes
    )
    return (
        test["min_price"]
        + scaled * (test["max_price"] - test["min_price"]).replace(0, 1)
    ).to_numpy()


def test_ar_forecast_matches_least_squares_per_ticker(spark, awkward_tables, windows):
    result = collect_pandas(
        queries.ar_forecast(spark, awkward_tables), "ticker", "trade_date"
    )
    expected = np.concatenate(
        [least_squares_forecast(rows) for _, rows in windows.groupby("ticker")]
    )
    np.testing.assert_allclose(result["forecast"], expected, rtol=1e-9, atol=1e-9)
    assert set(result[result["ticker"] == "flat"]["forecast"]) == {3.0}


def test_pooled_model_forecasts_tickers_without_training_rows(
    spark, awkward_tables, windows, tmp_path
):
    result = collect_pandas(
        job.forecast_prices_pooled(
            spark, f"{awkward_tables}/stock_prices.parquet", str(tmp_path)
        ),
        "ticker",
        "trade_date",
    )
    np.testing.assert_allclose(
        result["forecast"], least_squares_forecast(windows), rtol=1e-8
    )
    assert "one_target" in set(result["ticker"])
    assert read(tmp_path, "coefficients").num_rows == 22


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = Lstm(units=3).shapes
    weights = flatten({name: rng.normal(size=shape) for name, shape in shapes.items()})
    histories = rng.random((5, 6))
    targets = rng.random(5)

    def loss(flat_weights):
        return np.mean(
            (unroll(unflatten(flat_weights, shapes), histories)[0] - targets) ** 2
        )

    gradient = flatten(
        squared_error_gradient(unflatten(weights, shapes), histories, targets)
    )
    np.testing.assert_allclose(gradient, numeric_gradient(loss, weights), atol=1e-7)


def test_price_job_from_csv(spark, tables, tmp_path):
    prices_path = export_csv(read(tables, "stock_prices"), tmp_path / "prices.csv")
    comparison = (
        collect_pandas(job.forecast_prices(spark, prices_path, str(tmp_path)))
        .set_index("ticker")
        .sort_index()
    )
    forecasts = (
        read(tmp_path, "forecasts").to_pandas().sort_values(["ticker", "trade_date"])
    )
    nonzero_rows = forecasts[forecasts["actual"] != 0]
    for model in ("ar", "lstm"):
        mape = (
            (100 * (1 - nonzero_rows[model] / nonzero_rows["actual"]).abs())
            .groupby(nonzero_rows["ticker"])
            .mean()
        )
        np.testing.assert_allclose(comparison[f"{model}_mape"], mape, atol=1e-9)
    assert list(comparison["winner"] == "lstm") == list(
        comparison["lstm_mape"] < comparison["ar_mape"]
    )
    assert comparison[comparison["n_train"] >= 300]["lstm_mape"].median() < 6
    assert set(comparison.index) <= set(
        read(tmp_path, "scaling_bounds")["ticker"].to_pylist()
    )
    np.testing.assert_array_equal(
        collect_pandas(queries.lstm_forecast(spark, tables), "ticker", "trade_date")[
            "forecast"
        ],
        forecasts["lstm"],
    )


def test_pooled_coefficients_match_least_squares(spark, awkward_tables, windows):
    train = windows[windows["split_name"] == "train"]
    design_matrix = np.column_stack(
        [np.ones(len(train)), np.stack(train["history"])[:, ::-1]]
    )
    result = collect_pandas(
        queries.pooled_ar_coefficients(spark, awkward_tables), "lag_no"
    )
    assert list(result["lag_no"]) == list(range(22)) and set(result["n_train"]) == {
        len(train)
    }
    np.testing.assert_allclose(
        result["coefficient"],
        np.linalg.lstsq(design_matrix, train["target"])[0],
        atol=1e-8,
    )


def test_window_and_train_share_are_configurable_and_random_walk_uses_previous_close(
    spark, tmp_path
):
    prices_path = tmp_path / "prices.csv"
    lines = [f"A,{day(n)},{price}\n" for n, price in enumerate([1, 2, 4, 8, 10, 0, 5])]
    prices_path.write_text("".join(["ticker,trade_date,close_price\n", *lines]))
    settings = {"window": 1, "train_share": Fraction(1, 2)}
    row = job.forecast_prices(
        spark, str(prices_path), str(tmp_path), **settings
    ).first()
    assert (
        row.n_train,
        row.n_test,
        row.zero_actuals,
        row.walk_mape,
        row.ar_mape,
    ) == pytest.approx((3, 3, 1, 60, 80))
    coefficients = collect_pandas(
        job.fit_pooled_model(spark, str(prices_path), str(tmp_path), **settings),
        "lag_no",
    )
    np.testing.assert_allclose(coefficients, [[0, 0, 3], [1, 2, 3]], atol=1e-12)
    assert job.fit_pooled_model(spark, str(prices_path), str(tmp_path)).count() == 0


def test_outlook_refits_best_model_per_ticker_on_full_history(spark, tmp_path):
    rng = np.random.default_rng(12)
    series = {
        f"T{n}": 50 + rng.normal(size=n).cumsum() for n in (1, 22, 23, 46, 48, 50, 120)
    }
    series |= {"FLAT": np.full(40, 7.0), "ZERO": np.zeros(30)}
    rows = [
        (ticker, day(i), close)
        for ticker, closes in series.items()
        for i, close in enumerate(closes)
    ]
    rows += [*rows[::9], ("T22", day(99), None), ("NONE", day(0), None)]
    table = pa.table(list(zip(*rows)), ["ticker", "trade_date", "close_price"]).take(
        rng.permutation(len(rows))
    )
    outlook = collect_pandas(
        job.publish_price_outlook(
            spark, export_csv(table, tmp_path / "prices.csv"), str(tmp_path)
        )
    )
    comparison = read(tmp_path, "comparison").to_pandas().set_index("ticker")
    assert sorted(outlook["ticker"]) == sorted(series) and set(
        outlook["model_name"]
    ) == {"ar", "lstm", "walk"}

    for row in outlook.itertuples():
        closes = series[row.ticker]
        assert (row.n_prices, row.last_date, row.last_close) == (
            len(closes),
            day(len(closes) - 1),
            closes[-1],
        )
        if len(closes) < 23:
            assert (row.model_name, row.forecast, row.ar_baseline) == (
                "walk",
                closes[-1],
                closes[-1],
            )
            assert np.isnan(row.test_mape)
            continue
        min_price, price_range = closes.min(), np.ptp(closes) or 1.0
        scaled = (closes - min_price) / price_range
        histories = np.lib.stride_tricks.sliding_window_view(scaled, 21)
        models = {"ar": autoregression, "lstm": Lstm()}
        forecasts = {
            name: model(histories[:-1], scaled[21:], histories[-1:])[0]
            for name, model in models.items()
        }
        assert row.model_name == comparison.loc[row.ticker, "winner"]
        np.testing.assert_equal(
            row.test_mape, comparison.loc[row.ticker, f"{row.model_name}_mape"]
        )
        expected = [
            min_price + price_range * forecasts[name] for name in (row.model_name, "ar")
        ]
        np.testing.assert_allclose([row.forecast, row.ar_baseline], expected, rtol=1e-6)


def test_outlook_for_long_histories_is_near_last_close(spark, tables):
    outlook = collect_pandas(queries.price_outlook_job(spark, tables)).query(
        "n_prices >= 400 and last_close != 0"
    )
    assert (
        len(outlook) >= 3
        and (outlook["forecast"] / outlook["last_close"] - 1).abs().median() < 0.06
    )
