import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from foreglass import cli
from foreglass.models.arima import ARIMA_ORDERS, SARIMA_ORDERS
from foreglass.operators.backtest import split_holdout
from foreglass.plans.revenue import job, queries, sql
from foreglass.plans.revenue.forecasts import build_forecasters
from foreglass.plans.revenue.loads import RevenueTable
from foreglass.sources.files import create_small_dataframe
from tests.support import (
    assert_same_rows,
    day,
    export_csv,
    collect_pandas,
    read,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def exports(awkward_tables, tmp_path) -> list[str]:
    return [
        export_csv(read(awkward_tables, name), tmp_path / f"{name}.csv")
        for name in ("shop_orders", "order_payments")
    ]


def test_forecast_job_from_csv(spark, awkward_tables, exports, tmp_path):
    job.build_daily_revenue(spark, *exports, str(tmp_path))
    result = collect_pandas(
        job.forecast_revenue(spark, *exports, str(tmp_path))
    ).set_index("shop_id")
    series = run_sql(awkward_tables, sql.DAILY_REVENUE)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "daily_revenue.parquet")), series
    )
    assert (
        result["n_train"].to_dict()
        == (series.to_pandas().groupby("shop_id").size() - 30).clip(0).to_dict()
    )

    too_short = result[result["n_train"] < 28]
    assert set(too_short["status"]) == {"too_short"} and too_short.iloc[
        :, 3:
    ].isna().all(axis=None)
    for (shop, model), rows in (
        read(tmp_path, "forecasts").to_pandas().groupby(["shop_id", "model"])
    ):
        errors = (
            200
            * (rows["actual"] - rows["forecast"]).abs()
            / (rows["actual"].abs() + rows["forecast"].abs())
        ).dropna()
        assert result.loc[shop, f"{model}_smape"] == pytest.approx(
            errors.mean() if len(errors) else np.inf
        )
    for shop in result[result["status"] == "ok"].itertuples():
        challenger = "sarima" if shop.sarima_smape < shop.trend_smape else "trend"
        assert shop.recommended == (
            challenger if shop.sarima_gain > 5 or shop.trend_gain > 5 else "arima"
        )


def test_forecast_job_aggregates_across_shops(spark, awkward_tables, exports, tmp_path):
    (result,) = job.forecast_revenue(spark, *exports, str(tmp_path), keys=()).collect()
    revenue = run_sql(awkward_tables, sql.TOTAL_DAILY_REVENUE)["revenue"].to_pylist()
    assert (result.n_train, result.zero_days, result.status) == (
        len(revenue) - 30,
        revenue.count(0),
        "ok",
    )
    assert result.trend_gain == pytest.approx(
        100 * (1 - result.trend_smape / result.arima_smape)
    )


def test_unparseable_purchase_timestamp_raises_with_column_and_value(
    spark, exports, tmp_path
):
    with open(exports[0], "a") as orders_file:
        orders_file.write("late,1,canceled,the day after tomorrow\n")
    with pytest.raises(
        PySparkException,
        match="Unreadable time in order_purchase_timestamp: the day after tomorrow",
    ):
        job.forecast_revenue(spark, *exports, str(tmp_path))


@pytest.fixture
def update(spark, awkward_tables, tmp_path):
    """Return a function that upserts revenue for payments received in a period and checks it against reference SQL."""
    input_paths = [str(tmp_path / f"{name}.parquet") for name in queries.TABLES]
    pq.write_table(read(awkward_tables, "shop_orders"), input_paths[0])

    def run_update(
        until: dt.datetime, since: dt.datetime = dt.datetime(2000, 1, 1)
    ) -> list[str]:
        received_in_period = (pc.field("received_at") >= since) & (
            pc.field("received_at") < until
        )
        pq.write_table(
            read(awkward_tables, "order_payments").filter(received_in_period),
            input_paths[1],
        )
        revenue_df = job.update_daily_revenue(
            spark, *input_paths, str(tmp_path / "revenue")
        )
        assert_same_rows(revenue_df, run_sql(tmp_path, sql.DAILY_REVENUE_UPSERT))
        return [
            load.quarter
            for load in RevenueTable(spark, str(tmp_path / "revenue")).applied()
        ]

    return run_update


def test_incremental_revenue_loads_are_correct_and_idempotent(update):
    for until in (
        dt.datetime(2017, 7, 1),
        dt.datetime(2018, 1, 1),
        dt.datetime(2018, 1, 1),
    ):
        applied_quarters = update(until)
    assert applied_quarters[-4:] == [
        "2017-01-01",
        "2017-04-01",
        "2017-07-01",
        "2017-10-01",
    ]


def write_sales(output_dir, **amounts) -> list[str]:
    """Write one order and payment per shop per day with the given amounts, starting at day 0, and return the paths."""
    shops, days, values = zip(
        *((shop, n, float(y)) for shop, ys in amounts.items() for n, y in enumerate(ys))
    )
    ids = list(map(str, range(len(days))))
    timestamps = [dt.datetime.combine(day(n), dt.time()) for n in days]
    orders = {
        "shop_id": shops,
        "order_status": ["delivered"] * len(ids),
        "order_purchase_timestamp": timestamps,
    }
    payments = {
        "payment_sequential": days,
        "payment_type": shops,
        "payment_value": values,
        "received_at": timestamps,
    }
    paths = [str(output_dir / f"{name}.parquet") for name in queries.TABLES]
    for path, columns in zip(paths, (orders, payments)):
        pq.write_table(pa.table({"order_id": ids, **columns}), path)
    return paths


def test_holdout_split_keeps_series_shorter_than_holdout_period(spark, tmp_path):
    write_sales(tmp_path, brief=[1] * 10, longer=[2] * 33)
    assert collect_tuples(queries.holdout_by_days(spark, str(tmp_path))) == [
        *[("brief", day(n), 1, "test") for n in range(10)],
        *[("longer", day(n), 2, "train" if n < 3 else "test") for n in range(33)],
    ]


def test_outlook_matches_recommended_model_fitted_on_full_history(spark, tables):
    outlook = collect_pandas(
        queries.revenue_outlook_job(spark, tables), "shop_id", "ds"
    )
    comparison = collect_pandas(queries.revenue_forecast_job(spark, tables)).set_index(
        "shop_id"
    )
    models = build_forecasters(ARIMA_ORDERS[0], SARIMA_ORDERS[0])
    assert (
        list(outlook)[2:]
        == "step_no n_days model_name holdout_smape forecast band_low band_high".split()
    )
    assert (
        set(outlook["shop_id"]) == set(comparison.index)
        and outlook["model_name"].nunique() >= 3
    )
    for shop, series in (
        run_sql(tables, sql.DAILY_REVENUE).sort_by("ds").to_pandas().groupby("shop_id")
    ):
        rows = outlook[outlook["shop_id"] == shop]
        name = comparison.loc[shop, "recommended"]
        revenue = series["revenue"]
        future_dates = [
            series["ds"].max() + dt.timedelta(days=step) for step in range(1, 31)
        ]
        assert (list(rows["ds"]), list(rows["step_no"])) == (
            future_dates,
            list(range(1, 31)),
        )
        assert set(zip(rows["model_name"], rows["n_days"])) == {
            (name or "last_value", len(series))
        }
        np.testing.assert_array_equal(
            rows["holdout_smape"],
            comparison.loc[shop, f"{name}_smape"] if name else np.nan,
        )
        values = map(float, [*revenue, *[0] * 30])
        padded_df = create_small_dataframe(
            spark, zip([*series["ds"], *future_dates], values), "ds date, y double"
        )
        expected = (
            collect_pandas(models[name](split_holdout(padded_df, []), [], "y"), "ds")[
                "forecast"
            ]
            if name
            else revenue.iloc[-1]
        )
        np.testing.assert_allclose(rows["forecast"], np.float64(expected))


def test_outlook_uses_horizons_and_model_orders_from_cli(spark, tmp_path):
    orders_path, payments_path = write_sales(
        tmp_path, rising=range(10, 50), rhythm=[10, 50, 20, 90, 30] * 8
    )
    options = "--holdout-days 5 --outlook-days 3 --plain-model 0,2,0 --seasonal-model 0,0,0,0,1,0,5"
    path_args = (
        "--orders",
        orders_path,
        "--payments",
        payments_path,
        "--output",
        str(tmp_path),
    )
    cli.main(["publish-outlook", *path_args, *options.split()])
    outlook = read(tmp_path, "outlook").to_pandas().sort_values(["shop_id", "ds"])
    assert list(outlook["model_name"]) == ["sarima"] * 3 + ["arima"] * 3
    np.testing.assert_allclose(outlook["forecast"], [10, 50, 20, 50, 51, 52])
    np.testing.assert_allclose(
        outlook[["band_low", "band_high"]][:2], [[8, 12], [40, 60]]
    )


def test_cli_runs_job_without_grouping_keys(
    spark, awkward_tables, exports, tmp_path, caplog
):
    with caplog.at_level("INFO", "foreglass"):
        cli.main(
            [
                "build-daily-revenue",
                "--orders",
                exports[0],
                "--payments",
                exports[1],
                "--output",
                str(tmp_path),
                "--keys",
            ]
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "daily_revenue.parquet")),
        run_sql(awkward_tables, sql.TOTAL_DAILY_REVENUE),
    )
    assert "n_delivered" in caplog.text
