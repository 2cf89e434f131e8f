"""Tests for data profiling, percentiles, imputation, scaling and train/test splits."""

import datetime as dt
import hashlib
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from foreglass.operators import profiling, quantiles, splits
from foreglass.operators.cleaning import (
    MedianImputationRule,
    impute_medians,
    normalise_timestamps,
)
from foreglass.operators.scaling import StandardScaler
from foreglass.operators.selection import drop_null_rows, time_slice, union_sources
from foreglass.sources.files import create_small_dataframe
from tests.support import NAN, day, collect_pandas, timestamp_at_minute, collect_tuples


def sort_by_hash(ids):
    return sorted(
        ids, key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest()
    )


@pytest.fixture(scope="module")
def measurements() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    n = 3001
    return pd.DataFrame(
        {
            "smooth": np.where(rng.random(n) < 0.1, NAN, rng.normal(size=n)),
            "coarse": rng.integers(0, 4, n).astype(float),
            "constant": 7.0,
            "single": [1.5] + [NAN] * (n - 1),
            "absent": NAN,
        }
    )


def test_percentiles_are_exact(spark, either_scale, measurements):
    grid = collect_pandas(
        quantiles.percentile_grid(
            spark.createDataFrame(measurements), list(measurements)
        ),
        "pct_no",
    )
    assert "absent" not in set(grid["column_name"])
    for name in ("smooth", "coarse", "constant", "single"):
        expected = np.nanpercentile(measurements[name], range(1, 100))
        np.testing.assert_allclose(
            grid[grid["column_name"] == name]["pct_value"], expected, atol=1e-12
        )


def test_approx_percentiles_are_within_rank_error_bound(spark, measurements):
    df = spark.createDataFrame(measurements).repartition(7)
    grid = collect_pandas(
        quantiles.approx_percentile_grid(df, list(measurements)), "pct_no"
    )
    assert len(grid) == 4 * 99
    for name, actual in grid.groupby("column_name"):
        values = np.sort(measurements[name].dropna())
        target_ranks = actual["pct_no"] * len(values) / 100
        tolerance = 0.001 * len(values) + 1
        assert (actual["n_values"] == len(values)).all() and actual[
            "pct_value"
        ].is_monotonic_increasing
        assert (
            np.searchsorted(values, actual["pct_value"], "left")
            <= target_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, actual["pct_value"], "right")
            >= target_ranks - tolerance
        ).all()


def test_approx_percentiles_are_accurate_beyond_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCHES_PER_MERGE", 3)
    n = 1_000_000
    ranks_df = spark.range(n, numPartitions=10).selectExpr(
        f"double(id * 7919 % {n}) AS rank"
    )
    grid = collect_pandas(
        quantiles.approx_percentile_grid(ranks_df, ["rank"]), "pct_no"
    )
    np.testing.assert_allclose(
        grid["pct_value"], grid["pct_no"] * n / 100, rtol=0, atol=0.001 * n
    )


def test_missing_tiers_round_half_to_even(spark):
    expected = [
        (0, "none"),
        (1, "none"),
        (2, "low"),
        (4001, "low"),
        (4002, "high"),
        (19801, "high"),
        (19802, "drop"),
    ]
    df = create_small_dataframe(spark, expected, "missing int, wanted string")
    assert (
        collect_tuples(
            df.select("missing", profiling.missing_tier(col("missing"), lit(20_000)))
        )
        == expected
    )


def test_detects_sparse_and_exported_index_columns(spark):
    df = spark.range(200).selectExpr(
        "id AS `Unnamed: 0`",
        "id AS full",
        "if(id < 2, 1, NULL) AS thin",
        "if(id < 1, 1, NULL) AS dead",
    )
    assert collect_tuples(
        profiling.null_profile(df, [], df.columns).where("tier = 'drop'"), "column_name"
    ) == [("dead",)]
    assert profiling.find_exported_index_columns(df) == ["Unnamed: 0"]


def test_duplicates_include_rows_with_nulls_and_can_mask_time_gaps(spark):
    df = create_small_dataframe(
        spark,
        [
            (timestamp_at_minute(0), None),
            (timestamp_at_minute(0), None),
            (timestamp_at_minute(2), 1.0),
        ],
        "ts timestamp_ntz, x double",
    )
    assert collect_tuples(profiling.duplicate_count(df, [])) == [(3, 1)]
    assert collect_tuples(df.agg(*profiling.continuity_gap("ts"))) == [(3, 0)]


def test_class_distribution_over_labelled_or_all_rows(spark):
    labels_df = spark.range(200).selectExpr(
        "CASE WHEN id = 0 THEN 1 WHEN id < 100 THEN 0 END AS label"
    )
    assert collect_tuples(profiling.class_distribution(labels_df, "label")) == [
        (0, 99, 0.99, False),
        (1, 1, 0.01, False),
    ]
    assert collect_tuples(
        profiling.class_distribution(labels_df, "label", of_all_rows=True)
    )[1] == (1, 1, 0.005, True)


def test_medians_are_computed_before_clipping_and_imputation(spark):
    rows = zip(
        range(5),
        [-5.0, 30.0, 50.0, 250.0, None],
        *[[0.0, 0.0, 100.0, 120.0, 140.0]] * 2,
        [None] * 5,
    )
    rules = {
        "age": MedianImputationRule(bounds=(0.0, 110.0)),
        "with_zeros": MedianImputationRule(sentinel=0.0),
        "without": MedianImputationRule(sentinel=0.0, sentinel_in_median=False),
        "empty": MedianImputationRule(bounds=(1.0, 2.0)),
    }
    df = create_small_dataframe(
        spark,
        rows,
        "id int, age double, with_zeros double, without double, empty double",
    )
    imputed = collect_pandas(impute_medians(df, rules), "id")
    assert list(imputed["age"]) == [0, 30, 50, 110, 40]
    assert list(imputed["with_zeros"]) == [100, 100, 100, 120, 140]
    assert list(imputed["without"]) == [120, 120, 100, 120, 140]
    assert imputed["empty"].isna().all()


def test_format_order_resolves_ambiguous_dates(spark):
    df = create_small_dataframe(spark, [("04/03/2023 10:20",)], "text string")
    assert normalise_timestamps(df, "text", "time").first()[1:] == (
        dt.datetime(2023, 4, 3, 10, 20),
        2,
    )
    day_first_df = normalise_timestamps(
        df, "text", "time", ["dd/MM/yyyy HH:mm", "MM/dd/yyyy HH:mm"]
    )
    assert day_first_df.first()[1:] == (dt.datetime(2023, 3, 4, 10, 20), 1)


def test_union_by_name_time_slice_and_drop_null_rows(spark):
    left_df = create_small_dataframe(
        spark, [(day(0), "a"), (day(1), ""), (day(2), " ")], "ds date, text string"
    )
    right_df = create_small_dataframe(
        spark,
        [(NAN, "b", day(1)), (1.0, "c", day(3))],
        "x double, text string, ds date",
    )
    union_df = union_sources([left_df, right_df])
    assert collect_tuples(time_slice(union_df, "ds", day(1), day(2)), "text") == [
        ("",),
        (" ",),
        ("b",),
    ]
    assert collect_tuples(drop_null_rows(union_df, ["text"]), "text") == [
        (" ",),
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_tuples(drop_null_rows(union_df)) == [(day(3), "c", 1.0)]


def test_scaler_uses_population_stddev_and_round_trips(spark):
    df = create_small_dataframe(
        spark,
        [(1.0, 0.1, None), (3.0, 0.1, None), (None, 0.1, None)],
        "x double, flat double, empty double",
    )
    scaler = StandardScaler.fit(df, df.columns)
    assert StandardScaler.from_table(scaler.to_table(spark)) == scaler
    assert collect_tuples(scaler.transform(df), "z_x", "z_flat", "z_empty") == [
        (None, 0, None),
        (-1, 0, None),
        (1, 0, None),
    ]
    assert collect_tuples(df.select(scaler.as_array())) == [
        ([-1, 0, 0],),
        ([0, 0, 0],),
        ([1, 0, 0],),
    ]


@pytest.mark.parametrize("n", [0, 1, 11, 9001])
def test_random_split_assigns_lowest_hashes_to_test_set(spark, n):
    test_df = splits.split_random(spark.range(n), "id").where(splits.is_test())
    assert {row.id for row in test_df.collect()} == set(
        sort_by_hash(range(n))[: -(-n // 5)]
    )


def test_stratified_split_allocates_by_largest_remainder(spark):
    df = spark.range(23).selectExpr(
        "id", "CASE WHEN id < 1 THEN 'a' WHEN id < 10 THEN 'b' ELSE 'c' END AS label"
    )
    test_df = splits.split_stratified(df, "id", "label", Fraction(1, 4)).where(
        splits.is_test()
    )
    assert {row.id for row in test_df.collect()} == {
        *sort_by_hash(range(1, 10))[:2],
        *sort_by_hash(range(10, 23))[:4],
    }
    with pytest.raises(ValueError, match="Cannot stratify"):
        splits.split_stratified(spark.range(1000), "id", "id")


@pytest.mark.parametrize(("n", "size"), [(5, 10), (500, 10), (12_000, 10_500)])
def test_sample_has_exact_size_and_hash_order(spark, n, size):
    sample = collect_pandas(
        splits.sample_exact(spark.range(n), ["id"], size), "sample_no"
    )
    assert list(sample["id"]) == sort_by_hash(range(n))[:size]
    assert list(sample["sample_no"]) == list(range(min(n, size)))


def test_time_split_retries_when_test_set_has_no_positives(spark):
    df = spark.range(20).selectExpr(
        "id div 10 AS key", "id % 10 + 1 AS place", "int(id IN (6, 15)) AS label"
    )
    train_df = splits.split_by_time_fraction(df, ["key"], "place", "label").where(
        splits.is_train()
    )
    assert collect_tuples(train_df.groupBy("key", "train_fraction").count()) == [
        (0, 0.6, 6),
        (1, 0.5, 5),
    ]
