import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, spark_partition_id

from foreglass.operators.blocks import BLOCK, UNSPLIT_BLOCK_ID, assign_blocks
from foreglass.operators.episodes import find_failure_episodes, add_horizon_label
from foreglass.operators.joins import (
    BROADCAST_BYTES_SETTING,
    can_broadcast,
    lookup_join,
)
from foreglass.operators.ordered import OrderedRows, add_chronological_index
from foreglass.operators.rolling import (
    MARGIN_COLUMNS,
    rolling_features,
    rolling_features_within_partitions,
)
from foreglass.runtime import materialise
from foreglass.sources.files import create_small_dataframe
from tests.support import (
    assert_same_rows,
    collect_pandas,
    timestamp_at_minute,
    setting,
    collect_tuples,
)


@pytest.fixture(scope="module")
def log() -> pd.DataFrame:
    """Return skewed data with a hot key (half the rows), a null key, a single-row key and long runs of null values."""
    rng = np.random.default_rng(1)
    n = 400
    values = np.where(np.arange(n) // 70 % 2 == 0, np.nan, rng.integers(0, 50, n))
    return pd.DataFrame(
        {
            "key": [
                *rng.choice(np.array(["hot", "hot", "hot", "a", "b", None]), n - 1),
                "single",
            ],
            "time": np.arange(n),
            "value": values,
            "event": np.where(rng.random(n) < 0.03, np.arange(n), np.nan),
            "flag": rng.random(n) < 0.2,
        }
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_columns_match_pandas(spark, either_scale, log, keys):
    shuffled_df = spark.createDataFrame(log.sample(frac=1, random_state=0)).replace(
        float("nan"), None
    )
    result = collect_pandas(
        OrderedRows.of(shuffled_df, keys, ["time"])
        .with_index("index")
        .with_running_sums(running="value")
        .with_totals(total="value")
        .with_earlier_max("record", "value")
        .with_next_value("next_event", "event")
        .with_run_numbers("run", "flag")
        .with_gaps_filled(["value"])
        .rows,
        "time",
    )

    groups = log.groupby(log["key"].fillna("null") if keys else np.zeros(len(log)))
    expected = {
        "index": groups.cumcount(),
        "running": groups["value"].transform(lambda values: values.fillna(0).cumsum()),
        "total": groups["value"].transform("sum"),
        "record": groups["value"].transform(
            lambda values: values.cummax().ffill().shift()
        ),
        "next_event": groups["event"].transform(
            lambda events: events.shift(-1).bfill()
        ),
        "run": groups["flag"].transform(
            lambda flags: (flags != flags.shift()).cumsum() - 1
        ),
        "value": groups["value"].transform(lambda values: values.ffill().bfill()),
    }
    for name, column in expected.items():
        np.testing.assert_array_equal(result[name], column, err_msg=name)


def test_only_hot_keys_are_split_into_blocks(spark, at_scale):
    df = spark.range(1000).selectExpr("if(id < 900, -1, id) AS key", "id")
    blocks_df, is_split = assign_blocks(df, ["key"], ["id"])
    block_sizes = collect_pandas(blocks_df.groupBy("key", BLOCK).count())
    assert is_split
    assert block_sizes["count"].max() <= 16
    assert ((block_sizes["key"] >= 0) == (block_sizes[BLOCK] == UNSPLIT_BLOCK_ID)).all()


def test_duplicate_rows_are_distributed_across_blocks(spark, at_scale):
    df = spark.range(300).selectExpr(
        "1 AS key", "if(id BETWEEN 50 AND 250, 50, id) AS time"
    )
    blocks_df, _ = assign_blocks(df, ["key"], ["time"])
    assert collect_pandas(blocks_df.groupBy(BLOCK).count())["count"].max() <= 16
    indexed = collect_pandas(add_chronological_index(df, ["key"], ["time"]), "row_no")
    assert list(indexed["row_no"]) == list(range(300))
    assert indexed["time"].is_monotonic_increasing


def test_prunes_blocks_far_from_requested_percentile(spark, at_scale):
    ordered = OrderedRows.of(
        spark.range(1001).withColumn("n", lit(1)), [], ["id"]
    ).with_index("row_no")
    candidate_rows = collect_tuples(
        ordered.only_near_percentiles("n", [50]).rows, "id", "row_no"
    )
    assert (500, 500) in candidate_rows and len(candidate_rows) <= 32


def test_forward_fills_then_backfills_within_each_key(spark):
    rows = [
        ("a", 0, None),
        ("a", 1, 2.0),
        ("a", 2, None),
        ("a", 3, 5.0),
        ("a", 4, None),
        ("b", 0, None),
    ]
    df = create_small_dataframe(spark, rows, "key string, time int, x double")
    filled_df = OrderedRows.of(df, ["key"], ["time"]).with_gaps_filled(["x"]).rows
    assert [x for *_, x in collect_tuples(filled_df)] == [2, 2, 2, 5, 5, None]


@pytest.mark.parametrize("chunk_rows", [7, 4096])
def test_rolling_features_match_pandas(spark, log, chunk_rows):
    indexed = log.fillna({"key": "null"})
    indexed["row_no"] = indexed.groupby("key").cumcount()
    df = spark.createDataFrame(indexed).replace(float("nan"), None)
    result = collect_pandas(
        rolling_features(
            df, ["key"], "row_no", ["value"], window=5, chunk_rows=chunk_rows
        ),
        "time",
    )

    values = indexed.groupby("key")["value"]
    expected = {
        "value_rmean5": values.transform(lambda x: x.rolling(5, min_periods=1).mean()),
        "value_rstd5": values.transform(
            lambda x: x.rolling(5, min_periods=1).std().fillna(0)
        ),
        "value_diff": values.diff().fillna(0),
    }
    for name, column in expected.items():
        np.testing.assert_allclose(
            result[name],
            column.where(indexed["value"].notna()),
            atol=1e-6,
            err_msg=name,
        )


@pytest.mark.parametrize("window", [5, 40])
def test_rolling_within_partitions_is_consistent_across_block_and_batch_boundaries(
    spark, either_scale, log, window
):
    df = spark.createDataFrame(log).replace(float("nan"), None)
    blocks_df = materialise(
        OrderedRows.of(df, ["key"], ["time"])
        .with_index("row_no")
        .with_block_margins(*MARGIN_COLUMNS)
        .rows
    )
    expected = rolling_features(
        blocks_df.drop(*MARGIN_COLUMNS), ["key"], "row_no", ["value", "event"], window
    ).toArrow()
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert_same_rows(
            rolling_features_within_partitions(
                blocks_df, ["key"], "row_no", ["value", "event"], window
            ),
            expected,
        )
    with pytest.raises(PythonException, match="not in order"):
        rolling_features_within_partitions(
            blocks_df.repartition(3, "time"), ["key"], "row_no", ["value"], window
        ).collect()


def test_rolling_stddev_is_exactly_zero_after_spike_leaves_window(spark):
    df = spark.range(10).selectExpr("id", "if(id = 0, 1e12D, 0.1D) AS x")
    stddevs = collect_pandas(rolling_features(df, [], "id", ["x"], window=3), "id")[
        "x_rstd3"
    ]
    assert list(stddevs == 0) == [True, False, False] + [True] * 7


def test_failure_episodes_and_horizon_labels(spark):
    statuses = [
        "NORMAL",
        "NORMAL",
        "NORMAL",
        "BROKEN",
        "RECOVERING",
        "NORMAL",
        "NORMAL",
        "NORMAL",
        None,
    ]
    df = create_small_dataframe(
        spark,
        [
            (timestamp_at_minute(minute), status)
            for minute, status in enumerate(statuses)
        ],
        "ts timestamp_ntz, status string",
    )
    is_failure = ~col("status").eqNullSafe("NORMAL")

    episodes_df = find_failure_episodes(
        df, [], ["ts"], is_failure, broken=col("status").eqNullSafe("BROKEN")
    )
    assert collect_tuples(episodes_df) == [
        (1, timestamp_at_minute(3), timestamp_at_minute(4), 2, True),
        (3, timestamp_at_minute(8), timestamp_at_minute(8), 1, False),
    ]
    labelled_df = add_horizon_label(
        df, [], "ts", is_failure, "label", horizon_minutes=2
    )
    assert list(collect_pandas(labelled_df, "ts")["label"]) == [
        0,
        1,
        1,
        1,
        1,
        0,
        1,
        1,
        1,
    ]


def test_horizon_label_matches_brute_force(spark, either_scale):
    rng = np.random.default_rng(9)
    rows = [
        (int(key), int(minute), bool(rng.random() < 0.03))
        for key, minute in rng.integers((0, 0), (3, 300), (600, 2))
    ]
    df = create_small_dataframe(
        spark,
        [(*row, timestamp_at_minute(row[1])) for row in rows],
        "key int, at int, fails boolean, ts timestamp_ntz",
    )
    failures = [(key, minute) for key, minute, is_failure in rows if is_failure]
    expected = [
        (
            key,
            minute,
            any(
                failure_key == key and 0 <= failure_minute - minute <= 7
                for failure_key, failure_minute in failures
            ),
        )
        for key, minute, _ in rows
    ]
    labelled_df = add_horizon_label(
        df, ["key"], "ts", col("fails"), "label", horizon_minutes=7
    )
    assert collect_tuples(labelled_df, "key", "at", "label") == sorted(expected)


def test_lookup_join_preserves_rows_and_is_null_safe(spark, either_scale):
    df = spark.range(100, numPartitions=5).selectExpr(
        "id", "if(id < 60, NULL, id) AS key"
    )
    lookup_df = spark.range(70).selectExpr("nullif(id, 0) AS key", "-id AS name")
    joined_df = lookup_join(df, lookup_df, ["key"], "left")
    assert collect_tuples(joined_df, "id", "name") == [
        (n, 0 if n < 60 else -n if n < 70 else None) for n in range(100)
    ]


def test_large_lookup_join_distributes_hot_key_across_partitions(spark, at_scale):
    df = spark.range(400, numPartitions=10).selectExpr("if(id % 50 = 0, 1, 0) AS key")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "20"),
    ):
        joined_df = lookup_join(df, spark.range(2).toDF("key"), ["key"], n_rows=2)
        (_, hot_key_partitions), (_, rare_key_partitions) = collect_tuples(
            joined_df.select("key", spark_partition_id())
            .distinct()
            .groupBy("key")
            .count()
        )
    assert hot_key_partitions >= 5 and rare_key_partitions == 1


def test_long_strings_count_against_the_broadcast_limit(spark):
    with setting(spark, BROADCAST_BYTES_SETTING, "1000"):
        broadcastable = [
            can_broadcast(spark.range(10).selectExpr(f"repeat('x', {length})"), 10)
            for length in (80, 90)
        ]
    assert broadcastable == [True, False]
