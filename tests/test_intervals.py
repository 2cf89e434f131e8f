import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from foreglass.operators.episodes import compute_downtime, add_episode_labels
from foreglass.plans.pumps import sql
from foreglass.sources.files import create_small_dataframe
from foreglass.sources.schemas import PUMP_EPISODES
from tests.support import (
    assert_same_rows,
    timestamp_at_minute,
    read,
    run_sql,
    collect_tuples,
)

TICK = dt.timedelta(microseconds=1)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def episodes() -> list[tuple]:
    """Return overlapping episodes from zero length to months, half for one pump, plus each kind of invalid episode."""
    rng, rows = random.Random(1), []
    for _ in range(150):
        start = timestamp_at_minute(rng.uniform(0, 400_000))
        rows.append(
            (
                rng.choice([1, 1, 2, 3]),
                start,
                start + int(2 ** rng.uniform(-1, 42)) * TICK,
            )
        )
    adjacent = [
        (4, timestamp_at_minute(0), timestamp_at_minute(5)),
        (4, timestamp_at_minute(5), timestamp_at_minute(9)),
        (4, timestamp_at_minute(9) + TICK, timestamp_at_minute(10)),
    ]
    extreme_bounds = [
        (5, timestamp_at_minute(90), dt.datetime(9999, 12, 30)),
        (6, dt.datetime(1, 1, 3), timestamp_at_minute(90)),
    ]
    invalid = [
        (7, timestamp_at_minute(50), None),
        (7, None, timestamp_at_minute(9000)),
        (7, timestamp_at_minute(20_000), timestamp_at_minute(3)),
        (None, timestamp_at_minute(0), None),
    ]
    return [
        *rows,
        *rows[:20],
        *adjacent,
        *extreme_bounds,
        *invalid,
        (None, timestamp_at_minute(0), timestamp_at_minute(99)),
    ]


def test_labels_match_brute_force_and_preserve_rows(spark, either_scale, episodes):
    boundaries = {
        (pump, bound) for pump, *bounds in episodes for bound in bounds if bound
    }
    readings = [
        (pump, ts - offset + step * TICK)
        for pump, ts in boundaries
        for offset in (0 * DAY, DAY)
        for step in (-1, 0, 1)
    ]
    readings += [
        *readings[:50],
        (1, None),
        *[
            (pump, timestamp_at_minute(997 * n))
            for pump in (1, 5, 6, 8)
            for n in range(-5, 400)
        ],
    ]

    def get_expected_labels(pump, ts):
        intervals = [
            (start, end)
            for key, start, end in episodes
            if key == pump and None not in (pump, ts, start)
        ]
        in_episode = any(
            end is not None and start <= ts <= end for start, end in intervals
        )
        return in_episode, in_episode or any(
            ts < start and start - ts <= DAY for start, _ in intervals
        )

    df = create_small_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(readings)],
        "no int, pump_id bigint, ts timestamp_ntz",
    )
    labelled_df = add_episode_labels(
        df,
        ["pump_id"],
        "ts",
        create_small_dataframe(spark, episodes, PUMP_EPISODES),
        "label",
    )
    assert labelled_df.columns == ["no", "pump_id", "ts", "in_episode", "label"]
    assert collect_tuples(labelled_df, "no", "in_episode", "label") == [
        (i, *get_expected_labels(*row)) for i, row in enumerate(readings)
    ]


def test_labels_are_zero_without_episodes(spark):
    df = create_small_dataframe(
        spark, [(1, timestamp_at_minute(0))], "pump_id bigint, ts timestamp_ntz"
    )
    labelled_df = add_episode_labels(
        df, ["pump_id"], "ts", create_small_dataframe(spark, [], PUMP_EPISODES), "label"
    )
    assert collect_tuples(labelled_df) == [(1, timestamp_at_minute(0), 0, 0)]


def test_downtime_counts_overlaps_once(spark, at_scale, episodes, tmp_path):
    episodes_df = create_small_dataframe(spark, episodes, PUMP_EPISODES)
    pq.write_table(episodes_df.toArrow(), tmp_path / "episodes.parquet")
    downtime_df = compute_downtime(episodes_df, ["pump_id"])
    assert_same_rows(downtime_df, run_sql(tmp_path, sql.EPISODE_DOWNTIME))
    assert collect_tuples(downtime_df.filter("pump_id = 4")) == [
        (4, 2, pytest.approx(10))
    ]
