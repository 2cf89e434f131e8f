"""Streaming tests. Each job reads its input as three files and is restarted twice during the run."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from foreglass.sources.files import read_table, create_small_dataframe
from foreglass.streaming import episodes, sql
from foreglass.streaming.journal import Journal
from tests.support import timestamp_at_minute, get_query_plan, read, collect_tuples


def split_into_three_batches(table: pa.Table, shuffle: bool = True) -> list[pa.Table]:
    row_indices = (
        np.random.default_rng(8).permutation(table.num_rows)
        if shuffle
        else np.arange(table.num_rows)
    )
    return [
        table.take(batch_indices) for batch_indices in np.array_split(row_indices, 3)
    ]


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_late_row_replay_reads_only_affected_journal_partitions(spark, tmp_path):
    schema = "pump_id bigint, ts timestamp_ntz"
    journal = Journal(spark, str(tmp_path), schema, ["pump_id"])
    for day in (0, 1, 2, 2):
        journal.record(
            f"batch-{day}",
            create_small_dataframe(
                spark,
                [(pump_id, timestamp_at_minute(1440 * day)) for pump_id in range(9)],
                schema,
            ),
        )
    late_df = create_small_dataframe(
        spark, [(4, timestamp_at_minute(1440))], "pump_id bigint, since timestamp_ntz"
    )
    for same_day, expected_days in ((True, [1]), (False, [1, 2])):
        replayed_df = journal.replay(late_df, ["pump_id"], "since", same_day)
        assert collect_tuples(replayed_df, "pump_id", "ts") == [
            (4, timestamp_at_minute(1440 * day)) for day in expected_days
        ]
        assert len(replayed_df.inputFiles()) == len(
            expected_days
        ) and "GreaterThanOrEqual(ts," in get_query_plan(replayed_df)
