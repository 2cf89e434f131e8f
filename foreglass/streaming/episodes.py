"""Streaming table of pump failure episodes. Late-arriving readings can extend, split or create episodes.

Each episode stores the normal reading that closed it. A new reading cannot affect episodes that closed before it, so
each pump is replayed only from its earliest new reading or the start of an affected episode, whichever is earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery

from foreglass.operators.ordered import add_run_ids
from foreglass.plans.pumps.logs import (
    PUMP_KEYS,
    STATUS_COLUMN,
    TIME_ORDER,
    episode_flag_columns,
    is_failing,
)
from foreglass.runtime import cached
from foreglass.sources.keyed import KeyedTable
from foreglass.streaming.feed import Feed
from foreglass.streaming.journal import Journal

JOURNAL_SCHEMA = (
    "pump_id bigint, ts timestamp_ntz, reading_id bigint, machine_status string"
)
SCHEMA = (
    "pump_id bigint, first_reading_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, n_rows bigint, "
    "has_broken boolean, has_recovering boolean, is_open boolean, "
    "closed_by struct<ts: timestamp_ntz, reading_id: bigint>"
)


def open_episode_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table maintained by :func:`track_episodes`."""
    return KeyedTable(
        spark,
        f"{output}/episodes",
        SCHEMA,
        [*PUMP_KEYS, "first_reading_id"],
        lookup_keys=PUMP_KEYS,
    )


def track_episodes(spark: SparkSession, readings: Feed, output: str) -> StreamingQuery:
    """Upsert and delete each pump's failure episodes as readings arrive."""
    journal = Journal(spark, f"{output}/journal", JOURNAL_SCHEMA, PUMP_KEYS)
    table = open_episode_table(spark, output)
    sort_key = struct(*TIME_ORDER)
    episode_start = struct(
        col("start_ts").alias("ts"), col("first_reading_id").alias("reading_id")
    )

    def process_batch(batch: DataFrame, commit_name: str) -> None:
        with cached(batch):
            journal.record(commit_name, batch)
            batch_starts = batch.groupBy(*PUMP_KEYS).agg(F.min(sort_key).alias("since"))
            affected = (
                table.rows_for(batch_starts)
                .join(batch_starts, list(PUMP_KEYS))
                .filter("is_open OR closed_by >= since")
            )
            candidate_starts = batch_starts.unionByName(
                affected.select(*PUMP_KEYS, episode_start.alias("since"))
            )
            with cached(
                candidate_starts.groupBy(*PUMP_KEYS).agg(F.min("since").alias("since"))
            ) as replay_starts:
                replayed = journal.replay(
                    replay_starts, PUMP_KEYS, since="since.ts"
                ).filter(sort_key >= col("since"))
                table.upsert(
                    commit_name,
                    _episodes(replayed.select(*PUMP_KEYS, *TIME_ORDER, STATUS_COLUMN)),
                    remove=affected,
                )

    return readings.start(
        readings.read_pump_log(spark).select(*PUMP_KEYS, *TIME_ORDER, STATUS_COLUMN),
        output,
        process_batch,
    )


def _episodes(statuses: DataFrame) -> DataFrame:
    """Build episodes by grouping each failing run with the next normal run, whose first reading closes the episode."""
    failing = col("failing")
    sort_key = struct(*TIME_ORDER)
    runs = add_run_ids(
        statuses.withColumn("failing", is_failing()), PUMP_KEYS, TIME_ORDER, "failing"
    )
    episodes = runs.groupBy(
        *PUMP_KEYS, (col("run_no") + failing.cast("int")).alias("pair_no")
    ).agg(
        F.min(sort_key)["reading_id"].alias("first_reading_id"),
        F.min("ts").alias("start_ts"),
        F.max(when(failing, col("ts"))).alias("end_ts"),
        count_if(failing).alias("n_rows"),
        *[
            bool_or(condition).alias(name)
            for name, condition in episode_flag_columns().items()
        ],
        bool_and(failing).alias("is_open"),
        F.min(when(~failing, sort_key)).alias("closed_by"),
    )
    return episodes.filter("n_rows > 0").drop("pair_no")
