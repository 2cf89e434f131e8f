"""Health metrics for the sensor stream, per pump and hour.

Duplicates can arrive arbitrarily late, so every reading ID must be retained. IDs are persisted to a narrow journal
rather than held in executor state, and only the hours affected by a micro-batch are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from foreglass.functions.temporal import seconds_between, start_of_hour
from foreglass.operators.selection import missing_value_conditions, select_by_prefix
from foreglass.plans.pumps.logs import PUMP_KEYS, is_failing
from foreglass.runtime import cached
from foreglass.sources import schemas
from foreglass.sources.keyed import KeyedTable
from foreglass.streaming.feed import Feed
from foreglass.streaming.journal import Journal

PUMP_HOUR_KEYS = (*PUMP_KEYS, "hour_start")
JOURNAL_SCHEMA = (
    "pump_id bigint, hour_start timestamp_ntz, ts timestamp_ntz, reading_id bigint, n_missing int, failing boolean, "
    "delay_seconds double"
)
SCHEMA = (
    "pump_id bigint, hour_start timestamp_ntz, n_rows bigint, n_repeats bigint, silent_minutes int, n_missing bigint, "
    "n_failing bigint, max_delay_seconds double"
)


def open_health_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the hourly health table maintained by :func:`track_sensor_health`."""
    return KeyedTable(spark, f"{output}/hourly_health", SCHEMA, PUMP_HOUR_KEYS)


def track_sensor_health(
    spark: SparkSession, readings: Feed, output: str
) -> StreamingQuery:
    """Maintain hourly health metrics for each pump.

    Tracks row count, duplicates, minutes without readings, missing values, failing readings and maximum delay.
    """
    journal = Journal(spark, f"{output}/journal", JOURNAL_SCHEMA, PUMP_KEYS)
    health_table = open_health_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            journal.record(batch_name, batch_df)
            affected_df = journal.replay(
                batch_df.select(*PUMP_HOUR_KEYS).distinct(),
                PUMP_HOUR_KEYS,
                since="hour_start",
                same_day=True,
            )
            health_table.upsert(batch_name, _aggregate_hourly_health(affected_df))

    return readings.start(
        _extract_health_indicators(readings.read_pump_log(spark)), output, process_batch
    )


def _extract_health_indicators(readings: DataFrame) -> DataFrame:
    missing_conditions = missing_value_conditions(
        readings, select_by_prefix(readings, schemas.SENSOR_PREFIX)
    )
    return readings.select(
        *PUMP_KEYS,
        start_of_hour("ts").alias("hour_start"),
        "ts",
        "reading_id",
        expr(
            " + ".join(f"int({condition})" for condition in missing_conditions.values())
            or "0"
        ).alias("n_missing"),
        is_failing().alias("failing"),
        seconds_between("ts", "received_at").alias("delay_seconds"),
    )


def _aggregate_hourly_health(indicators_df: DataFrame) -> DataFrame:
    return indicators_df.groupBy(*PUMP_HOUR_KEYS).agg(
        count("*").alias("n_rows"),
        (count("*") - count_distinct("reading_id")).alias("n_repeats"),
        expr("60 - bit_count(bit_or(shiftleft(1L, minute(ts))))").alias(
            "silent_minutes"
        ),
        F.sum("n_missing").alias("n_missing"),
        count_if("failing").alias("n_failing"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )
