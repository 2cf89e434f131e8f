"""Streaming aggregation of customer churn features."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from foreglass.plans.churn.customers import (
    CUSTOMER,
    aggregate_customers,
    merged_rollups,
)
from foreglass.sources import schemas
from foreglass.sources.keyed import RollupTable
from foreglass.streaming.feed import Feed

SCHEMA = (
    "customer_id string, n_messages bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, duration_days double, "
    "cancel_count bigint, churn int"
)


def open_customer_table(spark: SparkSession, output: str) -> RollupTable:
    """Open the table maintained by :func:`track_customers`."""
    return RollupTable(spark, f"{output}/customers", SCHEMA, [CUSTOMER], merged_rollups)


def track_customers(spark: SparkSession, messages: Feed, output: str) -> StreamingQuery:
    """Maintain per-customer rollups. Each micro-batch writes only its partial aggregates, which are merged on read."""
    stream_df = messages.read(spark, schemas.CHAT_LOGS, multiline=True)
    table = open_customer_table(spark, output)
    return messages.start(
        stream_df,
        output,
        lambda batch, commit_name: table.add(commit_name, aggregate_customers(batch)),
    )
