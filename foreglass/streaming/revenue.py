"""Streaming aggregation of daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foreglass.operators.selection import time_slice
from foreglass.operators.series import DAY
from foreglass.plans.revenue.loads import TOTALS_SCHEMA
from foreglass.plans.revenue.series import (
    FIRST_DAY,
    ORDER,
    SHOP_KEYS,
    filter_delivered_orders,
    revenue_merge_aggregates,
    aggregate_payments_by_order,
)
from foreglass.runtime import cached
from foreglass.sources import schemas
from foreglass.sources.files import compute_input_fingerprint, read_input
from foreglass.sources.indexed import IndexedTable
from foreglass.sources.keyed import RollupTable
from foreglass.streaming.feed import Feed


def get_or_build_order_index(
    spark: SparkSession, orders: str, output: str
) -> IndexedTable:
    """Return an index of each eligible order's shop and day, rebuilding it only if the order files have changed."""
    index_path = f"{output}/order_index/{compute_input_fingerprint(spark, orders)}"
    if IndexedTable.exists(spark, index_path):
        return IndexedTable(spark, index_path)
    delivered_df = time_slice(
        filter_delivered_orders(read_input(spark, orders, schemas.SHOP_ORDERS)),
        DAY,
        start=FIRST_DAY,
    )
    return IndexedTable.write(
        delivered_df.select(ORDER, *SHOP_KEYS, DAY), ORDER, index_path
    )


def open_revenue_table(spark: SparkSession, output: str) -> RollupTable:
    """Open the daily revenue table maintained by :func:`track_revenue`."""
    return RollupTable(
        spark,
        f"{output}/daily_revenue",
        TOTALS_SCHEMA,
        [DAY, *SHOP_KEYS],
        _aggregate_by_day,
    )


def track_revenue(
    spark: SparkSession, payments: Feed, orders: str, output: str
) -> StreamingQuery:
    """Incrementally aggregate incoming payments into revenue by shop and purchase day.

    Orders are snapshotted at startup. Each micro-batch looks up only its own orders and writes only its own totals.
    """
    stream_df = payments.read(spark, schemas.ORDER_PAYMENTS)
    revenue_table = open_revenue_table(spark, output)
    order_index = get_or_build_order_index(spark, orders, output)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(aggregate_payments_by_order(batch_df)) as order_totals_df:
            revenue_table.add(
                batch_name, _aggregate_by_day(order_index.joined_to(order_totals_df))
            )

    return payments.start(stream_df, output, process_batch)


def _aggregate_by_day(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*SHOP_KEYS, DAY).agg(*revenue_merge_aggregates())
