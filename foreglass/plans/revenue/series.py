"""Build daily revenue series from orders and payments, and compute diagnostics before modelling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from foreglass.functions.numeric import MONEY, to_money
from foreglass.functions.temporal import parse_day
from foreglass.operators.joins import join_on_keys
from foreglass.operators.selection import filter_status, time_slice
from foreglass.operators.series import (
    DAY,
    SERIES_KIND,
    fill_missing_days,
    describe_series,
    iqr_outliers,
    stack_raw_and_differenced,
)
from foreglass.operators.stationarity import adf_test
from foreglass.runtime import materialise

SHOP_KEYS = ("shop_id",)
ORDER, REVENUE = "order_id", "revenue"
STATUS = "order_status"
PURCHASED = "order_purchase_timestamp"
DELIVERED = "delivered"

# Sales before this date are too sparse to model.
FIRST_DAY = dt.date(2017, 1, 1)


def revenue_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial revenue totals."""
    return [
        F.sum(REVENUE).cast(MONEY).alias(REVENUE),
        F.sum("n_payments").alias("n_payments"),
        F.max("last_received").alias("last_received"),
    ]


def aggregate_payments_by_order(payments: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate payments by order, so that orders with many payment rows do not skew later joins."""
    return payments.groupBy(ORDER, *group_cols).agg(
        F.sum(to_money("payment_value")).alias(REVENUE),
        count("*").alias("n_payments"),
        F.max("received_at").alias("last_received"),
    )


def filter_delivered_orders(orders: DataFrame) -> DataFrame:
    """Keep delivered orders with a non-null purchase timestamp and add the purchase date."""
    delivered = filter_status(orders, STATUS, DELIVERED).filter(
        col(PURCHASED).isNotNull()
    )
    return delivered.withColumn(DAY, parse_day(PURCHASED))


def aggregate_daily_payments(
    orders: DataFrame, payments: DataFrame, keys: Sequence[str] = SHOP_KEYS
) -> DataFrame:
    """Aggregate ``revenue``, ``n_payments`` and ``last_received`` for delivered orders by key and purchase date.

    Keys may be columns of either table.
    """
    order_totals = aggregate_payments_by_order(
        payments, *[key for key in keys if key not in orders.columns]
    )
    return (
        filter_delivered_orders(orders)
        .join(order_totals, ORDER)
        .groupBy(*keys, DAY)
        .agg(*revenue_merge_aggregates())
    )


def fill_revenue_gaps(
    daily_totals: DataFrame,
    keys: Sequence[str] = SHOP_KEYS,
    first_day: dt.date = FIRST_DAY,
) -> DataFrame:
    """Zero-fill missing days, then drop days before ``first_day``. Filling first lets a series start with zeros."""
    return time_slice(
        fill_missing_days(daily_totals, keys, [REVENUE, "n_payments"]),
        DAY,
        start=first_day,
    )


def build_daily_revenue(
    orders: DataFrame,
    payments: DataFrame,
    keys: Sequence[str] = SHOP_KEYS,
    first_day: dt.date = FIRST_DAY,
) -> DataFrame:
    """Build a gap-filled series of ``revenue`` and ``n_payments`` per key, or one overall series without keys."""
    return fill_revenue_gaps(
        aggregate_daily_payments(orders, payments, keys).drop("last_received"),
        keys,
        first_day,
    )


class RevenueLedger:
    """Daily totals of all orders and payments. One full outer join yields the series and its reconciliation counts."""

    def __init__(
        self, orders: DataFrame, payments: DataFrame, keys: Sequence[str] = SHOP_KEYS
    ):
        enriched_orders = orders.withColumns(
            {
                DAY: parse_day(PURCHASED),
                "is_delivered": col(STATUS).eqNullSafe(DELIVERED),
            }
        )
        grouped = enriched_orders.join(
            aggregate_payments_by_order(payments), ORDER, "full"
        ).groupBy(*keys, DAY, "is_delivered")
        self._days = materialise(
            grouped.agg(
                count("is_delivered").alias("n_orders"), *revenue_merge_aggregates()
            )
        )
        self._keys = keys

    def series(self) -> DataFrame:
        """Return the same series as :func:`build_daily_revenue`."""
        paid_days = self._days.filter(
            f"is_delivered AND {DAY} IS NOT NULL AND n_payments > 0"
        )
        return fill_revenue_gaps(
            paid_days.select(*self._keys, DAY, REVENUE, "n_payments"), self._keys
        )

    def load_counts(self) -> DataFrame:
        """Return one row of counts: loaded orders and payments, joined and delivered payments, and undated orders."""
        return self._days.selectExpr(
            "coalesce(sum(n_orders), 0) AS n_orders",
            "coalesce(sum(n_payments), 0) AS n_payments",
            "coalesce(sum(n_payments) FILTER (WHERE n_orders > 0), 0) AS n_joined",
            "coalesce(sum(n_payments) FILTER (WHERE is_delivered), 0) AS n_delivered",
            f"coalesce(sum(n_orders) FILTER (WHERE {DAY} IS NULL), 0) AS n_undated_orders",
        )


def check_stationarity(series: DataFrame, keys: Sequence[str] = SHOP_KEYS) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each raw and differenced series."""
    return adf_test(
        stack_raw_and_differenced(series, keys, REVENUE), [*keys, SERIES_KIND], REVENUE
    )


def compute_series_diagnostics(
    series: DataFrame, keys: Sequence[str] = SHOP_KEYS
) -> DataFrame:
    """Return one row per series with total, zero and outlier day counts, and raw and differenced stationarity flags."""
    stationarity_flags = (
        check_stationarity(series, keys)
        .groupBy(*keys)
        .agg(
            *[
                F.max(when(col(SERIES_KIND) == kind, col("stationary"))).alias(
                    f"stationary_{kind}"
                )
                for kind in ("raw", "diff")
            ]
        )
    )
    day_counts = describe_series(series, keys, REVENUE).select(
        *keys, "n_days", "zero_days"
    )
    outlier_counts = iqr_outliers(series, keys, REVENUE).select(*keys, "n_outliers")
    return join_on_keys(keys, day_counts, outlier_counts, stationarity_flags)
