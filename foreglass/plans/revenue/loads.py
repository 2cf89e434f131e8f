"""A stored daily revenue table that is updated incrementally from payment loads."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_replace, trunc

from foreglass.functions.columns import checksum
from foreglass.functions.numeric import MONEY
from foreglass.operators.series import DAY
from foreglass.plans.revenue.series import (
    SHOP_KEYS,
    fill_revenue_gaps,
    revenue_merge_aggregates,
    aggregate_daily_payments,
)
from foreglass.runtime import materialise
from foreglass.sources.keyed import KeyedTable

TOTALS_SCHEMA = f"shop_id bigint, {DAY} date, revenue {MONEY}, n_payments bigint, last_received timestamp_ntz"
UNDATED_QUARTER = "undated"


class QuarterlyLoad(NamedTuple):
    """Metadata for one quarter's payments as of one run. The fields, joined by underscores, form the commit name."""

    quarter: str
    first_arrival: str
    n_rows: str
    checksum: str


class RevenueTable:
    """Revenue totals per quarterly load, shop and day. Only days with payments are stored.

    Missing days are filled on read. If they were stored, one late payment would rewrite every day between it and
    the rest of its shop's series.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            f"quarter string, {TOTALS_SCHEMA}",
            ["quarter", *SHOP_KEYS, DAY],
        )

    def applied(self) -> list[QuarterlyLoad]:
        """Return all applied loads, oldest first. A revised quarter is listed once per revision."""
        return [
            QuarterlyLoad(*commit_name.split("_"))
            for commit_name in self._table.commits()
        ]

    def add_quarterly_loads(self, orders: DataFrame, payments: DataFrame) -> None:
        """Upsert ``payments`` as one load per calendar quarter of ``received_at``, oldest first.

        Reapplying a load is a no-op. A load that has changed, such as that of a quarter still in progress, replaces
        its previous totals. ``payments`` must therefore contain every payment received in each quarter it covers.
        Raises ``ValueError`` if a load has fewer rows or starts later than its previous version.
        """
        quarter = trunc(col("received_at").cast("date"), "quarter").cast("string")
        payments = payments.withColumn(
            "quarter", coalesce(quarter, lit(UNDATED_QUARTER))
        )
        applied_loads = self.applied()
        pending_loads = [
            load
            for load in _list_quarterly_loads(payments)
            if load not in applied_loads
        ]
        latest_by_quarter = {load.quarter: load for load in applied_loads}
        for load in pending_loads:
            previous_load = latest_by_quarter.get(load.quarter, load)
            if load.first_arrival > previous_load.first_arrival or int(
                load.n_rows
            ) < int(previous_load.n_rows):
                raise ValueError(
                    f"The load of {load.quarter} lacks payments that an earlier run applied"
                )

        pending_payments = payments.filter(
            col("quarter").isin([load.quarter for load in pending_loads])
        )
        daily_totals = materialise(
            aggregate_daily_payments(orders, pending_payments, [*SHOP_KEYS, "quarter"])
        )
        for load in pending_loads:
            in_quarter = col("quarter") == load.quarter
            existing_rows = (
                self._table.read().filter(in_quarter)
                if load.quarter in latest_by_quarter
                else None
            )
            self._table.upsert(
                "_".join(load), daily_totals.filter(in_quarter), remove=existing_rows
            )

    def series(self) -> DataFrame:
        """Return the gap-filled series. ``last_load`` is the start of the quarter of each day's latest payment."""
        daily_totals = (
            self._table.read().groupBy(*SHOP_KEYS, DAY).agg(*revenue_merge_aggregates())
        )
        last_load = trunc(col("last_received").cast("date"), "quarter")
        return fill_revenue_gaps(
            daily_totals.withColumn("last_load", last_load).drop("last_received")
        )


def _list_quarterly_loads(payments: DataFrame) -> list[QuarterlyLoad]:
    loads = payments.groupBy("quarter").agg(
        regexp_replace(
            coalesce(F.min("received_at").cast("string"), lit("")), r"\D", ""
        ),
        count("*").cast("string"),
        checksum("order_id", "payment_value", "received_at"),
    )
    return sorted(QuarterlyLoad(*row) for row in loads.collect())
