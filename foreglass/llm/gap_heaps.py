"""Per-cluster min-heaps on shared storage that never require key updates.

Each is a sequence heap (Sanders, 2000): a push appends sorted runs, and a pop reads the expired prefix of every run.
A run is a Parquet file sorted by cluster and key, so a pop is a range filter that skips the pages after that prefix.
Unexpired entries are never moved or rewritten.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from foreglass.functions.columns import constant_array

# Maximum number of range predicates pushed down to the scan. Above this, adjacent clusters share a key range.
PUSHED_RANGES = 32


class GapHeaps:
    """Holds rows with a ``cluster`` and a non-negative integer ``gap`` until the cluster drifts by more than the gap.

    A row's key is its gap plus its cluster's cumulative drift at push time. Updating one ``drift`` value per cluster
    is therefore equivalent to updating every gap.
    """

    def __init__(self, n_clusters: int, store: Callable[[DataFrame], DataFrame]):
        self.drift = np.zeros(n_clusters, np.int64)
        self._store, self._runs = store, []

    def push(self, df: DataFrame) -> DataFrame:
        """Add each row to its cluster's heap and return the stored rows."""
        keyed = df.withColumn("key", col("gap") + lookup_by_cluster(self.drift)).drop(
            "gap"
        )
        self._runs.append(self._store(keyed.sortWithinPartitions("cluster", "key")))
        return self._runs[-1]

    def pop_expired(self, steps: np.ndarray) -> DataFrame:
        """Advance each cluster's drift by its step, then pop the rows that have expired."""
        previous_drift = self.drift
        active_rows = self.rows()
        self.drift = previous_drift + steps
        range_filters = [
            col("cluster").between(int(clusters[0]), int(clusters[-1]))
            & col("key").between(
                int(previous_drift[clusters].min()), int(self.drift[clusters].max())
            )
            for clusters in np.array_split(
                np.arange(len(steps)), min(len(steps), PUSHED_RANGES)
            )
        ]
        return active_rows.filter(
            reduce(operator.or_, range_filters)
            & (col("key") < lookup_by_cluster(self.drift))
        )

    def rows(self) -> DataFrame:
        """Return all unexpired rows."""
        return reduce(DataFrame.union, self._runs).filter(
            col("key") >= lookup_by_cluster(self.drift)
        )


def lookup_by_cluster(values: np.ndarray, kind: str = "long") -> Column:
    """Return the element of ``values`` indexed by each row's ``cluster``."""
    return constant_array(values.tolist(), kind)[col("cluster")]
