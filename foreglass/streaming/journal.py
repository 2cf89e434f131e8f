"""Persistent history of streamed rows, used to recompute results when late data arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from foreglass.operators.joins import lookup_join
from foreglass.sources.filesystem import glob_paths
from foreglass.sources.keyed import BUCKET, compute_bucket_id
from foreglass.sources.stored import read_folders

BUCKETS_PER_DAY = 16
DAY, BATCH = "_day", "_batch"


class Journal:
    """A log of narrow rows with event time ``ts``, partitioned by bucket of ``keys``, day and micro-batch.

    A late row therefore only requires rereading its own bucket and day. A replayed batch overwrites its own partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._bucket = compute_bucket_id(keys, BUCKETS_PER_DAY)

    def record(self, batch_name: str, batch_df: DataFrame) -> None:
        """Write a micro-batch to the partitions for ``batch_name``."""
        partition_cols = (
            self._bucket,
            _day_partition_column("ts"),
            lit(batch_name).alias(BATCH),
        )
        output_df = batch_df.to(StructType.fromDDL(self._schema)).select(
            "*", *partition_cols
        )
        writer = output_df.hint("rebalance", BUCKET, DAY).write.partitionBy(
            BUCKET, DAY, BATCH
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, mode="overwrite"
        )

    def replay(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        since: str,
        same_day: bool = False,
    ) -> DataFrame:
        """Return the journal rows joined to ``lookup_df``, starting at the timestamp in its ``since`` column.

        Earlier rows from the start day may also be included. If ``same_day`` is set, later days are skipped.
        """
        start_partitions = (
            lookup_df.groupBy(self._bucket, _day_partition_column(since))
            .agg(F.count("*"), F.min(since).cast("string"))
            .collect()
        )
        paths, first_day_by_bucket = [], {}
        for bucket, day, *_ in sorted(start_partitions):
            paths.append(f"{self._path}/{BUCKET}={bucket}/{DAY}={day}")
            first_day_by_bucket.setdefault(bucket, day)
        if not same_day:
            paths = [
                path
                for bucket, day in first_day_by_bucket.items()
                for path in self._days_from(bucket, day)
            ]
        min_ts = lit(min((ts for *_, ts in start_partitions), default=None)).cast(
            "timestamp_ntz"
        )
        journal_df = read_folders(self._spark, paths, self._schema).filter(
            col("ts") >= min_ts
        )
        return lookup_join(
            journal_df,
            lookup_df,
            join_keys,
            n_rows=sum(count for _, _, count, _ in start_partitions),
        )

    def _days_from(self, bucket: int, first_day: str) -> list[str]:
        paths = glob_paths(self._spark, f"{self._path}/{BUCKET}={bucket}/{DAY}=*")
        return [path for path in paths if path.rpartition("=")[2] >= first_day]


def _day_partition_column(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date").cast("string").alias(DAY)
