"""An indexed copy of a large table that supports batch key lookups without a full scan.

Rows are clustered by *slot*, a hash of their key. Each file holds a sorted range of slots in small pages, whose min/max
values are stored in the Parquet page index. A lookup filters on its slots, so Spark reads only the matching files and
pages: about one page per key, regardless of table size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from foreglass.functions.columns import quoted
from foreglass.operators.joins import can_broadcast
from foreglass.runtime import clone_session
from foreglass.sources.filesystem import glob_paths, read_text, touch, write_text
from foreglass.sources.stored import MARKER

PAGE_ROWS = 256
ROWS_PER_GROUP = 1 << 15
FILE_ROWS = 1 << 20

# Parquet checks an IN filter's values one by one, so limit the slots per scan. Above MAX_SLOTS in total, or above one
# slot per page, a full scan is cheaper.
SLOTS_PER_SCAN = 128
MAX_SLOTS = 16_384

LAYOUT_FILE = "_layout.json"
SLOT, PART = "_slot", "_part"

# Disable dictionary encoding and statistics on non-slot columns, as they would add overhead to every page read.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    f"parquet.column.statistics.enabled#{SLOT}": "true",
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.block.row.count.limit": ROWS_PER_GROUP,
}

# Stop Spark from pushing down a long IN list as a min/max range, and limit file system read-ahead past small pages.
LOOKUP_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(SLOTS_PER_SCAN),
    "parquet.hadoop.vectored.io.enabled": "false",
    "io.file.buffer.size": "512",
    "fs.file.impl.disable.cache": "true",
}


class IndexedTable:
    """A table created by :meth:`write`. Duplicate keys are allowed, and null keys never match."""

    def __init__(self, spark: SparkSession, folder: str):
        layout = json.loads(read_text(spark, f"{folder}/{LAYOUT_FILE}"))
        self.key = layout["key"]
        self._n_slots = layout["n_slots"]
        self._file_rows = layout["file_rows"]
        reader = clone_session(spark, LOOKUP_SETTINGS).read
        self._rows = reader.schema(StructType.fromJson(layout["schema"])).parquet(
            folder
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a fully written table."""
        return bool(glob_paths(spark, f"{folder}/{MARKER}"))

    @classmethod
    def write(cls, df: DataFrame, key: str, folder: str) -> IndexedTable:
        """Write ``df`` indexed by ``key``, overwriting any existing table."""
        spark = df.sparkSession
        n_slots = max(df.count(), 1)
        indexed_df = df.withColumn(SLOT, _slot(col(key), n_slots)).withColumn(
            PART, expr(f"{SLOT} div {FILE_ROWS}")
        )
        # Files have disjoint slot ranges, unless a skewed key has too many rows for one task.
        partitioned_df = indexed_df.repartitionByRange(
            n_slots // FILE_ROWS + 1, SLOT, xxhash64(*map(quoted, df.columns))
        )
        sorted_df = partitioned_df.sortWithinPartitions(PART, SLOT)
        sorted_df.write.options(**WRITE_OPTIONS).partitionBy(PART).parquet(
            folder, mode="overwrite"
        )
        layout = {
            "key": key,
            "n_slots": n_slots,
            "file_rows": FILE_ROWS,
            "schema": indexed_df.schema.jsonValue(),
        }
        write_text(spark, f"{folder}/{LAYOUT_FILE}", json.dumps(layout))
        touch(spark, f"{folder}/{MARKER}")
        return cls(spark, folder)

    def joined_to(self, batch: DataFrame) -> DataFrame:
        """Inner join with ``batch`` on the key. The batch is evaluated more than once, so cache it if expensive."""
        n_rows, candidates = batch.count(), self._rows
        if n_rows <= min(MAX_SLOTS, self._n_slots // PAGE_ROWS + 1):
            slot = _slot(
                col(self.key).cast(self._rows.schema[self.key].dataType), self._n_slots
            )
            slots = sorted(batch.select(slot).toArrow().column(0).unique().to_pylist())
            scans = [
                self._scan(slots[i : i + SLOTS_PER_SCAN])
                for i in range(0, len(slots), SLOTS_PER_SCAN)
            ]
            candidates = reduce(DataFrame.union, scans, self._rows.limit(0))
        batch = broadcast(batch) if can_broadcast(batch, n_rows) else batch
        return batch.join(candidates.drop(SLOT, PART), self.key)

    def _scan(self, slots: Sequence[int]) -> DataFrame:
        partitions = sorted({slot // self._file_rows for slot in slots})
        return self._rows.filter(
            f"{PART} IN ({_format_long_literals(partitions)}) AND {SLOT} IN ({_format_long_literals(slots)})"
        )


def _slot(key: Column, n_slots: int) -> Column:
    return pmod(xxhash64(key), lit(n_slots))


def _format_long_literals(values: Sequence[int]) -> str:
    return ", ".join(f"{value}L" for value in values)
