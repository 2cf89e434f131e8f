"""Merge-on-read tables with one current row per key. Update cost scales with the change size, not the history.

Keys are hashed into buckets. A commit appends a *layer* of sorted Parquet files to each affected bucket and lists all
active layers in a manifest. Rows are merged across layers on read: :class:`KeyedTable` keeps the latest row per key,
and :class:`RollupTable` aggregates them. Once a bucket has enough layers, the newest ones of similar size are compacted
(size-tiered compaction), so write amplification grows logarithmically with the history.
"""

from __future__ import annotations

import json
import posixpath
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from foreglass.operators.joins import lookup_join
from foreglass.sources.filesystem import (
    get_dir_size,
    resolve_hadoop_path,
    glob_paths,
    read_text,
    write_text,
)
from foreglass.sources.stored import CommitLog, read_folders

BUCKET_COUNT_CONFIG_KEY = "spark.foreglass.tableBuckets"
BUCKETS = 16
MAX_LAYERS = 8

# Retain compacted layers for this many commits so that in-flight readers can finish.
GRACE_COMMITS = 4

BUCKET = "_bucket"
VERSION = "_version"
REMOVED = "_removed"


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for a new table."""
    return int(spark.conf.get(BUCKET_COUNT_CONFIG_KEY, str(BUCKETS)))


def compute_bucket_id(keys: Sequence[str], n_buckets: int) -> Column:
    """Hash the key columns to a bucket ID."""
    return pmod(xxhash64(*keys), lit(n_buckets)).alias(BUCKET)


class Layer(NamedTuple):
    """The files written to one bucket by a single commit."""

    commit: str
    size: int


class LayeredTable(CommitLog, ABC):
    """Base class for layered tables that are bucketed and sorted by ``lookup_keys``.

    An instance only deletes compacted layers that it wrote itself. :meth:`superseded` lists those from earlier runs.
    """

    manifest: str
    """Manifest file name. It differs by table type, so a table cannot be opened as the wrong type."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, lookup_keys: Sequence[str]
    ):
        super().__init__(spark, path)
        self.lookup_keys = list(lookup_keys)
        self._schema = schema
        self._written: set[str] = set()
        self._expiring: deque[set[str]] = deque()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        layers = self._layers()
        df = read_folders(self.spark, self._folders(layers), self._schema)
        return self._merged(df) if max(map(len, layers)) > 1 else df

    def superseded(self) -> list[str]:
        """List compacted layer directories that still exist. Readers of the latest commit do not need them."""
        existing = (
            path.rsplit("/", 2)[1:]
            for path in glob_paths(self.spark, f"{self.path}/*/{BUCKET}=*")
        )
        committed = set(map(self.folder_of, self.commits()))
        folders = {
            f"{self.path}/{commit}/{bucket}"
            for commit, bucket in existing
            if f"{self.path}/{commit}" in committed
        }
        return sorted(folders - set(self._folders(self._layers())))

    @abstractmethod
    def _merged(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple layers into one row per key."""

    def _worth_keeping(self, has_older_layers: Column) -> Column:
        """Return a predicate that selects the merged rows to write."""
        return lit(True)

    def _commit(self, name: str, changes: DataFrame) -> None:
        previous_layers = self._layers()
        active_layers = [
            layers[: len(layers) - _count_layers_to_compact(layers)]
            for layers in previous_layers
        ]
        compacted_dirs = set(self._folders(previous_layers)) - set(
            self._folders(active_layers)
        )
        with self.committing(name) as folder:
            self._write(
                changes.to(StructType.fromDDL(self._schema)),
                sorted(compacted_dirs),
                active_layers,
                folder,
            )
            for path in glob_paths(self.spark, f"{folder}/{BUCKET}=*"):
                active_layers[int(path.rpartition("=")[2])].append(
                    Layer(name, get_dir_size(self.spark, path))
                )
                self._written.add(f"{folder}/{posixpath.basename(path)}")
            write_text(
                self.spark, f"{folder}/{self.manifest}", json.dumps(active_layers)
            )
        self._expire(compacted_dirs)

    def _layers(self) -> list[list[Layer]]:
        """Return each bucket's layers, oldest first."""
        if not (commit_names := self.commits()):
            return [[] for _ in range(get_bucket_count(self.spark))]
        manifest = json.loads(
            read_text(self.spark, f"{self.folder_of(commit_names[-1])}/{self.manifest}")
        )
        return [[Layer(*layer) for layer in layers] for layers in manifest]

    def _folders(
        self, layers: Sequence[Sequence[Layer]], buckets: Iterable[int] | None = None
    ) -> list[str]:
        buckets = range(len(layers)) if buckets is None else buckets
        return [
            f"{self.folder_of(layer.commit)}/{BUCKET}={bucket}"
            for bucket in buckets
            for layer in layers[bucket]
        ]

    def _write(
        self,
        df: DataFrame,
        compacted_dirs: Sequence[str],
        older_layers: Sequence[Sequence[Layer]],
        folder: str,
    ) -> None:
        if compacted_dirs:
            df = df.unionByName(read_folders(self.spark, compacted_dirs, self._schema))
        df = self._merged(df).withColumn(
            BUCKET, compute_bucket_id(self.lookup_keys, len(older_layers))
        )
        has_older_layers = col(BUCKET).isin(
            [bucket for bucket, layers in enumerate(older_layers) if layers]
        )
        df = df.filter(self._worth_keeping(has_older_layers)).hint("rebalance", BUCKET)
        df.sortWithinPartitions(BUCKET, *self.lookup_keys).write.partitionBy(
            BUCKET
        ).parquet(folder, mode="overwrite")

    def _expire(self, compacted_dirs: set[str]) -> None:
        self._expiring.append(self._written & compacted_dirs)
        self._written -= compacted_dirs
        for folder in (
            self._expiring.popleft() if len(self._expiring) > GRACE_COMMITS else ()
        ):
            fs, hadoop_path = resolve_hadoop_path(self.spark, folder)
            fs.delete(hadoop_path, True)


class KeyedTable(LayeredTable):
    """A table that supports upserts. Lookups use ``lookup_keys``, a subset of ``keys`` that defaults to all of them."""

    manifest = "_layers.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        lookup_keys: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, {VERSION} bigint, {REMOVED} boolean",
            lookup_keys or keys,
        )
        self.keys = list(keys)

    def upsert(
        self, name: str, updates: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``remove``, then upsert ``updates``. No-op if ``name`` is already committed."""
        commit_names = self.commits()
        if name in commit_names:
            return
        changes = updates.withColumn(REMOVED, lit(False))
        if remove is not None:
            tombstones = remove.select(*self.keys, lit(True).alias(REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(name, changes.withColumn(VERSION, lit(len(commit_names))))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return _drop_tombstones(super().read())

    def rows_for(self, changes: DataFrame) -> DataFrame:
        """Return the current rows for the lookup keys in ``changes``, scanning only their buckets and key range."""
        layers = self._layers()
        schema = StructType.fromDDL(self._schema)
        if not any(layers):
            return self.read()
        keys_df = changes.select(
            *[col(key).cast(schema[key].dataType) for key in self.lookup_keys]
        ).distinct()
        leading_key = col(self.lookup_keys[0])
        key_bounds = F.min(leading_key).cast("string"), F.max(leading_key).cast(
            "string"
        )
        buckets_expr = collect_set(compute_bucket_id(self.lookup_keys, len(layers)))
        n_keys, buckets, min_key, max_key = keys_df.agg(
            F.count("*"), buckets_expr, *key_bounds
        ).first()
        versions = read_folders(
            self.spark, self._folders(layers, buckets), self._schema
        )
        candidates = versions.filter(
            leading_key.between(min_key, max_key) | leading_key.isNull()
        )
        return _drop_tombstones(
            self._merged(
                lookup_join(candidates, keys_df, self.lookup_keys, n_rows=n_keys)
            )
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(desc(VERSION), REMOVED)
        return (
            df.withColumn("_age", row_number().over(version_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _worth_keeping(self, has_older_layers: Column) -> Column:
        # A tombstone is only needed while an older layer may still contain the row.
        return ~col(REMOVED) | has_older_layers


class RollupTable(LayeredTable):
    """A table of aggregates. A commit writes only its deltas and reads no existing data unless compaction is due.

    ``merge`` combines any number of partial aggregates per key into one row with the same columns. It must be
    associative and commutative, like sum, min and max.
    """

    manifest = "_deltas.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, keys)
        self._merge = merge

    def add(self, name: str, deltas: DataFrame) -> None:
        """Append partial aggregates to the table. No-op if ``name`` is already committed."""
        if name not in self.commits():
            self._commit(name, deltas)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).to(StructType.fromDDL(self._schema))


def _drop_tombstones(latest_df: DataFrame) -> DataFrame:
    return latest_df.filter(~col(REMOVED)).drop(VERSION, REMOVED)


def _count_layers_to_compact(layers: Sequence[Layer]) -> int:
    """Return how many of a bucket's newest layers to compact once it reaches ``MAX_LAYERS``.

    Older layers are included as long as each is at most twice the combined size of all newer layers.
    """
    count = 1
    while count < len(layers) and layers[-count - 1].size <= 2 * sum(
        layer.size for layer in layers[-count:]
    ):
        count += 1
    return count if count > 1 and len(layers) >= MAX_LAYERS else 0
