"""Near-duplicate detection for embeddings using lattice-based locality-sensitive hashing (LSH).

1. Collapse each dense group of exact or near duplicates into a few *cores*: sets of vectors so close to a centroid that
   all pairs match. Cores and singletons are then both represented as a *ball*: a quantised code, radius and member count.
2. Assign each ball's code to its own and its probed E8 cells in every hash table, and split large cells into bounded
   tiles. Each tile uses the radius bounds to prune non-matches and to accept guaranteed matches that involve a core.
3. Shuffle full vectors only for the remaining candidate pairs and compute their cosine in double precision. Singleton
   pairs are verified in the tile that found them; a core (the *host*) is compared with its borderline candidate balls.
4. Tiles emit a link count and a spanning forest edge per vector. The forest yields the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from foreglass.llm import cosine_tiles as tiles
from foreglass.llm.components import connected_components
from foreglass.llm.cosine_tiles import (
    MAX_CENTROIDS,
    angles,
    directions,
    pack_vectors,
    unpack_vectors,
)
from foreglass.llm.hashing import (
    lengths_to_offsets,
    is_run_start,
    distinct,
    segment_ids,
)
from foreglass.llm.lattice import CELLS_PER_BLOCK, LatticeIndex, encode
from foreglass.operators.arrays import from_matrix, to_matrix
from foreglass.operators.joins import can_broadcast, lookup_join
from foreglass.runtime import scratch_tables, materialise_as_parquet

Store = Callable[[DataFrame], DataFrame]

# Core radius as a fraction of the maximum matching angle. Keeping it below 0.5 lets two cores of the same dense group
# be linked without comparing their members.
CORE_RADIUS_FACTOR = 0.4

CENTROID_SAMPLE_SIZE = 64
MAX_ROWS_PER_BATCH = 2048
VECTORS_PER_BUNDLE = 64

# A singleton's ball id is its node id. Cores have negative ids.
MEMBER_SCHEMA = "vec_id long, vector binary, core long, code binary, radius float, cells array<long>"
LINK_SCHEMA = "node long, ball long, root long, n_links long"


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links rows of a (``vec_id``, ``embedding``) table whose cosine similarity is at least ``threshold``.

    There are no false positives. The number of hash tables is chosen to achieve ``recall`` for pairs exactly at the
    threshold; recall is higher for closer pairs, and exact duplicates are always found. Each vector probes ``probes``
    extra cells per table, and tables have enough blocks to keep cells under ``cell_rows`` for uniformly spread vectors.

    A dense group has more than ``crowd_rows`` near duplicates, and each side of a tile holds about ``tile_rows`` rows.
    Neither setting truncates the results. A dense group within 0.4 of the maximum matching angle from its mean takes
    linear time; looser groups require tiled pairwise comparison.

    Null, empty and zero vectors, and those with a null or non-finite element, never match. Only vectors of the same
    dimension can match. Each row is treated as a separate vector, even if it is repeated or has a null id. Empty
    input gives an empty result, and other columns are not read.
    """

    threshold: float = 0.9
    recall: float = 0.99
    probes: int = 2
    cell_rows: int = 2048
    crowd_rows: int = 64
    tile_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError(
                "The threshold and the recall must lie above 0 and at most at 1"
            )

    def index(self, dimensions: int, n_rows: int) -> LatticeIndex:
        """Build an LSH index sized for ``n_rows`` vectors of the given dimension."""
        n_blocks = max(
            math.ceil(
                math.log(n_rows * (self.probes + 1) / self.cell_rows, CELLS_PER_BLOCK)
            ),
            2,
        )
        return LatticeIndex.for_recall(
            dimensions, n_blocks, self.probes, self.threshold, self.recall, self.seed
        )

    def components(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Scans the input four times.

        ``n_links`` is the number of other rows linked to this one. ``component_id`` is the minimum id in the connected
        component, or null if all its ids are null. ``kept`` flags the rows with that id.
        """
        is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
        embedding = col("embedding").cast(
            "array<float>" if is_float32 else "array<double>"
        )
        rows = vectors.select(
            col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")
        )
        length_counts = (
            rows.groupBy(array_size("embedding").alias("length"))
            .count()
            .where("length > 0 AND count > 1")
        )
        row_counts = dict(length_counts.collect())
        indexes = {
            length: self.index(length, n_rows) for length, n_rows in row_counts.items()
        }
        search = _SimilaritySearch(
            self, indexes, np.float32 if is_float32 else np.float64
        )
        with scratch_tables(vectors.sparkSession, "embedding-dedup") as store:
            members = search.members(rows, store)
            balls = _balls(members, store)
            screened = store(
                search.screened(
                    balls, sum(row_counts.values()) // VECTORS_PER_BUNDLE + 1, store
                )
            )
            verified = store(search.verified(members, screened, store))
            return materialise_as_parquet(
                _assign_components(members, balls, screened, verified, store),
                "embedding-components",
            )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Search stages that depend on the per-dimension LSH indexes and the vector dtype."""

    settings: EmbeddingDedup
    indexes: Mapping[int, LatticeIndex]
    kind: type

    @property
    def core_radius(self) -> float:
        return CORE_RADIUS_FACTOR * math.acos(self.settings.threshold)

    def members(self, rows: DataFrame, store: Store) -> DataFrame:
        """Assign each row a ``node`` id and a ``ball``, with the ball's code and cells and the row's angle to that code."""
        hashed = rows.mapInArrow(
            self._with_fine_cells, "vec_id long, vector binary, spot long"
        )
        dense_groups = hashed.where("spot IS NOT NULL").groupBy("spot").count()
        dense_groups = store(
            dense_groups.where(col("count") > self.settings.crowd_rows)
        )
        if n_groups := dense_groups.count():
            is_sampled = (
                pmod(xxhash64(monotonically_increasing_id()), col("count"))
                < CENTROID_SAMPLE_SIZE
            )
            samples = (
                lookup_join(hashed, dense_groups, ["spot"], n_rows=n_groups)
                .where(is_sampled)
                .groupBy("spot")
            )
            centroids = samples.applyInArrow(
                lambda sample: self._centres(sample), "spot long, centres array<binary>"
            )
            centroids = store(
                centroids.withColumn(
                    "first_core", -1 - MAX_CENTROIDS * monotonically_increasing_id()
                )
            )
            width = MAX_CENTROIDS * (max(self.indexes) // 16 + 1)
            hashed = lookup_join(
                hashed, centroids, ["spot"], "left", n_rows=n_groups, array_values=width
            )
        members = store(
            hashed.mapInArrow(self._in_balls, MEMBER_SCHEMA).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        return members.withColumn("ball", coalesce("core", "node"))

    def screened(self, balls: DataFrame, n_bundles: int, store: Store) -> DataFrame:
        """Screen candidate pairs using only their codes. Most cells are tiny, so they are bundled for the shuffle."""
        entries = balls.select(
            "ball", "code", "radius", "weight", explode("cells").alias("cell")
        )
        cell_sizes = entries.groupBy("cell").agg(
            self._blocks(count("*")).alias("n_blocks")
        )
        large_cells = store(cell_sizes.where("n_blocks > 1"))
        n_blocks = coalesce("n_blocks", lit(1))
        entries = lookup_join(
            entries, large_cells, ["cell"], "left", n_rows=large_cells.count()
        )
        bundle = when(n_blocks == 1, pmod(xxhash64("cell"), lit(n_bundles))).otherwise(
            col("cell")
        )
        tiled = _in_tiles(entries, pmod(xxhash64("ball"), n_blocks), lit(0), n_blocks)
        bundles = (
            tiled.withColumn("bundle", bundle)
            .drop("n_blocks")
            .groupBy("bundle", "left", "right")
        )
        return bundles.applyInArrow(
            lambda rows: tiles.screen_bundle(
                rows, self.indexes, self.settings.threshold
            ),
            from_arrow_schema(tiles.SCREENING_SCHEMA),
        )

    def verified(
        self, members: DataFrame, findings: DataFrame, store: Store
    ) -> DataFrame:
        """Verify the pairs that screening left undecided and return ``LINK_SCHEMA`` rows."""
        n_tile_entries, n_hosted = findings.agg(count("cell"), count("host")).first()
        vectors = members.select("node", "ball", "vector")
        entries = findings.where("cell IS NOT NULL").selectExpr(
            "ball AS node", "cell", "left", "right", "block"
        )
        tiled = vectors.join(
            broadcast(entries) if can_broadcast(entries, n_tile_entries) else entries,
            "node",
        )
        tiled = tiled.withColumn("is_hosted", lit(False))
        if n_hosted:
            tiled = tiled.unionByName(
                self._hosted(vectors, findings.where("host IS NOT NULL"), store)
            )
        return tiled.groupBy("is_hosted", "cell", "left", "right").applyInArrow(
            lambda tile: tiles.verify_tile(
                tile, self.kind, self.indexes, self.settings.threshold
            ),
            LINK_SCHEMA,
        )

    def _hosted(
        self, vectors: DataFrame, candidates: DataFrame, store: Store
    ) -> DataFrame:
        """Build bipartite tiles that pair each block of a host's members with each block of its candidates' members."""
        host_blocks, other_blocks = (
            self._blocks(weight) for weight in (F.max("host_weight"), F.sum("weight"))
        )
        hosts = store(
            candidates.groupBy("host").agg(
                host_blocks.alias("own"), other_blocks.alias("visiting")
            )
        )
        assignments = lookup_join(
            candidates.select("ball", "host"), hosts, ["host"], n_rows=hosts.count()
        )
        assignments = assignments.unionByName(hosts.withColumn("ball", col("host")))
        hosts_by_ball = store(
            assignments.groupBy("ball").agg(
                collect_list(struct(*hosts.columns)).alias("meetings")
            )
        )
        n_balls, max_hosts = hosts_by_ball.agg(
            count("*"), F.max(size("meetings"))
        ).first()
        joined = lookup_join(
            vectors, hosts_by_ball, ["ball"], n_rows=n_balls, array_values=3 * max_hosts
        )
        joined = joined.select(*vectors.columns, inline("meetings"))
        host_blocks = col("own")
        other_blocks = col("visiting")
        node_hash = xxhash64("node")
        is_host = col("ball") == col("host")
        block = when(is_host, pmod(node_hash, host_blocks)).otherwise(
            host_blocks + pmod(node_hash, other_blocks)
        )
        tiled = _in_tiles(
            joined,
            block,
            when(is_host, host_blocks).otherwise(0),
            when(is_host, other_blocks).otherwise(host_blocks),
        )
        return tiled.selectExpr(
            *vectors.columns,
            "host AS cell",
            "left",
            "right",
            "block",
            "true AS is_hosted",
        )

    def _blocks(self, n_rows: Column) -> Column:
        return ceil(n_rows / self.settings.tile_rows)

    def _with_fine_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for length, rows in _batch_by_length(
            batches, lambda batch: pc.list_value_length(batch["embedding"])
        ):
            is_valid = np.zeros(rows.num_rows, bool)
            if length in self.indexes:
                vectors = to_matrix(rows["embedding"])
                is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            if is_valid.any():
                ids = rows["vec_id"].filter(is_valid)
                vectors = vectors[is_valid]
                fine_cells = self.indexes[length].fine.cells(encode(vectors))[:, 0]
                yield pa.record_batch(
                    {"vec_id": ids, "vector": pack_vectors(vectors), "spot": fine_cells}
                )
            yield _null_padded_batch(
                rows["vec_id"].filter(~is_valid), vector=pa.binary(), spot=pa.int64()
            )

    def _centres(self, sample: pa.Table) -> pa.Table:
        codes = tiles.find_dense_centroids(
            unpack_vectors(sample["vector"], self.kind), self.core_radius
        )
        return pa.table(
            {"spot": sample["spot"][:1], "centres": [pack_vectors(codes).to_pylist()]}
        )

    def _in_balls(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n_bytes, rows in _batch_by_length(
            batches, lambda batch: pc.binary_length(batch["vector"])
        ):
            if not n_bytes:
                dtypes = {
                    "core": pa.int64(),
                    "code": pa.binary(),
                    "radius": pa.float32(),
                    "cells": pa.list_(pa.int64()),
                }
                yield _null_padded_batch(rows["vec_id"], vector=pa.binary(), **dtypes)
                continue
            vectors = unpack_vectors(rows["vector"], self.kind)
            unit_vectors = directions(vectors)
            codes = encode(vectors)
            core_ids = np.zeros(len(vectors), np.int64)
            if (
                "centres" in rows.schema.names
                and rows["centres"].null_count < rows.num_rows
            ):
                matched_rows, matched_codes, matched_core_ids = self._nearest_cores(
                    rows, unit_vectors
                )
                codes[matched_rows], core_ids[matched_rows] = (
                    matched_codes,
                    matched_core_ids,
                )
            yield pa.record_batch(
                {
                    "vec_id": rows["vec_id"],
                    "vector": rows["vector"],
                    "core": pa.array(core_ids, mask=core_ids == 0),
                    "code": pack_vectors(codes),
                    "radius": angles(
                        (unit_vectors * directions(codes)).sum(axis=1)
                    ).astype(np.float32),
                    "cells": from_matrix(self.indexes[vectors.shape[1]].cells(codes)),
                }
            )

    def _nearest_cores(
        self, rows: pa.RecordBatch, units: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of rows within the core radius of their nearest centroid, with its code and core id."""
        n_centroids = pc.fill_null(pc.list_value_length(rows["centres"]), 0).to_numpy()
        row_indices = segment_ids(n_centroids)
        centroids = unpack_vectors(pc.list_flatten(rows["centres"]), np.int8)
        distances = angles((units[row_indices] * directions(centroids)).sum(axis=1))
        order = np.lexsort((distances, row_indices))
        nearest = order[is_run_start(row_indices[order])]
        nearest = nearest[distances[nearest] <= self.core_radius]
        matched_rows = row_indices[nearest]
        first_core_ids = rows["first_core"].take(matched_rows).to_numpy()
        return (
            matched_rows,
            centroids[nearest],
            first_core_ids - (nearest - lengths_to_offsets(n_centroids)[matched_rows]),
        )


def _batch_by_length(
    batches: Iterable[pa.RecordBatch], get_lengths: Callable[[pa.RecordBatch], pa.Array]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield size-bounded, non-empty batches of rows grouped by length. Nulls count as length 0."""
    for batch in batches:
        lengths = pc.fill_null(get_lengths(batch), 0).to_numpy()
        for length in distinct(lengths).tolist():
            row_indices = np.flatnonzero(lengths == length)
            for start in range(0, len(row_indices), MAX_ROWS_PER_BATCH):
                yield length, batch.take(
                    row_indices[start : start + MAX_ROWS_PER_BATCH]
                )


def _null_padded_batch(ids: pa.Array, **dtypes: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "vec_id": ids,
            **{name: pa.nulls(len(ids), dtype) for name, dtype in dtypes.items()},
        }
    )


def _in_tiles(
    rows: DataFrame, block: Column, first_partner: Column, n_partners: Column
) -> DataFrame:
    """Replicate each row for every block paired with its ``block``, adding the tile keys ``left`` and ``right``."""
    partners = explode(sequence(first_partner, first_partner + n_partners - 1))
    paired = rows.select("*", block.alias("block"), partners.alias("other"))
    return paired.withColumns(
        {"left": least("block", "other"), "right": greatest("block", "other")}
    ).drop("other")


def _balls(members: DataFrame, store: Store) -> DataFrame:
    cores = members.where("core IS NOT NULL").groupBy("ball", "code", "cells")
    cores = cores.agg(
        F.max("radius").alias("radius"),
        F.min("vec_id").alias("vec_id"),
        count("*").alias("weight"),
    )
    singletons = members.where("core IS NULL").withColumn("weight", lit(1))
    return store(cores).union(singletons.select(*cores.columns))


def _assign_components(
    members: DataFrame,
    balls: DataFrame,
    findings: DataFrame,
    verified: DataFrame,
    store: Store,
) -> DataFrame:
    screened_links = findings.where("root IS NOT NULL").select(
        "ball", "root", "n_links"
    )
    roots = connected_components(
        screened_links.union(verified.drop("node")).drop("n_links"), store
    )
    ball_stats = balls.select("ball", "vec_id", (col("weight") - 1).alias("n_links"))
    for partial_stats in (
        screened_links.drop("root"),
        roots.withColumnRenamed("node", "ball"),
    ):
        ball_stats = ball_stats.unionByName(partial_stats, allowMissingColumns=True)
    ball_stats = ball_stats.unionByName(
        roots.selectExpr("root AS ball", "root"), allowMissingColumns=True
    )
    per_ball = ball_stats.groupBy("ball").agg(
        F.min("vec_id").alias("least"),
        F.sum("n_links").alias("n_sure"),
        F.min("root").alias("root"),
    )
    linked = store(
        per_ball.where("root IS NOT NULL OR ball < 0").withColumn(
            "root", coalesce("root", "ball")
        )
    )
    n_linked = linked.count()
    component_ids = linked.groupBy("root").agg(F.min("least").alias("name"))
    labelled = lookup_join(linked, component_ids, ["root"], n_rows=n_linked).select(
        "ball", "n_sure", "name"
    )
    verified_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_verified"))
    rows = lookup_join(
        members.select("vec_id", "node", "ball"),
        labelled,
        ["ball"],
        "left",
        n_rows=n_linked,
    )
    component_id = coalesce("name", "vec_id")
    return rows.join(verified_counts, "node", "left").select(
        "vec_id",
        (coalesce("n_sure", lit(0)) + coalesce("n_verified", lit(0))).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
