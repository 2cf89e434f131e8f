"""A trie of shared conversation prefixes, used to measure the savings from prefix caching or tree packing.

1. Each turn becomes a *visit* to a node, keyed by a 128-bit digest of the prefix. The digest is a running sum of hashes
   of depth and content, so conversations of any length can be summed in blocks without shuffling their text.
2. The trie is partitioned into *pieces* wherever the depth enters a new bucket or the conversation count changes order
   of magnitude. This bounds each piece's depth and width regardless of skew. Pieces are hash-partitioned into shards.
3. Each shard indexes its nodes with a minimal perfect hash, scatters the visits into flat arrays and aggregates them
   bottom-up through parent indices. Visits to frequent nodes are pre-aggregated before the shuffle.
4. The totals of descendant pieces are then added to their parent nodes and propagated in the same way.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    first,
    floor,
    length,
    lit,
    log,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foreglass.llm.node_table import (
    NODE_SCHEMA,
    SUBTREE_SUMS,
    complete_shard,
    count_shard,
)
from foreglass.llm.tables import digest
from foreglass.operators.joins import lookup_join
from foreglass.operators.ordered import OrderedRows
from foreglass.runtime import get_core_count, scratch_tables, materialise_as_parquet

Store = Callable[[DataFrame], DataFrame]

DIGEST_FIELDS = ("high", "low")

# Nodes shared by at least this many conversations are pre-aggregated to one row before sharding.
COMMON_MEMBERS = 16

# IDs that differ only in this many low bits are grouped into one run.
ID_RUN_BITS = 12
CHECKSUM_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix."""

    nodes: DataFrame
    """One row per node: the ``node`` and ``parent`` digests, ``depth``, ``n_chars`` (code points in the last turn), the
    minimum member ``conv_id`` of the node and of its parent, and counts of members, members ending here and children.
    Also has two subtree totals, which include the node itself: the leaf count ``n_leaves``, and ``saved_chars``, the
    code points saved by storing each node once instead of once per member."""
    ends: DataFrame
    """Maps each ``conv_id`` to its terminal ``node``."""

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        piece_width: int = 256,
        piece_depth: int = 1024,
    ) -> PrefixTrie:
        """Build the trie from the ``conv_id``, ``turn``, ``role`` and ``text`` columns. Other columns are not read.

        Turns are ordered by number, nulls first, with ties broken by role and text. A null role or text is treated as
        empty, text is never truncated, and duplicate rows count as separate turns. Rows with a null ID form a single
        conversation, which sorts last. IDs in ``conversations`` are members of the root even if they have no turns.
        If there are no conversations, the trie has no root.

        Each piece has fewer than ``piece_width`` branches and at most ``piece_depth`` levels, and each shard holds
        roughly ``piece_width * piece_depth`` visits. Neither parameter affects the result.
        """
        spark = turns.sparkSession
        with scratch_tables(spark, "prefix-trie") as store:
            visits = store(_expand_prefixes(index_turns(turns, store), conversations))
            n_tasks = max(
                get_core_count(spark),
                int(spark.conf.get("spark.sql.shuffle.partitions")),
            )
            n_shards = max(
                math.ceil(visits.count() / (piece_width * piece_depth)), 4 * n_tasks
            )
            shard = pmod(col("piece.low"), lit(n_shards))
            sharded_visits = _in_pieces(
                visits, piece_width, piece_depth, store
            ).withColumn("shard", shard)
            partial_nodes = store(
                sharded_visits.groupBy("shard").applyInArrow(count_shard, NODE_SCHEMA)
            )
            nodes = materialise_as_parquet(
                _resolve_cross_shard_nodes(partial_nodes, shard, store), "trie-nodes"
            )
            return cls(
                nodes,
                materialise_as_parquet(
                    visits.filter("n_ends = 1").select("conv_id", "node"), "trie-ends"
                ),
            )

    def with_end_checksums(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined IDs of conversations ending there.

        IDs are sorted and concatenated in bounded runs across tasks. SHA-256 cannot be parallelised, so each node's
        runs are then streamed through a single hasher, one run at a time.
        """
        ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
        ends = self.ends.filter("conv_id IS NOT NULL").select("node.*", "conv_id")
        runs = ends.groupBy(
            *DIGEST_FIELDS, shiftright("conv_id", ID_RUN_BITS).alias("run")
        ).agg(ids.alias("ids"))
        sorted_runs = (
            runs.repartition(*DIGEST_FIELDS)
            .sortWithinPartitions(*DIGEST_FIELDS, "run")
            .drop("run")
        )
        checksums = sorted_runs.mapInArrow(
            _compute_checksums, "high long, low long, ends_sha256 string"
        )
        checksums = checksums.select(
            struct(*DIGEST_FIELDS).alias("node"), "ends_sha256"
        )
        return self.nodes.join(checksums, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def index_turns(turns: DataFrame, store: Store) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``content`` digest and text length ``n_chars``.

    The input is rescanned only if there are duplicate turn numbers, and only the tied turns' text is shuffled.
    """
    message_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    normalised = turns.select(
        col("conv_id").cast("long").alias("conv_id"), "turn", *message_cols
    )
    content = digest(concat_ws(":", octet_length("role"), "role", "text")).alias(
        "content"
    )
    turn_cols = "conv_id", "turn", content, length("text").cast("long").alias("n_chars")

    ordered = OrderedRows.of(
        store(normalised.select(*turn_cols)), ["conv_id"], ["turn"]
    ).with_index("depth", start=1)
    indexed = store(ordered.with_earlier_max("turn_before", "turn").rows)
    ties = indexed.filter("depth > 1 AND turn <=> turn_before").select(
        "conv_id", "turn", lit(True).alias("is_tied")
    )
    if ties.count():
        flagged = lookup_join(normalised, ties.distinct(), ["conv_id", "turn"], "left")
        tie_breakers = [
            when(col("is_tied"), col(name)).alias(name) for name in ("role", "text")
        ]
        ordered = OrderedRows.of(
            store(flagged.select(*turn_cols, *tie_breakers)),
            ["conv_id"],
            ["turn", "role", "text"],
        )
        indexed = store(ordered.with_index("depth", start=1).rows.drop("role", "text"))
    return indexed.select("conv_id", "depth", "content", "n_chars")


def _expand_prefixes(
    indexed_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one row per conversation and depth (from 0) with ``node``, ``parent`` and ``n_ends`` (1 on the last row)."""
    ids = indexed_turns.filter("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(col("conv_id").cast("long"))).distinct()
    rows = indexed_turns.unionByName(
        ids.selectExpr("conv_id", "0L AS depth", "0L AS n_chars"),
        allowMissingColumns=True,
    )
    hashes = {
        f"own_{field}": xxhash64(lit(field), "depth", "content").cast("decimal(19)")
        for field in DIGEST_FIELDS
    }
    ordered = OrderedRows.of(
        rows.withColumns(hashes).drop("content"), ["conv_id"], ["depth"]
    )
    prefix_sums = (
        ordered.with_running_sums(**dict(zip(DIGEST_FIELDS, hashes)))
        .with_next_value("next_depth", "depth")
        .rows
    )
    node = struct(*[xxhash64(field).alias(field) for field in DIGEST_FIELDS])
    parent = struct(
        *[
            xxhash64(col(field) - col(hash_col)).alias(field)
            for field, hash_col in zip(DIGEST_FIELDS, hashes)
        ]
    )
    return prefix_sums.select(
        "conv_id",
        "depth",
        "n_chars",
        node.alias("node"),
        when(col("depth") > 0, parent).alias("parent"),
        col("next_depth").isNull().cast("long").alias("n_ends"),
    )


def _in_pieces(visits: DataFrame, width: int, depth: int, store: Store) -> DataFrame:
    """Assign each visit to a ``piece``. Visits to a frequent node collapse to one row, with the count in ``n_convs``."""
    aggregates = (
        count("*").alias("n_convs"),
        F.sum("n_ends").alias("all_ends"),
        F.min("conv_id").alias("least"),
    )
    min_count = min(COMMON_MEMBERS, width)
    frequent_nodes = store(
        visits.groupBy("node").agg(*aggregates).filter(col("n_convs") >= min_count)
    )
    with_counts = lookup_join(
        visits, frequent_nodes, ["node"], "left", n_rows=frequent_nodes.count()
    )
    n_convs = coalesce("n_convs", lit(1))
    magnitude = floor(log(float(width), (n_convs + 0.5) / min_count))
    piece_window = Window.partitionBy("conv_id", expr(f"depth div {depth}"), magnitude)
    with_pieces = with_counts.withColumn(
        "piece", first("node").over(piece_window.orderBy("depth"))
    )
    return with_pieces.filter("n_convs IS NULL OR conv_id <=> least").select(
        "node",
        "parent",
        "piece",
        "depth",
        "n_chars",
        "conv_id",
        n_convs.alias("n_convs"),
        coalesce("all_ends", "n_ends").alias("n_ends"),
    )


def _resolve_cross_shard_nodes(
    nodes: DataFrame, shard: Column, store: Store
) -> DataFrame:
    """Fill in values that cross piece boundaries: the subtree totals of child pieces and each piece root's parent ID."""
    boundary_nodes = nodes.filter("is_joint").selectExpr(
        "node AS parent", "piece AS above", "conv_id AS joint_conv_id"
    )
    n_boundary_nodes = boundary_nodes.count()
    is_piece_root = expr("node = piece AND depth > 0")

    def join_roots_to_parents(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.filter(is_piece_root),
            boundary_nodes,
            ["parent"],
            n_rows=n_boundary_nodes,
        )

    # Pre-aggregate closed (leaf) pieces by parent node, so only the few open pieces need iterative propagation.
    child_groups = join_roots_to_parents(nodes).groupBy(
        "above", "parent", when(col("is_open"), col("piece")).alias("piece")
    )
    child_totals = _with_descendant_sums(
        store(child_groups.agg(count("*").alias("n_children"), *_sums())), store
    )
    child_totals = child_totals.groupBy(
        col("above").alias("piece"), col("parent").alias("node")
    ).agg(*_sums("n_children"))
    open_nodes, deltas = (
        df.withColumn("shard", shard) for df in (nodes.filter("is_open"), child_totals)
    )
    shards = open_nodes.groupBy("shard").cogroup(deltas.groupBy("shard"))
    completed_nodes = store(
        shards.applyInArrow(complete_shard, open_nodes.schema).drop("shard")
    )
    nodes = nodes.filter("NOT is_open").unionByName(completed_nodes)
    piece_roots = (
        join_roots_to_parents(nodes)
        .withColumn("parent_conv_id", col("joint_conv_id"))
        .select(*nodes.columns)
    )
    return (
        nodes.filter(~is_piece_root)
        .union(piece_roots)
        .drop("piece", "is_joint", "is_open")
    )


def _sums(*extra_cols: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in (*SUBTREE_SUMS, *extra_cols)]


def _with_descendant_sums(piece_totals: DataFrame, store: Store) -> DataFrame:
    """Add all descendant totals to each open piece. Closed pieces have a null ``piece`` and are already complete.

    Uses pointer jumping: in each iteration a row adds its totals to its target piece, then points to that piece's
    target. The number of iterations is logarithmic in the length of the longest chain.
    """
    closed_pieces, open_pieces = piece_totals.filter(
        "piece IS NULL"
    ), piece_totals.filter("piece IS NOT NULL")
    if not (n_open := open_pieces.count()):
        return closed_pieces

    def propagate_totals(sources: DataFrame, target_col: str) -> DataFrame:
        incoming = sources.groupBy(col(target_col).alias("piece")).agg(
            struct(*_sums()).alias("handed")
        )
        updated_totals = {
            name: col(name) + coalesce(f"handed.{name}", lit(0))
            for name in SUBTREE_SUMS
        }
        return (
            open_pieces.join(incoming, "piece", "left")
            .withColumns(updated_totals)
            .drop("handed")
        )

    open_pieces = store(
        propagate_totals(closed_pieces, "above").withColumn("target", col("above"))
    )
    while open_pieces.filter("target IS NOT NULL").count():
        next_targets = open_pieces.selectExpr("piece AS target", "target AS beyond")
        joined = lookup_join(
            propagate_totals(open_pieces, "target"),
            next_targets,
            ["target"],
            "left",
            n_rows=n_open,
        )
        open_pieces = store(joined.drop("target").withColumnRenamed("beyond", "target"))
    return closed_pieces.unionByName(open_pieces.drop("target"))


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_runs(runs: Iterator[tuple[int, int, str]]) -> str:
        hasher = hashlib.sha256(next(runs)[-1].encode())
        for *_, ids in runs:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    runs = (run for batch in batches for run in zip(*batch.to_pydict().values()))
    rows = (
        (*node, hash_runs(node_runs))
        for node, node_runs in groupby(runs, itemgetter(0, 1))
    )
    while batch_rows := list(islice(rows, CHECKSUM_BATCH_SIZE)):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch_rows))), [*DIGEST_FIELDS, "ends_sha256"]
        )
