"""Exact k-nearest-neighbour search by cosine similarity.

Queries and corpus both have ``id`` and ``vector`` columns; corpus ids must be integers. A vector is an array or an MLlib
sparse vector unwrapped with ``unwrap_udt``. The cross join is never materialised: each task multiplies two bounded
matrices, or scans posting lists for sparse vectors, and emits only the top k matches per query. A zero vector has
similarity 0 with every vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
)

from foreglass.functions.columns import constant_array
from foreglass.operators.arrays import to_matrix, normalise_rows
from foreglass.operators.cells import (
    CELL,
    BOUND_TOLERANCE,
    CellBounds,
    explode_to_cells,
    drop_excess_duplicates,
)
from foreglass.operators.postings import Matches, PostingLists
from foreglass.runtime import materialise

# Similarities are ranked to nine decimal places, with ties broken by ascending id.
RANKING_SCALE = 1e9

# An input with at most this many rows is broadcast to every task. Also the block size for matrix multiplication.
MAX_BROADCAST_ROWS = 1024

# If neither input can be broadcast, both are partitioned into tiles of about this many rows.
TILE_ROWS = 32_768

# Cells per tile and minimum cell count for a dense corpus. These limit query replication when no cell can be pruned.
CELLS_PER_TILE, MIN_CELLS = 4, 32

# Holds a known lower bound on the similarity of a query's top k matches.
MIN_SIMILARITY_COLUMN = "floor"


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    few_rows: int = MAX_BROADCAST_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find the ``k`` most similar corpus rows for each query, excluding the row with the same id.

    Returns ``query_id``, ``rank_no`` (1-based), ``id`` and ``similarity``. If either input has at most ``few_rows``
    rows, it is broadcast and the other is scanned without a shuffle. Otherwise both are partitioned into tiles, and
    dense queries skip tiles that cannot contain any of their top matches.
    """
    queries, corpus = queries.select("id", "vector"), corpus.select("id", "vector")
    schema = _match_schema(queries)
    if (small_queries := _collect_if_small(queries, few_rows)) is not None:
        matches = corpus.mapInArrow(
            lambda batches: _best_matches(small_queries, batches, k + 1), schema
        )
    elif (small_corpus := _collect_if_small(corpus, few_rows)) is not None:
        matches = queries.mapInArrow(
            lambda batches: _match_all(batches, small_corpus, k + 1), schema
        )
    elif dict(corpus.dtypes)["vector"].startswith("array"):
        matches = _match_with_cell_pruning(queries, corpus, k + 1, tile_rows)
    else:
        single_cell_inputs = [df.withColumn(CELL, lit(0)) for df in (queries, corpus)]
        matches = match_within_cells(*single_cell_inputs, k + 1, tile_rows)
    return top_matches(matches.filter(col("query_id") != col("id")), k)


def top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Rank each query's candidates and keep the top ``k``. Spark pushes the limit below the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(
        rint(col("similarity") * RANKING_SCALE).desc(), "id"
    )
    ranked = matches.select(
        "query_id", row_number().over(rank_window).alias("rank_no"), "id", "similarity"
    )
    return ranked.filter(col("rank_no") <= k)


def cell_sizes(df: DataFrame) -> dict[int, int]:
    """Collect the row count of each cell. Assumes a bounded number of cells."""
    return dict(df.groupBy(CELL).count().collect())


def match_within_cells(
    queries: DataFrame, corpus: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return a superset of each query's top ``k`` matches within its ``cell``, splitting large cells into tiles.

    If dense queries have a ``floor`` column, matches below that similarity are dropped.
    """

    def build_tile_count_expr(df: DataFrame) -> Column:
        sizes = cell_sizes(df)
        tile_counts = [
            max(math.ceil(sizes.get(cell, 0) / tile_rows), 1)
            for cell in range(max(sizes, default=0) + 1)
        ]
        return coalesce(get(constant_array(tile_counts, "int"), col(CELL)), lit(1))

    def add_tile_keys(
        df: DataFrame, query_tile: Column, corpus_tile: Column
    ) -> DataFrame:
        columns = [
            col(name).alias(name)
            for name in ("id", "vector", CELL, MIN_SIMILARITY_COLUMN)
            if name in df.columns
        ]
        return df.select(
            *columns, query_tile.alias("query_tile"), corpus_tile.alias("corpus_tile")
        )

    def hash_to_tile(n_tiles: Column) -> Column:
        return pmod(F.hash("id"), n_tiles)

    def explode_to_all_tiles(n_tiles: Column) -> Column:
        return explode(sequence(lit(0), n_tiles - 1))

    def match_tile(query_tile: pa.Table, corpus_tile: pa.Table) -> pa.Table:
        fields = [
            ("query_id", query_tile["id"].type),
            ("id", pa.int64()),
            ("similarity", pa.float64()),
        ]
        return pa.Table.from_batches(
            _match_all(query_tile.to_batches(), corpus_tile, k), pa.schema(fields)
        )

    n_query_tiles = build_tile_count_expr(queries)
    n_corpus_tiles = build_tile_count_expr(corpus)
    tile_keys = [CELL, "query_tile", "corpus_tile"]
    grouped_queries = add_tile_keys(
        queries, hash_to_tile(n_query_tiles), explode_to_all_tiles(n_corpus_tiles)
    ).groupBy(*tile_keys)
    grouped_corpus = add_tile_keys(
        corpus, explode_to_all_tiles(n_query_tiles), hash_to_tile(n_corpus_tiles)
    ).groupBy(*tile_keys)
    return grouped_queries.cogroup(grouped_corpus).applyInArrow(
        match_tile, _match_schema(queries)
    )


def _match_with_cell_pruning(
    queries: DataFrame, corpus: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return a superset of each query's top ``k`` matches across the whole corpus.

    Each query searches its nearest cell first. The k-th highest similarity there becomes a lower bound, and other
    cells are searched only if their upper bound reaches it.
    """
    candidates = drop_excess_duplicates(corpus, k)
    n_cells = max(math.ceil(CELLS_PER_TILE * candidates.count() / tile_rows), MIN_CELLS)
    assigned_corpus, bounds = CellBounds.divide(candidates, n_cells)

    def assign_nearest_cell(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(batch.num_rows), bounds.homes(to_matrix(batch["vector"]), k)

    def assign_candidate_cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        candidate_mask = bounds.promising(
            to_matrix(batch["vector"]), batch[MIN_SIMILARITY_COLUMN].to_numpy(), k
        )
        candidate_mask[np.arange(batch.num_rows), batch["home"].to_numpy()] = False
        return np.nonzero(candidate_mask)

    assigned_queries = materialise(explode_to_cells(queries, assign_nearest_cell))
    initial_matches = materialise(
        top_matches(
            match_within_cells(assigned_queries, assigned_corpus, k, tile_rows), k
        )
    )
    min_similarities = initial_matches.filter(col("rank_no") == k).selectExpr(
        "query_id AS id", f"similarity AS {MIN_SIMILARITY_COLUMN}"
    )
    queries_with_bounds = materialise(
        assigned_queries.withColumnRenamed(CELL, "home")
        .join(min_similarities, "id", "left")
        .fillna({MIN_SIMILARITY_COLUMN: -1.0})
    )
    return initial_matches.drop("rank_no").union(
        match_within_cells(
            explode_to_cells(queries_with_bounds, assign_candidate_cells),
            assigned_corpus,
            k,
            tile_rows,
        )
    )


def _match_schema(queries: DataFrame) -> str:
    return f"query_id {dict(queries.dtypes)['id']}, id bigint, similarity double"


def _collect_if_small(side: DataFrame, few_rows: int) -> pa.Table | None:
    table = side.limit(few_rows + 1).toArrow()
    return table if table.num_rows <= few_rows else None


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        chunk_size = TILE_ROWS if _is_sparse(batch) else MAX_BROADCAST_ROWS
        for start in range(0, batch.num_rows, chunk_size):
            yield pa.Table.from_batches([batch.slice(start, chunk_size)])


def _is_sparse(data: pa.Table | pa.RecordBatch) -> bool:
    return pa.types.is_struct(data["vector"].type)


def _match_all(
    query_batches: Iterable[pa.RecordBatch], corpus: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    for queries in _pieces(query_batches):
        yield from _best_matches(queries, corpus.to_batches(), k)


def _best_matches(
    queries: pa.Table, corpus_batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Scan the corpus batches for a small set of queries, keeping only the top ``k`` matches per query."""
    if not queries.num_rows:
        return
    vectors = queries["vector"].combine_chunks()
    if _is_sparse(queries):
        query_indices, ids, similarities = PostingLists(vectors).best_matches(
            corpus_batches, k, RANKING_SCALE
        )
    else:
        min_similarities = (
            queries[MIN_SIMILARITY_COLUMN].to_numpy()
            if MIN_SIMILARITY_COLUMN in queries.column_names
            else np.full(len(vectors), -1.0)
        )
        query_indices, ids, similarities = _best_dense_matches(
            normalise_rows(to_matrix(vectors)), min_similarities, corpus_batches, k
        )
    query_ids = queries["id"].combine_chunks().take(query_indices)
    yield pa.record_batch(
        {"query_id": query_ids, "id": ids, "similarity": similarities}
    )


def _best_dense_matches(
    unit_queries: np.ndarray,
    min_similarities: np.ndarray,
    corpus_batches: Iterable[pa.RecordBatch],
    k: int,
) -> Matches:
    """Find the top ``k`` matches for each normalised dense query.

    A float32 prefilter selects the queries whose results a chunk could improve. Only those are rescored in float64.
    """
    sentinel_id = np.iinfo(np.int64).max
    queries_f32 = unit_queries.astype(np.float32)
    error_margin = (
        BOUND_TOLERANCE + (unit_queries.shape[1] + 2) * np.finfo(np.float32).eps
    )
    best_ids = np.full((len(unit_queries), k), sentinel_id)
    best_scores = np.full((len(unit_queries), k), np.nan)
    for chunk in _pieces(corpus_batches):
        chunk = chunk.sort_by("id")
        vectors = normalise_rows(to_matrix(chunk["vector"]))
        upper_bounds = (vectors.astype(np.float32) @ queries_f32.T).max(
            axis=0
        ) + error_margin
        active_indices = np.flatnonzero(
            ~(upper_bounds < np.fmax(min_similarities, best_scores[:, -1]))
        )
        similarities = unit_queries[active_indices] @ vectors.T
        sort_keys = (
            np.arange(chunk.num_rows)
            - np.rint(similarities * RANKING_SCALE) * chunk.num_rows
        )
        chunk_top_k = np.argpartition(sort_keys, min(k, chunk.num_rows) - 1, axis=1)[
            :, :k
        ]
        merged_ids = np.hstack(
            [best_ids[active_indices], chunk["id"].to_numpy()[chunk_top_k]]
        )
        merged_scores = np.hstack(
            [
                best_scores[active_indices],
                np.take_along_axis(similarities, chunk_top_k, axis=1),
            ]
        )
        merged_top_k = np.lexsort(
            (merged_ids, -np.rint(merged_scores * RANKING_SCALE)), axis=1
        )[:, :k]
        best_ids[active_indices], best_scores[active_indices] = (
            np.take_along_axis(values, merged_top_k, axis=1)
            for values in (merged_ids, merged_scores)
        )
    valid_mask = np.where(
        np.isnan(best_scores),
        best_ids != sentinel_id,
        best_scores >= min_similarities[:, None] - BOUND_TOLERANCE,
    )
    return Matches(
        np.nonzero(valid_mask)[0], best_ids[valid_mask], best_scores[valid_mask]
    )
