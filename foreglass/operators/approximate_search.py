"""Approximate nearest neighbour search for large query sets, calibrated to a target recall.

The corpus is partitioned into k-means cells (an IVF index) and each query probes only its closest cells. The number
of probes needed depends on the data, so it is calibrated by exact search on a sample of queries. The probe count
that reaches the target recall on that sample is used for all queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exists,
    md5,
    posexplode,
    sort_array,
    struct,
)

from foreglass.operators.arrays import to_matrix
from foreglass.operators.cells import (
    CELL,
    fit_centroids,
    explode_to_cells,
    drop_excess_duplicates,
)
from foreglass.operators.joins import lookup_join
from foreglass.operators.search import (
    TILE_ROWS,
    cell_sizes,
    match_within_cells,
    nearest,
    top_matches,
)
from foreglass.operators.splits import SEED
from foreglass.runtime import materialise

RECALL = 0.95
CALIBRATION_QUERIES = 256


def approx_nearest(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    recall: float = RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find approximate nearest neighbours of dense unit vectors, with the same output schema as ``nearest``.

    Every query gets ``k`` rows with exact similarities. Duplicates add no search cost: identical queries are searched
    once, and only the lowest ``k + 1`` ids of identical corpus vectors are kept, since no others can be returned.
    """
    candidates_df = drop_excess_duplicates(corpus_df, k + 1)
    centroids = fit_centroids(candidates_df)
    index_df = materialise(
        _assign_to_cells(
            candidates_df,
            centroids,
            lambda scores: (np.arange(len(scores)), scores.argmax(axis=1)),
        )
    )
    size_by_cell = cell_sizes(index_df)

    hashed_df = materialise(
        queries_df.select(
            "id", "vector", md5(col("vector").cast("string")).alias("signature")
        )
    )
    n_probes = _estimate_probe_count(hashed_df, index_df, centroids, k, recall)
    cell_counts = np.array(
        [size_by_cell.get(cell, 0) for cell in range(len(centroids))]
    )
    distinct_df = hashed_df.dropDuplicates(["signature"]).selectExpr(
        "signature AS id", "vector"
    )
    probes_df = _assign_to_cells(
        distinct_df,
        centroids,
        lambda scores: _closest_cells(scores, cell_counts, n_probes, k + 1),
    )

    neighbours_df = (
        top_matches(match_within_cells(probes_df, index_df, k + 1, tile_rows), k + 1)
        .groupBy(col("query_id").alias("signature"))
        .agg(
            sort_array(collect_list(struct("rank_no", "id", "similarity"))).alias(
                "found"
            )
        )
    )
    joined_df = lookup_join(
        hashed_df.selectExpr("id AS query_id", "signature"),
        neighbours_df,
        ["signature"],
        array_values=3 * (k + 1),
    )
    non_self_matches = F.slice(
        F.filter("found", lambda match: match["id"] != col("query_id")), 1, k
    )
    return joined_df.select(
        "query_id", posexplode(non_self_matches).alias("place", "match")
    ).selectExpr("query_id", "place + 1 AS rank_no", "match.id", "match.similarity")


def _assign_to_cells(
    df: DataFrame,
    centroids: np.ndarray,
    select_cells: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Emit each row once per assigned cell. ``select_cells`` maps centroid similarities to (row, cell) indices."""
    return explode_to_cells(
        df, lambda batch: select_cells(to_matrix(batch["vector"]) @ centroids.T)
    )


def _closest_cells(
    scores: np.ndarray, cell_counts: np.ndarray, n_probes: int, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each query's ``n_probes`` closest non-empty cells, adding more until they contain ``min_rows`` rows."""
    distances = np.where(cell_counts > 0, -scores, np.inf)
    max_probes = min(max(n_probes, min_rows), len(cell_counts))
    top_cells = np.argpartition(distances, max_probes - 1, axis=1)[:, :max_probes]
    top_cells = np.take_along_axis(
        top_cells,
        np.take_along_axis(distances, top_cells, axis=1).argsort(axis=1),
        axis=1,
    )
    rows_before = cell_counts[top_cells].cumsum(axis=1) - cell_counts[top_cells]
    rows, ranks = np.nonzero(
        (np.arange(max_probes) < n_probes) | (rows_before < min_rows)
    )
    return rows, top_cells[rows, ranks]


def _estimate_probe_count(
    queries_df: DataFrame,
    index_df: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach the target ``recall``, using exact search on a sample of queries."""
    nonzero_df = queries_df.filter(exists("vector", lambda value: value != 0))
    fraction = CALIBRATION_QUERIES / max(nonzero_df.count(), CALIBRATION_QUERIES)
    sample = nonzero_df.sample(fraction, seed=SEED).select("id", "vector").toArrow()
    ground_truth_df = nearest(
        queries_df.sparkSession.createDataFrame(sample), index_df.drop(CELL), k
    )
    # Safe to collect: there are at most k rows per sampled query.
    neighbour_cells = (
        index_df.join(broadcast(ground_truth_df), "id")
        .select("query_id", CELL)
        .collect()
    )
    if not neighbour_cells:
        return 1
    scores = dict(
        zip(sample["id"].to_pylist(), to_matrix(sample["vector"]) @ centroids.T)
    )
    cell_ranks = [
        np.sum(scores[query_id] >= scores[query_id][cell])
        for query_id, cell in neighbour_cells
    ]
    return math.ceil(np.quantile(cell_ranks, recall))
