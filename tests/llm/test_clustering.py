import hashlib
import heapq
import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from foreglass.llm import gap_heaps, queries, sql
from foreglass.llm.clustering import (
    HeapKMeans,
    compute_drift_bounds,
    nearest_and_gaps,
    squared_distances,
)
from foreglass.llm.gap_heaps import GapHeaps
from foreglass.runtime import scratch_tables
from tests.llm.corpora import make_embeddings_df, sort_rows
from tests.support import (
    NAN,
    assert_same_rows,
    get_query_plan,
    run_sql,
    setting,
    collect_tuples,
)


def quantize_valid_points(rows, kmeans):
    valid_shape_rows = [
        row for row in rows if row[1] is not None and len(row[1]) == kmeans.dimensions
    ]
    finite_rows = [
        row
        for row in valid_shape_rows
        if all(x is not None and math.isfinite(x) for x in row[1])
    ]
    return [
        (vec_id, [math.floor(kmeans.scale * x) for x in vector])
        for vec_id, vector in finite_rows
    ]


def reference_kmeans(points, kmeans):
    """Run k-means using exact Python integer arithmetic.

    Return the centroid history (before each round and after the last) and the final assignments.
    """

    def get_sampling_key(row):
        return (
            row[0] is None,
            row[0] is not None and hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), cluster)
            for cluster, centroid in enumerate(history[-1])
        )

    history = [[point for _, point in sorted(points, key=get_sampling_key)[: kmeans.k]]]
    for _ in range(kmeans.rounds):
        groups = [[] for _ in history[-1]]
        for _, point in points:
            groups[find_nearest_centroid(point)[1]].append(point)
        history.append(
            [
                [sum(xs) // len(xs) for xs in zip(*group)] or old_centroid
                for group, old_centroid in zip(groups, history[-1])
            ]
        )
    return history, sort_rows(
        (vec_id, *reversed(find_nearest_centroid(point))) for vec_id, point in points
    )


def assert_matches_reference_kmeans(spark, rows, kmeans):
    history, expected_assignments = reference_kmeans(
        quantize_valid_points(rows, kmeans), kmeans
    )
    clustering = kmeans.fit(make_embeddings_df(spark, rows))
    assert clustering.centroids.tolist() == history[-1]
    assert (
        collect_tuples(clustering.members, "vec_id", "cluster", "distance")
        == expected_assignments
    )
    return clustering, history


def test_scan_counts_match_reference_binary_heap(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(5, 6))[rng.integers(5, size=900)] + rng.normal(
        0, 0.45, (900, 6)
    )
    rows = list(enumerate(vectors.tolist()))
    kmeans = HeapKMeans(k=5, rounds=7, dimensions=6)
    clustering, history = assert_matches_reference_kmeans(spark, rows, kmeans)

    points = np.array([point for _, point in quantize_valid_points(rows, kmeans)])
    history = np.array(history)
    heaps = [[] for _ in range(5)]
    drift = np.zeros(5, int)
    scan_counts = np.zeros(900, int)
    popped = list(range(900))
    for centroids, next_centroids in zip(history, [*history[1:], history[-1]]):
        for index in popped:
            (cluster,), (gap,) = nearest_and_gaps(points[[index]], centroids)
            heapq.heappush(heaps[cluster], (gap + drift[cluster], index))
        scan_counts[popped] += 1
        drift = drift + compute_drift_bounds(centroids, next_centroids)
        popped = []
        for heap, threshold in zip(heaps, drift):
            while heap and heap[0][0] < threshold:
                popped.append(heapq.heappop(heap)[1])
    assert collect_tuples(clustering.members, "vec_id", "n_scans") == list(
        enumerate(scan_counts)
    )
    assert scan_counts.sum() < 0.6 * 900 * len(np.unique(history, axis=0))


def test_handles_edge_cases_ties_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(gap_heaps, "PUSHED_RANGES", 2)
    grid = [(10 * x + y, [x - 2.0, y - 2.0]) for x in range(5) for y in range(5)]
    duplicates = [(100 + index, [-0.5, 0.5]) for index in range(40)]
    invalid_rows = [
        (-1, None),
        (-2, []),
        (-3, [1.0]),
        (-4, [1.0] * 3),
        (-5, [None, 1.0]),
        (-6, [NAN, 1.0]),
    ]
    edge_cases = [
        (-7, [1.0, -math.inf]),
        (None, [3.0, 3.0]),
        (None, [0.0, 0.0]),
        (3, [9.0, 0.0]),
        grid[0],
        grid[0],
    ]
    rows = [*grid, *duplicates, *invalid_rows, *edge_cases]
    clustering, _ = assert_matches_reference_kmeans(
        spark, rows, HeapKMeans(k=7, dimensions=2, scale=1)
    )
    members = clustering.with_inertia().toPandas()
    assert len(members) == len(rows) - 7
    assert list(members["cluster_inertia"]) == list(
        members.groupby("cluster")["distance"].transform("sum")
    )
    assert set(members["inertia"]) == {members["distance"].sum()}


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.3, -0.3]), (None, [2.0, 0.0])]]
)
def test_fewer_vectors_than_centroids(spark, rows):
    clustering, _ = assert_matches_reference_kmeans(
        spark, rows, HeapKMeans(dimensions=2)
    )
    assert set(
        collect_tuples(clustering.with_inertia(), "cluster_inertia", "inertia")
    ) <= {(0, 0)}


def test_distances_are_exact_beyond_double_precision_and_raise_on_long_overflow(spark):
    distances = squared_distances(
        np.array([[1_400_000_001, 3]]), np.array([[-1_400_000_000, 0]])
    )
    assert distances.tolist() == [[2_800_000_001**2 + 9]]
    with pytest.raises(PythonException, match="do not fit a long"):
        HeapKMeans(dimensions=2).fit(make_embeddings_df(spark, [(1, [1e30, 0.0])]))


def test_pop_expired_uses_predicate_pushdown_and_returns_each_row_once(spark):
    with scratch_tables(spark, "heaps") as store, setting(
        spark, "spark.sql.maxMetadataStringLength", "9999"
    ):
        heaps = GapHeaps(2, store)
        heaps.push(
            spark.range(8).selectExpr("id", "int(id % 2) AS cluster", "id AS gap")
        )
        first_pop_df = heaps.pop_expired(np.array([3, 1]))
        second_pop_df = heaps.pop_expired(np.array([2, 3]))
        assert [
            collect_tuples(df, "id")
            for df in (first_pop_df, second_pop_df, heaps.rows())
        ] == [
            [(0,), (2,)],
            [(1,), (3,), (4,)],
            [(5,), (6,), (7,)],
        ]
        assert "GreaterThanOrEqual(key,3),LessThanOrEqual(key,5)" in get_query_plan(
            second_pop_df
        ) and "Exchange" not in get_query_plan(second_pop_df)


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.embedding_clusters(spark, tables),
        run_sql(tables, sql.EMBEDDING_CLUSTERS),
    )
