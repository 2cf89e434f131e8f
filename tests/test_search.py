import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import unwrap_udt

from foreglass.operators import postings, search
from foreglass.operators.approximate_search import approx_nearest
from foreglass.operators.arrays import from_matrix, normalise_rows
from foreglass.operators.cells import CELL, CellBounds
from foreglass.operators.postings import PostingLists
from foreglass.operators.search import RANKING_SCALE, cell_sizes, nearest
from foreglass.plans.moderation import sql
from foreglass.sources.files import create_small_dataframe
from tests.support import collect_pandas

K = 4


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return normalised vectors: a third are duplicates, a few are zero and the rest are about 50% sparse."""
    rng = np.random.default_rng(7)
    matrix = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.5)
    matrix[::3], matrix[1::50] = rng.normal(size=8), 0
    return normalise_rows(matrix)


def make_vectors_df(spark, matrix, kind="dense"):
    if kind == "dense":
        return create_small_dataframe(
            spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
        ).repartition(3)
    rows = [
        (row_id, Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0]))
        for row_id, row in enumerate(matrix)
    ]
    return spark.createDataFrame(rows, ["id", "vector"]).withColumn(
        "vector", unwrap_udt("vector")
    )


def brute_force_top_k(matrix, n_queries, n_corpus):
    rows = []
    for query_id in range(n_queries):
        similarity = matrix[:n_corpus] @ matrix[query_id]
        neighbour_ids = sorted(
            set(range(n_corpus)) - {query_id},
            key=lambda i: (-round(similarity[i], 9), i),
        )
        rows += [
            (query_id, rank, i, similarity[i])
            for rank, i in enumerate(neighbour_ids[:K], start=1)
        ]
    return pd.DataFrame(rows, columns=["query_id", "rank_no", "id", "similarity"])


@pytest.mark.parametrize("kind", ["dense", "sparse"])
@pytest.mark.parametrize(
    ("n_queries", "n_corpus"),
    [(10, 300), (300, 3), (120, 300)],
    ids=["few_queries", "small_corpus", "tiles"],
)
def test_exact_search_matches_brute_force(spark, vectors, kind, n_queries, n_corpus):
    input_dfs = make_vectors_df(spark, 3 * vectors[:n_queries], kind), make_vectors_df(
        spark, 0.5 * vectors[:n_corpus], kind
    )
    result = collect_pandas(
        nearest(*input_dfs, K, few_rows=20, tile_rows=50), "query_id", "rank_no"
    )
    pd.testing.assert_frame_equal(
        result,
        brute_force_top_k(vectors, n_queries, n_corpus),
        check_dtype=False,
        atol=1e-12,
    )


@pytest.mark.parametrize("n", [3, 300])
def test_approximate_search_returns_full_top_k_with_exact_similarities(
    spark, vectors, at_scale, n
):
    vectors_df = make_vectors_df(spark, vectors[:n])
    result = collect_pandas(
        approx_nearest(vectors_df, vectors_df, K, tile_rows=16), "query_id", "rank_no"
    )
    exact = brute_force_top_k(vectors, n, n)
    pd.testing.assert_frame_equal(
        result[["query_id", "rank_no"]],
        exact[["query_id", "rank_no"]],
        check_dtype=False,
    )
    assert (
        not result.duplicated(["query_id", "id"]).any()
        and (result["query_id"] != result["id"]).all()
    )
    np.testing.assert_allclose(
        result["similarity"],
        (vectors[result["query_id"]] * vectors[result["id"]]).sum(axis=1),
        atol=1e-12,
    )
    assert (
        result["similarity"]
        >= exact.groupby("query_id")["similarity"].transform("min") - 1e-9
    ).mean() >= 0.9


def test_search_on_large_inputs_prunes_most_cells_and_stays_exact(spark, monkeypatch):
    rng = np.random.default_rng(8)
    pair_counts = []
    original_match = search.match_within_cells

    def match_spy(queries_df, corpus_df, *args):
        corpus_sizes = cell_sizes(corpus_df)
        pair_counts.extend(
            n_queries * corpus_sizes[cell]
            for cell, n_queries in cell_sizes(queries_df).items()
        )
        return original_match(queries_df, corpus_df, *args)

    monkeypatch.setattr(search, "match_within_cells", match_spy)
    matrix = rng.normal(size=(40, 24))[rng.integers(40, size=1500)] + rng.normal(
        0, 0.25, (1500, 24)
    )
    matrix[::100], matrix[1::100], matrix[2::30] = (
        0,
        rng.normal(size=(15, 24)),
        matrix[2],
    )
    vectors_df = make_vectors_df(spark, matrix * rng.uniform(0.1, 10, (1500, 1)))
    result = collect_pandas(
        nearest(
            vectors_df.where("id < 400"), vectors_df, K, few_rows=20, tile_rows=100
        ),
        "query_id",
        "rank_no",
    )
    pd.testing.assert_frame_equal(
        result,
        brute_force_top_k(normalise_rows(matrix), 400, 1500),
        check_dtype=False,
        atol=1e-12,
    )
    assert sum(pair_counts) < 0.2 * 400 * 1500


def test_similarity_never_exceeds_cell_upper_bound(spark, vectors):
    assigned_df, bounds = CellBounds.divide(make_vectors_df(spark, 3 * vectors), 12)
    queries = np.vstack(
        [
            vectors,
            -vectors,
            normalise_rows(np.random.default_rng(9).normal(size=(300, 8))),
        ]
    )
    assert (
        queries @ vectors.T
        <= bounds.ceilings(queries)[:, collect_pandas(assigned_df, "id")[CELL]]
    ).all()


def make_sparse_column(matrix, spacing=1):
    return pa.array(
        [
            {"indices": np.flatnonzero(row) * spacing, "values": row[row != 0]}
            for row in matrix
        ],
        pa.struct({"indices": pa.list_(pa.int64()), "values": pa.list_(pa.float64())}),
    )


def test_posting_lists_score_only_pairs_that_share_a_term():
    matrix = np.random.default_rng(10).random((200, 900)) < 0.004
    column = make_sparse_column(matrix.astype(float), spacing=2_000_000)
    pairs = [
        pair
        for _, matches in PostingLists(column).cosines(column)
        for pair in zip(matches.queries, matches.ids)
    ]
    assert (
        sorted(pairs) == list(zip(*np.nonzero(matrix @ matrix.T)))
        and len(pairs) < 0.03 * 200**2
    )


@pytest.mark.parametrize("density", [0.003, 0.03, 0.5])
def test_top_k_is_padded_with_zero_scores_regardless_of_corpus_order(
    monkeypatch, density
):
    monkeypatch.setattr(postings, "PRODUCTS_AT_ONCE", 200)
    rng = np.random.default_rng(11)
    matrix = normalise_rows(
        rng.choice([-1.0, 1.0, 2.0], (120, 40)) * (rng.random((120, 40)) < density)
    )
    corpus = pa.table(
        {"id": np.arange(120), "vector": make_sparse_column(matrix)}
    ).take(rng.permutation(120))
    result = PostingLists(make_sparse_column(matrix)).best_matches(
        corpus.to_batches(25), 9, RANKING_SCALE
    )
    expected = np.argsort(-np.round(matrix @ matrix.T, 9), axis=1, kind="stable")[:, :9]
    np.testing.assert_array_equal(result.ids.reshape(120, 9), expected)


def test_posting_lists_sort_only_top_k_candidates(monkeypatch):
    rng = np.random.default_rng(12)
    original_lexsort = np.lexsort
    sort_sizes = []
    matrix = normalise_rows(rng.random((3000, 200)) * (rng.random((3000, 200)) < 0.04))
    corpus = pa.table({"id": np.arange(3000), "vector": make_sparse_column(matrix)})
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: sort_sizes.append(len(keys[0])) or original_lexsort(keys),
    )
    result = PostingLists(make_sparse_column(matrix[:1000])).best_matches(
        corpus.to_batches(), K, RANKING_SCALE
    )
    similarities = np.round(matrix[:1000] @ matrix.T, 9)
    np.testing.assert_array_equal(
        result.ids.reshape(-1, K),
        np.argsort(-similarities, axis=1, kind="stable")[:, :K],
    )
    assert sum(sort_sizes) < 0.15 * np.count_nonzero(similarities)


def test_dense_search_ranks_chunk_only_for_queries_whose_top_k_can_improve(monkeypatch):
    rng = np.random.default_rng(13)
    original_argpartition = np.argpartition
    ranked_sizes = []
    matrix = rng.normal(size=(40_000, 16))
    # Add near-duplicates of the first row whose similarities are indistinguishable in float32.
    matrix[::500] = matrix[0] + rng.normal(0, 2e-4, (80, 16))
    corpus = pa.table({"id": np.arange(40_000), "vector": from_matrix(matrix)})
    matrix = normalise_rows(matrix)
    similarities = matrix[:50] @ matrix.T
    expected = np.argsort(-np.round(similarities, 9), axis=1, kind="stable")[:, :K]
    queries = corpus[:50].append_column(
        "floor", pa.array(similarities[np.arange(50), expected[:, -1]])
    )

    def argpartition_spy(sort_keys, *args, **kwargs):
        ranked_sizes.append(sort_keys.size)
        return original_argpartition(sort_keys, *args, **kwargs)

    monkeypatch.setattr(np, "argpartition", argpartition_spy)
    (result,) = search._best_matches(queries, corpus.to_batches(), K)
    np.testing.assert_array_equal(result["id"].to_numpy().reshape(-1, K), expected)
    assert sum(ranked_sizes) < 0.15 * similarities.size
