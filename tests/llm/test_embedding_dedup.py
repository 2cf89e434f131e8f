import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foreglass.llm import embedding_dedup, queries, sql
from foreglass.llm.embedding_dedup import EmbeddingDedup
from foreglass.llm.lattice import ROOTS, encode, nearest_points
from foreglass.operators.arrays import normalise_rows
from tests.llm.corpora import make_embeddings_df, sort_rows
from tests.support import (
    NAN,
    assert_same_rows,
    collect_pandas,
    read,
    run_sql,
    collect_tuples,
)


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    unit_vectors = normalise_rows(vectors)
    noise = rng.normal(size=vectors.shape)
    cosine = np.reshape(cosine, (-1, 1))
    orthogonal = normalise_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def sample_neighbours(centre, n, cosine, rng):
    return rotate_vectors(np.tile(centre, (n, 1)), cosine, rng)


def brute_force_dedup(vectors):
    adjacency = normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9
    labels, previous_labels = np.arange(len(vectors)), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(labels)).min(axis=1),
            labels,
        )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, label, vec_id == label)
        for vec_id, label in enumerate(labels)
    ]


def test_decoding_gives_the_nearest_lattice_point():
    positions = np.random.default_rng(0).normal(0, 2, (500, 8))
    points = nearest_points(positions)
    assert len(ROOTS) == 240 and set((ROOTS**2).sum(axis=1)) == {2}
    assert (
        not (points.sum(axis=1) % 2).any() and (points % 1 == points[:, :1] % 1).all()
    )
    assert set(points[:, 0] % 1) == {0, 0.5}
    # A lattice point is the nearest if none of its Voronoi neighbours is closer.
    neighbour_distances = np.linalg.norm(
        positions[:, None] - points[:, None] - ROOTS, axis=2
    )
    assert (
        np.linalg.norm(positions - points, axis=1) <= neighbour_distances.min(axis=1)
    ).all()


@pytest.mark.parametrize(
    ("dimensions", "n_rows"), [(64, 10**4), (64, 10**8), (384, 10**6)]
)
def test_lsh_tables_reach_target_recall_with_bounded_cell_size(dimensions, n_rows):
    rng = np.random.default_rng(1)
    index = EmbeddingDedup().index(dimensions, n_rows)
    vectors = rng.normal(size=(3000, dimensions))
    cells = index.cells(encode(vectors))
    neighbour_cells = index.cells(encode(rotate_vectors(vectors, 0.9, rng)))
    multi_probe_hits = (cells[:, :, None] == neighbour_cells[:, None]).any(axis=(1, 2))
    single_probe_hits = (cells == neighbour_cells)[:, ::3].any(axis=1)
    assert multi_probe_hits.mean() > 0.98 and single_probe_hits.mean() < 0.9

    sizes = np.unique(cells, return_counts=True)[1]
    assert (sizes * (sizes - 1)).sum() / cells.size / len(
        vectors
    ) * n_rows < 1.1 * EmbeddingDedup.cell_rows
    np.testing.assert_array_equal(index.cells(encode(vectors[7:8])), cells[7:8])


def test_dense_groups_boundary_points_and_chains_match_brute_force(spark, either_scale):
    rng = np.random.default_rng(2)
    centre, paired_centre, loose_centre = rng.normal(size=(3, 64))
    chain = [rng.normal(size=(1, 64))]
    for _ in range(6):
        chain.append(rotate_vectors(chain[-1], 0.93, rng))
    parts = [
        sample_neighbours(centre, 300, 0.995, rng),
        np.tile(centre, (40, 1)),
        sample_neighbours(centre, 60, rng.uniform(0.86, 0.95, 60), rng),
        sample_neighbours(paired_centre, 100, 0.997, rng),
        sample_neighbours(
            sample_neighbours(paired_centre, 1, 0.905, rng), 100, 0.997, rng
        ),
        sample_neighbours(loose_centre, 150, 0.95, rng),
        rng.normal(size=(200, 64)),
        *chain,
    ]
    vectors = rng.permutation(np.vstack(parts)) * rng.uniform(
        0.1, 10, (sum(map(len, parts)), 1)
    )
    components_df = EmbeddingDedup(recall=1, crowd_rows=16, tile_rows=48).components(
        make_embeddings_df(spark, enumerate(vectors))
    )
    assert collect_tuples(components_df) == brute_force_dedup(vectors)


def test_recall_at_the_threshold_and_no_link_below_it(spark):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(2000, 64))
    cosines = np.tile([0.9001, 0.8999], 1000)
    vectors = np.vstack([originals, rotate_vectors(originals, cosines, rng)]).astype(
        np.float32
    )
    components_pdf = collect_pandas(
        EmbeddingDedup().components(
            make_embeddings_df(spark, enumerate(vectors), "float")
        ),
        "vec_id",
    )
    assert (
        components_pdf["n_links"][::2].mean() > 0.97
        and components_pdf["n_links"].max() == 1
        and not components_pdf["n_links"][1::2].any()
    )


def test_tight_cluster_skips_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    assign_tiles = embedding_dedup._in_tiles

    def assign_tiles_and_count(*args):
        row_counts.append(assign_tiles(*args).count())
        return assign_tiles(*args)

    monkeypatch.setattr(embedding_dedup, "_in_tiles", assign_tiles_and_count)
    rng = np.random.default_rng(4)
    cluster_df = make_embeddings_df(
        spark, enumerate(sample_neighbours(rng.normal(size=64), 20_000, 0.995, rng))
    )
    assert set(
        collect_tuples(
            EmbeddingDedup().components(cluster_df), "n_links", "component_id"
        )
    ) == {(19_999, 0)}
    assert sum(row_counts) < 20_000


def test_edge_case_rows(spark):
    axis_vector = [1.0, 0, 0, 0]
    threshold_vector = [9.0, 3, 3, 1]
    invalid_vectors = [
        None,
        None,
        [],
        [],
        [0.0] * 4,
        [0.0] * 4,
        [1.0, None, 0, 0],
        [NAN, 0, 0, 0],
        [math.inf, 0, 0, 0],
    ]
    unusual_rows = [
        (20, [1.0, 0]),
        (21, [1e-300, 0]),
        (22, [1e300, 0]),
        (23, [1.0, 0, 0]),
        (24, [2.0]),
        (25, [-2.0]),
    ]
    wide_and_null_id_rows = [
        (30, [1.0] * 5000),
        (31, [2.0] * 5000),
        (None, [0, 0, 0, -1.0]),
        (None, [0, 0, 0, -1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, axis_vector),
        (10, axis_vector),
        (None, axis_vector),
        (11, threshold_vector),
        *unusual_rows,
        *wide_and_null_id_rows,
    ]
    expected = [
        *[
            (vec_id, 0, vec_id, True)
            for vec_id in (*range(len(invalid_vectors)), 23, 24, 25)
        ],
        *[(vec_id, 3, 10, vec_id == 10) for vec_id in (10, 10, None, 11)],
        *[(vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)],
        *[(vec_id, 1, 30, vec_id == 30) for vec_id in (30, 31)],
        *[(None, 1, None, True)] * 2,
    ]
    assert collect_tuples(
        EmbeddingDedup(crowd_rows=2).components(make_embeddings_df(spark, rows))
    ) == sort_rows(expected)


def test_empty_table(spark):
    components_df = EmbeddingDedup().components(make_embeddings_df(spark, []))
    assert (
        components_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and not components_df.count()
    )


def test_query_agrees_with_sql_when_duplicates_are_added(spark, tables, tmp_path):
    originals = np.array(read(tables, "embeddings")["embedding"].to_pylist())
    vectors = np.vstack(
        [
            originals,
            originals[:30],
            rotate_vectors(originals[10:60], 0.97, np.random.default_rng(5)),
        ]
    ).astype(np.float32)
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_same_rows(
        queries.embedding_components(spark, str(tmp_path)),
        run_sql(tmp_path, sql.EMBEDDING_COMPONENTS),
    )
