import random

import pytest

from foreglass.llm import jaccard_join, queries, sql
from foreglass.llm.jaccard_join import JaccardJoin
from foreglass.runtime import materialise_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    random_text,
)
from tests.support import assert_same_rows, get_query_plan, run_sql, collect_tuples

COLUMNS = "doc_id", "class_id", "n_links"


def brute_force_clusters(rows):
    word_lists = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    adjacency = [
        {j for j, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in shingle_sets
    ]
    for (doc_id, _), neighbours in zip(rows, adjacency):
        component = neighbours
        while (
            expanded := set().union(*(adjacency[j] for j in component))
        ) != component:
            component = expanded
        yield doc_id, min(
            (rows[j][0] for j in component if rows[j][0] is not None), default=None
        ), len(neighbours) - 1


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (1.0, 0.99)]
)
def test_chooses_most_selective_banding_for_target_recall(threshold, recall):
    def collision_probability(bands, rows):
        return 1 - (1 - threshold**rows) ** bands

    bands, rows = JaccardJoin(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 192 and collision_probability(
        bands, rows
    ) >= recall > collision_probability(bands - 1, rows)
    assert collision_probability(192 // (rows + 1), rows + 1) < recall


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.1, max_hashes=8).banding()


def test_chains_dense_groups_and_threshold_cases_match_brute_force_with_small_tiles(
    spark,
):
    rng = random.Random(0)
    template = random_text(1, 100)
    chain_words = random_text(2, 300).split()
    boundary_words = random_text(3, 104).split()
    texts = [
        replace_words(template, *rng.sample(range(100), rng.randint(0, 2)))
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]).upper(),
        " ".join(boundary_words[21:]),
    ]
    texts += [random_text(4, 8) + " " + random_text(seed, 4) for seed in range(10, 60)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = list(brute_force_clusters(rows))
    assert [n_links for _, _, n_links in expected[145:148]] == [1, 1, 0]
    join = JaccardJoin(crowd_rows=8, tile_rows=16)
    assert collect_tuples(join.classes(documents(spark, rows)), *COLUMNS) == sort_rows(
        expected
    )
    assert collect_tuples(join.keep_first(documents(spark, rows)), "doc_id") == sorted(
        {row[1:2] for row in expected}
    )


def test_tight_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rows = [
        (doc_id, replace_words(random_text(1, 400), doc_id)) for doc_id in range(400)
    ]
    monkeypatch.setattr(jaccard_join, "verify_tile", None)
    clusters_df = JaccardJoin().classes(documents(spark, rows))
    assert collect_tuples(clusters_df, *COLUMNS) == [
        (doc_id, 0, 399) for doc_id in range(400)
    ]


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (0, replace_words(dict(EDGE_CASE_ROWS)[8], 5)),
        (None, replace_words(random_text(5, 60), 59)),
    ]
    assert collect_tuples(
        JaccardJoin().classes(documents(spark, rows)), *COLUMNS
    ) == sort_rows(brute_force_clusters(rows))


def test_keeps_one_row_per_cluster_with_broadcast_disabled(spark, at_scale):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS[:10],
            (0, replace_words(random_text(5, 60), 59)),
            (None, random_text(7, 70)),
        ],
    )
    deduplicated_df = JaccardJoin().keep_first(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [
            EDGE_CASE_ROWS[0],
            (2, None),
            (0, replace_words(random_text(5, 60), 59)),
            EDGE_CASE_ROWS[6],
            EDGE_CASE_ROWS[7],
            EDGE_CASE_ROWS[9],
        ]
    )


def test_rows_with_unique_ids_are_deduplicated_in_one_text_scan(spark):
    rows = [
        (3, random_text(1, 90)),
        (1, replace_words(random_text(1, 90), 0)),
        (2, random_text(1, 90)),
        (4, random_text(2, 90)),
    ]
    deduplicated_df = JaccardJoin().keep_first(
        materialise_as_parquet(documents(spark, rows), "rows")
    )
    assert get_query_plan(deduplicated_df).count(
        "text:string"
    ) == 1 and "hashpartitioning" not in get_query_plan(deduplicated_df)
    assert collect_tuples(deduplicated_df, "doc_id") == [(1,), (4,)]


def test_counts_all_rows_with_duplicate_or_null_ids(spark):
    rows = [
        *[(4, random_text(1, 90))] * 300,
        *[(None, replace_words(random_text(1, 90), 0))] * 200,
        (9, random_text(2, 90)),
    ]
    expected = [*[(None, 4, 499)] * 200, *[(4, 4, 499)] * 300, (9, 9, 0)]
    assert (
        collect_tuples(JaccardJoin().classes(documents(spark, rows)), *COLUMNS)
        == expected
    )


def test_empty_table(spark):
    assert collect_tuples(JaccardJoin().classes(documents(spark, [])), *COLUMNS) == []


def test_query_agrees_with_sql(spark, tables):
    assert_same_rows(
        queries.jaccard_classes(spark, tables), run_sql(tables, sql.JACCARD_CLASSES)
    )
