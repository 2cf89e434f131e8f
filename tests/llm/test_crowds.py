"""Crowds of pages from one template. All their texts are made up for the tests."""

import random

import pytest

from foreglass.llm.crowds import WHOLE_GROUP_CELL, DenseGroupJoin
from foreglass.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import documents, replace_words, sort_rows, random_text
from tests.support import collect_tuples


def fill_template(template: str, rng: random.Random, n_fields: int) -> str:
    """Replace `n_fields` randomly chosen words of the template with page-specific tokens."""
    words = template.split()
    for position in rng.sample(range(len(words)), n_fields):
        words[position] = f"field{rng.getrandbits(48)}"
    return " ".join(words)


def brute_force_clusters(texts: list[str], threshold: float) -> list[tuple]:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    ]
    adjacency = [
        [j for j, b in enumerate(shingle_sets) if len(a & b) / len(a | b) >= threshold]
        for a in shingle_sets
    ]
    labels = list(range(len(texts)))
    while (
        new_labels := [min(labels[j] for j in neighbours) for neighbours in adjacency]
    ) != labels:
        labels = new_labels
    return [
        (doc_id, labels[doc_id], len(neighbours) - 1)
        for doc_id, neighbours in enumerate(adjacency)
    ]


@pytest.fixture
def seats(monkeypatch) -> list[list[int]]:
    """Record the cell of every row assigned to a dense-group tile, with one list per join."""
    recorded, original = [], DenseGroupJoin._seats

    def record_assignments(self, distinct_df, materialise):
        assignments_df = materialise(original(self, distinct_df, materialise))
        recorded.append([cell for cell, in collect_tuples(assignments_df, "cell")])
        return assignments_df

    monkeypatch.setattr(DenseGroupJoin, "_seats", record_assignments)
    return recorded


@pytest.mark.parametrize(("threshold", "tile_rows"), [(0.8, 8), (0.7, 512)])
def test_mixed_dense_groups_match_brute_force(spark, seats, threshold, tile_rows):
    rng = random.Random(1)
    template = random_text(1, 60)
    other_template = random_text(2, 200)
    texts = [fill_template(template, rng, rng.randint(0, 3)) for _ in range(300)]
    texts += [
        replace_words(template, *rng.sample(range(0, 60, 7), 2)) for _ in range(60)
    ]
    texts += [
        fill_template(f"{template} {random_text(3, rng.randint(1, 30))}", rng, 1)
        for _ in range(60)
    ]
    texts += [" ".join(template.split()[:end]) for end in range(35, 60)]
    texts += [fill_template(other_template, rng, rng.randint(1, 6)) for _ in range(60)]
    texts += [f"{template} {other_template}", *(" " * width for width in range(12))]
    expected = brute_force_clusters(texts, threshold)
    docs = documents(spark, list(enumerate(texts)))
    join = JaccardJoin(threshold=threshold, crowd_rows=8, tile_rows=tile_rows)
    assert collect_tuples(
        join.classes(docs), "doc_id", "class_id", "n_links"
    ) == sort_rows(expected)
    assert collect_tuples(join.keep_first(docs), "doc_id") == sorted(
        {row[1:2] for row in expected}
    )
    assert (set(seats[0]) == {WHOLE_GROUP_CELL}) == (tile_rows == 512)


def test_tile_assignments_scale_near_linearly_with_page_count(spark, seats):
    rng = random.Random(2)
    template = random_text(1, 100)
    for n_pages in (2000, 8000):
        JaccardJoin().classes(
            documents(
                spark,
                [
                    (doc_id, fill_template(template, rng, 2))
                    for doc_id in range(n_pages)
                ],
            )
        )
    assert 0 < len(seats[1]) < 5 * len(seats[0])


def test_pages_sharing_only_boilerplate_are_not_assigned_to_tiles(spark, seats):
    rows = [
        (doc_id, f"{random_text(0, 160)} {random_text(doc_id, 40)}")
        for doc_id in range(1, 1500)
    ]
    clusters_df = JaccardJoin(crowd_rows=32).classes(documents(spark, rows))
    assert collect_tuples(clusters_df, "doc_id", "class_id", "n_links") == [
        (doc_id, doc_id, 0) for doc_id, _ in rows
    ]
    assert seats == [[]]
