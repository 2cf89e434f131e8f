import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foreglass.llm import queries, simhash
from foreglass.llm.decontamination import BenchmarkIndex, Decontaminator
from foreglass.llm.simhash import (
    ExpandedHammingIndex,
    HammingIndex,
    sliding_fingerprints,
    window_fingerprints,
)
from foreglass.runtime import materialise_as_parquet
from foreglass.sources.files import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    get_sorted_ids,
    sort_rows,
    random_text,
)
from tests.support import get_query_plan, read, collect_tuples

BENCHMARK_ITEMS = [
    (item_id, random_text(100 + item_id, size))
    for item_id, size in enumerate((5, 14, 40, 40, 90, 400))
]
CONTAMINATION_COLUMNS = "doc_id", "item_id", "first_word", "similarity"


def make_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string").selectExpr(
        "*", "-1 AS doc_id"
    )


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_contamination(rows, items):
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def sum_weights(counts):
        return sum(
            count * min(len(word.encode()), 12)
            for shingle, count in counts.items()
            for word in shingle
        )

    for doc_id, doc_words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        for item_id, item_words in (
            (item_id, tokenize_words(text)) for item_id, text in items
        ):
            item_shingles = count_shingles(item_words)
            windows = (
                count_shingles(doc_words[i : i + len(item_words)])
                for i in range(max(len(doc_words) - len(item_words), 0) + 1)
            )
            scores = [
                sum_weights(item_shingles & window)
                / max(sum_weights(item_shingles), sum_weights(window))
                for window in windows
            ]
            if max(scores) >= 0.8:
                yield doc_id, item_id, np.argmax(scores), max(scores)


@pytest.fixture(scope="module")
def planted():
    transforms = (
        str,
        str.upper,
        lambda text: f"“{text.replace(' ', ', ')}”",
        lambda text: replace_words(text, 9),
    )
    texts = [
        f"{random_text(1, 7)} {transform(text)} {random_text(2, 9)}"
        for _, text in BENCHMARK_ITEMS
        for transform in transforms
    ]
    texts += [" ".join(text.split()[3:]) for _, text in BENCHMARK_ITEMS] + [
        text[: len(text) // 2] for _, text in BENCHMARK_ITEMS
    ]
    return list(
        enumerate(
            [
                *texts,
                f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[2][1]}",
                random_text(3, 200),
            ]
        )
    )


def test_window_fingerprints_match_weighted_majority_per_bit():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 40_000, np.uint64)
    weights = rng.integers(5, 60, 40_000)
    starts = np.array([0, 1, 2, 500, 16_380, 16_390, 39_980])
    for start, fingerprint in zip(
        starts, window_fingerprints(hashes, weights, starts, starts + 20), strict=True
    ):
        window = slice(start, start + 20)
        votes = [
            weights[window] @ np.where(hashes[window] >> bit & 1, 1, -1)
            for bit in range(64)
        ]
        assert int(fingerprint) == sum(1 << bit for bit in range(64) if votes[bit] > 0)


def test_every_window_of_every_size_is_fingerprinted(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 64)
    monkeypatch.setattr(simhash, "CACHED_SHINGLES", 48)
    rng = np.random.default_rng(1)
    sizes = (1, 20, 300, 1000, 1001)
    hashes = rng.integers(0, 2**64, 1000, np.uint64)
    weights = rng.integers(5, 60, 1000)
    batches = list(sliding_fingerprints(hashes, weights, sizes))
    for size in sizes:
        starts = np.arange(1001 - size)
        actual = [
            pair
            for window_size, offset, values in batches
            if window_size == size
            for pair in enumerate(values, offset)
        ]
        assert actual == list(
            enumerate(window_fingerprints(hashes, weights, starts, starts + size))
        )


@pytest.mark.parametrize("kind", [HammingIndex, ExpandedHammingIndex])
@pytest.mark.parametrize(
    ("size", "radius"), [(300, 0), (300, 7), (300, 19), (5000, 3), (5000, 19)]
)
def test_hamming_radius_search_matches_brute_force(kind, size, radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, size, np.uint64).tolist()
    probes = [
        indexed[i] ^ sum(1 << bit for bit in rng.permutation(64)[: i % 23].tolist())
        for i in range(200)
    ]
    distances = (
        (i, j, (probe ^ candidate).bit_count())
        for i, probe in enumerate(probes)
        for j, candidate in enumerate(indexed)
    )
    matches = kind(np.array(indexed, np.uint64), radius).within_radius(
        np.array(probes, np.uint64)
    )
    assert list(zip(*matches)) == [pair for pair in distances if pair[2] <= radius]


@pytest.mark.parametrize("settings", [{}, {"screen_above": 0}, {"index_bytes": 1500}])
def test_leaks_match_brute_force(spark, planted, settings):
    leaks_df = Decontaminator(**settings).leaks(
        documents(spark, planted), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    expected = sort_rows(brute_force_contamination(planted, BENCHMARK_ITEMS))
    assert (
        collect_tuples(leaks_df, *CONTAMINATION_COLUMNS) == expected
        and sum(row[3] < 1 for row in expected) >= 6
    )


@pytest.mark.parametrize("settings", [{}, {"index_bytes": 1500}])
def test_keep_clean_drops_exactly_the_contaminated_documents(spark, planted, settings):
    contaminated_ids = {
        doc_id for doc_id, *_ in brute_force_contamination(planted, BENCHMARK_ITEMS)
    }
    clean_df = Decontaminator(**settings).keep_clean(
        documents(spark, planted), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert collect_tuples(clean_df, "doc_id", "text") == [
        row for row in planted if row[0] not in contaminated_ids
    ]


def test_keep_clean_avoids_shuffle_with_broadcast_disabled(spark, planted, at_scale):
    clean_df = Decontaminator().keep_clean(
        materialise_as_parquet(documents(spark, planted), "planted"),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    assert (
        "Exchange" not in get_query_plan(clean_df)
        and get_query_plan(clean_df).count("ReadSchema") == 1
    )


def test_radius_limits_candidates(spark, planted):
    leaks_df = Decontaminator(radius=0).leaks(
        documents(spark, planted[:20]), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert collect_tuples(leaks_df, *CONTAMINATION_COLUMNS) == sort_rows(
        row
        for row in brute_force_contamination(planted[:20], BENCHMARK_ITEMS)
        if row[3] == 1
    )


@pytest.mark.parametrize("settings", [{}, {"screen_above": 0}])
def test_short_items_and_items_without_spaces_are_found(spark, settings):
    items = [
        *(random_text(200 + size, size) for size in (1, 2, 3, 4)),
        "世界上最高的山，是哪一座",
    ]
    texts = [
        f"{random_text(1, 30)} {item.upper()}, {random_text(2, 9)}"
        for item in items[:4]
    ] + [f"请问{items[4]}呢"]
    near_misses = [
        f"{items[0]}s",
        replace_words(items[3], 2),
        "世界上最长的河，是哪一条",
    ]
    docs, items = documents(spark, enumerate(texts + near_misses)), make_benchmark_df(
        spark, enumerate(items)
    )
    leaks = collect_tuples(
        Decontaminator(**settings).leaks(docs, items),
        "doc_id",
        "item_id",
        "first_word",
        "n_words",
    )
    assert leaks == [
        (0, 0, 30, 1),
        (1, 1, 30, 2),
        (2, 2, 30, 3),
        (3, 3, 30, 4),
        (4, 4, 2, 11),
    ]


def test_fingerprint_recall_for_near_duplicates_just_above_threshold():
    items = [random_text(1000 + i, 30 + i % 4) for i in range(400)]
    texts = pa.array(
        [
            f"{random_text(1, 20)} {replace_words(item, 15)} {random_text(2, 20)}"
            for item in items
        ]
    )
    expected = {
        i
        for i, item in enumerate(items)
        if list(brute_force_contamination([(i, texts[i].as_py())], [(i, item)]))
    }
    actual = {
        row
        for row, *_ in BenchmarkIndex(pa.array(items), Decontaminator()).matches(texts)
    }
    assert actual <= expected and len(actual) > 0.97 * len(expected) > 250


def test_edge_case_rows(spark, either_scale):
    suffix = " ".join(dict(EDGE_CASE_ROWS)[8].split()[-30:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, random_text(7, 20)),
        (2, random_text(6, 9)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS)
    items = make_benchmark_df(spark, items)
    report = Decontaminator().report(docs, items)
    clean_df = Decontaminator().keep_clean(docs, items)
    assert collect_tuples(report, "doc_id") == get_sorted_ids(EDGE_CASE_ROWS)
    n_items = {
        None: 1,
        -(2**63): 1,
        5: 1,
        8: 1 + ("one" in dict(EDGE_CASE_ROWS)[8].split()),
    }
    assert collect_tuples(report.filter("contaminated")) == [
        (doc_id, True, n, 1.0) for doc_id, n in n_items.items()
    ]
    assert clean_df.columns == docs.columns
    assert collect_tuples(clean_df, "doc_id", "text") == sort_rows(
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (6, 7, 9, 10)
    )


def test_empty_tables(spark):
    assert (
        collect_tuples(
            Decontaminator().report(
                documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    assert collect_tuples(
        Decontaminator().report(
            documents(spark, BENCHMARK_ITEMS[:1]), make_benchmark_df(spark, [])
        )
    ) == [(0, False, 0, 0.0)]
    assert (
        collect_tuples(
            Decontaminator().keep_clean(
                documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            ),
            "doc_id",
        )
        == []
    )
    assert collect_tuples(
        Decontaminator().keep_clean(
            documents(spark, BENCHMARK_ITEMS[:1]), make_benchmark_df(spark, [])
        ),
        "doc_id",
    ) == [(0,)]


def test_query_flags_exactly_the_documents_that_quote_an_item(spark, tables):
    items = [
        f" {' '.join(tokenize_words(text))} "
        for text in read(tables, "benchmark")["text"].to_pylist()
    ]
    texts = {
        row["doc_id"]: f" {' '.join(tokenize_words(row['text']))} "
        for row in read(tables, "documents").to_pylist()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        dict(
            collect_tuples(
                queries.benchmark_contamination(spark, tables), "doc_id", "contaminated"
            )
        )
        == expected
    )
    assert any(expected.values())
