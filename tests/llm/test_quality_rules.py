import random
import re

import numpy as np
import pytest

from foreglass.llm import quality_rules, queries, sql
from foreglass.llm.isolation_forest import IsolationForest, average_path_length
from foreglass.llm.quality_rules import FAMILIES, QualityRules, compute_rule_statistics
from foreglass.sources.files import read_table, create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_sorted_ids,
    labels,
    random_text,
)
from tests.support import (
    assert_same_rows,
    collect_pandas,
    read,
    run_sql,
    collect_tuples,
)


def test_statistics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c\n \na b c\n \nA #é|\x0bz z\na b c\r"),
        (2, "x x x x y"),
        (3, "a b"),
        (4, "c a b c"),
        (5, None),
    ]
    assert collect_tuples(
        compute_rule_statistics(documents(spark, rows).coalesce(1))
    ) == [
        (1, 12, 16, 2, 1, 9, 4, 1),
        (2, 5, 5, 0, 0, 4, 1, 0),
        (3, 2, 2, 0, 0, 0, 1, 0),
        (4, 4, 4, 0, 0, 0, 1, 0),
        (5, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_statistics_match_python_reference(spark):
    def reference_statistics(text):
        words = re.findall(r"\S+", text, re.ASCII)
        lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for offset in range(3)
        }
        n_symbols, n_capitals = (
            len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]")
        )
        n_duplicates = len(lines) - len(set(lines))
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            n_duplicates,
            len(repeated_positions),
            len(lines),
            n_capitals,
        )

    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "B ",
        "é語",
        "#|",
        "\n",
        "\n",
        "\r",
        "\t",
        "\xa0",
        "a long line\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    actual = collect_tuples(compute_rule_statistics(documents(spark, enumerate(texts))))
    assert actual == [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]


def test_path_lengths_match_recursive_tree_traversal():
    training_data = np.random.default_rng(1).integers(0, 12, (32, 2)).astype(float)
    forest = IsolationForest.grow(training_data, 10, 32, seed=0)

    def compute_path_length(tree, row, node, node_samples):
        feature = forest.features[tree, node]
        threshold = forest.cuts[tree, node]
        if np.isinf(threshold):
            return average_path_length(len(node_samples))
        goes_right = row[feature] > threshold
        return 1 + compute_path_length(
            tree,
            row,
            2 * node + 1 + goes_right,
            node_samples[(node_samples[:, feature] > threshold) == goes_right],
        )

    rows = np.vstack([training_data, [[-5, 30]]])
    lengths = np.mean(
        [
            [compute_path_length(tree, row, 0, training_data) for tree in range(10)]
            for row in rows
        ],
        axis=1,
    )
    np.testing.assert_allclose(
        forest.anomaly(rows), 2 ** -(lengths / average_path_length(32))
    )


def test_thresholds_match_exhaustive_search_with_median_tie_break(spark):
    rng = np.random.default_rng(2)
    score_bins = 50 * rng.integers(6, 16, (300, 3))
    is_good = ((score_bins[:, 1] < 650) & (score_bins[:, 2] < 750)) ^ (
        rng.random(300) < 0.05
    )
    rows = [
        (int(label), dict(zip(FAMILIES, (row_bins + 0.5) / 1000)))
        for label, row_bins in zip(is_good, score_bins)
    ]
    schema = f"label int, anomaly struct<{', '.join(f'{family}: double' for family in FAMILIES)}>"

    expected, is_kept = {}, np.ones(300, bool)
    while uncalibrated := [
        i for i, family in enumerate(FAMILIES) if family not in expected
    ]:
        candidates = [(i, threshold) for i in uncalibrated for threshold in range(1002)]
        error_counts = {
            (i, threshold): ((score_bins[:, i] < threshold) != is_good)[is_kept].sum()
            for i, threshold in candidates
        }
        best = min(candidates, key=error_counts.get)
        tied = [
            threshold
            for i, threshold in candidates
            if i == best[0] and error_counts[i, threshold] == error_counts[best]
        ]
        expected[list(FAMILIES)[best[0]]] = tied[len(tied) // 2]
        is_kept &= score_bins[:, best[0]] < tied[len(tied) // 2]
    assert (
        quality_rules._calibrate_thresholds(create_small_dataframe(spark, rows, schema))
        == expected
    )
    assert (expected["repetition"], expected["word_shape"]) == (626, 726)


def test_verdicts_agree_with_held_out_labels(spark, data_root):
    docs, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    verdicts = (
        QualityRules()
        .judge(docs, labels_df.where("doc_id % 3 != 0"))
        .where("NOT base_failed")
    )
    held_out = collect_pandas(
        verdicts.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    )
    assert (held_out["kept"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.95


def test_outliers_have_short_paths():
    samples = np.random.default_rng(0).normal(size=(2000, 2))
    centre_score, edge_score, outlier_score = IsolationForest.grow(
        samples, 50, 256, seed=0
    ).anomaly(np.array([[0, 0], [2, 0], [5, 5]]))
    assert centre_score < 0.45 < edge_score < 0.65 < outlier_score
    assert [average_path_length(n) for n in (0, 1, 2, 3)] == pytest.approx(
        [0, 0, 1, 5 / 3]
    )
    assert IsolationForest.grow(np.ones((9, 2)), 5, 256, seed=0).anomaly(
        samples[:2]
    ) == pytest.approx(0.5)


@pytest.mark.parametrize(
    ("bad", "dropped"), [({1}, {1}), ({2}, {2}), ({1, 2}, {1, 2}), (set(), set())]
)
def test_labels_determine_which_anomaly_types_are_dropped(spark, bad, dropped):
    def make_text(seed):
        repeated_lines = f"\n{random_text(seed, 6)}" * 3 * (seed % 20 == 2)
        return (
            random_text(seed + 1000, 90).replace(" ", "# ", 20 * (seed % 20 == 1))
            + repeated_lines
        )

    labels_df = labels(
        spark, [(seed, int(seed % 20 not in bad)) for seed in range(300)], "quality"
    )
    verdicts = QualityRules(n_trees=30).judge(
        documents(spark, [(seed, make_text(seed)) for seed in range(400)]), labels_df
    )
    assert collect_tuples(verdicts.where("NOT kept"), "doc_id") == [
        (seed,) for seed in range(400) if seed % 20 in dropped
    ]


def test_base_rules_on_boundary_values_and_edge_case_rows(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    rows = [
        *EDGE_CASE_ROWS,
        (20, random_text(1, 49)),
        (21, random_text(1, 50)),
        (22, half_repeated),
        (23, half_repeated.replace(random_text(2, 2), "one")),
    ]
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (5, 1), (8, 1), (22, 1), (None, 0), (2, 0), (21, None)],
        "quality",
    )
    verdicts = QualityRules().judge(documents(spark, rows), labels_df)
    assert collect_tuples(verdicts, "doc_id") == get_sorted_ids(rows)
    assert collect_tuples(
        verdicts.where("NOT base_failed"), "doc_id"
    ) == get_sorted_ids(zip([None, 1, 1, 5, 5, 8, 21, 22, 2**62]))
    assert collect_tuples(
        verdicts.where("kept AND (base_failed OR doc_id = 8)"), "doc_id", "n_words"
    ) == [(8, 170_000)]


def test_drops_only_clear_outliers_when_no_labels_are_given(spark):
    rows = [
        (seed, " ".join(f"w{seed:03d}{i:02d}" for i in range(60)))
        for seed in range(100)
    ]
    verdicts = QualityRules().judge(
        documents(spark, [*rows, (100, rows[0][1] + " #" * 9)]),
        labels(spark, [], "quality"),
    )
    assert collect_tuples(verdicts.where("NOT kept"), "doc_id", "base_failed") == [
        (100, False)
    ]


def test_empty_table(spark):
    assert (
        QualityRules()
        .judge(documents(spark, []), labels(spark, [], "quality"))
        .collect()
        == []
    )


def test_query_matches_sql_and_labels(spark, tables):
    verdicts = queries.quality_verdicts(spark, tables)
    expected = run_sql(tables, sql.BASE_RULES)
    assert_same_rows(verdicts.select(*expected.column_names), expected)
    labelled = collect_pandas(verdicts.where("NOT base_failed")).merge(
        read(tables, "labels").to_pandas()
    )
    assert (labelled["kept"] == labelled["quality"]).groupby(
        labelled["quality"]
    ).mean().min() >= 0.95
