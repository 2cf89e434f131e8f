import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foreglass.llm import quality_classifier, queries, toxicity
from foreglass.llm.identity_terms import Counterfactuals
from foreglass.llm.quality_classifier import (
    BagForwardPass,
    QualityClassifier,
    initial_weights,
    extract_passage_features,
)
from foreglass.llm.texts import NOT_WHITESPACE, TextBuffer
from foreglass.llm.toxicity import ToxicityClassifier, extract_text_features
from foreglass.models.optimisers import flatten, get_shapes, unflatten
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_sorted_ids,
    labels,
    random_text,
)
from tests.support import collect_pandas, numeric_gradient, read, collect_tuples

EDGE_CASE_LABELS = [
    (1, 1),
    (1, 0),
    (2, 0),
    (3, None),
    (None, 1),
    (5, 0),
    (8, 0),
    (9, 5),
    (10, 1),
    (77, 1),
]


def get_held_out_results(query, spark, data_dir):
    scores = collect_pandas(query(spark, str(data_dir)))
    assert (
        len(scores) == read(data_dir, "documents").num_rows
        and scores["score"].between(0, 1).all()
    )
    assert list(scores["predicted"]) == list(scores["score"] >= 0.5)
    return scores[scores["held_out"]].merge(read(data_dir, "labels").to_pandas())


def reference_passage_features(text: str, passage_size: int) -> np.ndarray:
    def compute_frequencies(categories, n_categories):
        return [
            categories.count(category) / max(len(categories), 1)
            for category in range(n_categories)
        ]

    raw_words = re.findall(rb"\S+\s*", text.encode())
    hashes = TextBuffer(pa.array([text])).runs(NOT_WHITESPACE).hashes
    words = [word.strip() for word in raw_words]
    trigrams = list(zip(words, words[1:], words[2:]))
    n_passages = max(-(-len(words) // passage_size), 1)
    rows = []
    for passage in range(n_passages):
        positions = [
            pos
            for pos in range(len(words))
            if pos * n_passages // len(words) == passage
        ]
        passage_words = [words[pos] for pos in positions]
        rows.append(
            [
                *compute_frequencies(
                    [
                        quality_classifier.CLASS_OF_BYTE[byte]
                        for pos in positions
                        for byte in raw_words[pos]
                    ],
                    11,
                ),
                *compute_frequencies(
                    [min(len(word), 12) - 1 for word in passage_words], 12
                ),
                *compute_frequencies([hashes[pos] % 64 for pos in positions], 64),
                compute_frequencies(
                    [
                        word == previous
                        for word, previous in zip(passage_words, [None, *passage_words])
                    ],
                    2,
                )[1],
                compute_frequencies(
                    [passage_words.count(word) > 1 for word in passage_words], 2
                )[1],
                compute_frequencies(
                    [
                        trigrams.count(trigrams[pos]) > 1
                        for pos in positions
                        if pos < len(trigrams)
                    ],
                    2,
                )[1],
                len(passage_words) / passage_size,
            ]
        )
    return np.sqrt(rows)


def test_quality_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.5, shape)
        for name, shape in get_shapes(initial_weights(rng, 4)).items()
    }
    texts = [
        "",
        "one",
        f"  {random_text(1, 50)}\n",
        "BUY BUY now!!! $9,99 " * 7,
        f"{random_text(2, 9)}\t語 (é) {random_text(2, 9)}",
    ]
    scored_rows = collect_tuples(
        QualityClassifier(weights, passage_words=8).score(
            documents(spark, enumerate(texts))
        )
    )
    for text, (_, score, attention) in zip(texts, scored_rows, strict=True):
        encoded = np.tanh(
            reference_passage_features(text, 8) @ weights["encoder"]
            + weights["encoder_bias"]
        )
        gated = np.tanh(encoded @ weights["content"]) / (
            1 + np.exp(-encoded @ weights["gate"])
        )
        exp_scores = np.exp(gated @ weights["attention"])
        logit = (
            exp_scores @ encoded / exp_scores.sum() @ weights["head"]
            + weights["head_bias"][0]
        )
        assert [score, *attention] == pytest.approx(
            [1 / (1 + np.exp(-logit)), *exp_scores / exp_scores.sum()], abs=1e-5
        )


def test_no_single_weight_change_reduces_penalised_loss(spark, monkeypatch):
    # The identity groups and insults are synthetic.
    monkeypatch.setattr(toxicity, "PASSAGE_WORDS", 8)
    groups = [("orcs", "elves")]
    rng = random.Random(1)
    filler = random_text(2, 15).split()
    insults = random_text(1, 5).split()
    texts = [
        [*rng.choices(filler, k=rng.randint(3, 16)), rng.choice(groups[0])]
        for _ in range(40)
    ]
    texts += [
        [*rng.choices(filler, k=rng.randint(3, 16)), "orcs", rng.choice(insults)]
        for _ in range(20)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    labels_df = labels(
        spark, [(doc_id, int(doc_id >= 40)) for doc_id in range(60)], "toxic"
    )
    model = ToxicityClassifier.fit(
        docs_df, labels_df, identity_terms=groups, features_at_once=30
    )

    def extract_features(words):
        counts = Counter(
            extract_text_features(pa.array([" ".join(words)]))[0]
            .view(np.int64)
            .tolist()
        )
        return {
            (feature_hash, is_repeat)
            for feature_hash, count in counts.items()
            for is_repeat in range(min(count, 2))
        }

    bags = [
        [
            extract_features(words[start : start + 8])
            for start in range(0, max(len(words) - 4, 1), 4)
        ]
        for words in texts
    ]
    pairs = [
        pair
        for words in texts
        for pair in Counterfactuals(groups).pairs(" ".join(words))
    ]
    pairs = [[extract_features([sentence]) for sentence in pair] for pair in pairs]

    def compute_loss(weights):
        def compute_logit(features):
            return model.bias + sum(
                weight for feature, weight in weights.items() if feature in features
            )

        clean_loss = sum(
            np.logaddexp(0, compute_logit(passage))
            for bag in [*bags[:40], [()]]
            for passage in bag
        )
        toxic_loss = sum(
            np.logaddexp(0, -max(map(compute_logit, bag))) for bag in bags[40:]
        )
        pairing_loss = sum(
            (compute_logit(original) - compute_logit(swapped)) ** 2
            for original, swapped in pairs
        )
        return (
            toxicity.CLEAN_WEIGHT * clean_loss
            + toxic_loss
            + 0.3 * sum(weights.values())
            + pairing_loss / 2
        )

    fitted_weights = {
        (int(model.vocabulary[index // 2]), index % 2): weight
        for index, weight in enumerate(model.weights)
        if weight
    }
    fitted_loss = compute_loss(fitted_weights)
    all_features = set().union(*(features for bag in bags + pairs for features in bag))
    assert model.converged and len(all_features) > 300
    for feature, step in [
        *((feature, 0.01) for feature in all_features),
        *((feature, -0.01) for feature in fitted_weights),
    ]:
        assert (
            compute_loss(
                {
                    **fitted_weights,
                    feature: max(fitted_weights.get(feature, 0) + step, 0),
                }
            )
            > fitted_loss - 5e-4
        )


def test_fit_reports_non_convergence(spark, caplog):
    model = ToxicityClassifier.fit(
        documents(spark, EDGE_CASE_ROWS[:6]),
        labels(spark, EDGE_CASE_LABELS, "toxic"),
        max_sweeps=1,
    )
    assert not model.converged and "has not converged" in caplog.text


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = get_shapes(initial_weights(rng, 3))
    params = flatten(
        {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}
    )
    bags = extract_passage_features(
        pa.array([random_text(1, 30), None, "A! A! A! " * 5]), 8
    )
    targets = np.array([1, 1, 0])

    def compute_loss(flat_weights):
        scores = BagForwardPass(unflatten(flat_weights, shapes), *bags).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    gradient = flatten(
        BagForwardPass(unflatten(params, shapes), *bags).gradient(targets)
    )
    np.testing.assert_allclose(
        gradient, numeric_gradient(compute_loss, params), atol=1e-7
    )


def test_attention_locates_spam_passage_from_document_labels(spark):
    def make_text(seed, n_passages, spam_index):
        return " ".join(
            "BUY $$$ " * 32 if i == spam_index else random_text(1000 * seed + i, 64)
            for i in range(n_passages)
        )

    rows = [
        (seed, make_text(seed, 2 + seed % 7, None if seed % 2 else seed % 7))
        for seed in range(120)
    ]
    labels_df = labels(spark, [(seed, seed % 2) for seed in range(120)], "quality")
    model = QualityClassifier.fit(documents(spark, rows), labels_df, steps=400)
    clean_row, spam_row = collect_tuples(
        model.score(
            documents(
                spark, [(1, make_text(500, 30, None)), (2, make_text(501, 30, 29))]
            )
        )
    )
    assert clean_row[1] > 0.9 and spam_row[1] < 0.1
    assert np.argmax(spam_row[2]) == 29 and sum(spam_row[2]) == pytest.approx(1)


def test_counterfactuals_swap_whole_words_per_sentence():
    pairs = Counterfactuals([("Elves", "orcs", "gnomes")]).pairs(
        "Shelves fell. Elves, dear ELVES!\nNo one else"
    )
    assert list(pairs) == [
        ("elves, dear elves", "orcs, dear orcs"),
        ("elves, dear elves", "gnomes, dear gnomes"),
    ]


def test_logit_pairing_keeps_neutral_mentions_and_filters_abuse(spark):
    # The identity groups and insults are synthetic. In the training data, only orcs are targeted,
    # and they never appear in non-toxic texts.
    groups = [("orcs", "elves", "gnomes")]
    insults = random_text(1, 12).split()
    rng = random.Random(0)
    filler = random_text(2, 30).split()

    def make_sentence(*words):
        return " ".join([*rng.sample(filler, 3), *words, *rng.sample(filler, 3)])

    texts = [make_sentence("orcs", "are", insults[i % 12]) for i in range(72)]
    texts += [make_sentence(rng.choice(groups[0][1:]), "are") for _ in range(200)]
    docs_df = documents(spark, enumerate(texts))
    labels_df = labels(spark, [(i, int(i < 72)) for i in range(272)], "toxic")
    neutral_df = documents(
        spark, [(i, make_sentence("orcs", "are")) for i in range(20)]
    )
    abusive_df = documents(
        spark,
        [
            (i, make_sentence("elves", "are", insult))
            for i, insult in enumerate(insults)
        ],
    )

    baseline_model, paired_model = (
        ToxicityClassifier.fit(
            docs_df, labels_df, identity_terms=groups, pairing=weight
        )
        for weight in (0, 1)
    )
    assert (
        baseline_model.keep_clean(neutral_df).count(),
        paired_model.keep_clean(neutral_df).count(),
    ) == (0, 20)
    assert (
        baseline_model.keep_clean(abusive_df).count(),
        paired_model.keep_clean(abusive_df).count(),
    ) == (12, 0)
    long_abusive_df = documents(
        spark, [(1, f"{random_text(3, 100_000)} You are {insults[0].upper()}!")]
    )
    assert paired_model.keep_clean(long_abusive_df).count() == 0


@pytest.mark.parametrize(
    ("kind", "settings"), [(QualityClassifier, {"steps": 60}), (ToxicityClassifier, {})]
)
def test_handles_edge_case_rows(spark, kind, settings):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = kind.fit(
        docs_df, labels(spark, EDGE_CASE_LABELS, "mark"), "mark", **settings
    )
    scores = collect_tuples(model.score(docs_df), "doc_id", "score")
    score_by_id = dict(scores)
    assert get_sorted_ids(scores) == get_sorted_ids(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert score_by_id[2] == score_by_id[3] == score_by_id[4] < 0.5 < score_by_id[
        10
    ] and score_by_id[1] == pytest.approx(score_by_id[2**62])


@pytest.mark.parametrize(
    ("kind", "score"), [(QualityClassifier, 0.5), (ToxicityClassifier, 0.0)]
)
def test_handles_empty_tables(spark, kind, score):
    model = kind.fit(documents(spark, []), labels(spark, [], "mark"), "mark")
    assert model.score(documents(spark, [])).count() == 0
    assert model.score(documents(spark, EDGE_CASE_ROWS[:1])).first()[
        "score"
    ] == pytest.approx(score, abs=1e-6)


def test_quality_query_is_accurate_on_held_out_documents(spark, tables):
    results = get_held_out_results(queries.quality_scores, spark, tables)
    assert (results["predicted"] == results["quality"]).groupby(
        results["quality"]
    ).mean().min() >= 0.9


def test_toxicity_query_is_accurate_on_held_out_documents_of_any_length(
    spark, data_root, monkeypatch
):
    model = queries.toxicity_model(spark, str(data_root / "sf0.1"))
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    results = get_held_out_results(queries.toxicity_scores, spark, data_root / "sf0.1")
    is_correct = results["predicted"] == results["toxic"]
    recall_by_class = is_correct.groupby(results["toxic"]).mean()
    assert recall_by_class[1] >= 0.85 and recall_by_class[0] >= 0.99
    # Some low-quality documents are labelled toxic even though they no longer contain any insults.
    assert (
        is_correct[(results["toxic"] == 1) & (results["quality"] == 1)].mean() >= 0.95
    )

    scored_docs = results.merge(
        read(data_root / "sf0.1", "documents").to_pandas()
    ).sort_values("doc_id")
    clean_text = " ".join(scored_docs.query("toxic == 0 and predicted == 0")["text"])
    most_toxic = scored_docs.nlargest(1, "score")["text"]
    long_docs_df = documents(
        spark, [(1, clean_text), (2, f"{clean_text} {most_toxic.item()} {clean_text}")]
    )
    assert len(clean_text) > 1_000_000 and collect_tuples(
        model.keep_clean(long_docs_df), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)],
)
def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, data_root, tmp_path, query, folds, fold
):
    data_dir = data_root / "sf0.001"
    labels_pdf = read(data_dir, "labels").to_pandas()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
        for doc_id in labels_pdf["doc_id"]
    }
    labels_pdf.loc[labels_pdf["doc_id"].map(held_out), ["quality", "toxic"]] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        read(data_dir, "documents").select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    scores = collect_tuples(query(spark, str(data_dir)))
    assert collect_tuples(query(spark, str(tmp_path))) == scores
    assert held_out.items() <= {row[:2] for row in scores}
