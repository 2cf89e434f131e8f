"""Tests for content moderation. The short sample posts are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from foreglass.models.text_classifier import TextClassifier
from foreglass.models.tfidf import Vocabulary
from foreglass.models.transformer import TransformerEncoder
from foreglass.models.word_vectors import WordEncoder
from foreglass.operators.arrays import normalise_rows
from foreglass.plans.moderation import job, sql
from foreglass.sources.files import create_small_dataframe
from tests.support import export_csv, collect_pandas, read, run_sql, collect_tuples


def make_posts_df(spark, *rows):
    return create_small_dataframe(
        spark,
        [(post_id, *row) for post_id, row in enumerate(rows)],
        "id int, text string, label int",
    )


def test_vocabulary_excludes_stop_words_and_breaks_ties_by_term(spark):
    posts_df = make_posts_df(
        spark, ("Zebra zebra the the the", 0), ("pear apple a", 0), (None, 0)
    )
    vocabulary = Vocabulary.fit(posts_df, "text", max_terms=2, stop_words=["the"])
    assert collect_tuples(vocabulary.to_table()) == [
        ("apple", 1, 1, np.log(2) + 1),
        ("zebra", 2, 1, np.log(2) + 1),
    ]


@pytest.mark.parametrize(
    ("rows", "probability"),
    [
        ([("some words", 1)], 1.0),
        ([("some words", 0)], 0.0),
        ([("?", 0), ("!", 1), (" ", 1)], 0.5),
    ],
    ids=["only_hateful", "only_harmless", "no_terms"],
)
def test_classifier_fitted_on_degenerate_data_saves_loads_and_scores(
    spark, tmp_path, rows, probability
):
    vocabulary = Vocabulary.fit(make_posts_df(spark, *rows), "text")
    TextClassifier.fit(
        vocabulary, vocabulary.vectorise(make_posts_df(spark, *rows), "text"), "label"
    ).save(str(tmp_path))
    scored_df = TextClassifier.load(spark, str(tmp_path)).score(
        make_posts_df(spark, ("other words", 0), (None, 0)), "text"
    )
    np.testing.assert_allclose(
        collect_pandas(scored_df)["probability"], probability, atol=1e-6
    )


def test_classifier_job_accepts_custom_stop_words(spark, awkward_tables, tmp_path):
    top_term = (
        run_sql(awkward_tables, sql.TFIDF_VOCABULARY)
        .sort_by("total_count")["term"][-1]
        .as_py()
    )
    job.train_post_classifier(
        spark,
        f"{awkward_tables}/social_posts.parquet",
        str(tmp_path),
        stop_words=[top_term],
    )
    terms = TextClassifier.load(spark, str(tmp_path / job.MODEL_FOLDER)).coefficients
    assert "the" in terms and top_term not in terms


def test_rejects_word_vectors_with_mismatched_dimensions(spark):
    with pytest.raises(ValueError, match="one length"):
        WordEncoder.of(
            create_small_dataframe(
                spark,
                [("aa", [1.0]), ("bb", [1.0, 2.0])],
                "token string, vector array<double>",
            )
        )


def test_transformer_does_not_truncate_long_texts(spark):
    tokenizer = Tokenizer(
        models.WordLevel({"[UNK]": 0, "[CLS]": 1, "up": 2, "down": 3}, "[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 1)]
    )

    def load_network():
        return lambda ids, mask: np.eye(4)[ids] if ids.shape[1] <= 4 else None

    encoder = TransformerEncoder(
        tokenizer.to_str(), load_network, context_tokens=4, windows_per_pass=2
    )
    result = collect_pandas(
        encoder.embed(
            make_posts_df(
                spark, ("up " * 6 + "down", 0), ("up what", 0), ("", 0), (None, 0)
            ),
            "id",
            "text",
        ),
        "id",
    )
    assert list(result["n_tokens"]) == [7, 2, 0, 0]
    np.testing.assert_allclose(
        np.stack(result["embedding"]),
        normalise_rows(np.array([[0, 3, 6, 1], [1, 1, 1, 0], [0] * 4, [0] * 4])),
    )


def test_first_stage_accepts_any_flag_column(spark, awkward_tables, tmp_path):
    input_paths = (
        f"{awkward_tables}/social_posts.parquet",
        f"{awkward_tables}/model_weights.parquet",
    )
    assert (
        job.search_for_misses(
            spark, *input_paths, str(tmp_path), first_stage="hate_speech_flag"
        ).count()
        == 0
    )
    (summary,) = read(tmp_path, "summary").to_pylist()
    assert summary["n_recovered"] == 0
    assert (
        summary["reviews_per_100k"]
        == 100_000 * (summary["n_flagged"] + 50) // summary["n_posts"]
    )


def test_moderation_job_from_csv(spark, tables, tmp_path):
    csv_path = export_csv(read(tables, "social_posts"), tmp_path / "posts.csv")
    result = collect_pandas(
        job.moderate_posts(
            spark, csv_path, f"{tables}/model_weights.parquet", str(tmp_path)
        ),
        "post_id",
    ).set_index("post_id")
    is_hateful = result["hate_speech_flag"] == 1
    is_flagged = result["predicted"] == 1
    seed_id = result.index[is_hateful & is_flagged].min()
    assert list(result.index[result["is_seed"]]) == [seed_id]

    embeddings = (
        run_sql(tables, sql.EMBED_TEXTS).to_pandas().set_index("post_id")["embedding"]
    )
    nearest_ids = sorted(
        result.index.drop(seed_id),
        key=lambda post_id: (
            -round(embeddings[post_id] @ embeddings[seed_id], 9),
            post_id,
        ),
    )[:19]
    assert list(result["rank_no"].dropna().sort_values().index) == nearest_ids
    assert list(result["recovered"]) == list(
        result.index.isin(nearest_ids) & is_hateful & ~is_flagged
    )
    assert set(result["daily_reviews"]) == {
        100_000 * (is_flagged.sum() + 50) // len(result)
    }
    assert [
        read(tmp_path, name).num_rows for name in ("recovered", "test_vectors")
    ] == [
        result["recovered"].sum(),
        len(result),
    ]
