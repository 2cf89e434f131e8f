"""Entry points for content moderation. ``weights`` is the path to the word encoder's Parquet tensor table."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, expr

from foreglass.functions.text import preview
from foreglass.models.text_classifier import TextClassifier
from foreglass.models.tfidf import STOP_WORDS, Vocabulary
from foreglass.models.transformer import TransformerEncoder
from foreglass.models.word_vectors import WordEncoder
from foreglass.operators.evaluation import classification_report
from foreglass.operators.joins import lookup_join
from foreglass.operators.search import nearest
from foreglass.operators.splits import SPLIT, is_test, is_train
from foreglass.plans.moderation.posts import (
    HATEFUL,
    POST,
    TEXT,
    audit_posts,
    summarise_review_load,
    split_posts,
    filter_posts_with_text,
)
from foreglass.plans.moderation.retrieval import (
    ENCODER_NAME,
    SEMANTIC_NEIGHBOURS,
    recover_missed_posts,
)
from foreglass.runtime import materialise, repartition_across_cores
from foreglass.sources import schemas
from foreglass.sources.files import ingested, read_parquet
from foreglass.sources.outputs import OutputStore

MODEL_FOLDER = "model"
RECOVERED_PREVIEW_LENGTH = 80
USER_REPORTED_EXPR = "int(report_count > 0)"


def _ingest_posts(spark: SparkSession, posts: str) -> AbstractContextManager[DataFrame]:
    return ingested(spark, posts, schemas.SOCIAL_POSTS, multiline=True)


def read_encoder(
    spark: SparkSession, weights: str, model: str = ENCODER_NAME
) -> WordEncoder:
    """Load the word encoder from a tensor table."""
    return WordEncoder.from_table(
        read_parquet(spark, weights, schemas.MODEL_WEIGHTS), model
    )


def learn_vocabulary(
    spark: SparkSession, posts: str, output: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Fit the TF-IDF vocabulary on the training posts and save it for use on new texts."""
    with _ingest_posts(spark, posts) as posts_df:
        vocabulary = Vocabulary.fit(
            repartition_across_cores(split_posts(posts_df).filter(is_train())),
            TEXT,
            stop_words=stop_words,
        )
    return OutputStore(spark, output).table("vocabulary", vocabulary.to_table())


def embed_posts(
    spark: SparkSession,
    posts: str,
    weights: str,
    output: str,
    model: str = ENCODER_NAME,
) -> DataFrame:
    """Write each post's embedding for use in similarity search."""
    encoder = read_encoder(spark, weights, model)
    with _ingest_posts(spark, posts) as posts_df:
        return OutputStore(spark, output).table(
            "vectors", encoder.embed(repartition_across_cores(posts_df), POST, TEXT)
        )


def embed_posts_pretrained(
    spark: SparkSession, posts: str, onnx_model: str, tokenizer: str, output: str
) -> DataFrame:
    """Write each post's embedding from a pretrained transformer, given as an ONNX file and its ``tokenizer.json``."""
    encoder = TransformerEncoder.from_onnx(spark, onnx_model, tokenizer)
    with _ingest_posts(spark, posts) as posts_df:
        return OutputStore(spark, output).table(
            "vectors", encoder.embed(repartition_across_cores(posts_df), POST, TEXT)
        )


def train_post_classifier(
    spark: SparkSession, posts: str, output: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Train and save the hate-speech classifier, score the test posts and report per-class metrics."""
    with _ingest_posts(spark, posts) as posts_df:
        return _classify(split_posts(posts_df), stop_words, OutputStore(spark, output))


def search_for_misses(
    spark: SparkSession,
    posts: str,
    weights: str,
    output: str,
    first_stage: str = USER_REPORTED_EXPR,
) -> DataFrame:
    """Find first-stage false negatives among the nearest neighbours of true positives.

    ``first_stage`` is any 0/1 column or SQL expression that flags hateful posts.
    """
    store = OutputStore(spark, output)
    encoder = read_encoder(spark, weights)
    with _ingest_posts(spark, posts) as posts_df:
        first_stage_df = filter_posts_with_text(posts_df).withColumn(
            "first_stage", expr(first_stage)
        )
        recovered_df = store.table(
            "recovered",
            recover_missed_posts(
                repartition_across_cores(first_stage_df), "first_stage", encoder
            ),
        )
        recovered_count_df = recovered_df.agg(count_distinct(POST).alias("n_recovered"))
        store.report(
            "summary",
            lookup_join(
                summarise_review_load(first_stage_df, "first_stage"),
                recovered_count_df,
                [],
            ),
        )
    return recovered_df


def moderate_posts(
    spark: SparkSession,
    posts: str,
    weights: str,
    output: str,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Classify the test posts, search for false negatives and estimate the daily review load.

    The similarity search is seeded with the true positive that has the lowest post ID.
    """
    with _ingest_posts(spark, posts) as posts_df:
        return _moderate(
            posts_df,
            read_encoder(spark, weights),
            stop_words,
            OutputStore(spark, output),
        )


def _moderate(
    posts_df: DataFrame,
    encoder: WordEncoder,
    stop_words: Sequence[str],
    store: OutputStore,
) -> DataFrame:
    split_df = split_posts(posts_df)
    test_df = split_df.filter(is_test())
    _, embeddings_df = store.tables(
        audit=audit_posts(posts_df),
        test_vectors=encoder.embed(repartition_across_cores(test_df), POST, TEXT),
    )
    scores_df = _classify(split_df, stop_words, store)

    is_hateful = col(HATEFUL) == 1
    is_flagged = col("predicted") == 1
    is_seed = col(POST).eqNullSafe(
        scores_df.filter(is_hateful & is_flagged).agg(F.min(POST)).first()[0]
    )
    corpus_df = embeddings_df.withColumns(
        {"id": col(POST), "vector": col("embedding")}
    ).drop("embedding")
    neighbours_df = nearest(
        corpus_df.filter(is_seed), corpus_df, SEMANTIC_NEIGHBOURS
    ).withColumnRenamed("id", POST)
    # Both broadcasts are small: their size is bounded by a single seed's neighbour count.
    ranked_df = scores_df.join(broadcast(neighbours_df), POST, "left")
    results_df = lookup_join(
        ranked_df, summarise_review_load(scores_df, "predicted"), []
    ).select(
        *scores_df.columns,
        is_seed.alias("is_seed"),
        "rank_no",
        "similarity",
        (col("rank_no").isNotNull() & is_hateful & ~is_flagged).alias("recovered"),
        col("reviews_per_100k").alias("daily_reviews"),
    )
    results_df = store.table("verdicts", results_df)
    previews_df = posts_df.select(
        POST, preview(TEXT, RECOVERED_PREVIEW_LENGTH).alias("preview")
    )
    recovered_df = results_df.filter("recovered").select(POST, "rank_no", "similarity")
    store.report("recovered", previews_df.join(broadcast(recovered_df), POST))
    return results_df


def _classify(
    split_df: DataFrame, stop_words: Sequence[str], store: OutputStore
) -> DataFrame:
    """Train, save and evaluate the classifier, and return its test scores.

    The texts are scanned twice: once to fit the vocabulary and once to vectorise the train and test sets.
    """
    vocabulary = Vocabulary.fit(
        repartition_across_cores(split_df.filter(is_train())),
        TEXT,
        stop_words=stop_words,
    )
    vectors_df = materialise(
        vocabulary.vectorise(repartition_across_cores(split_df), TEXT).select(
            POST, HATEFUL, SPLIT, "tfidf"
        )
    )
    classifier = TextClassifier.fit(vocabulary, vectors_df.filter(is_train()), HATEFUL)
    classifier.save(store.path(MODEL_FOLDER))
    predictions_df = classifier.score_vectors(vectors_df.filter(is_test()))
    scores_df = store.table(
        "test_scores", predictions_df.select(POST, HATEFUL, "probability", "predicted")
    )
    store.report(
        "class_report", classification_report(scores_df, [], HATEFUL, "predicted")
    )
    return scores_df
