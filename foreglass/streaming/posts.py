"""Streaming jobs for post moderation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from foreglass.models.text_classifier import TextClassifier
from foreglass.operators.search import nearest
from foreglass.plans.moderation.job import read_encoder
from foreglass.plans.moderation.posts import (
    POST,
    TEXT,
    estimate_daily_reviews,
    filter_posts_with_text,
)
from foreglass.plans.moderation.retrieval import by_meaning, first_hateful
from foreglass.runtime import cached, materialise, repartition_across_cores
from foreglass.sources import schemas
from foreglass.sources.files import read_input
from foreglass.sources.keyed import KeyedTable
from foreglass.sources.stored import AppendTable
from foreglass.streaming.feed import Feed


def open_review_queue(spark: SparkSession, output: str) -> AppendTable:
    """Open the table of posts flagged by :func:`flag_posts`."""
    schema = (
        "post_id bigint, posted_at timestamp_ntz, probability double, post_text string"
    )
    return AppendTable(spark, f"{output}/review_queue", schema)


def open_daily_load_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the daily moderation workload table maintained by :func:`flag_posts`."""
    schema = "ds date, n_posts bigint, n_flagged bigint, reviews_per_100k bigint"
    return KeyedTable(spark, f"{output}/daily_load", schema, ["ds"])


def open_match_table(spark: SparkSession, output: str) -> AppendTable:
    """Open the table of matches appended by :func:`triage_posts`."""
    return AppendTable(
        spark, f"{output}/matches", "post_id bigint, seed_id bigint, similarity double"
    )


def flag_posts(
    spark: SparkSession, posts: Feed, model: str, output: str
) -> StreamingQuery:
    """Queue incoming posts flagged by the classifier saved at ``model`` and update the daily moderation workload."""
    review_queue = open_review_queue(spark, output)
    daily_load_table = open_daily_load_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            review_queue.append(batch_name, batch_df.filter("predicted = 1"))
            batch_counts_df = batch_df.groupBy(
                col("posted_at").cast("date").alias("ds")
            ).agg(count("*").alias("n_posts"), F.sum("predicted").alias("n_flagged"))
            combined_df = (
                daily_load_table.rows_for(batch_counts_df)
                .drop("reviews_per_100k")
                .unionByName(batch_counts_df)
            )
            totals_df = combined_df.groupBy("ds").agg(
                F.sum("n_posts").alias("n_posts"), F.sum("n_flagged").alias("n_flagged")
            )
            daily_load_table.upsert(
                batch_name,
                totals_df.withColumn(
                    "reviews_per_100k", estimate_daily_reviews("n_flagged", "n_posts")
                ),
            )

    stream_df = filter_posts_with_text(
        posts.read(spark, schemas.SOCIAL_POSTS, multiline=True)
    ).select(POST, "posted_at", TEXT)
    return posts.start(
        TextClassifier.load(spark, model).score(stream_df, TEXT), output, process_batch
    )


def triage_posts(
    spark: SparkSession, posts: Feed, labelled_posts: str, weights: str, output: str
) -> StreamingQuery:
    """Match each incoming post to its nearest seed post.

    The seeds are the first hateful posts of each audience in ``labelled_posts``.
    """
    embed = by_meaning(read_encoder(spark, weights))
    match_table = open_match_table(spark, output)
    labelled_df = read_input(
        spark, labelled_posts, schemas.SOCIAL_POSTS, multiline=True
    )
    seed_embeddings_df = materialise(
        embed(first_hateful(filter_posts_with_text(labelled_df)))
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(embed(repartition_across_cores(batch_df))) as embeddings_df:
            nearest_df = nearest(embeddings_df, seed_embeddings_df, 1).selectExpr(
                f"query_id AS {POST}", "id AS seed_id", "similarity"
            )
            match_table.append(
                batch_name,
                embeddings_df.select(col("id").alias(POST)).join(
                    nearest_df, POST, "left"
                ),
            )

    stream_df = filter_posts_with_text(
        posts.read(spark, schemas.SOCIAL_POSTS, multiline=True)
    )
    return posts.start(stream_df.select(POST, TEXT), output, process_batch)
