"""Data quality audit, train/test split and review load estimates for labelled posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, count, count_if, lit, nullif

from foreglass.functions.columns import ColumnOrName, as_column
from foreglass.functions.text import has_text
from foreglass.operators.evaluation import filter_valid_cases
from foreglass.operators.profiling import class_distribution, null_profile
from foreglass.operators.splits import split_stratified

POST = "post_id"
TEXT = "post_text"
HATEFUL = "hate_speech_flag"
LABEL_COLUMNS = (HATEFUL, "spam_flag")

# Review load is reported per DAILY_POSTS posts and includes a fixed allowance for similarity search results.
DAILY_POSTS = 100_000
SEARCH_ALLOWANCE = 50


def filter_posts_with_text(posts_df: DataFrame) -> DataFrame:
    """Return the posts with non-empty text."""
    return posts_df.filter(has_text(TEXT))


def split_posts(posts_df: DataFrame) -> DataFrame:
    """Assign a stratified 80/20 train/test split to the labelled posts with text."""
    return split_stratified(
        filter_valid_cases(filter_posts_with_text(posts_df), HATEFUL), POST, HATEFUL
    )


def audit_posts(posts_df: DataFrame) -> DataFrame:
    """Return the missing-value count of each column and the class distribution of both labels."""
    missing_counts_df = null_profile(
        posts_df, [], posts_df.columns, empty_is_missing=True
    ).selectExpr(
        "'missing' AS check_name",
        "column_name",
        "'' AS item",
        "n_missing AS n_rows",
        "try_divide(n_missing, n_rows) AS row_share",
        "boolean(NULL) AS is_rare",
    )
    class_counts_df = class_distribution(
        posts_df.unpivot([], list(LABEL_COLUMNS), "column_name", "item"),
        "item",
        ["column_name"],
    )
    return missing_counts_df.unionByName(
        class_counts_df.withColumns(
            {"check_name": lit("class"), "item": col("item").cast("string")}
        )
    )


def estimate_daily_reviews(n_flagged: ColumnOrName, n_posts: ColumnOrName) -> Column:
    """Estimate the number of manual reviews per ``DAILY_POSTS`` posts, including the search allowance."""
    numerator = DAILY_POSTS * (as_column(n_flagged) + SEARCH_ALLOWANCE)
    return call_function("div", numerator, nullif(as_column(n_posts), lit(0)))


def summarise_review_load(posts_df: DataFrame, flag_col: str) -> DataFrame:
    """Return one row with ``n_posts``, ``n_flagged`` (from the 0/1 column ``flag_col``) and ``reviews_per_100k``."""
    counts_df = posts_df.agg(
        count("*").alias("n_posts"), count_if(col(flag_col) == 1).alias("n_flagged")
    )
    return counts_df.withColumn(
        "reviews_per_100k", estimate_daily_reviews("n_flagged", "n_posts")
    )
