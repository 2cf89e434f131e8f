"""Entry points for building a single corpus from raw post exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreglass.operators.selection import (
    drop_null_rows,
    harmonise_source,
    union_sources,
)
from foreglass.operators.splits import sample_exact
from foreglass.sources import schemas
from foreglass.sources.files import read_input, log_table_shape
from foreglass.sources.outputs import OutputStore

SAMPLE_SIZE = 3000


def _read_combined_sources(
    spark: SparkSession, forum: str, microblog: str
) -> DataFrame:
    source_configs = {
        "forum": (forum, schemas.FORUM_COMMENTS, "clean_comment"),
        "microblog": (microblog, schemas.MICROBLOG_POSTS, "clean_text"),
    }
    source_dfs = []
    for platform, (path, schema, text_col) in source_configs.items():
        raw_df = read_input(spark, path, schema, multiline=True)
        source_dfs.append(
            harmonise_source(
                raw_df,
                {text_col: "post_text", "category": "sentiment"},
                platform=platform,
            )
        )
    return drop_null_rows(
        union_sources(source_dfs).select("platform", "row_no", "post_text", "sentiment")
    )


def merge_exports(
    spark: SparkSession, forum: str, microblog: str, output: str
) -> DataFrame:
    """Write the union of both exports, tagged by platform, dropping rows with missing values."""
    return OutputStore(spark, output).table(
        "posts", _read_combined_sources(spark, forum, microblog)
    )


def sample_posts(
    spark: SparkSession,
    forum: str,
    microblog: str,
    output: str,
    size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Write a reproducible sample of both exports as CSV for manual labelling."""
    sample_df = sample_exact(
        _read_combined_sources(spark, forum, microblog), ["platform", "row_no"], size
    )
    return OutputStore(spark, output).csv(
        "sample",
        sample_df.select("platform", "row_no", "sample_no", "post_text", "sentiment"),
    )


def export_posts(spark: SparkSession, posts: str, output: str) -> DataFrame:
    """Write the labelled posts as CSV, read them back and log the table shape."""
    reloaded_df = OutputStore(spark, output).csv(
        "posts", read_input(spark, posts, schemas.SOCIAL_POSTS, multiline=True)
    )
    log_table_shape(reloaded_df, "posts.csv")
    return reloaded_df
