"""TF-IDF vectors over a vocabulary of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    expr,
    inline_outer,
    sort_array,
    unwrap_udt,
)

from foreglass.functions.columns import constant_array
from foreglass.functions.text import tokens
from foreglass.sources.files import create_small_dataframe

MAX_TERMS = 5000

# English function words, which carry no information about a document's topic.
STOP_WORDS = (
    "the",
    "and",
    "of",
    "to",
    "in",
    "is",
    "it",
    "that",
    "for",
    "on",
    "with",
    "this",
)

SCHEMA = "term string, total_count bigint, post_count bigint, idf double"


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms in a training corpus, with their inverse document frequencies."""

    spark: SparkSession
    entries: Sequence[Row]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        text: str,
        max_terms: int = MAX_TERMS,
        stop_words: Sequence[str] = STOP_WORDS,
    ) -> Vocabulary:
        """Build a vocabulary of the ``max_terms`` most frequent terms, breaking ties lexicographically.

        Sorting each document's tokens identifies a term's first occurrence, and an empty sentinel term added to every
        document counts the documents. One pass therefore yields term counts, document frequencies and corpus size.
        """
        tokens_df = train_df.select(
            sort_array(array_append(tokens(text), "")).alias("terms")
        )
        flagged_terms = expr(
            "transform(terms, (term, place) -> struct(term, NOT term <=> get(terms, place - 1)))"
        )
        term_counts = (
            tokens_df.select(inline_outer(flagged_terms).alias("term", "is_first"))
            .filter(~col("term").isin([word for word in stop_words if word]))
            .groupBy("term")
            .agg(
                count("*").alias("total_count"),
                count_if("is_first").alias("post_count"),
            )
            .orderBy(col("term") != "", desc("total_count"), "term")
            .head(1 + max_terms)
        )
        entries = [
            Row(
                **row.asDict(),
                idf=math.log((1 + term_counts[0].post_count) / (1 + row.post_count))
                + 1,
            )
            for row in term_counts[1:]
        ]
        return cls(train_df.sparkSession, sorted(entries))

    @classmethod
    def from_table(cls, df: DataFrame) -> Vocabulary:
        """Rebuild a vocabulary from the output of :meth:`to_table`."""
        return cls(
            df.sparkSession,
            sorted(df.select("term", "total_count", "post_count", "idf").collect()),
        )

    def to_table(self) -> DataFrame:
        """Return the vocabulary as a DataFrame with one row per term."""
        return create_small_dataframe(self.spark, self.entries, SCHEMA)

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # MLlib rejects zero-length vectors. Tokens are never empty, so the placeholder term never matches.
        terms = [entry.term for entry in self.entries] or [""]
        vectoriser = CountVectorizer(
            inputCol="_tokens", outputCol="_counts", vocabSize=len(terms)
        )
        return vectoriser.fit(
            create_small_dataframe(self.spark, [(terms,)], "_tokens array<string>")
        )

    @cached_property
    def terms(self) -> list[str]:
        """Return the terms in the index order of this instance's vectors."""
        return self._counter.vocabulary

    def _transform(self, df: DataFrame, text: str) -> DataFrame:
        idf = {entry.term: entry.idf for entry in self.entries}
        idf_vector = Vectors.dense([idf.get(term, 0.0) for term in self.terms])
        tf_df = self._counter.transform(df.withColumn("_tokens", tokens(text)))
        tfidf_df = ElementwiseProduct(
            scalingVec=idf_vector, inputCol="_counts", outputCol="_weighted"
        ).transform(tf_df)
        return (
            Normalizer(inputCol="_weighted", outputCol="tfidf")
            .transform(tfidf_df)
            .drop("_tokens", "_weighted")
        )

    def vectorise(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``tfidf``, an L2-normalised sparse vector (all zeros if no term matches), without a shuffle."""
        return self._transform(df, text).drop("_counts")

    def term_weights(self, df: DataFrame, id_col: str, text: str) -> DataFrame:
        """Return TF-IDF in long format: one row per document and ``term``, with ``term_count`` and ``weight``."""
        counts = unwrap_udt("_counts")
        weights = unwrap_udt("tfidf")
        elements = inline_outer(
            arrays_zip(weights["indices"], counts["values"], weights["values"])
        )
        exploded_df = self._transform(df, text).select(
            id_col, elements.alias("position", "term_count", "weight")
        )
        return exploded_df.filter(col("position").isNotNull()).select(
            id_col,
            constant_array(self.terms, "string")[col("position")].alias("term"),
            col("term_count").cast("long"),
            "weight",
        )
