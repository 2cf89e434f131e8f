"""Dense text embeddings from a table of word vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, explode_outer, expr, sqrt

from foreglass.functions.text import tokens
from foreglass.functions.vectors import dot
from foreglass.operators.joins import lookup_join


@dataclass(frozen=True)
class WordEncoder:
    """Embeds text as the L2-normalised sum of its word vectors. The word table may be of any size."""

    words: DataFrame
    n_words: int
    width: int

    @classmethod
    def of(cls, words_df: DataFrame) -> WordEncoder:
        """Build an encoder from rows of a lower-case ``token`` and its ``vector``, validating the vector dimensions."""
        dim = array_size("vector")
        n_words, min_dim, max_dim = words_df.agg(
            count("*"), F.min(dim), F.max(dim)
        ).first()
        if not min_dim or min_dim != max_dim:
            raise ValueError(
                f"An encoder needs vectors of one length; got {n_words} of lengths {min_dim} to {max_dim}"
            )
        return cls(words_df.select("token", "vector"), n_words, max_dim)

    @classmethod
    def from_table(cls, weights_df: DataFrame, model_name: str) -> WordEncoder:
        """Load a model's word vectors from a tensor table, using ``tensor_name`` as the token."""
        words_df = weights_df.filter(col("model_name") == model_name)
        return cls.of(words_df.selectExpr("tensor_name AS token", "weights AS vector"))

    def embed(self, df: DataFrame, id_col: str, text: str) -> DataFrame:
        """Return each document's id, in-vocabulary token count ``n_known`` and ``embedding``.

        The embedding is all zeros if no token is in the vocabulary.
        """
        tokens_df = df.select(id_col, explode_outer(tokens(text)).alias("token"))
        joined_df = lookup_join(
            tokens_df, self.words, ["token"], "left", self.n_words, self.width
        )
        sum_exprs = ", ".join(
            f"sum(coalesce(vector[{i}], 0F))" for i in range(self.width)
        )
        summed_df = joined_df.groupBy(id_col).agg(
            count("vector").alias("n_known"), expr(f"array({sum_exprs})").alias("total")
        )
        with_norm_df = summed_df.withColumn("length", sqrt(dot("total", "total")))
        return with_norm_df.selectExpr(
            id_col,
            "n_known",
            "transform(total, x -> if(length = 0, 0D, x / length)) AS embedding",
        )
