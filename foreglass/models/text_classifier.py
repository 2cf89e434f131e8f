"""Class-balanced logistic regression on TF-IDF vectors."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    exp,
    lit,
    unwrap_udt,
    zip_with,
)

from foreglass.functions.columns import constant_array
from foreglass.functions.risk import predicted_class
from foreglass.models.tfidf import Vocabulary
from foreglass.operators.scaling import balanced_weights, class_sizes
from foreglass.runtime import materialise, choose_task_count
from foreglass.sources.files import create_small_dataframe
from foreglass.sources.outputs import OutputStore

MAX_ITERATIONS = 1000

# Divided by the square root of the row count, so the probabilities are equally precise at any dataset size.
TOLERANCE = 1e-5

# Every iteration is a Spark job, so tasks are kept large enough to amortise the scheduling overhead.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000

# MLlib optimises over features scaled by their standard deviation. That is near zero for rare terms, which makes the
# penalty ill-conditioned and takes ten times the iterations. One padding row, with too little weight to affect the
# optimum, adds this sum of squares to every term so that the scaling accounts for the penalty.
PADDING_SUM_OF_SQUARES = 8.0
PADDING_WEIGHT = 1e-16


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression model with one coefficient per vocabulary term."""

    vocabulary: Vocabulary
    coefficients: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, vocabulary: Vocabulary, train_df: DataFrame, label: str
    ) -> TextClassifier:
        """Fit by minimising the class-weighted log loss plus half the squared L2 norm of the coefficients.

        ``train_df`` must contain the vocabulary's ``tfidf`` vectors and is scanned twice. If it has only one class,
        the model always predicts that class.
        """
        class_counts = class_sizes(train_df, label)
        if len(class_counts) < 2:
            return cls(vocabulary, {}, math.inf if 1 in class_counts else -math.inf)
        n_rows = sum(class_counts.values())
        examples_df = train_df.select(
            "tfidf", label, balanced_weights(label, class_counts).alias("weight")
        )
        padding_df = train_df.sparkSession.range(1, numPartitions=1).select(
            array_to_vector(
                array_repeat(
                    lit(math.sqrt(PADDING_SUM_OF_SQUARES / PADDING_WEIGHT)),
                    len(vocabulary.terms),
                )
            ),
            lit(0),
            lit(PADDING_WEIGHT),
        )
        estimator = LogisticRegression(
            featuresCol="tfidf",
            labelCol=label,
            weightCol="weight",
            regParam=1 / n_rows,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE / math.sqrt(n_rows),
        )
        n_tasks = choose_task_count(
            train_df.sparkSession, n_rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
        )
        model = estimator.fit(
            materialise(examples_df.repartition(n_tasks)).union(padding_df)
        )
        return cls(
            vocabulary,
            dict(zip(vocabulary.terms, model.coefficients.toArray().tolist())),
            model.intercept,
        )

    def score(self, df: DataFrame, text: str) -> DataFrame:
        """Add the ``probability`` of class 1 and the ``predicted`` class to a batch or streaming DataFrame."""
        return self.score_vectors(self.vocabulary.vectorise(df, text))

    def score_vectors(self, df: DataFrame) -> DataFrame:
        """Add the same columns as :meth:`score` to already vectorised texts, and drop the ``tfidf`` column."""
        coefficients = constant_array(
            [self.coefficients.get(term, 0.0) for term in self.vocabulary.terms],
            "double",
        )
        vector = unwrap_udt("tfidf")
        products = zip_with(
            vector["indices"],
            vector["values"],
            lambda index, weight: coefficients[index] * weight,
        )
        margin = aggregate(products, lit(self.intercept), lambda acc, x: acc + x)
        scored_df = df.withColumn("probability", 1 / (1 + exp(-margin)))
        return scored_df.withColumn("predicted", predicted_class("probability")).drop(
            "tfidf"
        )

    def save(self, model_dir: str) -> None:
        """Save the vocabulary and coefficients together, overwriting any existing model."""
        spark = self.vocabulary.spark
        schema = "coefficients map<string, double>, intercept double"
        weights_df = create_small_dataframe(
            spark, [(list(self.coefficients.items()), self.intercept)], schema
        )
        OutputStore(spark, model_dir).tables(
            vocabulary=self.vocabulary.to_table(), classifier=weights_df
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TextClassifier:
        """Load a saved classifier."""
        store = OutputStore(spark, model_dir)
        return cls(
            Vocabulary.from_table(store.read("vocabulary")),
            *store.read("classifier").first(),
        )
