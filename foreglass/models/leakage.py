"""Target leakage detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from foreglass.functions.risk import case_count, predicted_class
from foreglass.models.forest import Forest
from foreglass.operators.evaluation import confusion_matrix
from foreglass.operators.scaling import class_sizes
from foreglass.operators.splits import SPLIT, is_train
from foreglass.runtime import run_concurrently

# With only one or two features, deeper trees would mostly fit noise.
TREES, DEPTH = 100, 6


def audit_leakage(
    split_df: DataFrame,
    id_col: str,
    label_col: str,
    trusted_cols: Sequence[str],
    suspect_col: str,
) -> DataFrame:
    """Fit three predictors on the training set and return their confusion matrix and accuracy for each split.

    'with_suspect' is a random forest on ``trusted_cols`` and ``suspect_col``, 'without_suspect' uses only
    ``trusted_cols``, and 'majority' is a majority-class baseline. If adding the suspect column raises accuracy far
    above the other two predictors, it was probably recorded after the outcome.
    """
    train_df = split_df.filter(is_train())
    feature_sets = {
        "with_suspect": [*trusted_cols, suspect_col],
        "without_suspect": list(trusted_cols),
    }
    fit_tasks = [
        partial(Forest.fit, train_df, columns, label_col, [id_col], TREES, DEPTH)
        for columns in feature_sets.values()
    ]
    class_counts, *forests = run_concurrently(
        split_df.sparkSession, [partial(class_sizes, train_df, label_col), *fit_tasks]
    )

    scored_df = split_df.withColumn(
        "majority", lit(float(class_counts.get(1, 0) > class_counts.get(0, 0)))
    )
    for name, forest in zip(feature_sets, forests):
        scored_df = forest.score(scored_df, name)
    predictions_df = scored_df.unpivot(
        [SPLIT, label_col], [*feature_sets, "majority"], "predictor", "risk"
    )
    return confusion_matrix(
        predictions_df, ["predictor", SPLIT], label_col, predicted_class("risk")
    ).select(
        "predictor",
        SPLIT,
        case_count().alias("n_rows"),
        (col("tp") + col("fn")).alias("n_positive"),
        "tp",
        "fp",
        "fn",
        "tn",
        "accuracy",
    )
