"""Threshold alert rules on a single measurement, and their cost compared with a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, row_number, when

from foreglass.functions.numeric import nan_to_null
from foreglass.functions.risk import (
    EQUIPMENT_COSTS,
    CostMatrix,
    precision_rate,
    recall_rate,
    threshold_flag,
)
from foreglass.operators.evaluation import confusion_counts, filter_valid_cases
from foreglass.operators.joins import join_on_keys
from foreglass.operators.quantiles import percentiles_from_counts, value_counts

BELOW, ABOVE = "below", "above"


def rule_tiebreak_order() -> list[Column]:
    """Return the sort order for breaking ties between rules: lowest percentile first, then 'below' before 'above'."""
    return [col("pct_no"), col("direction") == ABOVE]


def is_rule_triggered(value_col: str, direction: str, threshold: float) -> Column:
    """Check whether a measurement triggers a rule. Missing values and values equal to the threshold do not."""
    value = nan_to_null(value_col)
    return coalesce(
        value < threshold if direction == BELOW else value > threshold, lit(False)
    )


def search_rules(
    cases_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    costs: CostMatrix = EQUIPMENT_COSTS,
) -> DataFrame:
    """Evaluate both directions at percentiles 1 to 99 of ``value_col``, and flag each key's lowest-cost rule ``is_best``.

    All confusion counts are derived from the cumulative sums used for the percentiles, so the input is read only once.
    """
    counts_df = value_counts(
        filter_valid_cases(cases_df, label_col, value_col),
        keys,
        value_col,
        hits=count_if(col(label_col) == 1),
    )
    directions = expr(
        f"stack(2, '{BELOW}', n_below, hits_below, '{ABOVE}', n_above, hits_above)"
    )
    rules_df = percentiles_from_counts(counts_df, keys, tallies=["hits"]).select(
        "*", directions.alias("direction", "fired", "tp")
    )
    confusion_df = rules_df.selectExpr(
        *keys,
        "pct_no",
        "direction",
        "pct_value AS threshold",
        "tp",
        "fired - tp AS fp",
        "hits_total - tp AS fn",
        "n_total - hits_total - (fired - tp) AS tn",
    )
    metrics_df = confusion_df.withColumns(
        {
            "total_cost": costs.total(),
            "recall_rate": recall_rate(),
            "precision_rate": precision_rate(),
        }
    )
    cost_window = Window.partitionBy(*keys).orderBy(
        "total_cost", *rule_tiebreak_order()
    )
    return metrics_df.withColumn("is_best", row_number().over(cost_window) == 1)


def compare_rule_to_model(
    cases_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    score_col: str,
    value_col: str,
    costs: CostMatrix = EQUIPMENT_COSTS,
) -> DataFrame:
    """Compare each key's lowest-cost rule on ``value_col`` with flagging ``score_col >= 0.5``. Ties go to the rule.

    Both are evaluated on the same cases. The rule does not trigger on missing values, so any positive cases among
    them count as its false negatives.
    """
    cases_df = filter_valid_cases(cases_df, label_col, score_col)
    rule_df = search_rules(cases_df, keys, label_col, value_col, costs).filter(
        "is_best"
    )
    rule_df = rule_df.select(*keys, "pct_no", "direction", "threshold", "tp", "fp")
    model_df = cases_df.groupBy(*keys).agg(
        *confusion_counts(label_col, threshold_flag(score_col))
    )
    model_df = model_df.select(
        *keys,
        costs.total().alias("model_cost"),
        (col("tp") + col("fn")).alias("positives"),
    )
    comparison_df = (
        join_on_keys(keys, model_df, rule_df)
        .fillna(0, ["tp", "fp"])
        .withColumn("fn", col("positives") - col("tp"))
    )
    saving = costs.total() - col("model_cost")
    return comparison_df.select(
        *keys,
        "pct_no",
        "direction",
        "threshold",
        costs.total().alias("rule_cost"),
        "model_cost",
        saving.alias("saving"),
        when(saving > 0, "model").otherwise("rule").alias("winner"),
    )
