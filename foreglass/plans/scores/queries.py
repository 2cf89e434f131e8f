"""Model evaluation and decision queries over the ``scored_cases`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foreglass.functions.risk import predicted_class, risk_band, threshold_flag
from foreglass.operators import decisions, evaluation, rules
from foreglass.plans.scores import job
from foreglass.plans.scores.job import MODEL_KEYS, OUTCOME, SCORE
from foreglass.sources.files import read_table


def _read_scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_cases")


def _load_valid_cases(
    spark: SparkSession, data_dir: str, *numeric_cols: str
) -> DataFrame:
    return evaluation.filter_valid_cases(
        _read_scored_cases(spark, data_dir), OUTCOME, SCORE, *numeric_cols
    )


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's risk band (green, yellow or red) and alert flag."""
    return _read_scored_cases(spark, data_dir).select(
        "case_id",
        *MODEL_KEYS,
        risk_band(SCORE).alias("band"),
        threshold_flag(SCORE).alias("flagged"),
    )


def decision_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix at a threshold of 0.5, with its equipment and clinical costs."""
    return job.compute_decision_cost(_load_valid_cases(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision, recall and F1, per class and averaged."""
    return evaluation.classification_report(
        _load_valid_cases(spark, data_dir), MODEL_KEYS, OUTCOME, predicted_class(SCORE)
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision-recall curve, using every distinct score as a threshold."""
    return evaluation.pr_curve(
        _read_scored_cases(spark, data_dir), MODEL_KEYS, OUTCOME, SCORE
    )


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area under each model's precision-recall curve."""
    return evaluation.pr_auc(
        _read_scored_cases(spark, data_dir), MODEL_KEYS, OUTCOME, SCORE
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area under each model's ROC curve."""
    return evaluation.roc_auc(
        _read_scored_cases(spark, data_dir), MODEL_KEYS, OUTCOME, SCORE
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's daily ROC AUC to within 0.01, as a cheap way to monitor model degradation."""
    cases_with_date = _read_scored_cases(spark, data_dir).withColumn(
        "ds", col("scored_at").cast("date")
    )
    return evaluation.approx_roc_auc(
        cases_with_date, [*MODEL_KEYS, "ds"], OUTCOME, SCORE
    )


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's log loss with a positive class weight of 5."""
    return evaluation.weighted_log_loss(
        _read_scored_cases(spark, data_dir), MODEL_KEYS, OUTCOME, SCORE
    )


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that minimises each model's clinical cost."""
    return decisions.optimal_threshold(
        _read_scored_cases(spark, data_dir), MODEL_KEYS, OUTCOME, SCORE
    )


def fleet_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's expected daily fleet cost at each threshold."""
    return decisions.fleet_cost_curve(
        _read_scored_cases(spark, data_dir), MODEL_KEYS, OUTCOME, SCORE
    )


def cost_vs_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's extra cost from using the F1-optimal threshold instead of the cost-optimal one."""
    return decisions.compare_cost_and_f1(fleet_cost_curve(spark, data_dir), MODEL_KEYS)


def rule_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's cost with that of the best single-threshold rule on ``reading``."""
    return rules.compare_rule_to_model(
        _load_valid_cases(spark, data_dir, "reading"),
        MODEL_KEYS,
        OUTCOME,
        SCORE,
        "reading",
    )


def outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cases that meet the outreach threshold, ranked by descending risk score."""
    return decisions.build_outreach_list(
        _read_scored_cases(spark, data_dir).select("case_id", *MODEL_KEYS, SCORE),
        MODEL_KEYS,
        "case_id",
        SCORE,
    )
