"""Entry point for evaluating models on a log of scored cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreglass.functions.risk import (
    CLINICAL_COSTS,
    EQUIPMENT_COSTS,
    predicted_class,
    threshold_flag,
)
from foreglass.operators import decisions, evaluation
from foreglass.operators.joins import join_on_keys
from foreglass.sources import schemas
from foreglass.sources.files import ingested
from foreglass.sources.outputs import OutputStore

MODEL_KEYS = ("model_name",)
OUTCOME, SCORE = "outcome", "score"


def compute_decision_cost(valid_cases: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix at a threshold of 0.5, with its equipment and clinical costs."""
    matrix = evaluation.confusion_matrix(
        valid_cases, MODEL_KEYS, OUTCOME, threshold_flag(SCORE)
    )
    return matrix.withColumns(
        {
            "equipment_cost": EQUIPMENT_COSTS.total(),
            "clinical_cost": CLINICAL_COSTS.total(),
        }
    )


def judge_models(spark: SparkSession, cases: str, output: str) -> DataFrame:
    """Write each model's classification report, fleet cost curve, clinical threshold and one-row scorecard."""
    with ingested(spark, cases, schemas.SCORED_CASES) as scored_cases:
        return _write_scorecard(
            evaluation.filter_valid_cases(scored_cases, OUTCOME, SCORE),
            OutputStore(spark, output),
        )


def _write_scorecard(valid_cases: DataFrame, store: OutputStore) -> DataFrame:
    cost_curve, *_ = store.tables(
        fleet_cost_curve=decisions.fleet_cost_curve(
            valid_cases, MODEL_KEYS, OUTCOME, SCORE
        ),
        clinical_threshold=decisions.optimal_threshold(
            valid_cases, MODEL_KEYS, OUTCOME, SCORE
        ),
        class_report=evaluation.classification_report(
            valid_cases, MODEL_KEYS, OUTCOME, predicted_class(SCORE)
        ),
    )
    scorecard = join_on_keys(
        MODEL_KEYS,
        compute_decision_cost(valid_cases),
        evaluation.roc_auc(valid_cases, MODEL_KEYS, OUTCOME, SCORE).select(
            *MODEL_KEYS, "roc_area"
        ),
        evaluation.pr_auc(valid_cases, MODEL_KEYS, OUTCOME, SCORE).select(
            *MODEL_KEYS, "pr_area"
        ),
        decisions.compare_cost_and_f1(cost_curve, MODEL_KEYS),
    )
    return store.report("scorecard", scorecard)
