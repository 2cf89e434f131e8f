import numpy as np
import pandas as pd
import pytest

from foreglass.functions.risk import CLINICAL_COSTS, EQUIPMENT_COSTS, threshold_flag
from foreglass.operators import decisions, evaluation, rules
from foreglass.plans.scores import job, queries, sql
from foreglass.sources.files import create_small_dataframe
from tests.support import (
    NAN,
    assert_same_rows,
    export_csv,
    collect_pandas,
    read,
    roc_area,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def cases(spark):
    rows = [
        (0.9, 1),
        (0.9, 0),
        (0.6, 1),
        (0.4, 0),
        (0.3, 1),
        (0.1, 0),
        (NAN, 1),
        (None, 0),
        (0.5, None),
    ]
    return create_small_dataframe(spark, rows, "score double, label int")


def test_auc_and_costs_match_known_values(cases):
    assert evaluation.roc_auc(cases, [], "label", "score").first() == pytest.approx(
        (3, 3, 0.611111), abs=1e-6
    )
    assert evaluation.pr_auc(cases, [], "label", "score").first() == pytest.approx(
        (6, 3, 0.627778), abs=1e-6
    )
    confusion_df = evaluation.confusion_matrix(
        cases, [], "label", threshold_flag("score")
    )
    assert collect_tuples(
        confusion_df.select(
            "tp", "fp", "fn", EQUIPMENT_COSTS.total(), CLINICAL_COSTS.total()
        )
    ) == [(2, 1, 1, 52_500, 11_500)]


@pytest.mark.parametrize("grid", [decisions.FLEET_GRID, decisions.CLINICAL_GRID])
def test_sweep_is_exact_at_threshold_boundaries(spark, grid):
    scores = np.concatenate(
        [
            grid,
            np.nextafter(grid, 0),
            np.nextafter(grid, 1),
            np.arange(101) / 100,
            [-np.inf, np.inf],
        ]
    )
    df = spark.createDataFrame(pd.DataFrame({"score": scores, "label": 1}))
    sweep = collect_pandas(
        decisions.threshold_sweep(df, [], "label", "score", grid), "grid_no"
    )
    assert list(sweep["tp"]) == [(scores >= threshold).sum() for threshold in grid]


def test_sweep_rejects_non_uniform_grid(cases):
    with pytest.raises(ValueError, match="even steps"):
        decisions.threshold_sweep(cases, [], "label", "score", [0.1, 0.2, 0.9])


def test_approx_roc_auc_is_within_error_bound_when_scores_share_one_bin(
    spark, either_scale
):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 600)
    base_scores = (rng.random(600) + 0.5 * labels) / 1.5
    groups = {
        "spread": base_scores,
        "crowded": 0.5 + base_scores * 1e-6,
        "constant": np.full(600, 0.5),
    }
    scores_pdf = pd.concat(
        pd.DataFrame({"key": key, "label": labels, "score": scores})
        for key, scores in groups.items()
    )
    auc_by_key = dict(
        collect_tuples(
            evaluation.approx_roc_auc(
                spark.createDataFrame(scores_pdf), ["key"], "label", "score"
            ),
            "key",
            "roc_area",
        )
    )
    assert auc_by_key == pytest.approx(
        {key: roc_area(labels, scores) for key, scores in groups.items()}, abs=0.01
    )


def test_daily_approx_roc_auc_is_close_to_exact(spark, awkward_tables):
    actual = collect_pandas(
        queries.approx_roc_auc(spark, awkward_tables), "model_name", "ds"
    )
    expected = run_sql(
        awkward_tables, sql.EXACT_DAILY_ROC_AUC + " ORDER BY model_name, ds"
    ).to_pandas()
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=0.01)


def test_rule_cost_counts_failures_with_null_readings_as_false_negatives(spark):
    rows = [(1, 0.9, 9.0), (1, 0.9, None), (0, 0.1, 1.0), (0, 0.1, 1.0)]
    df = create_small_dataframe(spark, rows, "label int, score double, reading double")
    comparison = rules.compare_rule_to_model(
        df, [], "label", "score", "reading"
    ).first()
    assert (
        comparison.direction,
        comparison.rule_cost,
        comparison.model_cost,
        comparison.winner,
    ) == ("above", 51_000, 2_000, "model")


def test_scorecard_job_from_csv(spark, awkward_tables, tmp_path):
    csv_path = export_csv(read(awkward_tables, "scored_cases"), tmp_path / "cases.csv")
    scorecard_df = job.judge_models(spark, csv_path, str(tmp_path))
    auc_sql = f"SELECT model_name, roc_area, pr_area FROM ({sql.ROC_AUC}) JOIN ({sql.PR_AUC}) USING (model_name)"
    for statement in (sql.DECISION_COST, sql.COST_VS_F1, auc_sql):
        expected = run_sql(awkward_tables, statement)
        assert_same_rows(scorecard_df.select(expected.column_names), expected)
