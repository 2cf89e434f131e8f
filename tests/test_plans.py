"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from foreglass.plans.churn import queries as churn
from foreglass.plans.prices import queries as prices
from foreglass.plans.pumps import queries as pumps
from foreglass.plans.revenue import queries as revenue
from foreglass.plans.scores import queries as scores
from foreglass.sources.files import read_table
from tests.support import get_query_plan, setting


def capture_executed_plans(spark, query, data_dir) -> list[str]:
    """Run a query and return the final physical plan of each action, including the write of its result."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    prior_executions = get_executions()
    with setting(spark, "spark.sql.debug.maxToStringFields", "200"):
        query(spark, data_dir).write.format("noop").save(mode="overwrite")
    plans = [
        execution.physicalPlanDescription()
        for execution_id, execution in get_executions().items()
        if execution_id not in prior_executions
    ]
    return [plan.partition("== Initial Plan ==")[0] for plan in plans]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (revenue.seasonal_decompose, 3),
        (revenue.select_forecaster, 3),
        (prices.lstm_forecast, 2),
        (pumps.horizon_label, 1),
        (pumps.null_profile, 1),
        (scores.cost_vs_f1, 2),
        (scores.risk_bands, 0),
        (churn.entity_rollup, 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_unscalable_operators(
    spark, awkward_tables, query, shuffles
):
    plan = get_query_plan(query(spark, awkward_tables))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_tables):
    plan = get_query_plan(revenue.describe_series(spark, awkward_tables))
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,payment_value:double>" in plan
    assert "sensor_" not in get_query_plan(
        pumps.failure_episodes(spark, awkward_tables)
    )


def test_skewed_pump_key_is_partitioned_by_block(spark, awkward_tables, at_scale):
    assert re.search(
        r"hashpartitioning\(pump_id#\d+L, _block#",
        get_query_plan(pumps.horizon_label(spark, awkward_tables)),
    )
