from fractions import Fraction

import numpy as np
import pytest
from foreglass.operators.scaling import StandardScaler, class_weights
from foreglass.plans.churn import job, queries, sql
from foreglass.plans.readmission.queries import leakage_audit
from tests.support import (
    assert_same_rows,
    export_csv,
    collect_pandas,
    read,
    roc_area,
    run_sql,
)

FEATURES = ["signal", "noise", "constant", "absent"]


@pytest.fixture(scope="module")
def examples(spark):
    return spark.range(400).selectExpr(
        "id",
        "int(id % 10 = 0) AS label",
        "if(id % 37 = 1, NULL, int(id % 10 = 0) + pmod(hash(id), 100) / 80) AS signal",
        "if(id % 5 = 1, double('nan'), pmod(hash(id, 1), 100)) AS noise",
        "1D AS constant",
        "double(NULL) AS absent",
    )


@pytest.mark.parametrize(
    "sizes",
    [{0: 8613, 1: 1412}, {0: 10**12 + 7, 1: 3}, {0: 7 * 10**9, 1: 3 * 10**9 + 1}],
)
def test_summable_class_weights_sum_exactly_in_any_order(sizes):
    rng = np.random.default_rng(0)
    weights = class_weights(sizes, summable=True)
    assert weights == pytest.approx(class_weights(sizes), rel=0.004)
    counts = [
        (weights[label], int(n))
        for label in sizes
        for n in rng.multinomial(3 * sizes[label], [0.002] * 500)
    ]
    exact_sum = sum(Fraction(weight) * n for weight, n in counts)
    partial_sums = [weight * n for weight, n in counts]
    assert {
        Fraction(np.cumsum(rng.permutation(partial_sums))[-1]) for _ in range(20)
    } == {exact_sum}


def test_rounded_scaler_removes_floating_point_noise_around_zero_mean():
    assert (
        StandardScaler(["x"], [3e-19], [2.5]).rounded()
        == StandardScaler(["x"], [-1e-18], [2.5 + 1e-15]).rounded()
    )


def test_churn_model_metrics_match_its_predictions(spark, tables):
    scores = collect_pandas(queries.churn_model(spark, tables))
    true_positives = (scores["churn"] & scores["predicted"]).sum()
    np.testing.assert_allclose(
        scores["f1"],
        2 * true_positives / (scores["churn"].sum() + scores["predicted"].sum()),
    )
    np.testing.assert_allclose(
        scores["roc_area"], roc_area(scores["churn"], scores["risk"])
    )
    assert scores["roc_area"].min() >= 0.62


def test_outreach_job_from_csv(spark, tables, at_scale, tmp_path):
    csv_path = export_csv(read(tables, "chat_logs"), tmp_path / "chats.csv")
    customers = collect_pandas(job.plan_outreach(spark, csv_path, str(tmp_path)))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "customers.parquet")),
        run_sql(tables, sql.ENTITY_ROLLUP),
    )

    contacts = customers[customers["risk"] >= 0.1].sort_values(
        ["risk", "customer_id"], ascending=[False, True]
    )
    assert list(contacts["contact_rank"]) == list(
        range(1, customers["contact_rank"].count() + 1)
    )
    assert read(tmp_path, "contact_list").num_rows == len(contacts) and read(
        tmp_path, "customers"
    ).num_rows == len(customers)
    assert (
        customers.groupby(["n_messages", "cancel_count"])["risk"].nunique().max() == 1
    )
    assert customers["risk"].mean() == pytest.approx(
        customers["churn"].mean(), abs=0.05
    )
    assert (
        customers.groupby(customers["cancel_count"] > 0)["risk"].mean().diff()[True]
        >= 0.2
    )


def test_audit_detects_target_leakage(spark, tables):
    audit = (
        collect_pandas(leakage_audit(spark, tables))
        .set_index(["split_name", "predictor"])
        .loc["test"]
    )
    assert (
        audit.loc["with_suspect", "accuracy"]
        >= audit.drop("with_suspect")["accuracy"].max() + 0.05
    )
    assert (
        audit.loc["majority", "fn"] == audit.loc["majority", "n_positive"]
        and audit["n_rows"].nunique() == 1
    )
