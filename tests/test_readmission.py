from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foreglass import cli
from foreglass.models.optimisers import flatten, get_shapes, unflatten
from foreglass.models.perceptron import (
    LAYERS,
    FullBatchGradientDescent,
    init_he_weights,
    mlp_score,
)
from foreglass.plans.readmission import job, queries, records, sql
from foreglass.plans.readmission.network import SCALED_FEATURES, ReadmissionNetwork
from foreglass.sources.files import read_table
from foreglass.sources.tensors import get_layer_tensor_names, load_tensors
from tests.support import (
    assert_same_rows,
    export_csv,
    collect_pandas,
    numeric_gradient,
    read,
    roc_area,
    run_sql,
)

INITIAL_WEIGHTS = init_he_weights(2, hidden=(4, 3)) | {"dense2_bias": np.full(3, 0.1)}


def predict_risks(network, inputs):
    for layer in LAYERS:
        pre_activation = (
            inputs @ network[f"{layer}_weight"].T + network[f"{layer}_bias"]
        )
        inputs = np.maximum(pre_activation, 0)
    return 1 / (1 + np.exp(-pre_activation[:, 0]))


def weighted_loss(network, inputs, labels):
    p = predict_risks(network, inputs)
    return -np.mean(5 * labels * np.log(p + 1e-8) + (1 - labels) * np.log(1 - p + 1e-8))


def numeric_gradient_descent(initial_weights, inputs, labels, epochs):
    def loss(flat_weights):
        return weighted_loss(
            unflatten(flat_weights, get_shapes(initial_weights)), inputs, labels
        )

    weights, losses = flatten(initial_weights), []
    for _ in range(epochs):
        losses.append(loss(weights))
        weights = weights - 0.1 * numeric_gradient(loss, weights)
    return weights, losses


@pytest.fixture(scope="module")
def examples() -> pd.DataFrame:
    features = pd.DataFrame(
        np.random.default_rng(4).normal(size=(90, 2)), columns=["a", "b"]
    )
    return features.assign(label=(features["a"] + features["b"] > 1).astype(int))


def test_gradient_descent_matches_numeric_reference_across_partition_counts(
    spark, examples, tmp_path
):
    train_df = spark.createDataFrame(examples)
    loss_curves = []
    weights, expected = numeric_gradient_descent(
        INITIAL_WEIGHTS,
        examples[["a", "b"]].to_numpy(),
        examples["label"].to_numpy(),
        5,
    )
    for partitions in (2, 7):
        optimiser = FullBatchGradientDescent(
            epochs=5, epochs_per_save=3, partitions=partitions
        )
        network, losses = optimiser.fit(
            train_df,
            ["a", "b"],
            "label",
            INITIAL_WEIGHTS,
            str(tmp_path / str(partitions)),
        )
        np.testing.assert_allclose(losses, expected, atol=1e-6)
        np.testing.assert_allclose(flatten(network), weights, atol=1e-6)
        loss_curves.append(losses)
    np.testing.assert_allclose(*loss_curves, rtol=1e-13)


def test_scoring_matches_numpy_and_propagates_nulls(spark, examples):
    inputs = pd.concat(
        [examples, pd.DataFrame({"a": [99.0], "b": [np.nan], "label": [0]})]
    )
    scored = collect_pandas(
        mlp_score(spark.createDataFrame(inputs), ["a", "b"], INITIAL_WEIGHTS), "a"
    )
    np.testing.assert_allclose(
        scored["risk"], predict_risks(INITIAL_WEIGHTS, scored[["a", "b"]].to_numpy())
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            "if(tensor_name = 'dense2_weight', reverse(shape), shape) AS shape",
            "dense2_weight has the shape",
        ),
        (
            "if(tensor_name = 'input_mean', array(6), shape) AS shape",
            "input_mean .* has 5 values",
        ),
        (
            "replace(tensor_name, 'dense3', 'last') AS tensor_name",
            "lacks the tensors dense3_weight",
        ),
    ],
)
def test_rejects_malformed_or_missing_tensors(spark, tables, damage, complaint):
    weights_df = read_table(spark, tables, "model_weights")
    corrupted_df = weights_df.selectExpr(
        *[name for name in weights_df.columns if not damage.endswith(name)], damage
    )
    with pytest.raises(ValueError, match=complaint):
        ReadmissionNetwork.from_table(corrupted_df)


def test_loss_curve_from_supplied_initial_weights(spark, awkward_tables):
    loss_curve = collect_pandas(
        queries.weighted_mlp_fit(spark, awkward_tables), "epoch_no"
    )
    train = (
        run_sql(awkward_tables, sql.READMISSION_FEATURES)
        .to_pandas()
        .query("split_name == 'train'")
    )
    initial_weights = load_tensors(
        read_table(spark, awkward_tables, "model_weights"),
        "readmission_start",
        get_layer_tensor_names(LAYERS),
    )
    _, expected = numeric_gradient_descent(
        initial_weights,
        train[list(SCALED_FEATURES)].to_numpy(),
        train["readmitted"].to_numpy(),
        3,
    )
    assert list(loss_curve["epoch_no"]) == list(range(1, 1001))
    np.testing.assert_allclose(loss_curve["loss"][:3], expected, atol=1e-5)
    assert loss_curve["loss"].iloc[-1] < loss_curve["loss"][0]


def test_readmission_job_from_csv(spark, tables, tmp_path):
    csv_path = export_csv(read(tables, "hospital_records"), tmp_path / "records.csv")
    result = collect_pandas(
        job.assess_readmissions(spark, csv_path, str(tmp_path)), "patient_id"
    )
    risk = result["risk"]
    readmitted = result["readmitted"]
    assert roc_area(readmitted, risk) >= 0.62

    thresholds = np.linspace(0.01, 0.99, 100)
    costs = [
        10_000 * readmitted[risk < threshold].sum() + 500 * (risk >= threshold).sum()
        for threshold in thresholds
    ]
    assert set(zip(result["best_threshold"], result["least_cost"])) == {
        (thresholds[np.argmin(costs)], min(costs))
    }
    assert list(result["flagged"]) == list(risk >= result["best_threshold"])
    assert [read(tmp_path, name).num_rows for name in ("losses", "class_report")] == [
        1000,
        4,
    ]
    assert (
        read(tmp_path, "audit").num_rows == run_sql(tables, sql.RECORD_AUDIT).num_rows
    )

    saved_model = ReadmissionNetwork.from_table(
        read_table(spark, str(tmp_path), "model_weights")
    )
    rescored = collect_pandas(
        saved_model.score(
            records.encoded(
                records.clean_records(read_table(spark, tables, "hospital_records"))
            )
        )
    )
    np.testing.assert_allclose(
        rescored.set_index("patient_id").loc[result["patient_id"], "risk"],
        risk,
        atol=1e-5,
    )


def test_csv_with_quoted_newlines_matches_parquet_results(
    spark, awkward_tables, tmp_path
):
    csv_path = export_csv(
        read(awkward_tables, "hospital_records"), tmp_path / "records.csv"
    )
    assert_same_rows(
        job.audit_patients(spark, csv_path, str(tmp_path)),
        run_sql(awkward_tables, sql.RECORD_AUDIT),
    )
    # The CSV export writes NaN as an empty field, which is read back as NULL.
    nan_to_null = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}"
        for name in ("cholesterol", "followup_charge")
    )
    cleaned = run_sql(
        awkward_tables, f"SELECT * REPLACE ({nan_to_null}) FROM ({sql.CLEAN_RECORDS})"
    )
    assert_same_rows(job.clean_patients(spark, csv_path, str(tmp_path)), cleaned)
    parquet_path = f"{awkward_tables}/hospital_records.parquet"
    expected = job.assess_readmissions(
        spark, parquet_path, str(tmp_path / "other"), epochs=5
    ).toArrow()
    assert_same_rows(
        job.assess_readmissions(spark, csv_path, str(tmp_path), epochs=5), expected
    )


@pytest.mark.parametrize(
    ("costs", "flagged", "least_cost"), [("10000,500,500", 3, 1500), ("3,100,1", 1, 4)]
)
def test_threshold_minimises_configured_costs(
    spark, tmp_path, costs, flagged, least_cost
):
    scores_path = str(tmp_path / "scores.parquet")
    pq.write_table(
        pa.table(
            {"patient_id": [1, 2, 3], "readmitted": [1, 0, 1], "risk": [0.2, 0.5, 0.8]}
        ),
        scores_path,
    )
    cli.main(
        [
            "choose-clinical-threshold",
            "--scores",
            scores_path,
            "--output",
            str(tmp_path),
            "--costs",
            costs,
        ]
    )
    decisions = read(tmp_path, "decisions").to_pandas()
    assert (decisions["flagged"].sum(), set(decisions["least_cost"])) == (
        flagged,
        {least_cost},
    )
