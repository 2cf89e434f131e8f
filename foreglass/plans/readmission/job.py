"""Entry points for the readmission risk pipeline. Stages exchange data through files, so each can run independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foreglass.functions.risk import CLINICAL_COSTS, CostMatrix
from foreglass.models.perceptron import (
    EPOCHS,
    LAYERS,
    FullBatchGradientDescent,
    init_he_weights,
)
from foreglass.operators.decisions import optimal_threshold
from foreglass.operators.evaluation import classification_report
from foreglass.operators.joins import lookup_join
from foreglass.operators.scaling import StandardScaler
from foreglass.operators.splits import SPLIT, is_test, is_train
from foreglass.plans.readmission.network import (
    SCALED_FEATURES,
    INITIAL_MODEL_NAME,
    ReadmissionNetwork,
)
from foreglass.plans.readmission.records import (
    FEATURES,
    PATIENT,
    READMITTED,
    clean_records,
    audit_records,
    split_patients,
)
from foreglass.sources import schemas
from foreglass.sources.files import (
    read_input,
    read_parquet,
    create_small_dataframe,
    table_path,
    write_csv,
)
from foreglass.sources.outputs import OutputStore
from foreglass.sources.tensors import Tensors, get_layer_tensor_names, load_tensors

CLEANED_RECORDS_OUTPUT = "cleaned_records.csv"
TEST_SCORES_OUTPUT = "test_scores"


def _read_records(spark: SparkSession, records: str) -> DataFrame:
    return read_input(spark, records, schemas.HOSPITAL_RECORDS, multiline=True)


def audit_patients(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Write a data quality report for the raw records."""
    return OutputStore(spark, output).report(
        "audit", audit_records(_read_records(spark, records))
    )


def clean_patients(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Clean the raw records and write them as CSV."""
    cleaned_df = clean_records(_read_records(spark, records))
    write_csv(cleaned_df, OutputStore(spark, output).path(CLEANED_RECORDS_OUTPUT))
    return cleaned_df


def prepare_patients(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Clean, encode, split and standardise the raw records, and save the scaler parameters for new records."""
    split_df = split_patients(clean_records(_read_records(spark, records)))
    scaler = StandardScaler.fit(split_df.filter(is_train()), FEATURES)
    OutputStore(spark, output).report("scaling", scaler.to_table(spark))
    return scaler.transform(split_df).select(
        PATIENT, SPLIT, READMITTED, *SCALED_FEATURES
    )


def train_readmission_network(
    spark: SparkSession, cleaned_records: str, output: str, epochs: int = EPOCHS
) -> DataFrame:
    """Train and save a new network on cleaned records, then score the test set and write a classification report."""
    store = OutputStore(spark, output)
    split_df = split_patients(
        read_input(spark, cleaned_records, schemas.CLEAN_HOSPITAL_RECORDS)
    )
    network, _ = _train(split_df, init_he_weights(len(FEATURES)), epochs, store)
    scores = store.table(
        TEST_SCORES_OUTPUT,
        network.score(split_df.filter(is_test())).select(
            PATIENT, READMITTED, "risk", "predicted"
        ),
    )
    store.report(
        "class_report", classification_report(scores, [], READMITTED, "predicted")
    )
    return scores


def train_from_weights(
    spark: SparkSession,
    records: str,
    weights: str,
    output: str,
    model: str = INITIAL_MODEL_NAME,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Warm-start training on raw records from the supplied weights, save the model and return the loss per epoch."""
    initial_weights = load_tensors(
        read_parquet(spark, weights, schemas.MODEL_WEIGHTS),
        model,
        get_layer_tensor_names(LAYERS),
    )
    _, losses = _train(
        split_patients(clean_records(_read_records(spark, records))),
        initial_weights,
        epochs,
        OutputStore(spark, output),
    )
    return losses


def choose_clinical_threshold(
    spark: SparkSession, scores: str, output: str, costs: CostMatrix = CLINICAL_COSTS
) -> DataFrame:
    """Find the risk threshold that minimises clinical cost, and flag patients at or above it."""
    store = OutputStore(spark, output)
    scores_df = read_input(
        spark, scores, f"{PATIENT} bigint, {READMITTED} int, risk double"
    )
    threshold_df = store.report(
        "threshold", optimal_threshold(scores_df, [], READMITTED, "risk", costs)
    )
    decisions = lookup_join(scores_df, threshold_df, []).select(
        PATIENT,
        READMITTED,
        "risk",
        (col("risk") >= col("threshold")).cast("int").alias("flagged"),
        col("threshold").alias("best_threshold"),
        "least_cost",
    )
    return store.table("decisions", decisions)


def assess_readmissions(
    spark: SparkSession,
    records: str,
    output: str,
    costs: CostMatrix = CLINICAL_COSTS,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Run the full pipeline on raw records: audit, clean, train, score and apply the minimum-cost threshold."""
    audit_patients(spark, records, output)
    clean_patients(spark, records, output)
    train_readmission_network(
        spark, OutputStore(spark, output).path(CLEANED_RECORDS_OUTPUT), output, epochs
    )
    return choose_clinical_threshold(
        spark, table_path(output, TEST_SCORES_OUTPUT), output, costs
    )


def _train(
    split_df: DataFrame, initial_weights: Tensors, epochs: int, store: OutputStore
) -> tuple[ReadmissionNetwork, DataFrame]:
    network, losses = ReadmissionNetwork.fit(
        split_df,
        initial_weights,
        store.path("training_progress"),
        FullBatchGradientDescent(epochs),
    )
    _, loss_curve = store.tables(
        model_weights=network.to_table(store.spark),
        losses=create_small_dataframe(
            store.spark, enumerate(losses, start=1), "epoch_no int, loss double"
        ),
    )
    return network, loss_curve
