"""Readmission queries over the ``hospital_records`` and ``model_weights`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreglass.models import leakage
from foreglass.operators.splits import SPLIT
from foreglass.plans.readmission import job, records
from foreglass.plans.readmission.network import ReadmissionNetwork
from foreglass.plans.readmission.records import PATIENT, READMITTED
from foreglass.runtime import new_scratch_dir, repartition_across_cores
from foreglass.sources.files import read_table, table_path

TABLE = "hospital_records"
WEIGHTS = "model_weights"

# Billed in the month after discharge, so it is not available at prediction time.
LEAKAGE_CANDIDATE_COLUMN = "followup_charge"


def _load_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.clean_records(read_table(spark, data_dir, TABLE))


def record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unparseable values, age range, gender spellings and class distribution of the raw records."""
    return job.audit_patients(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "record-audit")
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with age, BMI, gender and blood pressure cleaned."""
    return job.clean_patients(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "cleaned-records")
    )


def readmission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test assignment and standardised features for each valid patient record."""
    return job.prepare_patients(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "patient-features")
    )


def weighted_mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network from the supplied initial weights and return the loss curve."""
    input_paths = table_path(data_dir, TABLE), table_path(data_dir, WEIGHTS)
    return job.train_from_weights(
        spark, *input_paths, new_scratch_dir(spark, "readmission-training")
    )


def mlp_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient's readmission risk with the supplied network."""
    network = ReadmissionNetwork.from_table(read_table(spark, data_dir, WEIGHTS))
    return network.score(
        records.encoded(_load_cleaned_records(spark, data_dir))
    ).select(PATIENT, "risk", "predicted")


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage as the apparent accuracy gain from adding the follow-up charge to an age-only model."""
    split_df = records.split_patients(_load_cleaned_records(spark, data_dir)).select(
        PATIENT, SPLIT, READMITTED, "age", LEAKAGE_CANDIDATE_COLUMN
    )
    return leakage.audit_leakage(
        repartition_across_cores(split_df.fillna(0.0, [LEAKAGE_CANDIDATE_COLUMN])),
        PATIENT,
        READMITTED,
        ["age"],
        LEAKAGE_CANDIDATE_COLUMN,
    )


def readmission_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full readmission job and return each test patient's risk and flag at the minimum-cost threshold."""
    return job.assess_readmissions(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "readmission-risk")
    )
