"""Audit, clean, encode and split raw patient records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from foreglass.functions.numeric import coerce_numeric, strip_units
from foreglass.functions.text import canonical_category, encode_category, has_text
from foreglass.operators.cleaning import MedianImputationRule, impute_medians
from foreglass.operators.evaluation import filter_valid_cases
from foreglass.operators.profiling import class_distribution, distinct_values
from foreglass.operators.selection import union_sources
from foreglass.operators.splits import split_random
from foreglass.runtime import materialise

PATIENT, READMITTED = "patient_id", "readmitted"
FEATURES = ("age", "bmi", "gender", "blood_pressure", "cholesterol")

BMI_UNIT = " kg/m2"
GENDER_ALIASES = {"MALE": "Male", "M": "Male", "FEMALE": "Female", "F": "Female"}
UNKNOWN_GENDER = "Unknown"
GENDER_CODES = {"Male": 0.0, "Female": 1.0, UNKNOWN_GENDER: 0.5}

# Age and BMI are clipped to plausible ranges; a blood pressure of 0 is a sentinel for "not measured".
IMPUTATION_RULES = {
    "age": MedianImputationRule(bounds=(0.0, 110.0)),
    "bmi": MedianImputationRule(bounds=(10.0, 60.0)),
    "blood_pressure": MedianImputationRule(sentinel=0.0),
}


def audit_records(records: DataFrame) -> DataFrame:
    """Return one row per data quality metric of the raw records: ``check_name``, ``item`` and ``amount``."""
    age = coerce_numeric("age")
    checks = {
        "n_rows": count("*"),
        **{
            f"{name}_missing": count_if(~has_text(name))
            for name in ("age", "bmi", "gender")
        },
        "age_unreadable": count_if(has_text("age") & age.isNull()),
        "age_min": F.min(age),
        "age_max": F.max(age),
        "pressure_zero": count_if(col("blood_pressure") == 0),
    }
    metrics = records.agg(
        *[check.cast("double").alias(name) for name, check in checks.items()]
    )
    return union_sources(
        [
            metrics.unpivot([], list(checks), "check_name", "amount").selectExpr(
                "check_name", "'' AS item", "amount"
            ),
            distinct_values(records.filter(has_text("gender")), "gender").selectExpr(
                "'gender_value' AS check_name",
                "gender AS item",
                "double(n_rows) AS amount",
            ),
            class_distribution(records, READMITTED).selectExpr(
                "'readmitted_share' AS check_name",
                f"string({READMITTED}) AS item",
                "row_share AS amount",
            ),
        ]
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Clean age, BMI, gender and blood pressure without dropping any rows."""
    parsed_df = records.select(
        PATIENT,
        coerce_numeric("age").alias("age"),
        strip_units("bmi", BMI_UNIT).alias("bmi"),
        canonical_category("gender", GENDER_ALIASES, UNKNOWN_GENDER).alias("gender"),
        "blood_pressure",
        "cholesterol",
        "followup_charge",
        READMITTED,
    )
    return impute_medians(parsed_df, IMPUTATION_RULES)


def encoded(cleaned_df: DataFrame) -> DataFrame:
    """Encode gender as a numeric feature."""
    return cleaned_df.withColumn("gender", encode_category("gender", GENDER_CODES))


def split_patients(cleaned_df: DataFrame) -> DataFrame:
    """Encode the records, keep those with a valid label and all features, and assign 20% to the test split."""
    return split_random(
        filter_valid_cases(materialise(encoded(cleaned_df)), READMITTED, *FEATURES),
        PATIENT,
    )
