"""Churn queries over the ``chat_logs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from foreglass.operators import cleaning
from foreglass.operators.joins import lookup_join
from foreglass.operators.splits import is_train
from foreglass.plans.churn import customers, job
from foreglass.runtime import materialise, new_scratch_dir
from foreglass.sources.files import read_table, table_path
from foreglass.sources.outputs import OutputStore

TABLE = "chat_logs"


def normalise_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's timestamp from any of the five supported formats."""
    parsed_df = cleaning.normalise_timestamps(
        read_table(spark, data_dir, TABLE), "sent_at", "sent_ts"
    )
    return parsed_df.select("message_id", "sent_ts", "layout_no")


def entity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message count, activity period, cancel intents and churn label per customer."""
    return customers.aggregate_customers(read_table(spark, data_dir, TABLE))


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean feature values for churned and retained customers."""
    return customers.compute_cohort_means(entity_rollup(spark, data_dir))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's churn risk for each test customer, with overall F1 and ROC AUC."""
    _, scores_df = customers.fit_churn_forest(
        materialise(entity_rollup(spark, data_dir))
    )
    scores_df = materialise(scores_df)
    return lookup_join(scores_df, customers.compute_churn_metrics(scores_df), [])


def churn_outreach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outreach job and return each customer's churn risk, with a rank for outreach candidates."""
    return job.plan_outreach(
        spark, table_path(data_dir, TABLE), new_scratch_dir(spark, "churn-outreach")
    )
