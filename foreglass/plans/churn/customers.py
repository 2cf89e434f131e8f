"""Customer feature aggregation and churn model training from chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from foreglass.functions.risk import f1_score, predicted_class
from foreglass.functions.temporal import duration_days
from foreglass.functions.text import keyword_flag
from foreglass.models.forest import Forest
from foreglass.operators.cleaning import normalise_timestamps
from foreglass.operators.evaluation import confusion_counts, filter_valid_cases, roc_auc
from foreglass.operators.joins import join_on_keys
from foreglass.operators.splits import is_test, is_train, split_random

CUSTOMER, CHURN = "customer_id", "churn"
FEATURES = ("n_messages", "cancel_count")
CANCEL_KEYWORD = "cancel"
TREES, DEPTH = 50, 5


def aggregate_customers(messages: DataFrame) -> DataFrame:
    """Aggregate messages to one row per non-null customer id.

    Only messages with a parseable timestamp count as activity. The churn label is optional.
    """
    parsed_messages = normalise_timestamps(
        messages.filter(col(CUSTOMER).isNotNull()), "sent_at", "sent_ts"
    )
    return merged_rollups(
        parsed_messages.select(
            CUSTOMER,
            col("sent_ts").isNotNull().cast("int").alias("n_messages"),
            col("sent_ts").alias("first_ts"),
            col("sent_ts").alias("last_ts"),
            keyword_flag("intent", CANCEL_KEYWORD).alias("cancel_count"),
            CHURN if CHURN in messages.columns else lit(None).cast("int").alias(CHURN),
        )
    )


def merged_rollups(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per customer."""
    return parts.groupBy(CUSTOMER).agg(
        F.sum("n_messages").alias("n_messages"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        duration_days(F.min("first_ts"), F.max("last_ts")).alias("duration_days"),
        F.sum("cancel_count").alias("cancel_count"),
        F.max(CHURN).alias(CHURN),
    )


def compute_cohort_means(customers: DataFrame) -> DataFrame:
    """Compute the customer count and the mean message and cancel intent counts for each churn label."""
    return (
        customers.filter(col(CHURN).isNotNull())
        .groupBy(CHURN)
        .agg(
            count("*").alias("n_customers"),
            avg("n_messages").alias("mean_messages"),
            avg("cancel_count").alias("mean_cancels"),
        )
    )


def split_customers(customers: DataFrame) -> DataFrame:
    """Split the labelled customers 80/20 into train and test sets."""
    return split_random(filter_valid_cases(customers, CHURN), CUSTOMER)


def fit_churn_forest(customers: DataFrame) -> tuple[Forest, DataFrame]:
    """Train on 80% of the labelled customers and return the forest with its scores for the held-out 20%."""
    with_split = split_customers(customers)
    forest = Forest.fit(
        with_split.filter(is_train()), FEATURES, CHURN, [CUSTOMER], TREES, DEPTH
    )
    test_scores = forest.score(with_split.filter(is_test()))
    return forest, test_scores.select(
        CUSTOMER, CHURN, "risk", predicted_class("risk").alias("predicted")
    )


def compute_churn_metrics(scores: DataFrame) -> DataFrame:
    """Return a single row with the F1 score (``f1``) and ROC AUC (``roc_area``) of the held-out scores."""
    f1 = scores.agg(*confusion_counts(CHURN, "predicted")).select(
        f1_score().alias("f1")
    )
    return join_on_keys([], f1, roc_auc(scores, [], CHURN, "risk").select("roc_area"))
