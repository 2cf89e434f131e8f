"""Entry points for churn outreach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreglass.models.forest import Forest
from foreglass.operators.decisions import (
    CONTACT_THRESHOLD,
    expected_profit,
    build_outreach_list,
    should_contact,
)
from foreglass.operators.selection import union_sources
from foreglass.plans.churn.customers import (
    CHURN,
    CUSTOMER,
    FEATURES,
    compute_churn_metrics,
    compute_cohort_means,
    aggregate_customers,
    fit_churn_forest,
)
from foreglass.sources import schemas
from foreglass.sources.files import read_input
from foreglass.sources.outputs import OutputStore

MODEL_FOLDER = "model"
CUSTOMERS_OUTPUT = "customers"


def train_churn_model(
    spark: SparkSession, messages: str, model: str, output: str
) -> Forest:
    """Train the churn model on a labelled chat log, save it to the ``model`` directory and write evaluation reports."""
    store = OutputStore(spark, output)
    customers = store.table(
        CUSTOMERS_OUTPUT,
        aggregate_customers(
            read_input(spark, messages, schemas.CHAT_LOGS, multiline=True)
        ),
    )
    forest, test_scores = fit_churn_forest(customers)
    forest.save(model)
    test_scores = store.table("test_scores", test_scores)
    store.reports(
        cohort_means=compute_cohort_means(customers),
        model_quality=compute_churn_metrics(test_scores),
    )
    return forest


def score_customers(
    spark: SparkSession,
    messages: str,
    model: str,
    output: str,
    threshold: float = CONTACT_THRESHOLD,
) -> DataFrame:
    """Score the customers in a chat log with the forest saved at ``model`` and rank them for outreach.

    Labels are not required. Customers whose risk is below ``threshold`` get a null ``contact_rank``.
    """
    forest = Forest.load(spark, model)
    messages_df = read_input(
        spark, messages, schemas.UNLABELLED_CHAT_LOGS, multiline=True
    ).drop(CHURN)
    return rank_customers(
        forest, aggregate_customers(messages_df), OutputStore(spark, output), threshold
    )


def rank_customers(
    forest: Forest,
    customers: DataFrame,
    store: OutputStore,
    threshold: float = CONTACT_THRESHOLD,
) -> DataFrame:
    """Score and rank pre-aggregated customers, as in :func:`score_customers`."""
    risk_scores = forest.score(customers.select(CUSTOMER, *FEATURES))
    return _write_outreach_list(
        risk_scores.withColumn("expected_profit", expected_profit("risk")),
        store,
        threshold,
    )


def plan_outreach(
    spark: SparkSession,
    messages: str,
    output: str,
    threshold: float = CONTACT_THRESHOLD,
) -> DataFrame:
    """Train and save the churn model, then score all customers and rank them for outreach.

    Customers in the training set are also scored, since they can still be retained. Customers whose risk is below
    ``threshold`` get a null ``contact_rank``.
    """
    store = OutputStore(spark, output)
    forest = train_churn_model(spark, messages, store.path(MODEL_FOLDER), output)
    return _write_outreach_list(
        forest.score(store.read(CUSTOMERS_OUTPUT).select(CUSTOMER, *FEATURES, CHURN)),
        store,
        threshold,
    )


def _write_outreach_list(
    risk_scores: DataFrame, store: OutputStore, threshold: float
) -> DataFrame:
    risk_scores = store.table("risks", risk_scores)
    contacts = store.table(
        "contact_list",
        build_outreach_list(risk_scores, [], CUSTOMER, "risk", threshold),
    )
    store.report("contact_count", contacts.selectExpr("count(*) AS n_contacts"))
    return union_sources(
        [contacts, risk_scores.filter(~should_contact("risk", threshold))]
    )
