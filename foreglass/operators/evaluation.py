"""Exact classification metrics for any DataFrame with a binary label and a score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    ln,
    rint,
    struct,
    try_divide,
    when,
)

from foreglass.functions.columns import ColumnOrName, as_column
from foreglass.functions.numeric import safe_divide
from foreglass.functions.risk import accuracy, case_count, precision_rate, recall_rate
from foreglass.operators.joins import lookup_join
from foreglass.operators.ordered import OrderedRows
from foreglass.runtime import materialise

POSITIVE_WEIGHT = 5.0

# Avoids log(0) when a score is exactly 0 or 1.
LOG_EPSILON = 1e-8

SCORE_BINS = 1024


def filter_valid_cases(df: DataFrame, label: str, *numeric_cols: str) -> DataFrame:
    """Keep rows with a label of 0 or 1 and no null or NaN values in ``numeric_cols``."""
    for name in numeric_cols:
        df = df.filter(col(name).isNotNull() & ~isnan(name))
    return df.filter(col(label).isin(0, 1))


def confusion_counts(label: str, prediction: ColumnOrName) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregate expressions for a binary prediction."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        count_if((col(label) == actual) & (as_column(prediction) == predicted)).alias(
            name
        )
        for name, (actual, predicted) in outcomes.items()
    ]


def confusion_matrix(
    df: DataFrame, keys: Sequence[str], label: str, prediction: ColumnOrName
) -> DataFrame:
    """Compute confusion counts, ``precision_rate``, ``recall_rate`` and ``accuracy`` per key."""
    counts = df.groupBy(*keys).agg(*confusion_counts(label, prediction))
    return counts.withColumns(
        {
            "precision_rate": precision_rate(),
            "recall_rate": recall_rate(),
            "accuracy": accuracy(),
        }
    )


def classification_report(
    df: DataFrame, keys: Sequence[str], label: str, prediction: ColumnOrName
) -> DataFrame:
    """Compute per-key precision, recall, F1 and support for classes '0' and '1', plus macro and weighted averages."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))

    def compute_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision_rate": safe_divide(true_pos, true_pos + false_pos),
            "recall_rate": safe_divide(true_pos, true_pos + false_neg),
            "f1": safe_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }

    def build_row(
        class_name: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        metric_cols = [value.alias(metric) for metric, value in metrics.items()]
        return struct(
            lit(class_name).alias("class_name"), *metric_cols, support.alias("support")
        )

    neg = compute_metrics(tn, fn, fp)
    pos = compute_metrics(tp, fp, fn)
    macro = {name: (neg[name] + pos[name]) / 2 for name in neg}
    weighted = {
        name: safe_divide(neg[name] * (tn + fp) + pos[name] * (tp + fn), case_count())
        for name in neg
    }
    report_rows = array(
        build_row("0", neg, tn + fp),
        build_row("1", pos, tp + fn),
        build_row("macro", macro, case_count()),
        build_row("weighted", weighted, case_count()),
    )
    return (
        df.groupBy(*keys)
        .agg(*confusion_counts(label, prediction))
        .select(*keys, inline(report_rows))
    )


def class_confusion(
    df: DataFrame, keys: Sequence[str], label: str, prediction: str
) -> DataFrame:
    """Compute a multiclass confusion matrix: ``n_rows`` per label and prediction, and its share of each one's total.

    On the diagonal, the two shares are the class's recall and precision.
    """
    n_rows = count("*")
    shares = [
        (n_rows / F.sum(n_rows).over(Window.partitionBy(*keys, name))).alias(
            f"share_of_{name}"
        )
        for name in (label, prediction)
    ]
    valid_df = df.filter(col(label).isNotNull() & col(prediction).isNotNull())
    return valid_df.groupBy(*keys, label, prediction).agg(
        n_rows.alias("n_rows"), *shares
    )


def weighted_log_loss(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    score: str,
    positive_weight: float = POSITIVE_WEIGHT,
) -> DataFrame:
    """Compute ``n_cases`` and the mean class-weighted log ``loss`` per key, excluding scores outside [0, 1]."""
    p = col(score)
    loss = when(col(label) == 1, -positive_weight * ln(p + LOG_EPSILON)).otherwise(
        -ln(1 - p + LOG_EPSILON)
    )
    valid_df = filter_valid_cases(df, label).filter(p.between(0, 1))
    return valid_df.groupBy(*keys).agg(
        count("*").alias("n_cases"), avg(loss).alias("loss")
    )


def class_counts(label: str) -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    ]


def _add_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative ``tp`` and ``fp`` per ``threshold``, and per-key class totals, to materialised class counts."""
    return (
        OrderedRows.of(
            counts.withColumn("_falling", -col("threshold")), keys, ["_falling"]
        )
        .with_running_sums(tp="positives", fp="negatives")
        .with_totals(n_positive="positives", n_negative="negatives")
        .rows
    )


def _counts_by_threshold(
    df: DataFrame, keys: Sequence[str], label: str, score: str
) -> DataFrame:
    by_score = filter_valid_cases(df, label, score).groupBy(
        *keys, col(score).alias("threshold")
    )
    return _add_cumulative_counts(materialise(by_score.agg(*class_counts(label))), keys)


def pr_curve(df: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    """Compute precision and recall at every distinct score. Recall is null for keys with no positives."""
    return _counts_by_threshold(df, keys, label, score).select(
        *keys,
        "threshold",
        "tp",
        "fp",
        precision_rate().alias("precision_rate"),
        try_divide("tp", "n_positive").alias("recall_rate"),
    )


def pr_auc(df: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    """Compute precision-recall AUC (``pr_area``) by the trapezoidal rule, starting at recall 0 and precision 1."""
    prev_tp = col("tp") - col("positives")
    prev_fp = col("fp") - col("negatives")
    prev_precision = coalesce(try_divide(prev_tp, prev_tp + prev_fp), lit(1.0))
    trapezoid_sum = F.sum(col("positives") * (prev_precision + precision_rate()) / 2)
    return (
        _counts_by_threshold(df, keys, label, score)
        .groupBy(*keys)
        .agg(
            F.sum(col("positives") + col("negatives")).alias("n_cases"),
            F.sum("positives").alias("n_positive"),
            try_divide(trapezoid_sum, F.sum("positives")).alias("pr_area"),
        )
    )


def _total_pair_count() -> Column:
    return F.sum("positives").cast("double") * F.sum("negatives")


def _roc_area(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    concordant_pairs = F.sum(col("negatives") * (col("tp") - col("positives") / 2))
    return counts.groupBy(*keys).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        try_divide(concordant_pairs, _total_pair_count()).alias("roc_area"),
    )


def roc_auc(df: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    """Compute ROC AUC (``roc_area``) per key, counting tied pairs as half. Null if only one class is present."""
    return _roc_area(_counts_by_threshold(df, keys, label, score), keys)


def approx_roc_auc(
    df: DataFrame, keys: Sequence[str], label: str, score: str, max_error: float = 0.01
) -> DataFrame:
    """Approximate :func:`roc_auc` to within ``max_error``, shuffling score bins instead of individual scores.

    Only pairs in the same bin can be misranked, each by half a pair, and only if the bin holds distinct scores. Keys
    whose worst-case error could exceed ``max_error`` fall back to the exact computation, so the bound is guaranteed.
    """
    valid_df = filter_valid_cases(df, label, score)
    binned = valid_df.groupBy(*keys, rint(col(score) * SCORE_BINS).alias("threshold"))
    bins = materialise(
        binned.agg(*class_counts(label), (F.min(score) < F.max(score)).alias("_mixed"))
    )
    ambiguous_pairs = F.sum(
        when(col("_mixed"), col("positives").cast("double") * col("negatives"))
    )
    needs_exact = coalesce(
        ambiguous_pairs / 2 >= max_error * _total_pair_count(), lit(False)
    ) & (_total_pair_count() > 0)
    fallback_flags = bins.groupBy(*keys).agg(needs_exact.alias("_crowded"))
    if fallback_flags.filter("_crowded").isEmpty():
        return _roc_area(_add_cumulative_counts(bins, keys), keys)

    approx_counts = (
        lookup_join(bins, fallback_flags, keys)
        .filter("NOT _crowded")
        .drop("_mixed", "_crowded")
    )
    fallback_df = lookup_join(valid_df, fallback_flags, keys).filter("_crowded")
    exact_counts = fallback_df.groupBy(*keys, col(score).alias("threshold")).agg(
        *class_counts(label)
    )
    return _roc_area(
        _add_cumulative_counts(
            materialise(approx_counts.unionByName(exact_counts)), keys
        ),
        keys,
    )
