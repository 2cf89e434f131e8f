"""Cost-based selection of score thresholds. The full threshold grid is evaluated in one pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnan,
    min_by,
    posexplode,
    rint,
    size,
    struct,
)

from foreglass.functions.columns import constant_array
from foreglass.functions.numeric import clip
from foreglass.functions.risk import (
    CLINICAL_COSTS,
    EQUIPMENT_COSTS,
    CostMatrix,
    case_count,
    f1_score,
    recall_rate,
)
from foreglass.operators.evaluation import class_counts, filter_valid_cases
from foreglass.operators.ordered import OrderedRows

FLEET_GRID = tuple(0.01 + step * 0.01 for step in range(99))
CLINICAL_GRID = tuple(np.linspace(0.01, 0.99, 100).tolist())
FLEET_SIZE = 100_000

# Thresholds fewer than this many grid steps apart are treated as equivalent.
AGREEMENT_STEPS = 5

# Contacting a customer breaks even when churn probability times churn cost equals the contact cost.
CONTACT_COST, LOST_CUSTOMER_COST = 10, 100
CONTACT_THRESHOLD = CONTACT_COST / LOST_CUSTOMER_COST


def threshold_sweep(
    df: DataFrame, keys: Sequence[str], label: str, score: str, grid: Sequence[float]
) -> DataFrame:
    """Compute confusion counts for ``score >= threshold`` per key and ``grid_no`` of an evenly spaced grid.

    Each row is counted once, bucketed by the number of thresholds it meets.
    """
    step = (grid[-1] - grid[0]) / (len(grid) - 1)
    if step <= 0 or not np.allclose(np.diff(grid), step):
        raise ValueError("The thresholds must rise in even steps")
    thresholds = constant_array(grid, "double")
    nearest_index = clip(rint((col(score) - grid[0]) / step), 0, len(grid) - 1).cast(
        "int"
    )
    n_reached = nearest_index + (col(score) >= thresholds[nearest_index]).cast("int")
    buckets = (
        filter_valid_cases(df, label, score)
        .groupBy(*keys, n_reached.alias("reached"))
        .agg(*class_counts(label))
    )
    per_key = buckets.groupBy(*keys).agg(
        collect_list(struct("reached", "positives", "negatives")).alias("buckets")
    )

    def sum_buckets(field: str, comparison: str) -> Column:
        return expr(
            f"aggregate(buckets, 0L, (total, b) -> total + if(b.reached {comparison} grid_no, b.{field}, 0))"
        )

    points = per_key.filter(size("buckets") > 0).select(
        "*", posexplode(thresholds).alias("grid_no", "threshold")
    )
    return points.select(
        *keys,
        "grid_no",
        "threshold",
        sum_buckets("positives", ">").alias("tp"),
        sum_buckets("negatives", ">").alias("fp"),
        sum_buckets("positives", "<=").alias("fn"),
        sum_buckets("negatives", "<=").alias("tn"),
    )


def select_best_row(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``, which must be unique within each key."""
    row = struct(*[name for name in df.columns if name not in keys])
    best = df.groupBy(*keys).agg(min_by(row, struct(*order_by)).alias("_best"))
    return best.filter(col("_best").isNotNull()).select(*keys, "_best.*")


def optimal_threshold(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    score: str,
    costs: CostMatrix = CLINICAL_COSTS,
    grid: Sequence[float] = CLINICAL_GRID,
) -> DataFrame:
    """Return the lowest threshold that minimises cost per key, with its ``least_cost`` and confusion counts."""
    cost_curve = threshold_sweep(df, keys, label, score, grid).withColumn(
        "least_cost", costs.total()
    )
    return select_best_row(cost_curve, keys, "least_cost", "grid_no").select(
        *keys, "grid_no", "threshold", "least_cost", "tp", "fp", "fn"
    )


def fleet_cost_curve(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    score: str,
    costs: CostMatrix = EQUIPMENT_COSTS,
    fleet_size: int = FLEET_SIZE,
) -> DataFrame:
    """Compute daily false alarms, misses, detections and cost at each threshold, scaled to ``fleet_size``."""

    def scale_to_fleet(amount: Column) -> Column:
        return amount * float(fleet_size) / case_count()

    return threshold_sweep(df, keys, label, score, FLEET_GRID).select(
        *keys,
        "grid_no",
        "threshold",
        scale_to_fleet(col("fp")).alias("false_alarms"),
        scale_to_fleet(col("fn")).alias("missed"),
        scale_to_fleet(col("tp")).alias("caught"),
        scale_to_fleet(costs.total()).alias("daily_cost"),
        recall_rate().alias("recall_rate"),
        f1_score().alias("f1"),
    )


def compare_cost_and_f1(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the minimum-cost and maximum-F1 thresholds of a :func:`fleet_cost_curve`."""
    point = struct("grid_no", "threshold", "daily_cost", "f1")
    optima = curve.groupBy(*keys).agg(
        min_by(point, struct("daily_cost", "grid_no")).alias("by_cost"),
        min_by(point, struct(-col("f1"), "grid_no")).alias("by_f1"),
    )
    return optima.selectExpr(
        *keys,
        "by_cost.threshold AS cost_threshold",
        "by_cost.daily_cost AS least_cost",
        "by_f1.threshold AS f1_threshold",
        "by_f1.f1 AS best_f1",
        "by_f1.daily_cost AS cost_at_f1",
        "by_f1.daily_cost - by_cost.daily_cost AS extra_cost",
        f"abs(by_f1.grid_no - by_cost.grid_no) < {AGREEMENT_STEPS} AS thresholds_agree",
    )


def expected_profit(score: str) -> Column:
    """Return the expected churn loss avoided by contacting a customer, minus the contact cost."""
    return LOST_CUSTOMER_COST * col(score) - CONTACT_COST


def should_contact(score: str, threshold: float = CONTACT_THRESHOLD) -> Column:
    """Return whether the risk score meets the contact threshold. False for null or NaN scores."""
    return col(score).isNotNull() & ~isnan(score) & (col(score) >= threshold)


def build_outreach_list(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    score: str,
    threshold: float = CONTACT_THRESHOLD,
) -> DataFrame:
    """Return rows that meet the threshold, with a per-key ``contact_rank`` by descending score, then ascending ID."""
    eligible = df.filter(should_contact(score, threshold)).withColumn(
        "_falling", -col(score)
    )
    return (
        OrderedRows.of(eligible, keys, ["_falling", id_col])
        .with_index("contact_rank", 1)
        .rows.drop("_falling")
    )
