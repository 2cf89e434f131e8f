"""Score thresholding, and metrics and costs from confusion counts (columns ``tp``, ``fp``, ``fn``, ``tn``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from foreglass.functions.columns import ColumnOrName
from foreglass.functions.numeric import nan_to_null, safe_divide

GREEN, YELLOW, RED = "GREEN", "YELLOW", "RED"


@dataclass(frozen=True)
class CostMatrix:
    """Costs of a false negative, a false positive and a true positive. True negatives cost nothing."""

    missed: int
    false_alarm: int
    caught: int

    @classmethod
    def parse(cls, text: str) -> CostMatrix:
        """Read the three costs, as in '10000,500,500'."""
        return cls(*map(int, text.split(",")))

    def __str__(self) -> str:
        return f"{self.missed},{self.false_alarm},{self.caught}"

    def total(self) -> Column:
        """Return the total cost for a row of confusion counts."""
        return (
            col("fn") * self.missed
            + col("fp") * self.false_alarm
            + col("tp") * self.caught
        )


# Costs of an emergency repair, an unnecessary inspection and a planned repair.
EQUIPMENT_COSTS = CostMatrix(missed=50_000, false_alarm=500, caught=1_000)
# Costs of a readmission and of the follow-up that every flagged patient receives.
CLINICAL_COSTS = CostMatrix(missed=10_000, false_alarm=500, caught=500)


def threshold_flag(
    score: ColumnOrName, threshold: float = 0.5, strict: bool = False
) -> Column:
    """Return 1 if ``score >= threshold`` (``>`` if ``strict``), else 0. Null and NaN scores yield null."""
    score = nan_to_null(score)
    return (score > threshold if strict else score >= threshold).cast("int")


def predicted_class(probability: ColumnOrName) -> Column:
    """Return 1 if the probability exceeds 0.5, else 0."""
    return threshold_flag(probability, 0.5, strict=True)


def risk_band(score: ColumnOrName, low: float = 0.3, high: float = 0.7) -> Column:
    """Bucket a score into GREEN, YELLOW or RED. YELLOW includes both bounds; null and NaN scores yield null."""
    score = nan_to_null(score)
    return when(score < low, GREEN).when(score <= high, YELLOW).when(score > high, RED)


def case_count() -> Column:
    """Return the total number of cases in a row of confusion counts."""
    return col("tp") + col("fp") + col("fn") + col("tn")


def precision_rate() -> Column:
    """Return precision, or 0 if there are no predicted positives."""
    return safe_divide("tp", col("tp") + col("fp"))


def recall_rate() -> Column:
    """Return recall, or 0 if there are no actual positives."""
    return safe_divide("tp", col("tp") + col("fn"))


def f1_score() -> Column:
    """Return the harmonic mean of precision and recall."""
    return safe_divide(2 * col("tp"), 2 * col("tp") + col("fp") + col("fn"))


def accuracy() -> Column:
    """Return the fraction of predictions that are correct."""
    return safe_divide(col("tp") + col("tn"), case_count())
