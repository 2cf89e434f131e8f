"""Feature scaling and class weights."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit, stddev_pop, when

from foreglass.functions.columns import ColumnOrName, as_column, quoted
from foreglass.operators.selection import melt_numbers
from foreglass.sources.files import create_small_dataframe

SCALING_SCHEMA = "feature_no int, feature string, mean double, scale double"

# A double represents integers exactly up to 53 bits. Reserve headroom because bootstrap sampling repeats some rows.
EXACT_BITS, SPARE_BITS = 53, 5


@dataclass(frozen=True)
class StandardScaler:
    """Standardises features using the mean and population standard deviation of the training data."""

    columns: Sequence[str]
    means: Sequence[float | None]
    scales: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> StandardScaler:
        """Compute each column's mean and scale. Constant columns get a scale of 1; empty ones get a mean of None."""
        stats_df = (
            melt_numbers(df, [], columns)
            .groupBy("column_no")
            .agg(
                avg("value").alias("mean"),
                stddev_pop("value").alias("deviation"),
                F.min("value").alias("lowest"),
            )
        )
        means = [None] * len(columns)
        scales = [1.0] * len(columns)
        for row in stats_df.collect():
            means[row.column_no] = row.mean if row.deviation else row.lowest
            scales[row.column_no] = row.deviation or 1.0
        return cls(list(columns), means, scales)

    @classmethod
    def from_table(cls, df: DataFrame) -> StandardScaler:
        """Load a scaler from a DataFrame created by :meth:`to_table`."""
        rows = sorted(df.select("feature_no", "feature", "mean", "scale").collect())
        return cls(
            [row.feature for row in rows],
            [row.mean for row in rows],
            [row.scale for row in rows],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per feature, for scaling new data later."""
        return create_small_dataframe(
            spark,
            zip(range(len(self.columns)), self.columns, self.means, self.scales),
            SCALING_SCHEMA,
        )

    def rounded(self) -> StandardScaler:
        """Return a copy rounded to eight significant digits, as later digits depend on aggregation order.

        A mean that is negligible relative to its scale is all noise, so means are first rounded in units of the scale.
        """
        scales = [float(f"{scale:.8g}") for scale in self.scales]
        means = [
            (
                None
                if mean is None
                else float(f"{round(mean / scale, 8) * scale + 0.0:.8g}")
            )
            for mean, scale in zip(self.means, scales)
        ]
        return StandardScaler(self.columns, means, scales)

    def _formulas(self) -> list[str]:
        return [
            (
                "double(NULL)"
                if mean is None
                else f"({quoted(name)} - double('{mean}')) / double('{scale}')"
            )
            for name, mean, scale in zip(self.columns, self.means, self.scales)
        ]

    def transform(self, df: DataFrame, prefix: str = "z_") -> DataFrame:
        """Add a z-score column for each feature."""
        return df.withColumns(
            {
                prefix + name: expr(sql)
                for name, sql in zip(self.columns, self._formulas())
            }
        )

    def as_array(self) -> Column:
        """Return all z-scores as an array column, imputing missing values with the mean (a z-score of 0)."""
        return expr(
            f"array({', '.join(f'coalesce(nanvl({sql}, NULL), 0D)' for sql in self._formulas())})"
        )


def minmax_scale(series: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Min-max scale each bounded series to [0, 1], adding ``scaled`` and the bounds ``low`` and ``high``.

    A constant series scales to 0.
    """
    series_window = Window.partitionBy(*keys)
    with_bounds = series.withColumns(
        {
            "low": F.min(value_col).over(series_window),
            "high": F.max(value_col).over(series_window),
        }
    )
    return with_bounds.withColumn(
        "scaled", (col(value_col) - col("low")) / _minmax_range()
    )


def minmax_restore(scaled: ColumnOrName) -> Column:
    """Invert :func:`minmax_scale`. Requires its ``low`` and ``high`` columns."""
    return col("low") + as_column(scaled) * _minmax_range()


def _minmax_range() -> Column:
    return when(col("high") > col("low"), col("high") - col("low")).otherwise(1.0)


def class_sizes(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows in each class (0 or 1), omitting empty classes."""
    class_counts = df.agg(
        *[count_if(col(label) == class_label) for class_label in (0, 1)]
    ).first()
    return {
        class_label: count for class_label, count in enumerate(class_counts) if count
    }


def class_weights(
    class_counts: Mapping[int, int], summable: bool = False
) -> dict[int, float]:
    """Compute balanced class weights: each class has equal total weight, and row weights sum to the row count.

    Floating-point sums of these weights depend on task merge order. If ``summable``, the weights are rounded to
    multiples of the smallest power of two that keeps every sum over these rows exact in any order.
    """
    n_rows = sum(class_counts.values())
    weights = {
        class_label: n_rows / (len(class_counts) * count)
        for class_label, count in class_counts.items()
    }
    step = math.ldexp(1, n_rows.bit_length() + SPARE_BITS - EXACT_BITS)
    return (
        {
            class_label: round(weight / step) * step
            for class_label, weight in weights.items()
        }
        if summable
        else weights
    )


def balanced_weights(
    label: str, class_counts: Mapping[int, int], summable: bool = False
) -> Column:
    """Return each row's weight from :func:`class_weights`, or null if its class is not in ``class_counts``."""
    weight_expr = lit(None).cast("double")
    for class_label, class_weight in class_weights(class_counts, summable).items():
        weight_expr = when(col(label) == class_label, class_weight).otherwise(
            weight_expr
        )
    return weight_expr
