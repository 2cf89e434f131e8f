"""Linear autoregression on the windows of a sequence dataset, per series or pooled across all series.

Rank-deficient problems use the minimum-norm solution for the slopes. The intercept is not regularised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foreglass.operators.arrays import sum_over_batches, to_matrix
from foreglass.operators.scaling import minmax_restore
from foreglass.operators.splits import is_test, is_train

COEFFICIENT_SCHEMA = "lag_no int, coefficient double, n_train bigint"

# Components whose relative singular value or variance is below these cutoffs are treated as rounding noise.
SINGULARITY_TOLERANCE = 1e-10
NOISE_VARIANCE = 1e-13


def autoregression(
    histories: np.ndarray, targets: np.ndarray, test_histories: np.ndarray
) -> np.ndarray:
    """Fit one series by least squares and predict its test windows."""
    # Subtract the first window so that constant columns become exactly zero.
    shifted = histories - histories[0]
    column_means = shifted.mean(axis=0)
    slopes = np.linalg.lstsq(
        shifted - column_means, targets - targets.mean(), rcond=SINGULARITY_TOLERANCE
    )[0]
    return targets.mean() + (test_histories - histories[0] - column_means) @ slopes


@dataclass(frozen=True)
class PooledAutoregression:
    """A single model fitted across all series, so that short series benefit from the data in longer ones."""

    intercept: float
    slopes: Sequence[float]
    """One coefficient per lag, oldest first."""
    n_train: int

    @classmethod
    def fit(cls, dataset: DataFrame) -> PooledAutoregression | None:
        """Solve the normal equations using a single pass over the training windows. Return None if there are none."""

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            rows = np.column_stack(
                [
                    np.ones(batch.num_rows),
                    to_matrix(batch["history"]),
                    batch["target"].to_numpy(),
                ]
            )
            return (rows.T @ rows).ravel()

        sums = sum_over_batches(
            dataset.filter(is_train()).select("history", "target"), compute_gram_matrix
        )
        if not len(sums):
            return None
        moments = sums.reshape(round(len(sums) ** 0.5), -1) / sums[0]
        means = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(means, means)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance[:-1, :-1])
        eigenvectors = eigenvectors[:, eigenvalues > NOISE_VARIANCE]
        eigenvalues = eigenvalues[eigenvalues > NOISE_VARIANCE]
        slopes = eigenvectors @ (covariance[-1, :-1] @ eigenvectors / eigenvalues)
        return cls(
            float(means[-1] - means[:-1] @ slopes), slopes.tolist(), round(sums[0])
        )

    def coefficients(self) -> list[tuple[int, float, int]]:
        """Return rows matching ``COEFFICIENT_SCHEMA``. Lag 0 is the intercept; lag 1 is the latest value's slope."""
        return [
            (lag, value, self.n_train)
            for lag, value in enumerate([self.intercept, *reversed(self.slopes)])
        ]

    def forecast(
        self, dataset: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        """Return one row per test target, with its ``actual`` value and ``forecast`` in the original units."""
        terms = [
            f"{slope!r}D * history[{index}]" for index, slope in enumerate(self.slopes)
        ]
        scaled = expr(" + ".join([f"{self.intercept!r}D", *terms]))
        return dataset.filter(is_test()).select(
            *keys, order_col, "actual", minmax_restore(scaled).alias("forecast")
        )
