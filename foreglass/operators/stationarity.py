"""The augmented Dickey-Fuller (ADF) test, run in parallel across daily series."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foreglass.operators.series import DAY, to_minor_units, fit_each_series

SIGNIFICANCE = 0.05
MIN_DISTINCT_VALUES = 20
SMALLEST_P_VALUE = 1e-6

# If a column retains less than this fraction of its norm after projecting out the preceding columns, the regression
# is singular or a perfect fit.
RANK_TOLERANCE = 1e-9

# MacKinnon (1994), test with a constant: the p-value is the normal CDF of a polynomial in the statistic, with separate
# coefficients up to and above the crossover. Outside STATISTIC_RANGE the p-value is 0 or 1.
P_VALUE_CROSSOVER = -1.61
P_VALUE_LOW = (2.1659, 1.4412, 0.038269)
P_VALUE_HIGH = (1.7339, 0.93202, -0.12745, -0.010368)
STATISTIC_RANGE = (-18.83, 2.74)

# MacKinnon (2010), test with a constant: critical values as polynomials in 1 / n_obs.
CRITICAL_VALUES = {
    "critical_1pct": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5pct": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10pct": (-2.56677, -1.5384, -2.809),
}


def adf_test(series: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Test each series for a unit root, selecting the lag order by AIC.

    Returns one row per series: ``n_lags``, ``n_obs``, ``statistic``, ``p_value``, the 1%, 5% and 10% critical values
    and ``stationary``. All are null for a series with too few distinct values or a degenerate regression.
    """
    minor_units, _ = to_minor_units(series, value_col)

    def run_adf(group: pa.Table) -> dict[str, list]:
        result = _adf_test(group["y"].drop_null().to_numpy()) or (None,) * 4
        return {
            name: [value]
            for name, value in zip(("n_lags", "n_obs", "statistic", "p_value"), result)
        }

    schema = "n_lags int, n_obs bigint, statistic double, p_value double"
    results_df = fit_each_series(
        series.select(*keys, DAY, minor_units.alias("y")), keys, DAY, run_adf, schema
    )
    critical_values = {
        name: sum(
            coefficient / F.pow("n_obs", power)
            for power, coefficient in enumerate(coefficients)
        )
        for name, coefficients in CRITICAL_VALUES.items()
    }
    return results_df.withColumns(
        {**critical_values, "stationary": col("p_value") < SIGNIFICANCE}
    )


def _adf_test(y: np.ndarray) -> tuple[int, int, float, float] | None:
    if len(np.unique(y)) < MIN_DISTINCT_VALUES:
        return None
    max_lags = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    r_factor = _regression_qr_factor(y, max_lags)
    if r_factor is None:
        return None
    # The candidate models are nested, so the largest model's R factor gives the residual sum of squares of each.
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    n_rows = len(y) - 1 - max_lags
    n_lags = int(np.argmin(n_rows * np.log(rss / n_rows) + 2 * np.arange(max_lags + 1)))

    r_factor = _regression_qr_factor(y, n_lags)
    if r_factor is None:
        return None
    n_obs = len(y) - 1 - n_lags
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(n_obs - n_lags - 2)
    statistic = float(
        level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )
    return n_lags, n_obs, statistic, _p_value(statistic)


def _regression_qr_factor(y: np.ndarray, n_lags: int) -> np.ndarray | None:
    """Return R from the QR decomposition of the augmented design matrix, or None if it is rank deficient.

    The columns are the constant, the lagged level, ``n_lags`` lagged differences and the current difference.
    """
    differences = sliding_window_view(np.diff(y), n_lags + 1)[:, ::-1]
    level = y[n_lags:-1]
    matrix = np.column_stack(
        [np.ones(len(level)), level - level[0], differences[:, 1:], differences[:, 0]]
    )
    if matrix.shape[0] < matrix.shape[1]:
        return None
    r_factor = np.linalg.qr(matrix, mode="r")
    is_independent = np.abs(np.diag(r_factor)) > RANK_TOLERANCE * np.linalg.norm(
        matrix, axis=0
    )
    return r_factor if is_independent.all() else None


def _p_value(statistic: float) -> float:
    min_statistic, max_statistic = STATISTIC_RANGE
    if not min_statistic <= statistic <= max_statistic:
        return float(statistic > max_statistic)
    p_value = NormalDist().cdf(
        polyval(
            statistic, P_VALUE_LOW if statistic <= P_VALUE_CROSSOVER else P_VALUE_HIGH
        )
    )
    return p_value if p_value >= SMALLEST_P_VALUE else 0.0
