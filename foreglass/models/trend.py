"""A piecewise linear trend with multiplicative weekly and yearly seasonality, fitted per daily series.

The model follows Taylor and Letham (2018): ``trend * (1 + weekly + yearly)``, with a Laplace prior on the trend's
slope changes. The maximum a posteriori (MAP) estimate is found by Gauss-Newton iterations, treating that prior as
an iteratively reweighted ridge penalty.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from foreglass.operators.backtest import forecast_held_out
from foreglass.operators.series import WEEK

YEAR = 365.25
WEEKLY_HARMONICS, YEARLY_HARMONICS = 3, 10
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
STEPS = 25
STEP_LENGTHS = (1, 0.5, 0.25, 0.05, 0)

# Prior scales, assuming values are scaled to at most 1 and the history spans a time range of 1.
CHANGEPOINT_PRIOR = 0.05
LINE_PRIOR = 5.0
WEEKLY_PRIOR = 0.5
YEARLY_PRIOR = 0.05

SCHEMA = "forecast double, trend double, weekly double, yearly double"


def trend_seasonal_forecast(
    split: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Forecast each series' held-out days, including the ``trend``, ``weekly`` and ``yearly`` components.

    A series that cannot be fitted falls back to a flat trend at its last value.
    """
    return forecast_held_out(split, keys, value, _forecast, SCHEMA)


def _forecast(history: np.ndarray, steps: int) -> dict[str, np.ndarray]:
    try:
        trend, weekly, yearly = _fit_components(history, steps)
    except (ArithmeticError, np.linalg.LinAlgError):
        trend, weekly, yearly = (
            np.full(steps, history[-1]),
            np.zeros(steps),
            np.zeros(steps),
        )
    return {
        "forecast": trend * (1 + weekly + yearly),
        "trend": trend,
        "weekly": weekly,
        "yearly": yearly,
    }


def _fit_components(history: np.ndarray, steps: int) -> np.ndarray:
    n = len(history)
    scale = np.abs(history).max() or 1.0
    y = history / scale
    days = np.arange(n + steps)
    time = days / max(n - 1, 1)
    changepoints = np.linspace(
        0, CHANGEPOINT_RANGE, min(CHANGEPOINTS + 1, int(n * CHANGEPOINT_RANGE))
    )[1:]
    x_trend = np.column_stack(
        [np.ones(n + steps), time, np.maximum(time[:, None] - changepoints, 0)]
    )
    x_seasonal = np.hstack(
        [
            _fourier_features(days, WEEK, WEEKLY_HARMONICS),
            _fourier_features(days, YEAR, YEARLY_HARMONICS),
        ]
    )

    # Yearly seasonality is confounded with the trend until it has repeated, so short histories get a tighter prior.
    yearly_prior = YEARLY_PRIOR * min(n / (2 * YEAR), 1.0)
    seasonal_precision = np.repeat(
        [WEEKLY_PRIOR**-2, yearly_prior**-2],
        [2 * WEEKLY_HARMONICS, 2 * YEARLY_HARMONICS],
    )
    trend_coefs, seasonal_coefs = _posterior_mode(
        y, x_trend[:n], x_seasonal[:n], seasonal_precision
    )

    weekly, yearly = np.split(
        x_seasonal[n:] * seasonal_coefs, [2 * WEEKLY_HARMONICS], axis=1
    )
    components = np.array(
        [scale * x_trend[n:] @ trend_coefs, weekly.sum(axis=1), yearly.sum(axis=1)]
    )
    if not np.isfinite(components).all():
        raise ArithmeticError("The forecast is not finite")
    return components


def _posterior_mode(
    y: np.ndarray,
    x_trend: np.ndarray,
    x_seasonal: np.ndarray,
    seasonal_precision: np.ndarray,
) -> list[np.ndarray]:
    """Return MAP estimates of the trend (intercept, slope, slope changes) and seasonal coefficients."""
    n_trend = x_trend.shape[1]

    def predict_components(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x_trend @ params[:n_trend], 1 + x_seasonal @ params[n_trend:]

    def squared_error(params: np.ndarray) -> float:
        return np.sum((y - np.multiply(*predict_components(params))) ** 2)

    params = np.append(y.mean(), np.zeros(n_trend - 1 + x_seasonal.shape[1]))
    abs_deltas = np.full(n_trend - 2, CHANGEPOINT_PRIOR)
    for _ in range(STEPS):
        precision = np.concatenate(
            [
                [LINE_PRIOR**-2] * 2,
                1 / (CHANGEPOINT_PRIOR * abs_deltas),
                seasonal_precision,
            ]
        )
        penalties = precision * max(squared_error(params) / len(y), 1e-10)
        trend, seasonality = predict_components(params)
        jacobian = np.hstack(
            [x_trend * seasonality[:, None], x_seasonal * trend[:, None]]
        )
        neg_gradient = jacobian.T @ (y - trend * seasonality) - penalties * params
        step = np.linalg.solve(jacobian.T @ jacobian + np.diag(penalties), neg_gradient)
        candidates = [params + length * step for length in STEP_LENGTHS]
        params = candidates[
            np.argmin(
                [
                    squared_error(candidate) + penalties @ candidate**2
                    for candidate in candidates
                ]
            )
        ]
        abs_deltas = np.abs(params[2:n_trend]) + 1e-9
    return np.split(params, [n_trend])


def _fourier_features(days: np.ndarray, period: float, n_harmonics: int) -> np.ndarray:
    angles = 2 * np.pi * np.outer(days, np.arange(1, n_harmonics + 1)) / period
    return np.hstack([np.sin(angles), np.cos(angles)])
