"""One ARIMA or seasonal ARIMA model per daily series.

Coefficients minimise the conditional sum of squares (Box and Jenkins). They are parameterised as partial
autocorrelations, which keeps every candidate stationary and invertible and prevents explosive forecasts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from foreglass.models.optimisers import least_squares
from foreglass.operators.backtest import forecast_held_out
from foreglass.operators.series import WEEK

MAX_ITERATIONS = 500
DAYS_PER_CHUNK = 256
MODEL_NAMES = ("full", "fallback")
SCHEMA = "forecast double, model_used string, aic double, bic double"


@dataclass(frozen=True)
class Order:
    """The non-seasonal and seasonal (autoregressive, differencing, moving-average) orders of an ARIMA model."""

    daily: tuple[int, int, int]
    seasonal: tuple[int, int, int] = (0, 0, 0)
    period: int = WEEK

    @classmethod
    def parse(cls, text: str) -> Order:
        """Parse 'p,d,q', or 'p,d,q,P,D,Q,period' for a seasonal model."""
        numbers = tuple(map(int, text.split(",")))
        if len(numbers) not in (3, 7):
            raise ValueError(f"Expected 3 or 7 numbers: {text}")
        return (
            cls(numbers)
            if len(numbers) == 3
            else cls(numbers[:3], numbers[3:6], numbers[6])
        )

    def __str__(self) -> str:
        return ",".join(
            map(
                str,
                (
                    [*self.daily, *self.seasonal, self.period]
                    if any(self.seasonal)
                    else self.daily
                ),
            )
        )

    @property
    def sizes(self) -> tuple[int, int, int, int]:
        """The number of AR, seasonal AR, MA and seasonal MA coefficients."""
        return self.daily[0], self.seasonal[0], self.daily[2], self.seasonal[2]

    def differencing(self) -> np.ndarray:
        """Return the lag polynomial for combined non-seasonal and seasonal differencing."""
        periods = [1] * self.daily[1] + [self.period] * self.seasonal[1]
        return reduce(
            np.convolve,
            [_lag_polynomial([1.0], period) for period in periods],
            np.ones(1),
        )

    def polynomials(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert unconstrained parameters to the autoregressive and moving-average lag polynomials."""
        pacf = iter(np.tanh(params).tolist())
        ar, seasonal_ar, ma, seasonal_ma = (
            _lag_polynomial([next(pacf) for _ in range(size)], period)
            for size, period in zip(self.sizes, (1, self.period) * 2)
        )
        return np.convolve(ar, seasonal_ar), np.convolve(ma, seasonal_ma)


ARIMA_ORDERS = (Order((2, 1, 2)), Order((1, 1, 1)))
SARIMA_ORDERS = (Order((2, 1, 2), (1, 1, 1)), Order((1, 1, 1), (1, 1, 0)))


def arima_forecast(
    split: DataFrame,
    keys: Sequence[str],
    value: str,
    orders: Sequence[Order] = ARIMA_ORDERS,
) -> DataFrame:
    """Forecast each series' held-out days, with the ``model_used`` and its ``aic`` and ``bic``.

    Tries the first of ``orders`` ('full'), then the second ('fallback'). If neither can be fitted, the last observed
    value is repeated ('last_value'), so a failed fit does not fail the job.
    """
    return forecast_held_out(
        split, keys, value, partial(_forecast_with_fallback, orders), SCHEMA
    )


def sarima_forecast(
    split: DataFrame,
    keys: Sequence[str],
    value: str,
    orders: Sequence[Order] = SARIMA_ORDERS,
) -> DataFrame:
    """Run :func:`arima_forecast` with weekly seasonal orders by default."""
    return arima_forecast(split, keys, value, orders)


def _forecast_with_fallback(
    orders: Sequence[Order], history: np.ndarray, steps: int
) -> dict[str, Sequence]:
    model_used = "last_value"
    forecast = np.full(steps, history[-1])
    aic = None
    bic = None
    for name, order in zip(MODEL_NAMES, orders):
        try:
            forecast, aic, bic = _fit_and_forecast(order, history, steps)
        except (ArithmeticError, np.linalg.LinAlgError):
            continue
        model_used = name
        break
    return {
        "forecast": forecast,
        "model_used": [model_used] * steps,
        "aic": [aic] * steps,
        "bic": [bic] * steps,
    }


def _fit_and_forecast(
    order: Order, history: np.ndarray, steps: int
) -> tuple[np.ndarray, float | None, float | None]:
    differencing = order.differencing()
    n = len(history) - len(differencing) + 1
    n_coefficients = sum(order.sizes)
    if n <= 2 * (n_coefficients + 1):
        raise ArithmeticError("The history is too short for this order")
    differenced = np.convolve(history, differencing, "valid")
    scale = np.abs(differenced).max() or 1.0

    def compute_residuals(params: np.ndarray) -> np.ndarray:
        ar, ma = order.polynomials(params)
        return _apply_inverse_filter(np.convolve(differenced / scale, ar)[:n], ma)

    fitted_params = least_squares(
        compute_residuals, np.zeros(n_coefficients), MAX_ITERATIONS
    )
    ar, ma = order.polynomials(fitted_params)
    residuals = compute_residuals(fitted_params) * scale

    # Set future innovations to zero and solve the model equation for the future values.
    integrated_ar = np.convolve(ar, differencing)
    forecast = _apply_inverse_filter(
        _convolution_tail(residuals, ma, steps)
        - _convolution_tail(history, integrated_ar, steps),
        integrated_ar,
    )
    if not np.isfinite(forecast).all():
        raise ArithmeticError("The forecast is not finite")
    variance = residuals @ residuals / n
    if variance == 0:
        return forecast, None, None
    deviance = n * (math.log(2 * math.pi * variance) + 1)
    return (
        forecast,
        deviance + 2 * (n_coefficients + 1),
        deviance + math.log(n) * (n_coefficients + 1),
    )


def _lag_polynomial(pacf: Sequence[float], period: int) -> np.ndarray:
    """Build a lag polynomial from partial autocorrelations, with lags at multiples of ``period``."""
    terms = [1.0]
    for partial_corr in pacf:
        padded = [*terms, 0.0]
        terms = [
            term - partial_corr * reversed_term
            for term, reversed_term in zip(padded, reversed(padded))
        ]
    polynomial = np.zeros(len(pacf) * period + 1)
    polynomial[::period] = terms
    return polynomial


def _apply_inverse_filter(values: np.ndarray, polynomial: np.ndarray) -> np.ndarray:
    """Apply the inverse of a lag polynomial in linear time, subtracting each chunk's convolution tail from the next.

    The polynomial's reciprocal series is computed by Newton doubling, which avoids looping over individual days.
    """
    reciprocal = np.ones(1)
    while len(reciprocal) < min(len(values), max(DAYS_PER_CHUNK, len(polynomial))):
        n_terms = len(reciprocal)
        tail = _convolution_tail(reciprocal, polynomial, min(n_terms, len(polynomial)))
        reciprocal = np.concatenate(
            [reciprocal, -np.convolve(reciprocal, tail)[:n_terms]]
        )
    filtered_chunks = [np.zeros(1)]
    for start in range(0, len(values), len(reciprocal)):
        chunk = values[start : start + len(reciprocal)]
        adjusted_chunk = chunk - _convolution_tail(
            filtered_chunks[-1], polynomial, len(chunk)
        )
        filtered_chunks.append(np.convolve(adjusted_chunk, reciprocal)[: len(chunk)])
    return np.concatenate(filtered_chunks[1:])


def _convolution_tail(
    values: np.ndarray, polynomial: np.ndarray, steps: int
) -> np.ndarray:
    """Convolve ``values`` with a lag polynomial and return the ``steps`` terms past the end of ``values``."""
    recent = values[-len(polynomial) :]
    return np.concatenate(
        [np.convolve(recent, polynomial)[len(recent) :], np.zeros(steps)]
    )[:steps]
