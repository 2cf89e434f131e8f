"""Sliding windows over bounded time series for one-step-ahead forecasting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    row_number,
    sequence,
    size,
    when,
)

from foreglass.operators.arrays import to_matrix
from foreglass.operators.scaling import minmax_restore, minmax_scale
from foreglass.operators.series import fit_each_series
from foreglass.operators.splits import SPLIT, floor_share, split_name_expr

WINDOW = 21
TRAIN_SHARE = Fraction(4, 5)

Learner = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
"""Takes training histories, their targets and test histories; returns the predicted test targets."""


def sliding_sequences(
    series: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    window: int = WINDOW,
) -> DataFrame:
    """Add the previous ``window`` values as ``history``, keeping only rows with a full window of non-null values."""
    lookback_window = (
        Window.partitionBy(*keys).orderBy(order_col).rowsBetween(-window, -1)
    )
    return series.withColumn(
        "history", collect_list(value_col).over(lookback_window)
    ).filter(size("history") == window)


def build_sequence_dataset(
    series: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    window: int = WINDOW,
    train_fraction: Fraction = TRAIN_SHARE,
) -> DataFrame:
    """Min-max scale each series, build sliding windows and split them chronologically into train and test sets.

    Returns one row per target: ``history``, ``target``, the unscaled ``actual``, ``split_name``, and the series'
    ``low``, ``high`` and ``n_train``. The bounds cover the whole series, so test data leaks into the scaling.
    """
    sequences = sliding_sequences(
        minmax_scale(series, keys, value_col), keys, order_col, "scaled", window
    )
    series_window = Window.partitionBy(*keys)
    with_train_size = sequences.withColumn(
        "n_train", floor_share(count("*").over(series_window), train_fraction)
    )
    with_split = with_train_size.withColumn(
        SPLIT,
        split_name_expr(
            row_number().over(series_window.orderBy(order_col)) > col("n_train")
        ),
    )
    return with_split.withColumnsRenamed({"scaled": "target", value_col: "actual"})


def next_step_forecasts(
    dataset: DataFrame, keys: Sequence[str], order_col: str, **learners: Learner
) -> DataFrame:
    """Fit every learner to each series from :func:`build_sequence_dataset` that has training rows.

    Returns one row per test target, with its ``actual`` value and one forecast column per learner, in original units.
    """
    passthrough_cols = [order_col, "actual", "low", "high"]

    def forecast(group: pa.Table) -> dict[str, Sequence]:
        n_train = group["n_train"][0].as_py()
        histories = to_matrix(group["history"])
        targets = group["target"].to_numpy()
        predictions = {
            name: learner(histories[:n_train], targets[:n_train], histories[n_train:])
            for name, learner in learners.items()
        }
        return {
            **{name: group[name].slice(n_train) for name in passthrough_cols},
            **predictions,
        }

    trainable = dataset.filter("n_train > 0").select(
        *keys, *passthrough_cols, "n_train", "history", "target"
    )
    output_dtypes = {
        **dict(trainable.select(*passthrough_cols).dtypes),
        **dict.fromkeys(learners, "double"),
    }
    scaled_forecasts = fit_each_series(
        trainable,
        keys,
        order_col,
        forecast,
        ", ".join(map(" ".join, output_dtypes.items())),
    )
    return scaled_forecasts.select(
        *keys,
        order_col,
        "actual",
        *[minmax_restore(name).alias(name) for name in learners],
    )


def future_forecasts(
    dataset: DataFrame, keys: Sequence[str], order_col: str, **learners: Learner
) -> DataFrame:
    """Refit every learner on both the train and test rows of each series from :func:`build_sequence_dataset`.

    Returns one row per series, with each learner's one-step-ahead forecast in original units.
    """
    series_window = Window.partitionBy(*keys)
    step = col("step")
    window_exprs = {
        "n_train": count("*").over(series_window),
        "step": row_number().over(series_window.orderBy(order_col)),
    }
    extended_steps = explode(
        sequence(step, step + (step == col("n_train")).cast("int"))
    )
    next_history = array_append(F.slice("history", 2, size("history")), col("target"))
    extended = dataset.withColumns(window_exprs).withColumn("step", extended_steps)
    extended = extended.withColumn(
        "history", when(step > col("n_train"), next_history).otherwise(col("history"))
    )
    return next_step_forecasts(extended, keys, "step", **learners).drop(
        "step", "actual"
    )
