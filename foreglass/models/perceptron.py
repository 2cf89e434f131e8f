"""A small multilayer perceptron for rare events: ReLU layers, a sigmoid output, and a loss that upweights positives."""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, when

from foreglass.functions.columns import checksum, quoted
from foreglass.models.optimisers import flatten, get_shapes, unflatten
from foreglass.operators.evaluation import LOG_EPSILON, POSITIVE_WEIGHT
from foreglass.operators.splits import SEED
from foreglass.runtime import cached, choose_task_count
from foreglass.sources.files import create_small_dataframe
from foreglass.sources.stored import AppendTable
from foreglass.sources.tensors import Tensors, require_shape

log = logging.getLogger(__name__)

LAYERS = ("dense1", "dense2", "dense3")
HIDDEN_UNITS = (16, 8)
EPOCHS = 1000
MIN_ROWS_PER_TASK = 4096
MAX_ROWS_PER_TASK = 500_000
TREE_FAN_IN = 64

# Rows are packed into batches small enough for their activations to fit in the CPU cache.
PACKED_BATCH_ROWS = 2048

PROGRESS_SCHEMA = "weights array<double>, losses array<double>"


def init_he_weights(
    n_inputs: int, hidden: Sequence[int] = HIDDEN_UNITS, seed: int = SEED
) -> Tensors:
    """Initialise random weights scaled for ReLU (He et al., 2015) and zero biases."""
    rng = np.random.default_rng(seed)
    network = {}
    for layer, (fan_in, units) in zip(
        LAYERS, pairwise([n_inputs, *hidden, 1]), strict=True
    ):
        network[f"{layer}_weight"] = rng.normal(
            0, math.sqrt(2 / fan_in), (units, fan_in)
        )
        network[f"{layer}_bias"] = np.zeros(units)
    return network


def validate_layers(network: Tensors, n_inputs: int) -> None:
    """Raise an error unless the layer shapes map ``n_inputs`` features to a single output."""
    for layer in LAYERS:
        units = 1 if layer == LAYERS[-1] else network[f"{layer}_bias"].size
        require_shape(network, f"{layer}_weight", (units, n_inputs))
        require_shape(network, f"{layer}_bias", (units,))
        n_inputs = units


def mlp_score(
    df: DataFrame, features: Sequence[str], network: Tensors, output_col: str = "risk"
) -> DataFrame:
    """Add the network's output using native column expressions. The output is null if any feature is null or NaN."""
    validate_layers(network, len(features))
    scored_df, input_cols = df, [quoted(feature) for feature in features]
    for layer in LAYERS:
        linear_exprs = [
            " + ".join(
                [
                    f"{bias!r}D",
                    *[
                        f"{weight!r}D * {column}"
                        for weight, column in zip(weights, input_cols)
                    ],
                ]
            )
            for weights, bias in zip(
                network[f"{layer}_weight"].tolist(), network[f"{layer}_bias"].tolist()
            )
        ]
        activation = (
            "1 / (1 + exp(-({})))" if layer == LAYERS[-1] else "greatest({}, 0D)"
        )
        input_cols = [f"_{layer}_{unit}" for unit in range(len(linear_exprs))]
        scored_df = scored_df.withColumns(
            {
                name: F.expr(activation.format(expr))
                for name, expr in zip(input_cols, linear_exprs)
            }
        )
    is_complete = F.expr(
        " AND ".join(
            f"nanvl({quoted(feature)}, NULL) IS NOT NULL" for feature in features
        )
    )
    return scored_df.select(
        *map(quoted, df.columns),
        when(is_complete, col(input_cols[0])).alias(output_col),
    )


def gradient_sums(
    network: Tensors, batch: np.ndarray, positive_weight: float
) -> np.ndarray:
    """Return the flattened gradient with the loss appended, both summed over the batch.

    ``batch`` has one row per feature, followed by a row of labels.
    """
    activations, labels = [batch[:-1]], batch[-1]
    for layer in LAYERS:
        z = network[f"{layer}_weight"] @ activations[-1]
        z += network[f"{layer}_bias"][:, None]
        activations.append(z if layer == LAYERS[-1] else np.maximum(z, 0, out=z))
    probabilities = 1 / (1 + np.exp(-np.maximum(activations.pop(), -700)))
    sample_weights = np.where(labels == 1, positive_weight, 1.0)
    loss = -np.sum(
        sample_weights
        * np.log(np.where(labels == 1, probabilities, 1 - probabilities) + LOG_EPSILON)
    )

    gradient = {}
    delta = sample_weights * (probabilities - labels)
    for layer in reversed(LAYERS):
        layer_input = activations.pop()
        gradient[f"{layer}_weight"], gradient[f"{layer}_bias"] = (
            delta @ layer_input.T,
            delta.sum(axis=1),
        )
        if activations:
            delta = np.dot(network[f"{layer}_weight"].T, delta)
            delta *= layer_input > 0
    return np.append(flatten(gradient), loss)


@dataclass(frozen=True)
class FullBatchGradientDescent:
    """Distributed gradient descent that uses the entire training set at every step.

    The gradient is a sum over rows, so each step runs one job over the cached data and tree-reduces the partial sums.
    ``partitions`` only controls parallelism; by default it is derived from the row and core counts.
    """

    epochs: int = EPOCHS
    rate: float = 0.1
    positive_weight: float = POSITIVE_WEIGHT
    epochs_per_save: int = 250
    partitions: int | None = None

    def fit(
        self,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        start: Tensors,
        checkpoint_dir: str,
    ) -> tuple[Tensors, list[float]]:
        """Return the trained network and the loss before each step. Training is skipped if ``train_df`` is empty.

        Checkpoints are written to ``checkpoint_dir``. A rerun with the same data, initial weights and hyperparameters
        resumes from the latest checkpoint, regardless of partitioning.
        """
        validate_layers(start, len(features))
        spark = train_df.sparkSession
        shapes = get_shapes(start)
        examples_df = train_df.select(
            *[col(name).cast("double") for name in (*features, label)]
        )
        n_rows, data_checksum = examples_df.agg(
            count("*"), checksum(*examples_df.columns)
        ).first()
        if not n_rows:
            return start, []

        run_key = (
            repr((self.epochs, self.rate, self.positive_weight, data_checksum)).encode()
            + flatten(start).tobytes()
        )
        checkpoints = AppendTable(
            spark,
            f"{checkpoint_dir}/{hashlib.sha256(run_key).hexdigest()}",
            PROGRESS_SCHEMA,
        )
        latest = checkpoints.read().orderBy(size("losses").desc()).first()
        weights, losses = (
            (np.array(latest["weights"]), latest["losses"])
            if latest
            else (flatten(start), [])
        )

        n_tasks = self.partitions or max(
            choose_task_count(spark, n_rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK), 2
        )
        # Use an RDD: planning a new DataFrame query for each of a thousand steps would cost more than running them.
        with cached(
            examples_df.repartition(n_tasks)
            .mapInArrow(_pack_batches, "slab binary")
            .rdd.map(itemgetter(0))
        ) as packed_rdd:
            while len(losses) < self.epochs:
                partial_sums = packed_rdd.mapPartitions(
                    partial(self._task_sums, unflatten(weights, shapes))
                )
                means = (
                    partial_sums.treeReduce(
                        add, depth=math.ceil(math.log(n_tasks + 1, TREE_FAN_IN))
                    )
                    / n_rows
                )
                weights = weights - self.rate * means[:-1]
                losses.append(float(means[-1]))
                if (
                    len(losses) % self.epochs_per_save == 0
                    or len(losses) == self.epochs
                ):
                    checkpoints.append(
                        f"epoch-{len(losses)}",
                        create_small_dataframe(
                            spark, [(weights, losses)], PROGRESS_SCHEMA
                        ),
                    )
                    log.info(
                        "Epoch %d of %d: loss %.6f",
                        len(losses),
                        self.epochs,
                        losses[-1],
                    )
        return unflatten(weights, shapes), losses

    def _task_sums(
        self, network: Tensors, packed_batches: Iterator[bytes]
    ) -> Iterator[np.ndarray]:
        n_fields = network[f"{LAYERS[0]}_weight"].shape[1] + 1
        matrices = (
            np.frombuffer(batch).reshape(n_fields, -1) for batch in packed_batches
        )
        yield sum(
            gradient_sums(network, matrix, self.positive_weight) for matrix in matrices
        )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into raw byte buffers so that each epoch can read them without per-row conversion."""
    for batch in batches:
        columns = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        buffers = [
            columns[:, start : start + PACKED_BATCH_ROWS].tobytes()
            for start in range(0, batch.num_rows, PACKED_BATCH_ROWS)
        ]
        yield pa.record_batch({"slab": pa.array(buffers, pa.binary())})
