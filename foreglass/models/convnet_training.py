"""One epoch of data-parallel training for the convolutional classifier.

The images are hash-partitioned into shards, one per worker and cycle. In each cycle every worker starts from the shared
state and takes one Adam step per batch of its shard; Spark then averages the workers' weights and moments (local SGD;
Stich, 2019). The state is checkpointed to shared storage between cycles, so the driver receives only each cycle's loss
and the final weights. A failed task reprocesses only its own shard.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from foreglass.models.convnet import cross_entropy_gradient
from foreglass.models.optimisers import Adam, flatten, get_shapes, unflatten
from foreglass.operators.arrays import from_matrix, to_matrix
from foreglass.operators.splits import SEED
from foreglass.runtime import temporary_folder
from foreglass.sources.tensors import Tensors

log = logging.getLogger(__name__)

WORKERS = 3
STEPS_PER_CYCLE = 8

# The state is averaged in this many slices, so that no task receives every worker's full state.
SLICES = 64
SLICE_SCHEMA = "slice_no bigint, amounts array<float>"

# An extra leading slice holds the training statistics: image count, loss and step count.
NUM_STATS = 3

# Approximate number of shards per task when writing the shuffled images.
SHARDS_PER_WRITE = 8


@dataclass(frozen=True)
class AveragedAdam:
    """Local SGD trainer. Results depend only on these settings and the images, not on the cluster or partitioning.

    ``workers`` is the number of parallel training tasks. Their updates are averaged rather than summed, so each worker
    needs many steps: scale it with the dataset, to about ``sqrt(n_batches / 10)``. Each shard has about
    ``steps_per_cycle`` batches, which bounds task memory and the drift between workers.
    """

    rate: float = 0.001
    batch_size: int = 128
    workers: int = WORKERS
    steps_per_cycle: int = STEPS_PER_CYCLE
    seed: int = SEED

    def fit(
        self,
        images: DataFrame,
        id_col: str,
        label: str,
        start: Tensors,
        pixels: str = "pixels",
    ) -> tuple[Tensors, list[tuple[int, float]]]:
        """Train on valid, labelled images. Return the network and each cycle's cumulative image count and mean loss."""
        n_images = images.count()
        shapes = get_shapes(start)
        if not n_images:
            return start, []
        n_cycles = math.ceil(
            n_images / (self.workers * self.steps_per_cycle * self.batch_size)
        )
        weights = flatten(start).astype(np.float32)
        spark = images.sparkSession
        n_processed = 0
        history = []
        totals = spark.createDataFrame(
            _to_slice_table(
                np.concatenate([[1, 0, 0], weights, 0 * weights, 0 * weights])
            )
        )
        with temporary_folder(spark, "dealt-images") as shard_dir, temporary_folder(
            spark, "network-state"
        ) as checkpoint_dir:
            shards = self._deal(
                images.select(id_col, label, pixels).toDF("id", "label", "pixels"),
                n_cycles,
                shard_dir,
            )
            for iteration, (cycle,) in enumerate(
                sorted(shards.select("cycle").distinct().collect())
            ):
                cycle_totals = self._cycle(
                    shards.filter(col("cycle") == cycle), shapes, totals
                )
                # Alternate between two checkpoint directories: each cycle reads one and overwrites the other.
                totals, (count, loss_sum, _) = _store(
                    cycle_totals, f"{checkpoint_dir}/{iteration % 2}"
                )
                n_processed, loss = (
                    n_processed + round(count.item()),
                    (loss_sum / count).item(),
                )
                history.append((n_processed, loss))
                log.info(
                    "Trained on %d of %d images: loss %.4f", n_processed, n_images, loss
                )
            state, _ = _average_worker_state(totals.toArrow())
        return unflatten(state[0].astype(np.float64), shapes), history

    def _deal(self, images: DataFrame, n_cycles: int, shard_dir: str) -> DataFrame:
        """Assign each image a hash-based sort key (``place``) and shard ID (``hand``), and write to Parquet.

        The output is partitioned by ``cycle`` so that each image is read only once.
        """
        id_hash = xxhash64(lit(self.seed), "id")
        shards = images.withColumns(
            {
                "place": id_hash,
                "hand": pmod(id_hash, lit(self.workers * n_cycles)).cast("int"),
            }
        )
        repartitioned = shards.repartitionById(
            self.workers * math.ceil(n_cycles / SHARDS_PER_WRITE), "hand"
        )
        repartitioned.withColumn(
            "cycle", expr(f"hand div {self.workers}")
        ).write.partitionBy("cycle").parquet(shard_dir)
        return images.sparkSession.read.parquet(shard_dir)

    def _cycle(self, shards: DataFrame, shapes: dict, totals: DataFrame) -> DataFrame:
        """Train for one cycle and sum the workers' (1, loss, step count, state) vectors, weighted by image count."""

        def train_shard(images: pa.Table, shared_state: pa.Table) -> pa.Table:
            if not images.num_rows:
                return shared_state[:0]
            images = images.sort_by("place")
            (weights, first_moment, second_moment), steps = _average_worker_state(
                shared_state
            )
            network = unflatten(weights, shapes)
            optimiser = Adam(self.rate, first_moment, second_moment, steps)
            loss_sum = 0.0
            for offset in range(0, images.num_rows, self.batch_size):
                batch = images.slice(offset, self.batch_size)
                loss, gradient = cross_entropy_gradient(
                    network, to_matrix(batch["pixels"]), batch["label"].to_numpy()
                )
                # Scale the gradient so every image has equal weight, including in the shard's final partial batch.
                optimiser.step(
                    weights, flatten(gradient) * (batch.num_rows / self.batch_size)
                )
                loss_sum += loss * batch.num_rows
            stats = [1, loss_sum / images.num_rows, optimiser.steps]
            weighted_state = images.num_rows * np.concatenate(
                [stats, weights, optimiser.momentum, optimiser.energy]
            )
            return _to_slice_table(weighted_state).add_column(
                0, "worker", shared_state["worker"]
            )

        def sum_slices(slices: pa.Table) -> pa.Table:
            total = to_matrix(slices.sort_by("worker")["amounts"]).sum(
                axis=0, dtype=np.float64, keepdims=True
            )
            return pa.table(
                {
                    "slice_no": slices["slice_no"][:1],
                    "amounts": from_matrix(total.astype(np.float32)),
                }
            )

        worker_images = shards.withColumn("worker", col("hand") % self.workers)
        replicated_state = totals.select(
            explode(sequence(lit(0), lit(self.workers - 1))).alias("worker"), "*"
        )
        images, shared_state = (
            df.repartitionById(self.workers, "worker").groupBy("worker")
            for df in (worker_images, replicated_state)
        )
        trained = images.cogroup(shared_state).applyInArrow(
            train_shard, f"worker int, {SLICE_SCHEMA}"
        )
        return (
            trained.repartition(self.workers, "slice_no")
            .groupBy("slice_no")
            .applyInArrow(sum_slices, SLICE_SCHEMA)
        )


def _to_slice_table(values: np.ndarray) -> pa.Table:
    stats, state = np.split(values.astype(np.float32), [NUM_STATS])
    slices = pa.array([stats, *np.array_split(state, SLICES)], pa.list_(pa.float32()))
    return pa.table({"slice_no": np.arange(len(slices)), "amounts": slices})


def _average_worker_state(totals: pa.Table) -> tuple[np.ndarray, int]:
    """Return the weights, Adam first and second moments, and step count, averaged across workers."""
    values = totals.sort_by("slice_no")["amounts"].combine_chunks().flatten().to_numpy()
    (_, _, steps), state = np.split(values / values[0], [NUM_STATS])
    return state.reshape(3, -1), round(steps.item())


def _store(totals: DataFrame, path: str) -> tuple[DataFrame, np.ndarray]:
    """Checkpoint a cycle's totals to Parquet. Return the reloaded DataFrame and the training statistics."""
    observation = Observation()
    stats = F.max(when(col("slice_no") == 0, col("amounts"))).alias("figures")
    totals.observe(observation, stats).write.option(
        "parquet.enable.dictionary", False
    ).parquet(path, mode="overwrite")
    return totals.sparkSession.read.schema(SLICE_SCHEMA).parquet(path), np.array(
        observation.get["figures"], np.float32
    )
