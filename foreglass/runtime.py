"""Utilities for checkpointing, scratch storage, partitioning and concurrent Spark actions."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from foreglass.sources.filesystem import resolve_hadoop_path

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_DIR_ENV_VAR = "FOREGLASS_LOCAL_CHECKPOINT_DIR"

T = TypeVar("T")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A cluster must name one. A single-machine session without the setting uses the folder that the environment
    variable ``FOREGLASS_LOCAL_CHECKPOINT_DIR`` names, or else one in its warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        normalised_path = configured_dir.split(":/", 1)[-1].strip("/")
        if current_dir is None or f"/{normalised_path}/" not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can read and write"
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        sc.setCheckpointDir(os.environ.get(LOCAL_CHECKPOINT_DIR_ENV_VAR, default_dir))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as Parquet, which is smaller than a checkpoint and allows column pruning downstream."""
    return _write_and_read(df, new_scratch_dir(df.sparkSession, name))


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_dir` and delete it recursively on exit."""
    temp_dir = new_scratch_dir(spark, name)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(
    spark: SparkSession, name: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialise_as_parquet` whose tables are deleted on exit."""
    with temporary_folder(spark, name) as temp_dir:
        yield lambda df: _write_and_read(df, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a temporary checkpoint directory within the block and delete it on exit, even if the block fails.

    Checkpoints and materialised tables created in the block are deleted too, so write results elsewhere before
    exiting. The scope is application-wide: wrap a whole job in it, and do not use it while other work is running.
    """
    sc = spark.sparkContext
    checkpoint_root = get_checkpoint_dir(spark).rsplit("/", 1)[0]
    with temporary_folder(spark, "job") as temp_dir:
        sc.setCheckpointDir(temp_dir)
        try:
            yield
        finally:
            sc.setCheckpointDir(checkpoint_root)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the block and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, so that a scan can use them without affecting concurrent work."""
    session = spark.newSession()
    base_settings = session.conf.getAll
    parent_overrides = {
        name: value
        for name, value in spark.conf.getAll.items()
        if base_settings.get(name) != value
    }
    # A builder can give a running session settings that ``conf.set`` rejects, such as the checkpoint directory.
    conf = session._jsparkSession.sessionState().conf()
    for name, value in {**parent_overrides, **settings}.items():
        conf.setConfString(name, value)
    return session


def get_core_count(spark: SparkSession) -> int:
    """Return the default parallelism, taken as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def choose_task_count(
    spark: SparkSession, n_rows: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return the task count for one pass of an iterative fit: one per core, subject to the per-task row limits."""
    return max(
        min(get_core_count(spark), math.ceil(n_rows / min_rows_per_task)),
        math.ceil(n_rows / max_rows_per_task),
    )


def repartition_across_cores(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small or unsplittable input across all cores before expensive per-row work.

    An input that already has more partitions than cores is not shuffled. If ``df`` is more than a filtered scan,
    pass a scan with the same partitioning as ``like``, because inspecting ``df`` itself would trigger its shuffles.
    """
    cores = get_core_count(df.sparkSession)
    scan = df if like is None else like
    return df if scan.rdd.getNumPartitions() > cores else df.repartition(cores)


def partition_for_fitting(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition bounded series by key for model fitting. A second call in the same plan adds no shuffle.

    Fitting is compute-intensive but uses little data. An explicit partition count stops adaptive query execution
    (AQE), which sizes partitions by bytes, from coalescing them into a few tasks.
    """
    spark = df.sparkSession
    n_partitions = 2 * max(
        get_core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(n_partitions, *keys) if keys else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]
