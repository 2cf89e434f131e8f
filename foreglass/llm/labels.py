"""Label deduplication and document sampling for the classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from foreglass.llm.tables import select_id_and_text, sample_by_hash


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids and labels other than 0 or 1. Conflicts resolve to 1."""
    labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).try_cast("int").alias("label"),
    )
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sample labelled documents within row and byte limits, returning ``draw``, ``label`` and the full ``text``.

    Documents are selected in id hash order until a limit is reached, so the sample is independent of partitioning.
    A document larger than ``max_bytes`` is skipped. If an id has several texts, the one that sorts first is used.
    """
    sampled_labels = sample_by_hash(
        deduplicate_labels(labels, label_col), xxhash64("doc_id"), max_rows
    )
    texts = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    sample = store(
        texts.groupBy("draw", "label").agg(make_valid_utf8(F.min("text")).alias("text"))
    )
    sizes = (
        sample.select("draw", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    hashes = sizes["draw"].to_numpy()
    sizes = sizes["size"].to_numpy()
    over_limit = hashes[np.cumsum(np.where(sizes <= max_bytes, sizes, 0)) > max_bytes]
    sample = sample.filter(octet_length("text") <= max_bytes)
    return (
        sample.filter(col("draw") < int(over_limit[0])) if len(over_limit) else sample
    )
