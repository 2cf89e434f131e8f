"""DataFrame helpers shared by the corpus operators: row keys, salted joins and bounded sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from foreglass.functions.columns import ColumnOrName
from foreglass.operators.joins import can_broadcast

# One salt for each bit of a long.
N_SALTS = 64
MAX_ID = 2**63 - 1
DUPLICATE_BATCH_SIZE = 4096


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def id_sort_key(doc_id: ColumnOrName = "doc_id") -> Column:
    """Return a sort key for the id that orders nulls last."""
    return coalesce(doc_id, lit(MAX_ID))


def digest(text: ColumnOrName = "text") -> Column:
    """Return the SHA-256 digest of the text, truncated to 128 bits."""
    text_hash = substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, 16)
    # Make the column non-nullable: a nullable join key adds a null filter that would hash every text again.
    return coalesce(text_hash, lit(b""))


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join on ``doc_id`` and ``digest`` against a materialised table.

    The keys are counted first and broadcast if small enough, so no text is shuffled. Otherwise the join shuffles on
    both id and digest, which spreads a group of duplicates evenly across partitions.
    """
    keys = keys.select(col("doc_id").alias("id"), col("digest").alias("bits"))
    condition = docs["doc_id"].eqNullSafe(keys["id"]) & (
        digest(docs["text"]) == keys["bits"]
    )
    return docs.join(
        broadcast(keys) if can_broadcast(keys, keys.count()) else keys, condition, how
    )


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``repeat_no``, a zero-based index among identical rows, so they partition deterministically across retries.

    Identical rows are counted, then regenerated in small batches across many tasks. A window function would move
    them all to a single task.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("n_repeats"))
    batch_starts = sequence(lit(0), col("n_repeats") - 1, lit(DUPLICATE_BATCH_SIZE))
    batches = counts.withColumn("run_start", explode(batch_starts)).repartition(
        *df.columns, "run_start"
    )
    indices = sequence(
        "run_start", least(col("run_start") + DUPLICATE_BATCH_SIZE, "n_repeats") - 1
    )
    return batches.select(*df.columns, explode(indices).alias("repeat_no"))


def salt(*columns: ColumnOrName) -> Column:
    """Return a deterministic ``salt`` column in ``[0, N_SALTS)`` that spreads a group's rows across partitions."""
    return pmod(xxhash64(*columns), lit(N_SALTS)).cast("int").alias("salt")


def row_salt() -> Column:
    """Return a :func:`salt` that also spreads rows with duplicate or null ids.

    It is non-deterministic, so it must be materialised before use.
    """
    return salt(monotonically_increasing_id())


def salt_bitmask() -> Column:
    """Aggregate the salts present in a group into a bitmask named ``salts``."""
    return expr("bit_or(shiftleft(1L, salt))").alias("salts")


def replicate_per_salt(groups: DataFrame) -> DataFrame:
    """Replicate each group's row once per salt in ``salts``, for joining back to the rows on key and ``salt``.

    This spreads a hot key over 64 tasks, which adaptive query execution can split further. Single-row groups are
    not replicated.
    """
    used_salts = F.filter(
        sequence(lit(0), lit(N_SALTS - 1)), lambda bit: getbit("salts", bit) == 1
    )
    return groups.withColumn("salt", explode(used_salts)).drop("salts")


def sample_by_hash(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest 64-bit hash, adding the hash as ``draw``.

    To keep the sort small, rows are first filtered by a hash threshold estimated from the row count with a wide margin.
    """
    fraction = min((2 * limit + 100) / max(df.count(), 1), 1)
    threshold = math.ceil(fraction * 2**64) - 2**63 - 1
    return (
        df.withColumn("draw", hash_col)
        .filter(col("draw") <= threshold)
        .orderBy("draw")
        .limit(limit)
    )
