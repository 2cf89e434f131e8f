"""Skew-safe joins against lookup tables with one row per key. The list of join keys may be empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)

from foreglass.functions.columns import quoted
from foreglass.runtime import materialise

BROADCAST_BYTES_SETTING = "spark.foreglass.broadcastBytes"
BROADCAST_BYTES = 64 << 20
BYTES_PER_VALUE = 16

# Keys with more than HOT_KEY_ROWS rows are salted across tasks. MAX_HOT_KEYS caps the list collected to the driver.
HOT_KEY_ROWS_SETTING = "spark.foreglass.heavyKeyRows"
HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000


def can_broadcast(df: DataFrame, n_rows: int, array_values: int = 0) -> bool:
    """Return whether ``n_rows`` rows, each with ``array_values`` extra array elements, fit the broadcast limit.

    The size estimate includes the actual byte lengths of string and binary columns.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    estimated_bytes = n_rows * (len(df.columns) + array_values) * BYTES_PER_VALUE
    length_aggs = [
        F.sum(octet_length(quoted(name)))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    if length_aggs and estimated_bytes <= max_bytes:
        estimated_bytes += sum(length or 0 for length in df.agg(*length_aggs).first())
    return estimated_bytes <= max_bytes


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
    array_values: int = 0,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, avoiding skew from hot keys.

    The lookup table is counted, unless ``n_rows`` is given, and broadcast if it is small enough. Otherwise hot keys in
    ``df`` are salted in proportion to their row counts, and only their lookup rows are replicated.
    With no join keys, the single lookup row is attached to every row.
    """
    if not on:
        return (
            df.withColumn("_row", lookup_df.select(struct("*")).scalar())
            .select("*", "_row.*")
            .drop("_row")
        )
    if n_rows is None:
        lookup_df = materialise(lookup_df)
        n_rows = lookup_df.count()
    if can_broadcast(lookup_df, n_rows, array_values):
        return _null_safe_join(df, broadcast(lookup_df), on, how)
    return _salted_join(df, lookup_df, on, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    rows_per_salt = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
    )
    salt_counts = (
        df.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    hot_keys_arrow = salt_counts.orderBy(desc("_salts")).limit(MAX_HOT_KEYS).toArrow()
    if not hot_keys_arrow.num_rows:
        return _null_safe_join(df, lookup_df, keys, how)
    hot_keys = broadcast(
        df.sparkSession.createDataFrame(hot_keys_arrow, salt_counts.schema)
    )
    n_salts = coalesce("_salts", lit(1))
    # Unlike a random salt, the partition ID is safe under task retries: a recomputed partition holds the same rows.
    salted = _null_safe_join(df, hot_keys, keys, "left").withColumn(
        "_salt", spark_partition_id() % n_salts
    )
    replicated = _null_safe_join(lookup_df, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return _null_safe_join(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def join_on_keys(keys: Sequence[str], df: DataFrame, *others: DataFrame) -> DataFrame:
    """Left join each of ``others`` to ``df``. Every input must have one row per key."""
    for other in others:
        df = (
            _null_safe_join(df, other, keys, "left")
            if keys
            else lookup_join(df, other, keys)
        )
    return df


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    key_aliases = {key: f"_twin{index}" for index, key in enumerate(keys)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
