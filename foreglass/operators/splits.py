"""Deterministic, exact-size samples and train/test splits, independent of row order and partitioning."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    date_sub,
    lit,
    regexp_extract,
    substring,
    when,
)

from foreglass.functions.columns import seeded_hash
from foreglass.operators.joins import lookup_join
from foreglass.operators.ordered import add_chronological_index
from foreglass.runtime import materialise

SPLIT, TRAIN, TEST = "split_name", "train", "test"
SEED = 42
TEST_SHARE = Fraction(1, 5)

# The cutoff hash search resolves this many hex digits per pass, until few enough candidates remain to collect them.
DIGITS_PER_PASS = 3
MAX_COLLECTED_HASHES = 16**DIGITS_PER_PASS
HASH_DIGITS = 32
MAX_STRATA = 256


def is_train() -> Column:
    """Return a condition that matches rows in the training set."""
    return col(SPLIT) == TRAIN


def is_test() -> Column:
    """Return a condition that matches rows in the test set."""
    return col(SPLIT) == TEST


def split_name_expr(test_condition: Column) -> Column:
    """Return 'test' where ``test_condition`` is true and 'train' otherwise."""
    return when(test_condition, TEST).otherwise(TRAIN)


def floor_share(count: Column, fraction: Fraction) -> Column:
    """Compute ``floor(count * fraction)`` with integer arithmetic to avoid rounding error."""
    return call_function("div", count * fraction.numerator, lit(fraction.denominator))


def split_random(
    df: DataFrame, id_col: str, test_fraction: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: 'test' for the ``ceil(n * test_fraction)`` unique ids with the lowest seeded hash."""
    return split_stratified(
        df.withColumn("_all", lit(0)), id_col, "_all", test_fraction, seed
    ).drop("_all")


def split_stratified(
    df: DataFrame,
    id_col: str,
    label: str,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split like :func:`split_random`, stratified by the non-null ``label`` column.

    The input rows are neither sorted nor shuffled. One pass materialises their ids and labels, a few aggregations
    find the cutoff hash for each class, and each row is then assigned by comparing its hash with the cutoff.
    """
    labels_df = materialise(df.select(*dict.fromkeys([id_col, label])))
    row_hash = seeded_hash(seed, id_col)
    stratum_sizes = dict(
        labels_df.groupBy(label).count().limit(MAX_STRATA + 1).collect()
    )
    if len(stratum_sizes) > MAX_STRATA or None in stratum_sizes:
        raise ValueError(
            f"Cannot stratify by {label}: it must have no nulls and at most {MAX_STRATA} classes"
        )
    return df.withColumn(
        SPLIT,
        split_name_expr(
            _within_quota_condition(
                labels_df,
                row_hash,
                col(label),
                stratum_sizes,
                _allocate_quotas(stratum_sizes, test_fraction),
            )
        ),
    )


def _allocate_quotas(
    stratum_sizes: Mapping[object, int], fraction: Fraction
) -> dict[object, int]:
    """Allocate ``ceil(n * fraction)`` rows across strata by largest remainder, breaking ties by lowest label."""
    total = sum(stratum_sizes.values())
    sample_size = math.ceil(total * fraction)
    quotas = {
        stratum: sample_size * size // total for stratum, size in stratum_sizes.items()
    }
    by_remainder = sorted(
        stratum_sizes,
        key=lambda stratum: (-(sample_size * stratum_sizes[stratum] % total), stratum),
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _within_quota_condition(
    df: DataFrame,
    row_hash: Column,
    stratum: Column,
    stratum_sizes: Mapping[object, int],
    quotas: Mapping[object, int],
) -> Column:
    """Build a condition that matches the ``quotas[s]`` rows with the lowest ``row_hash`` in each stratum ``s``."""
    ranks = {label: quota for label, quota in quotas.items() if quota}
    if not ranks:
        return lit(False)
    cutoff_prefixes = dict.fromkeys(ranks, "")
    candidate_counts = {label: stratum_sizes[label] for label in ranks}

    def build_cutoff_expr() -> Column:
        return coalesce(
            *[
                when(stratum == label, prefix)
                for label, prefix in cutoff_prefixes.items()
            ]
        )

    prefix_length = 0
    while prefix_length < HASH_DIGITS:
        prefix_length = (
            HASH_DIGITS
            if max(candidate_counts.values()) <= MAX_COLLECTED_HASHES
            else prefix_length + DIGITS_PER_PASS
        )
        buckets = df.filter(row_hash.startswith(build_cutoff_expr())).groupBy(
            stratum.alias("stratum"),
            substring(row_hash, 1, prefix_length).alias("digits"),
        )
        resolved_strata = set()
        for label, prefix, count in sorted(
            zip(*buckets.count().toArrow().to_pydict().values())
        ):
            if label in resolved_strata:
                continue
            if count < ranks[label]:
                ranks[label] -= count
            else:
                cutoff_prefixes[label], candidate_counts[label] = prefix, count
                resolved_strata.add(label)
    return row_hash <= build_cutoff_expr()


def sample_exact(
    df: DataFrame, id_cols: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample the ``size`` rows with the lowest seeded hash of their unique id, adding a 0-based ``sample_no``.

    A top-k would send ``size`` rows from every partition to one task. Instead, one pass buckets the hashes by their
    first two significant digits to find a cutoff, so only slightly more than ``size`` rows need ranking.
    """
    hashed = df.withColumn("_hash", seeded_hash(seed, *id_cols))
    hash_prefix = regexp_extract("_hash", "^0*.?.?", 0)
    buckets = sorted(hashed.groupBy(hash_prefix).count().collect())
    cumulative_counts = zip(buckets, accumulate(count for _, count in buckets))
    cutoff = next(
        (prefix for (prefix, _), total in cumulative_counts if total >= size), "ff"
    )
    ranked = add_chronological_index(
        materialise(hashed.filter(hash_prefix <= cutoff)), [], ["_hash"], "sample_no"
    )
    return ranked.filter(col("sample_no") < size).drop("_hash")


def holdout_by_days(
    series: DataFrame, keys: Sequence[str], date_col: str, test_days: int
) -> DataFrame:
    """Hold out the last ``test_days`` days of each daily series as 'test', adding ``split_name`` and ``n_train``."""
    series_window = Window.partitionBy(*keys)
    with_split = series.withColumn(
        SPLIT,
        split_name_expr(
            col(date_col) > date_sub(F.max(date_col).over(series_window), test_days)
        ),
    )
    return with_split.withColumn("n_train", count_if(is_train()).over(series_window))


def split_by_time_fraction(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    label: str,
    train_fraction: Fraction = Fraction(3, 5),
    fallback_fraction: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Split each key's rows chronologically, adding ``split_name`` and the ``train_fraction`` used.

    ``index_col`` is the 1-based chronological row number within each key. A key whose test set would have no positive
    ``label`` is split at ``fallback_fraction`` instead.
    """
    n_rows = F.count("*")
    has_test_positive = F.max(when(col(label) == 1, col(index_col))) > floor_share(
        n_rows, train_fraction
    )
    cutoffs = df.groupBy(*keys).agg(
        when(has_test_positive, float(train_fraction))
        .otherwise(float(fallback_fraction))
        .alias("train_fraction"),
        when(has_test_positive, floor_share(n_rows, train_fraction))
        .otherwise(floor_share(n_rows, fallback_fraction))
        .alias("_cut"),
    )
    return (
        lookup_join(df, cutoffs, keys)
        .withColumn(SPLIT, split_name_expr(col(index_col) > col("_cut")))
        .drop("_cut")
    )
