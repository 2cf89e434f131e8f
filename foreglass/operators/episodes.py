"""Detect and label failure episodes and their pre-failure windows without joining every row to every episode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from foreglass.functions.columns import quoted
from foreglass.functions.temporal import (
    microsecond,
    minutes,
    period_index,
    seconds_between,
)
from foreglass.operators.intervals import END, START, disjoint_pieces, within_intervals
from foreglass.operators.joins import lookup_join
from foreglass.operators.ordered import OrderedRows, add_run_ids
from foreglass.runtime import materialise

HORIZON_MINUTES = 1440
IN_EPISODE = "in_episode"
MICROSECONDS_PER_MINUTE = 60_000_000


def add_horizon_label(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    failing: Column,
    label: str,
    horizon_minutes: int = HORIZON_MINUTES,
) -> DataFrame:
    """Add a ``label`` column: 1 if the row's key fails at its timestamp or within the following horizon, else 0.

    Timestamps are bucketed into horizon-length periods, so a label depends only on the last failure in the row's
    period and the first in the next. Both are joined from a small lookup table, which avoids sorting the input.
    """
    bucketed = df.withColumn("_period", period_index(ts_col, horizon_minutes))
    failures = (
        bucketed.filter(failing)
        .groupBy(*keys, "_period")
        .agg(F.min(ts_col).alias("first"), F.max(ts_col).alias("last"))
    )
    stack_expr = expr("stack(2, _period, last, NULL, _period - 1, NULL, first)").alias(
        "_period", "last", "first"
    )
    failure_lookup = (
        failures.select(*keys, stack_expr)
        .groupBy(*keys, "_period")
        .agg(
            F.max("last").alias("_last_of_own"), F.min("first").alias("_first_of_next")
        )
    )
    row_ts = col(ts_col)
    at_risk = (col("_last_of_own") >= row_ts) | (
        col("_first_of_next") <= row_ts + minutes(horizon_minutes)
    )
    joined = lookup_join(bucketed, failure_lookup, [*keys, "_period"], "left")
    return joined.select(
        *map(quoted, df.columns), when(at_risk, 1).otherwise(0).alias(label)
    )


def add_episode_labels(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    episodes: DataFrame,
    label: str,
    horizon_minutes: int = HORIZON_MINUTES,
) -> DataFrame:
    """Like :func:`add_horizon_label`, but using episodes with ``start_ts`` and ``end_ts``, such as a maintenance log.

    Also adds ``in_episode``, which is 1 for rows inside any episode of their key. Episodes may be overlapping, nested,
    duplicated or of any duration. An episode without a valid end still labels the horizon before its start.
    """
    horizons = episodes.withColumns(
        {START: col(START) - minutes(horizon_minutes), END: col(START) - microsecond()}
    )
    flagged = within_intervals(
        df, keys, ts_col, **{IN_EPISODE: episodes, label: horizons}
    )
    return flagged.withColumn(label, greatest(IN_EPISODE, label))


def compute_downtime(episodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_outages`` and ``down_minutes`` per key, merging overlapping episodes to avoid double counting."""
    duration = col("last") - col("first") + when(col("opens"), 0).otherwise(1)
    aggs = count_if("opens").alias("n_outages"), (
        F.sum(duration) / MICROSECONDS_PER_MINUTE
    ).alias("down_minutes")
    return disjoint_pieces(episodes, keys).groupBy(*keys).agg(*aggs)


def find_failure_episodes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    failing: Column,
    **failure_types: Column,
) -> DataFrame:
    """Return one row per run of consecutive failing rows, with ``episode_no``, ``start_ts``, ``end_ts`` and ``n_rows``.

    The first ``order_by`` column must be the timestamp, and ``failing`` must not be null. Episode numbering also counts
    healthy runs. Each entry in ``failure_types`` adds a column that is true if any row in the episode matches it.
    """
    runs = add_run_ids(
        df.withColumn("_failing", failing), keys, order_by, "_failing", "episode_no"
    )
    return (
        runs.filter("_failing")
        .groupBy(*keys, "episode_no")
        .agg(
            F.min(order_by[0]).alias("start_ts"),
            F.max(order_by[0]).alias("end_ts"),
            count("*").alias("n_rows"),
            *[
                bool_or(condition).alias(name)
                for name, condition in failure_types.items()
            ],
        )
    )


def count_alarms_before_episodes(
    episodes: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    is_alarm: Column,
    horizon_minutes: int = HORIZON_MINUTES,
) -> DataFrame:
    """Count the readings and alarms in the horizon before each episode starts.

    Returns ``keys``, ``episode_no``, ``start_ts``, ``n_before``, ``n_alarms`` and ``lead_minutes``, the time from the
    earliest alarm to the episode start. Two boundary rows per episode are unioned with the readings, and counts are
    the differences between running sums at those rows, so overlapping horizons cause no row fan-out.
    """
    counts = readings.groupBy(*keys, col(ts_col).alias("_at")).agg(
        count("*").alias("_rows"), count_if(is_alarm).alias("_alarms")
    )
    counts = counts.withColumns(
        {"_is_reading": lit(True), "_alarm_at": expr("if(_alarms > 0, _at, NULL)")}
    )
    start = col("start_ts")
    boundaries = episodes.select(
        *keys,
        "episode_no",
        start,
        lit(False).alias("_is_reading"),
        explode(array(start - minutes(horizon_minutes), start)).alias("_at"),
    )
    timeline = materialise(counts.unionByName(boundaries, allowMissingColumns=True))
    boundary_totals = (
        OrderedRows.of(timeline, keys, ["_at", "_is_reading"])
        .with_running_sums(_rows_so_far="_rows", _alarms_so_far="_alarms")
        .with_next_value("_next_alarm", "_alarm_at")
        .rows.filter("NOT _is_reading")
    )
    first_alarm = F.min("_next_alarm")
    return boundary_totals.groupBy(*keys, "episode_no", "start_ts").agg(
        (F.max("_rows_so_far") - F.min("_rows_so_far")).alias("n_before"),
        (F.max("_alarms_so_far") - F.min("_alarms_so_far")).alias("n_alarms"),
        when(first_alarm < start, seconds_between(first_alarm, start) / 60).alias(
            "lead_minutes"
        ),
    )
