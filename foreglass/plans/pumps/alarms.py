"""Threshold alarms on the raw readings of a single sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from foreglass.functions.risk import f1_score
from foreglass.operators.episodes import count_alarms_before_episodes
from foreglass.operators.rules import (
    is_rule_triggered,
    search_rules,
    rule_tiebreak_order,
)
from foreglass.operators.selection import (
    filter_status,
    melt_numbers,
    restore_column_names,
)
from foreglass.plans.pumps.logs import (
    LABEL_COLUMN,
    NORMAL,
    PUMP_KEYS,
    STATUS_COLUMN,
    PumpLog,
)
from foreglass.runtime import repartition_across_cores
from foreglass.sources.files import create_small_dataframe

WARNINGS_SCHEMA = (
    "pump_id bigint, episode_no bigint, start_ts timestamp_ntz, sensor string, pct_no int, direction string, "
    "n_before bigint, n_alarms bigint, lead_minutes double"
)


def evaluate_sensor_rules(pump_log: PumpLog) -> DataFrame:
    """Evaluate the cost of each sensor's threshold rules against failures in the next 24 hours."""
    sensor_values_df = melt_numbers(
        repartition_across_cores(pump_log.labelled, like=pump_log.readings),
        [LABEL_COLUMN],
        pump_log.sensors,
    )
    return restore_column_names(
        search_rules(sensor_values_df, ["column_no"], LABEL_COLUMN, "value"),
        pump_log.sensors,
        "sensor",
    )


def compute_warning_lead_times(pump_log: PumpLog) -> DataFrame:
    """Compute the alarm count and lead time per failure episode for the rule with the highest F1.

    Only pre-failure readings with a normal status are counted.
    """
    best_rule = (
        evaluate_sensor_rules(pump_log)
        .orderBy(f1_score().desc(), "sensor", *rule_tiebreak_order())
        .first()
    )
    if best_rule is None:
        return create_small_dataframe(
            pump_log.readings.sparkSession, [], WARNINGS_SCHEMA
        )
    is_alarm = is_rule_triggered(
        best_rule.sensor, best_rule.direction, best_rule.threshold
    )
    pre_failure_df = filter_status(pump_log.labelled, STATUS_COLUMN, NORMAL).filter(
        col(LABEL_COLUMN) == 1
    )
    warnings_df = count_alarms_before_episodes(
        pump_log.episodes(), pre_failure_df, PUMP_KEYS, "ts", is_alarm
    )
    rule_cols = [
        lit(best_rule[name]).alias(name) for name in ("sensor", "pct_no", "direction")
    ]
    return warnings_df.select(
        *PUMP_KEYS,
        "episode_no",
        "start_ts",
        *rule_cols,
        "n_before",
        "n_alarms",
        "lead_minutes",
    )
