"""Audit, label and clean the raw sensor log of a pump fleet. Duplicate rows are never removed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, size, transform, when

from foreglass.functions.columns import quoted
from foreglass.operators import profiling
from foreglass.operators.episodes import (
    IN_EPISODE,
    add_episode_labels,
    find_failure_episodes,
    add_horizon_label,
)
from foreglass.operators.joins import lookup_join, join_on_keys
from foreglass.operators.ordered import OrderedRows
from foreglass.operators.rolling import MARGIN_COLUMNS
from foreglass.operators.selection import nans_to_nulls, select_by_prefix
from foreglass.runtime import materialise
from foreglass.sources.schemas import SENSOR_PREFIX

PUMP_KEYS = ("pump_id",)
TIME_ORDER = ("ts", "reading_id")
STATUS_COLUMN = "machine_status"
NORMAL = "NORMAL"
BROKEN = "BROKEN"
RECOVERING = "RECOVERING"
LABEL_COLUMN = "failure_in_24h"

# 1-based row number per pump, counting only rows with a non-null status. Only those rows are used for training.
EXAMPLE_NO = "example_no"


def has_status(status: str) -> Column:
    """Return whether the machine status equals ``status``. The result is never null."""
    return col(STATUS_COLUMN).eqNullSafe(status)


def is_failing() -> Column:
    """Return whether the status is anything other than NORMAL. A null status counts as a failure."""
    return ~has_status(NORMAL)


def episode_flag_columns() -> dict[str, Column]:
    """Return the episode flag conditions, keyed by output column name."""
    return {"has_broken": has_status(BROKEN), "has_recovering": has_status(RECOVERING)}


class PumpLog:
    """DataFrames derived from one raw sensor log. Shared intermediate results are cached."""

    labels: tuple[str, ...] = (LABEL_COLUMN,)

    def __init__(self, readings: DataFrame):
        self.readings = readings
        self.sensors = select_by_prefix(readings, SENSOR_PREFIX)

    def episodes(self) -> DataFrame:
        """Return each pump's failure episodes (runs of consecutive failing rows)."""
        statuses = self.readings.select(*PUMP_KEYS, *TIME_ORDER, STATUS_COLUMN)
        return find_failure_episodes(
            statuses, PUMP_KEYS, TIME_ORDER, is_failing(), **episode_flag_columns()
        )

    def audit(self) -> DataFrame:
        """Report duplicates, missing minutes, status counts, sparse sensors and any exported index column per pump."""
        known_statuses = {
            "n_normal": NORMAL,
            "n_broken": BROKEN,
            "n_recovering": RECOVERING,
        }
        status_counts = {
            name: F.sum(when(has_status(status), col("n_rows")).otherwise(0))
            for name, status in known_statuses.items()
        }
        min_status_count = F.min(when(col(STATUS_COLUMN).isNotNull(), col("n_rows")))
        status_summary = (
            profiling.duplicate_count(
                self.readings, [*PUMP_KEYS, STATUS_COLUMN], identity=["reading_id"]
            )
            .groupBy(*PUMP_KEYS)
            .agg(
                F.sum("n_repeats").alias("n_repeats"),
                *[count.alias(name) for name, count in status_counts.items()],
                (F.sum("n_rows") - sum(status_counts.values())).alias("n_other"),
                coalesce(
                    min_status_count / F.sum("n_rows") < profiling.RARE_SHARE,
                    lit(False),
                ).alias("imbalanced"),
            )
        )
        agg_exprs = *profiling.missing_aggregates(
            self.readings, self.sensors
        ), *profiling.continuity_gap("ts")

        def count_sensors_in_tier(tier: str) -> Column:
            return size(
                F.filter(
                    "missing",
                    lambda count: profiling.missing_tier(count, col("n_rows")) == tier,
                )
            )

        return join_on_keys(
            PUMP_KEYS, self.readings.groupBy(*PUMP_KEYS).agg(*agg_exprs), status_summary
        ).select(
            *PUMP_KEYS,
            "n_rows",
            "n_repeats",
            "expected_rows",
            "gap",
            *status_counts,
            "n_other",
            "imbalanced",
            *[
                count_sensors_in_tier(tier).alias(f"n_{tier}")
                for tier in ("drop", "high", "low")
            ],
            lit(bool(profiling.find_exported_index_columns(self.readings))).alias(
                "has_stray_index"
            ),
        )

    @cached_property
    def _missing(self) -> DataFrame:
        return materialise(
            profiling.missing_counts(self.readings, PUMP_KEYS, self.sensors)
        )

    def treatments(self) -> DataFrame:
        """Return the cleaning action per pump and sensor: ``is_dropped``, or the imputed value count ``n_filled``."""
        return profiling.profile_from_counts(
            self._missing, PUMP_KEYS, self.sensors
        ).selectExpr(
            *PUMP_KEYS,
            "column_name AS sensor",
            "tier = 'drop' AS is_dropped",
            "if(tier = 'drop', 0, n_missing) AS n_filled",
        )

    @cached_property
    def kept_sensors(self) -> list[str]:
        """Sensor columns retained for at least one pump."""
        retained = {
            row.sensor
            for row in self.treatments()
            .filter("NOT is_dropped")
            .select("sensor")
            .distinct()
            .collect()
        }
        return [sensor for sensor in self.sensors if sensor in retained]

    @cached_property
    def labelled(self) -> DataFrame:
        """Raw readings labelled with whether the pump fails within 24 hours."""
        return add_horizon_label(
            self.readings, PUMP_KEYS, "ts", is_failing(), LABEL_COLUMN
        )

    def timeline(self) -> DataFrame:
        """Return each row's status and label with its ``row_no``, ``run_no`` and ``example_no``."""
        df = self.labelled.select(
            *PUMP_KEYS,
            *TIME_ORDER,
            STATUS_COLUMN,
            LABEL_COLUMN,
            is_failing().alias("is_failing"),
        )
        return _add_row_numbers(df).with_run_numbers("run_no", "is_failing").rows

    def cleaned(self) -> DataFrame:
        """Return the readings with row numbers and the retained sensors, with missing values imputed.

        A sensor dropped for a pump is null for that pump. The job fails if any other sensor value is still null.
        """
        return self._checked(self._filled(self.readings).rows)

    def cleaned_blocks(self) -> DataFrame:
        """Return :meth:`cleaned` with labels and block margins, storing each block sorted within one partition."""
        return (
            self._filled(self.labelled, *self.labels)
            .with_block_margins(*MARGIN_COLUMNS)
            .stored_rows(self._checked)
        )

    def learnable(self, df: DataFrame) -> DataFrame:
        """Filter labelled, numbered rows to those usable for training and add ``is_normal``."""
        return filter_training_examples(df).withColumn(
            "is_normal", has_status(NORMAL).cast("int")
        )

    def _filled(self, df: DataFrame, *extra_columns: str) -> OrderedRows:
        def exceeds_drop_threshold(n_missing: Column) -> Column:
            return profiling.exceeds_percent(
                n_missing, col("n_rows"), profiling.DROP_ABOVE
            )

        sensor_columns = self.kept_sensors
        sensor_df = nans_to_nulls(
            df.select(
                *PUMP_KEYS, *TIME_ORDER, *sensor_columns, STATUS_COLUMN, *extra_columns
            ),
            sensor_columns,
        )
        drop_flags = self._missing.select(
            *PUMP_KEYS, transform("missing", exceeds_drop_threshold).alias("_dead")
        )
        flagged_df = lookup_join(
            sensor_df,
            drop_flags,
            PUMP_KEYS,
            n_rows=drop_flags.count(),
            array_values=len(self.sensors),
        )
        return _add_row_numbers(flagged_df).with_gaps_filled(sensor_columns)

    def _checked(self, imputed_df: DataFrame) -> DataFrame:
        validated_columns = {
            sensor: expr(
                f"if(_dead[{self.sensors.index(sensor)}], NULL, "
                f"coalesce({quoted(sensor)}, raise_error('A kept sensor still has a gap after filling')))"
            )
            for sensor in self.kept_sensors
        }
        return imputed_df.withColumns(validated_columns).drop("_dead")


class EpisodeLabelledPumpLog(PumpLog):
    """A log labelled from a separate failure episode table. Status is optional and all rows are usable for training."""

    labels = (IN_EPISODE, LABEL_COLUMN)

    def __init__(self, readings: DataFrame, episodes: DataFrame):
        if STATUS_COLUMN not in readings.columns:
            readings = readings.withColumn(STATUS_COLUMN, lit(None).cast("string"))
        super().__init__(readings)
        self._episodes = episodes

    def episodes(self) -> DataFrame:
        """Return the supplied episodes unchanged."""
        return self._episodes

    @cached_property
    def labelled(self) -> DataFrame:
        """Raw readings with two labels: during an episode, and during or up to 24 hours before one."""
        return add_episode_labels(
            self.readings, PUMP_KEYS, "ts", self._episodes, LABEL_COLUMN
        )

    def learnable(self, df: DataFrame) -> DataFrame:
        """Return all rows, with ``example_no`` set to the 1-based row number."""
        return df.withColumn(EXAMPLE_NO, col("row_no") + 1)


def _add_row_numbers(df: DataFrame) -> OrderedRows:
    flagged_df = df.withColumn(EXAMPLE_NO, col(STATUS_COLUMN).isNotNull().cast("int"))
    return (
        OrderedRows.of(flagged_df, PUMP_KEYS, TIME_ORDER)
        .with_index("row_no")
        .with_running_sums(example_no=EXAMPLE_NO)
    )


def filter_training_examples(labelled_df: DataFrame) -> DataFrame:
    """Drop rows with a null status. They have already contributed to the windows and labels of the other rows."""
    return labelled_df.filter(col(STATUS_COLUMN).isNotNull())
