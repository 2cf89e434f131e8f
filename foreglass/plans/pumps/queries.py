"""Pump queries over the ``pump_readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreglass.operators import episodes, profiling, quantiles
from foreglass.plans.pumps import alarms
from foreglass.plans.pumps.logs import LABEL_COLUMN, PUMP_KEYS, STATUS_COLUMN, PumpLog
from foreglass.runtime import new_scratch_dir, repartition_across_cores
from foreglass.sources.files import read_table, table_path

TABLE = "pump_readings"


def _load_pump_log(spark: SparkSession, data_dir: str) -> PumpLog:
    return PumpLog(read_table(spark, data_dir, TABLE))


def _get_job_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    return table_path(data_dir, TABLE), new_scratch_dir(spark, name)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each pump's sensor and status columns and assign severity tiers."""
    log = _load_pump_log(spark, data_dir)
    return profiling.null_profile(
        log.readings, PUMP_KEYS, [*log.sensors, STATUS_COLUMN]
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine status's share of all readings and whether it is rare enough to need class weights."""
    return profiling.class_distribution(
        _load_pump_log(spark, data_dir).readings, STATUS_COLUMN, of_all_rows=True
    )


def sensor_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per pump and sensor, whether cleaning drops the sensor and how many values it imputes otherwise."""
    return _load_pump_log(spark, data_dir).treatments()


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pump's runs of consecutive abnormal readings."""
    return _load_pump_log(spark, data_dir).episodes()


def pump_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage count and downtime in minutes for each pump with at least one failure."""
    return episodes.compute_downtime(
        _load_pump_log(spark, data_dir).episodes(), PUMP_KEYS
    )


def horizon_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with whether its pump is failing or will fail within 24 hours."""
    return (
        _load_pump_log(spark, data_dir)
        .timeline()
        .select(*PUMP_KEYS, "row_no", "ts", "run_no", LABEL_COLUMN)
    )


def percentile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 1 to 99 for each sensor as candidate alarm thresholds."""
    log = _load_pump_log(spark, data_dir)
    return quantiles.percentile_grid(
        repartition_across_cores(log.readings), log.sensors
    ).withColumnRenamed("column_name", "sensor")


def approx_percentile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each sensor in one pass, with a relative rank error of at most 0.001."""
    log = _load_pump_log(spark, data_dir)
    grid = quantiles.approx_percentile_grid(
        repartition_across_cores(log.readings), log.sensors
    )
    return grid.withColumnRenamed("column_name", "sensor")


def sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per pump and sensor using the interquartile range (IQR) rule."""
    log = _load_pump_log(spark, data_dir)
    return quantiles.column_outliers(
        repartition_across_cores(log.readings), PUMP_KEYS, log.sensors
    ).withColumnRenamed("column_name", "sensor")


def rule_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the cost of 198 threshold alarm rules per sensor."""
    return alarms.evaluate_sensor_rules(_load_pump_log(spark, data_dir))


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warning lead time of the best single-sensor alarm for each failure."""
    return alarms.compute_warning_lead_times(_load_pump_log(spark, data_dir))
