"""Queries that run each streaming job to completion over a directory of tables and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreglass.plans.moderation import job as moderation
from foreglass.runtime import new_scratch_dir
from foreglass.sources.files import table_path
from foreglass.streaming import customers, episodes, posts, revenue, sensor_health
