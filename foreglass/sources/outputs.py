"""Output storage for batch jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foreglass.runtime import run_concurrently
from foreglass.sources.files import read_csv, table_path, write_csv
from foreglass.sources.filesystem import require_exists

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 25


@dataclass(frozen=True)
class OutputStore:
    """Named outputs stored under one directory.

    Each write overwrites the output of that name, so rerunning an interrupted job leaves one complete copy of each.
    Writes return a DataFrame backed by the written files, so downstream steps avoid recomputation.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the output directory."""
        return f"{self.folder.rstrip('/')}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``name.parquet``."""
        path = table_path(self.folder, name)
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def tables(self, **dataframes: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark,
            [partial(self.table, name, df) for name, df in dataframes.items()],
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and log its first rows."""
        stored_df = self.table(name, df)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                name,
                stored_df.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False),
            )
        return stored_df

    def reports(self, **dataframes: DataFrame) -> list[DataFrame]:
        """Write independent reports concurrently."""
        return run_concurrently(
            self.spark,
            [partial(self.report, name, df) for name, df in dataframes.items()],
        )

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``name.csv``, a directory of CSV files with headers."""
        path = self.path(f"{name}.csv")
        write_csv(df, path)
        return read_csv(
            self.spark, path, df.schema.toNullable().toDDL(), multiline=True
        )

    def read(self, name: str) -> DataFrame:
        """Read a table written by an earlier step."""
        path = table_path(self.folder, name)
        require_exists(self.spark, path)
        return self.spark.read.parquet(path)
