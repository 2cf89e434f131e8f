"""CSV and Parquet readers and writers."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from foreglass.functions.columns import checksum, quoted
from foreglass.functions.numeric import nan_to_null
from foreglass.runtime import new_scratch_dir, temporary_folder
from foreglass.sources.csv_records import (
    infer_in_splits,
    should_read_in_splits,
    read_in_splits,
)
from foreglass.sources.filesystem import require_exists

log = logging.getLogger(__name__)

# Comma-separated UTF-8 with a header row. Quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Spark's default name for a first column with a blank header.
UNNAMED_COLUMN = "_c0"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_parquet(path: str) -> bool:
    """Return whether the file or directory name ends in ``.parquet``. Other inputs are CSV with a header."""
    return path.rstrip("/").endswith(".parquet")


def read_input(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read a job input from Parquet or CSV with a header. It must exist and contain the declared columns."""
    if not is_parquet(path):
        return read_csv(spark, path, schema, multiline)
    return read_parquet(spark, path, schema)


def compute_input_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a checksum of an input's file paths, sizes and modification times, for change detection."""
    require_exists(spark, path)
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files.agg(checksum("path", "length", "modificationTime")).first()[0]


def read_input_columns(spark: SparkSession, path: str) -> list[str]:
    """Return an input's column names, read from one of its files."""
    require_exists(spark, path)
    return (
        spark.read.parquet(path)
        if is_parquet(path)
        else spark.read.options(**CSV_DIALECT).csv(path)
    ).columns


@contextmanager
def ingested(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> Iterator[DataFrame]:
    """Read like :func:`read_input`, for repeated scans. CSV is parsed once and staged until the context exits."""
    with temporary_folder(spark, "ingested") as staging_dir:
        yield (
            read_parquet(spark, path, schema)
            if is_parquet(path)
            else read_csv(spark, path, schema, multiline, staging_dir)
        )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files, validating that they exist and contain the declared columns."""
    require_exists(spark, path)
    df = spark.read.parquet(path)
    _require_columns(path, df.columns, StructType.fromDDL(schema))
    return df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multiline: bool = False,
    staging_dir: str | None = None,
) -> DataFrame:
    """Read CSV with a header, using the declared schema or inferring one if none is given.

    Columns are matched by name, and undeclared columns are kept as strings. A type mismatch fails the read.
    If both ``schema`` and a new ``staging_dir`` are given, rows are parsed once, staged there and read back.

    ``multiline`` allows quoted fields to span lines. Reading and schema inference still run in parallel for large
    files, using a staged copy that defaults to the shared scratch directory.
    """
    require_exists(spark, path)
    reader = spark.read.options(**CSV_DIALECT, multiLine=multiline, mode="FAILFAST")
    use_splits = multiline and should_read_in_splits(spark, path)
    if schema is None and use_splits:
        return infer_in_splits(
            spark,
            path,
            reader.csv(path).columns,
            CSV_DIALECT,
            staging_dir or new_scratch_dir(spark, "csv"),
        )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    declared = StructType.fromDDL(schema)
    header = reader.csv(path).columns
    _require_columns(path, header, declared)
    fields = [
        declared[name] if name in declared.names else StructField(name, StringType())
        for name in header
    ]
    if use_splits:
        return read_in_splits(
            spark,
            path,
            StructType(fields),
            CSV_DIALECT,
            staging_dir or new_scratch_dir(spark, "csv"),
        )
    df = reader.csv(
        path, schema=StructType(fields), enforceSchema=UNNAMED_COLUMN in header
    )
    if staging_dir is None:
        return df
    df.write.parquet(staging_dir, compression="zstd")
    return spark.read.schema(df.schema).parquet(staging_dir)


def _require_columns(
    path: str, actual_columns: Sequence[str], declared: StructType
) -> None:
    missing_columns = [name for name in declared.names if name not in actual_columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, overwriting existing output. Nulls, NaNs and empty strings become empty fields."""
    float_cols = {
        name: nan_to_null(quoted(name)).cast(dtype)
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    writer = df.withColumns(float_cols).write.options(
        **CSV_DIALECT, timestampNTZFormat=CSV_TIME_FORMAT
    )
    writer.csv(path, mode="overwrite", emptyValue="")


def log_table_shape(df: DataFrame, name: str) -> tuple[int, int]:
    """Log and return a table's row and column counts."""
    shape = df.count(), len(df.columns)
    log.info("%s: %d rows, %d columns", name, *shape)
    return shape


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side values, such as model parameters."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
