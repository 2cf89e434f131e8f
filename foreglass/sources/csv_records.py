"""Parallel reader for large CSV files with multiline quoted fields.

Spark reads such a file in a single task, because a task starting mid-file cannot tell whether it is inside quotes.
This module resolves the quote state in a first pass. Each line preserves, toggles or resets the state, much like a
running quote parity, except that a quote in the middle of a field is a literal. A second pass assembles lines into
records within each split. Only a split's first and last records, which may be partial, are shuffled and reassembled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    count_distinct,
    count_if,
    from_csv,
    inline,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from foreglass.runtime import cached, get_core_count, clone_session

# Patterns for quoted content, a complete field, and a line whose last field has an unclosed quote.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
UNCLOSED_QUOTE_PATTERN = rf'(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}'

TRANSITIONS_SCHEMA = "file long, start long, from_outside boolean, from_inside boolean, has_return boolean"
FRAGMENTS_SCHEMA = "file long, start long, edge_no int, opens boolean, text binary"

FileSplit = tuple[int, int]


def should_read_in_splits(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds twice the split size Spark would use if the files were splittable.

    Partitioned directories are left to Spark's built-in reader.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    files = spark.read.format("binaryFile").load(path)
    max_file_bytes, total_bytes = (
        files.agg(F.max("length"), F.sum("length")).fillna(0).first()
    )
    bytes_per_core = max(
        total_bytes / get_core_count(spark), sql_conf.filesOpenCostInBytes()
    )
    return files.columns[-1] == "content" and max_file_bytes > 2 * min(
        bytes_per_core, sql_conf.filesMaxPartitionBytes()
    )


def read_in_splits(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Mapping[str, str],
    staging_dir: str,
) -> DataFrame:
    """Read CSV files with headers in parallel, returning the same rows as Spark's ``multiLine`` reader.

    Rows are parsed once and staged in ``staging_dir``. Line endings are LF, or CRLF if a file's first line uses CRLF.
    Blank lines between records are skipped. A type mismatch or inconsistent headers fail the read.
    """
    row = _parse_record(col("text").cast("string"), schema, dialect)
    return (
        _materialise_records(spark, path, row, len(schema), dialect, staging_dir)
        .select("row.*")
        .toDF(*schema.names)
    )


def infer_in_splits(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    dialect: Mapping[str, str],
    staging_dir: str,
) -> DataFrame:
    """Read like :func:`read_in_splits`, but stage the records as text and infer the schema from all of them."""
    records = _materialise_records(
        spark, path, col("text").cast("string"), len(column_names), dialect, staging_dir
    )
    # The Python reader only accepts records as an RDD, which would send every record through a Python worker.
    java_dataset = getattr(records._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = spark.read.options(**dialect).options(header=False, inferSchema=True)
    data_types = [
        field.dataType
        for field in DataFrame(reader._jreader.csv(java_dataset), spark).schema
    ]
    schema = StructType(
        list(map(StructField, column_names, chain(data_types, repeat(StringType()))))
    )
    return records.select(
        inline(array(_parse_record(col("row"), schema, dialect)))
    ).toDF(*column_names)


def _parse_record(
    record: Column, schema: StructType, dialect: Mapping[str, str]
) -> Column:
    positional_schema = StructType(
        [StructField(f"_{index}", field.dataType) for index, field in enumerate(schema)]
    )
    return from_csv(record, positional_schema.toDDL(), {**dialect, "mode": "FAILFAST"})


def _materialise_records(
    spark: SparkSession,
    path: str,
    row: Column,
    n_columns: int,
    dialect: Mapping[str, str],
    staging_dir: str,
) -> DataFrame:
    """Evaluate ``row`` on the ``text`` of each non-header record and materialise the result in ``staging_dir``."""
    # Both passes must see the same splits, even if executors are added or removed in between.
    session = clone_session(
        spark, {"spark.sql.files.minPartitionNum": str(get_core_count(spark))}
    )
    lines = _read_lines(session, path)
    transitions = (
        lines.drop("text")
        .mapInArrow(_compute_split_transitions, TRANSITIONS_SCHEMA)
        .toArrow()
    )
    fragments = lines.mapInArrow(
        partial(_pieces, *_resolve_initial_states(transitions)), FRAGMENTS_SCHEMA
    )

    is_boundary = col("edge_no").isNotNull()
    parsed = fragments.withColumns(
        {"row": when(~is_boundary, row), "text": when(is_boundary, col("text"))}
    )
    parsed.write.parquet(f"{staging_dir}/splits", compression="zstd")

    boundary_df = _reassemble_boundary_records(
        spark.read.schema(parsed.schema)
        .parquet(f"{staging_dir}/splits")
        .where(is_boundary)
    )
    with cached(boundary_df):
        _require_matching_headers(
            path, boundary_df.where("record_no = 1"), n_columns, dialect
        )
        boundary_df.where("record_no > 1").select(row.alias("row")).write.parquet(
            f"{staging_dir}/edges"
        )
    staged_df = spark.read.schema(parsed.schema).parquet(
        f"{staging_dir}/splits", f"{staging_dir}/edges"
    )
    return staged_df.where(~is_boundary).select("row")


def compute_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, initial_state: bool
) -> np.ndarray:
    """Return the initial quote state followed by the state after each transition. True means inside quotes.

    Each transition gives the next state for both input states, and is a reset if the two agree. The state at any
    point is the result of the last reset XOR the parity of the toggles since then.
    """
    is_reset = np.append(True, from_outside == from_inside)
    next_states = np.append(initial_state, from_outside)
    toggle_counts = np.cumsum(next_states & ~is_reset)
    last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    return next_states[last_reset] ^ (
        (toggle_counts - toggle_counts[last_reset]) % 2 == 1
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    line = col("value")
    has_quote = line.contains('"')
    return spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        (has_quote & line.rlike(rf"\A{UNCLOSED_QUOTE_PATTERN}\z")).alias(
            "from_outside"
        ),
        (
            ~has_quote
            | line.rlike(
                rf'\A{QUOTED_CONTENT_PATTERN}(?:"[^,]*+,{UNCLOSED_QUOTE_PATTERN})?\z'
            )
        ).alias("from_inside"),
        line.endswith("\r").alias("has_return"),
        line.cast("binary").alias("text"),
    )


def _group_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, Iterator[pa.RecordBatch]]]:
    """Slice and group batches by file split. A task reads its splits sequentially, but a batch can span several."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch["file"].to_numpy()
            starts = batch["start"].to_numpy()
            boundaries = (
                np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1]))
                + 1
            )
            yield from (
                batch[low:high]
                for low, high in pairwise([0, *boundaries, batch.num_rows])
                if low < high
            )

    return groupby(
        slice_batches(),
        lambda lines: (lines["file"][0].as_py(), lines["start"][0].as_py()),
    )


def _get_quote_states(
    transitions: pa.RecordBatch | pa.Table, initial_state: bool
) -> np.ndarray:
    return compute_quote_states(
        np.asarray(transitions["from_outside"]),
        np.asarray(transitions["from_inside"]),
        initial_state,
    )


def _compute_split_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Per split: where all its lines lead from either state, and whether the first ends in a carriage return."""
    for (file, start), split_batches in _group_batches_by_split(batches):
        row = {"file": file, "start": start, "from_outside": False, "from_inside": True}
        for lines in split_batches:
            row |= {
                name: bool(_get_quote_states(lines, row[name])[-1])
                for name in ("from_outside", "from_inside")
            }
            row.setdefault("has_return", lines["has_return"][0].as_py())
        yield pa.RecordBatch.from_pylist([row])


def _resolve_initial_states(transitions: pa.Table) -> tuple[set[FileSplit], set[int]]:
    """The splits that start inside quotes, and the files whose lines end in a carriage return.

    This is a few bytes for each split, of which the scan has a list already.
    """
    splits_in_quotes, crlf_files = set(), set()
    sorted_splits = (
        transitions.sort_by([("file", "ascending"), ("start", "ascending")])
        .to_pandas()
        .itertuples()
    )
    for file, splits in groupby(sorted_splits, lambda split: split.file):
        in_quotes = False
        for split in splits:
            if split.start == 0 and split.has_return:
                crlf_files.add(file)
            if in_quotes:
                splits_in_quotes.add((file, split.start))
            in_quotes = split.from_inside if in_quotes else split.from_outside
    return splits_in_quotes, crlf_files


def _pieces(
    inside: set[FileSplit], with_returns: set[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's records, tagging the fragments at its boundaries.

    ``edge_no`` is 0 for the first record and 1 for a partial last record. ``opens`` marks the start of a record.
    """

    def build_batch(
        records: pa.Array, edge_no: int | None, starts_record: bool
    ) -> pa.RecordBatch:
        metadata = {
            "file": file,
            "start": start,
            "edge_no": pa.scalar(edge_no, pa.int32()),
            "opens": starts_record,
        }
        return pa.record_batch(
            {
                **{
                    name: pa.repeat(value, len(records))
                    for name, value in metadata.items()
                },
                "text": records,
            }
        )

    for (file, start), split_batches in _group_batches_by_split(batches):
        is_continuation = (file, start) in inside
        is_first = True
        for records, is_partial in _records(
            split_batches, is_continuation, file in with_returns
        ):
            if is_first and len(records):
                yield build_batch(records[:1], 0, not is_continuation)
                records, is_first = records[1:], False
            yield build_batch(records, 1 if is_partial else None, True)


def _records(
    split_batches: Iterable[pa.RecordBatch], in_quotes: bool, is_crlf: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Assemble one split's lines into arrays of records, flagging a last record truncated by the split boundary."""
    pending_lines = pa.array([], pa.binary())
    for batch in split_batches:
        states = _get_quote_states(batch, in_quotes)
        lines = batch["text"].cast(pa.binary())
        if is_crlf:
            lines = pc.if_else(
                batch["has_return"], pc.binary_slice(lines, 0, -1), lines
            )
        offsets = np.append(0, len(pending_lines) + np.flatnonzero(~states[1:]) + 1)
        lines = pa.concat_arrays([pending_lines, lines])
        records = _concat_lines(lines, offsets)
        yield records.filter(pc.greater(pc.binary_length(records), 0)), False
        pending_lines = lines[offsets[-1] :]
        in_quotes = states[-1]
    if len(pending_lines):
        yield _concat_lines(pending_lines, [0, len(pending_lines)]), True


def _concat_lines(lines: pa.Array, offsets: Iterable[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b"\n"
    )


def _reassemble_boundary_records(fragments: DataFrame) -> DataFrame:
    """Reassemble complete records from fragments at split boundaries. Record 1 is each file's header."""
    record_no = count_if("opens").over(
        Window.partitionBy("file").orderBy("start", "edge_no")
    )
    parts = sort_array(
        collect_list(struct("start", col("text").cast("string").alias("text")))
    )["text"]
    records = fragments.withColumn("record_no", record_no).groupBy("file", "record_no")
    return records.agg(array_join(parts, "\n").alias("text"))


def _require_matching_headers(
    path: str, headers: DataFrame, n_columns: int, dialect: Mapping[str, str]
) -> None:
    header_schema = StructType(
        [StructField(f"_{index}", StringType()) for index in range(n_columns + 1)]
    )
    column_names = from_csv(lower("text"), header_schema.toDDL(), dialect)
    has_cr = col("text").contains("\r")
    n_distinct_headers, any_has_cr = headers.agg(
        count_distinct(column_names), bool_or(has_cr)
    ).first()
    if any_has_cr:
        raise ValueError(
            f"The lines of {path} end in a bare carriage return, so it cannot be read in splits"
        )
    if n_distinct_headers > 1:
        raise ValueError(f"The files of {path} do not all have the same header")
