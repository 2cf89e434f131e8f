"""Tests for multiline CSV reading. All data is synthetic and targets parser edge cases."""

import csv
import gzip
import io
import random
from itertools import accumulate

import numpy as np
import pytest

from foreglass.sources.csv_records import should_read_in_splits, compute_quote_states
from foreglass.sources.files import CSV_DIALECT, ingested, read_csv
from tests.support import setting, collect_tuples
from tests.test_sources import TASK_FAILURE_ERRORS, get_input_dirs

SCHEMA = "id int, `free text` string, `a.b` string"
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    '",',
    ',"',
    "\n",
    "\n\n",
    "\r\n",
    "\\",
    " ",
    "word",
    "né🙂",
    "7,looks,real\n",
    "#",
]


@pytest.fixture
def tiny_splits(spark):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "997"):
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "13"):
            yield


def generate_csv(seed: int, n_rows: int, line_terminator: str = "\n") -> str:
    rng = random.Random(seed)
    buffer = io.StringIO(newline="")
    rows = [
        (
            i,
            *(
                "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 9)))
                for _ in range(2)
            ),
        )
        for i in range(n_rows)
    ]
    rows[n_rows // 2 :] = [
        (-1, "1,spans,several splits\n" * 150, "y" * 2500),
        *rows[n_rows // 2 :],
    ]
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [("id", "free text", "a.b"), *rows]
    )
    return buffer.getvalue()


def read_csv_in_single_task(spark, path):
    return collect_tuples(
        spark.read.options(**CSV_DIALECT).csv(
            str(path), SCHEMA, multiLine=True, mode="FAILFAST"
        )
    )


def test_quote_states_match_sequential_transitions():
    transitions = np.random.default_rng(0).random((300, 2)) < [0.3, 0.7]
    for initial_state in (False, True):
        expected = accumulate(
            transitions,
            lambda state, transition: transition[int(state)],
            initial=initial_state,
        )
        assert list(compute_quote_states(*transitions.T, initial_state)) == list(
            expected
        )


def test_split_read_matches_single_task_read(spark, tmp_path, tiny_splits):
    stray_quotes = (
        '900,5" disk,x\n\n901,"closed"early,y\n902,a"b,"opens\nlate"\n903,,""'
    )
    path = tmp_path / "export.csv"
    path.write_bytes((generate_csv(1, 300) + stray_quotes).encode())
    df = read_csv(spark, str(path), SCHEMA, multiline=True)
    assert df.columns == ["id", "free text", "a.b"] and len(df.inputFiles()) > 10
    assert (
        collect_tuples(df) == read_csv_in_single_task(spark, path) and df.count() == 305
    )


def test_reads_files_with_mixed_line_endings_boms_sizes_and_compression(
    spark, tmp_path, tiny_splits
):
    (tmp_path / "windows.csv").write_bytes(
        generate_csv(2, 100, "\r\n").encode("utf-8-sig")
    )
    (tmp_path / "unix.csv").write_bytes(generate_csv(3, 100).encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(generate_csv(4, 50).encode())
    )
    (tmp_path / "header.csv").write_text('"id","free text",a.b')
    (tmp_path / "empty.csv").touch()
    with ingested(spark, str(tmp_path), SCHEMA, multiline=True) as df:
        staging_dirs = get_input_dirs(df)
        assert (
            collect_tuples(df) == read_csv_in_single_task(spark, tmp_path)
            and df.count() == 253
        )
    assert len(staging_dirs) == 2 and not any(
        staging_dir.exists() for staging_dir in staging_dirs
    )


def test_split_read_infers_schema_from_all_records(spark, tmp_path, tiny_splits):
    header = (
        "",
        "count",
        "price",
        "day",
        "at",
        "is_paid",
        "free.text",
        "code",
        "nothing",
    )
    rows = [
        (i, i, i, "2024-02-29", "2024-03-10 01:30:00", "true", '7,"a"\n8', i, "")
        for i in range(300)
    ]
    # Each wider type appears in only one record.
    rows[100] = (
        100,
        2**40,
        "",
        "",
        "",
        "false",
        "1,spans,several splits\n" * 150,
        100,
        "",
    )
    rows[-1] = 299, 299, 0.5, "2024-03-01", "2024-03-11", "", "", "n/a", ""
    path = tmp_path / "export.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    expected_df = spark.read.options(**CSV_DIALECT).csv(
        str(path), inferSchema=True, multiLine=True
    )
    df = read_csv(spark, str(path), multiline=True)
    assert [
        dtype for _, dtype in df.dtypes
    ] == "int bigint double date timestamp boolean string string string".split()
    assert (
        df.dtypes == expected_df.dtypes
        and collect_tuples(df) == collect_tuples(expected_df)
        and len(df.inputFiles()) > 10
    )


def test_schema_inference_preserves_special_characters_and_defaults_to_string(
    spark, tmp_path, tiny_splits
):
    edge_case_path = tmp_path / "hard.csv"
    blank_path = tmp_path / "blank.csv"
    edge_case_path.write_bytes(generate_csv(7, 200).encode())
    blank_path.write_text("id,text" + "\n" * 3000)
    assert collect_tuples(
        read_csv(spark, str(edge_case_path), multiline=True)
    ) == read_csv_in_single_task(spark, edge_case_path)
    empty_df = read_csv(spark, str(blank_path), multiline=True)
    assert (
        empty_df.dtypes == [("id", "string"), ("text", "string")] and empty_df.isEmpty()
    )


def test_small_files_are_not_split(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(generate_csv(5, 20).encode())
    assert not should_read_in_splits(spark, str(tmp_path))
    assert get_input_dirs(read_csv(spark, str(tmp_path), SCHEMA, multiline=True)) == {
        tmp_path
    }


@pytest.mark.parametrize(
    ("other_file", "error", "message"),
    [
        ("id,free text,a.b\n1,a,b\n2,a,b\nthree,a,b\n", TASK_FAILURE_ERRORS, "three"),
        ("id,a.b,free text\n1,a,b\n", ValueError, "same header"),
        ("id,free text,a.b\r1,a,b\r", ValueError, "carriage return"),
    ],
    ids=["value", "header", "line_end"],
)
def test_read_raises_on_invalid_input(
    spark, tmp_path, tiny_splits, other_file, error, message
):
    (tmp_path / "large.csv").write_bytes(generate_csv(6, 0).encode())
    (tmp_path / "other.csv").write_bytes(other_file.encode())
    with pytest.raises(error, match=message):
        read_csv(spark, str(tmp_path), SCHEMA, multiline=True).collect()
