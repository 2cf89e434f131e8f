from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from foreglass.runtime import CHECKPOINT_DIR_CONFIG_KEY, new_scratch_dir
from foreglass.sources import indexed, keyed
from foreglass.sources.files import (
    ingested,
    read_csv,
    read_input,
    log_table_shape,
    create_small_dataframe,
    write_csv,
)
from foreglass.sources.indexed import IndexedTable
from foreglass.sources.keyed import (
    BUCKET_COUNT_CONFIG_KEY,
    KeyedTable,
    Layer,
    RollupTable,
)
from foreglass.sources.outputs import OutputStore
from tests.support import (
    NAN,
    get_bytes_read,
    timestamp_at_minute,
    setting,
    collect_tuples,
)

TASK_FAILURE_ERRORS = (PySparkException, Py4JJavaError)

# Synthetic strings that cover CSV writer edge cases.
EDGE_CASE_TEXTS = [
    'a,"b"',
    '"',
    '""',
    "\\",
    'end\\"',
    " padded ",
    " ",
    "\n",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\t",
    "#",
    "null",
    "🙂",
    "x" * 100_000,
]


def test_csv_round_trip_preserves_free_text_and_microseconds(spark, tmp_path):
    rows = [
        (text, i, 0.1 * i, timestamp_at_minute(45.000001))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = create_small_dataframe(
        spark,
        [*rows, ("", -1, NAN, None)],
        "text string, id int, x double, at timestamp_ntz",
    )
    store = OutputStore(spark, str(tmp_path))
    store.csv("texts", df)
    assert set(collect_tuples(store.csv("texts", df))) == {
        *rows,
        (None, -1, None, None),
    }


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(",b,note,a\n0,2.5,hello,1\n")
    df = read_csv(spark, str(path), "a int, b double")
    assert df.first().asDict() == {"_c0": "0", "b": 2.5, "note": "hello", "a": 1}
    assert log_table_shape(df, "export") == (1, 4)
    with pytest.raises(ValueError, match="lacks the columns c"):
        read_csv(spark, str(path), "a int, c int")
    with pytest.raises(TASK_FAILURE_ERRORS, match="export.csv"):
        read_csv(spark, str(path), "note int").collect()


def test_csv_types_can_be_inferred(spark, tmp_path):
    write_csv(
        create_small_dataframe(spark, [(1, 2.5, "x")], "a int, b double, c string"),
        str(tmp_path / "out"),
    )
    assert read_csv(spark, str(tmp_path / "out")).dtypes == [
        ("a", "int"),
        ("b", "double"),
        ("c", "string"),
    ]


@pytest.mark.parametrize("name", ["absent.csv", "absent.parquet"])
def test_missing_input_error_includes_file_name(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match=name):
        read_input(spark, str(tmp_path / name), "a int")


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY) in new_scratch_dir(
        spark, "example"
    )


def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    monkeypatch.setattr(keyed, "BUCKETS", 2)
    schema = "key int, value string"
    table, expected = KeyedTable(spark, str(tmp_path), schema, ["key"]), {}
    changes = [
        ({1: "a", 2: "b", 5: "z"}, []),
        ({2: "c"}, [1]),
        ({3: "d"}, [3]),
        ({4: "e"}, [2]),
        ({1: "f"}, [9]),
        ({}, [4]),
    ]
    for batch_id, (rows, deleted_keys) in enumerate(changes):
        table.upsert(
            f"load-{batch_id}",
            create_small_dataframe(spark, rows.items(), schema),
            create_small_dataframe(spark, zip(deleted_keys), "key int"),
        )
        expected = {
            **{
                key: value for key, value in expected.items() if key not in deleted_keys
            },
            **rows,
        }
        assert collect_tuples(table.read()) == sorted(expected.items())


def get_input_dirs(df) -> set[Path]:
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_single_key_lookup_and_upsert_touch_only_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.upsert(
        "history", spark.range(1000).selectExpr("nullif(id, 0) AS id", "id AS value")
    )
    matched_df = table.rows_for(spark.sql("SELECT 7 AS id"))
    table.upsert("change", matched_df.withColumn("value", -matched_df["value"]))
    assert (
        len(get_input_dirs(matched_df))
        == len(list(tmp_path.glob("*-change/_bucket=*")))
        == 1
    )
    assert len(get_input_dirs(table.read())) == 17 and table.read().count() == 1000
    assert collect_tuples(
        table.rows_for(spark.sql("VALUES 7, 7, NULL, 5000").toDF("id"))
    ) == [(None, 0), (7, -7)]


def test_small_commits_are_compacted_and_expire_without_rewriting_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 3)
    monkeypatch.setattr(keyed, "GRACE_COMMITS", 1)
    previous_run_table, table = (
        KeyedTable(spark, str(tmp_path), "id bigint", ["id"]) for _ in range(2)
    )
    with setting(spark, BUCKET_COUNT_CONFIG_KEY, "1"):
        previous_run_table.upsert("history", spark.range(20_000))
    for i in range(6):
        (table if i else previous_run_table).upsert(
            f"n{i}", spark.range(0), remove=spark.range(i, i + 1)
        )

    def get_commit_names(bucket_dirs):
        return sorted(
            Path(bucket_dir).parent.name.partition("-")[2] for bucket_dir in bucket_dirs
        )

    assert (
        get_commit_names(get_input_dirs(table.read())) == ["history", "n4", "n5"]
        and table.read().count() == 20_000 - 6
    )
    assert get_commit_names(table.superseded()) == ["n0"]


def test_staged_copy_of_csv_input_is_deleted_on_exit(spark, tmp_path):
    (tmp_path / "input.csv").write_text("a\n1\n")
    with ingested(spark, str(tmp_path / "input.csv"), "a int") as df:
        (staging_dir,) = get_input_dirs(df)
        assert collect_tuples(df) == [(1,)]
    assert not staging_dir.exists() and (tmp_path / "input.csv").exists()


def make_totals_table(spark, path) -> RollupTable:
    def sum_deltas(deltas_df):
        return deltas_df.groupBy("id").agg(F.sum("n").alias("n"))

    return RollupTable(spark, str(path), "id bigint, n bigint", ["id"], sum_deltas)


def test_rollup_table_sums_deltas_across_compactions_restarts_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 2)
    monkeypatch.setattr(keyed, "BUCKETS", 2)
    expected = Counter()
    for batch_id, ids in enumerate(
        [range(300), range(0, 600, 2), [], [None, 5, 5], range(250, 350), [None, 1]]
    ):
        for _ in range(2):
            deltas_df = create_small_dataframe(
                spark, [(key, batch_id + 1) for key in ids], "id bigint, n int"
            )
            make_totals_table(spark, tmp_path).add(f"load-{batch_id}", deltas_df)
        expected.update([*ids] * (batch_id + 1))
        assert Counter(
            collect_tuples(make_totals_table(spark, tmp_path).read())
        ) == Counter(expected.items())
    assert make_totals_table(spark, tmp_path).superseded()
    with pytest.raises(Py4JJavaError, match="_layers.json"):
        KeyedTable(spark, str(tmp_path), "id bigint, n bigint", ["id"]).read()


def test_batches_with_many_keys_read_no_stored_data_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_LAYERS", 3)
    table = make_totals_table(spark, tmp_path)
    bytes_per_batch = []
    table.add(
        "history", spark.range(500_000).selectExpr("xxhash64(id) AS id", "1 AS n")
    )
    for batch_id in range(3):
        bytes_before = get_bytes_read(spark)
        table.add(
            f"batch-{batch_id}",
            spark.range(1000).selectExpr("xxhash64(id) AS id", "1 AS n"),
        )
        bytes_per_batch.append(get_bytes_read(spark) - bytes_before)
    history_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("*-history/*/*.parquet")
    )
    manifest_bytes = next(tmp_path.glob("*-batch-0/_deltas.json")).stat().st_size
    assert (
        max(bytes_per_batch[:2])
        < 2 * manifest_bytes
        < bytes_per_batch[2]
        < history_bytes / 10
    )
    assert collect_tuples(table.read().groupBy("n").count()) == [
        (1, 499_000),
        (4, 1000),
    ]


def test_compaction_write_amplification_is_logarithmic():
    layers, total_written, peak_layer_count = [], 0, 0
    for _ in range(100_000):
        retained_count = len(layers) - keyed._count_layers_to_compact(layers)
        layers[retained_count:] = [
            Layer("", 1 + sum(layer.size for layer in layers[retained_count:]))
        ]
        total_written = total_written + layers[-1].size
        peak_layer_count = max(peak_layer_count, len(layers))
    assert total_written < 17 * 100_000 and peak_layer_count < 17


def test_indexed_lookups_match_inner_join_and_prune_files(
    spark, tmp_path, monkeypatch, either_scale
):
    for name, value in {"PAGE_ROWS": 4, "FILE_ROWS": 200, "SLOTS_PER_SCAN": 16}.items():
        monkeypatch.setattr(indexed, name, value)
    source_df = spark.range(2000).selectExpr("nullif(id div 2, 0) AS key", "id")
    assert not IndexedTable.exists(spark, str(tmp_path))
    table = IndexedTable.write(source_df, "key", str(tmp_path))
    for keys in ([], [None, 7, 7, 5000], range(0, 1200, 17), range(900)):
        batch_df = create_small_dataframe(
            spark, [(key, "asked") for key in keys], "key int, note string"
        )
        assert collect_tuples(table.joined_to(batch_df)) == collect_tuples(
            batch_df.join(source_df, "key")
        )

    (target_partition,) = collect_tuples(
        spark.read.parquet(str(tmp_path)).filter("key = 7").select("_part").distinct()
    )[0]
    # Corrupt the files in all other partitions so that any scan of them fails.
    for file in set(tmp_path.glob("*/*.parquet")) - set(
        tmp_path.glob(f"*={target_partition}/*")
    ):
        file.write_text("damaged")
    assert collect_tuples(table.joined_to(spark.sql("SELECT 7 AS key"))) == [
        (7, 14),
        (7, 15),
    ]
