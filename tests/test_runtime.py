from pathlib import Path

import pytest

from foreglass import cli
from foreglass.runtime import (
    CHECKPOINT_DIR_CONFIG_KEY,
    materialise,
    scratch_scope,
    clone_session,
    materialise_as_parquet,
)
from foreglass.sources.files import table_path


def list_checkpoint_files(spark) -> set[Path]:
    return {
        path
        for path in Path(spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY)).rglob("*")
        if path.is_file()
    }


def test_scratch_scope_removes_only_its_own_tables_and_checkpoints(spark):
    existing_df = materialise_as_parquet(spark.range(3), "earlier")
    files_before = list_checkpoint_files(spark)
    with scratch_scope(spark):
        scoped_dfs = materialise_as_parquet(
            spark.range(4), "own"
        ), materialise_as_parquet(clone_session(spark, {}).range(5), "own")
        assert [df.count() for df in (*scoped_dfs, materialise(spark.range(6)))] == [
            4,
            5,
            6,
        ]
        assert list_checkpoint_files(spark) - files_before
    assert not list_checkpoint_files(spark) - files_before
    assert (
        existing_df.count() == 3
        and materialise(materialise_as_parquet(spark.range(7), "later")).count() == 7
    )


def test_nested_scratch_scopes_clean_up_after_exception(spark):
    files_before = list_checkpoint_files(spark)
    with scratch_scope(spark):
        outer_df = materialise_as_parquet(spark.range(3), "outer")
        with pytest.raises(LookupError), scratch_scope(spark):
            materialise_as_parquet(spark.range(4), "inner")
            raise LookupError
        assert not any(
            "inner" in path.parent.name
            for path in list_checkpoint_files(spark) - files_before
        )
        assert materialise_as_parquet(outer_df, "outer").count() == 3
    assert not list_checkpoint_files(spark) - files_before


def test_cli_writes_output_and_removes_scratch_data(spark, data_root, tmp_path):
    files_before = list_checkpoint_files(spark)
    chat_logs_path = table_path(data_root / "sf0.001", "chat_logs")
    cli.main(["plan-outreach", "--messages", chat_logs_path, "--output", str(tmp_path)])
    assert not list_checkpoint_files(spark) - files_before and list(
        tmp_path.rglob("part-*")
    )


def test_cloned_session_inherits_checkpoint_dir_set_at_runtime(spark, tmp_path):
    original_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY)
    conf = spark._jsparkSession.sessionState().conf()
    conf.setConfString(CHECKPOINT_DIR_CONFIG_KEY, str(tmp_path))
    try:
        assert clone_session(spark, {}).conf.get(CHECKPOINT_DIR_CONFIG_KEY) == str(
            tmp_path
        )
    finally:
        conf.setConfString(CHECKPOINT_DIR_CONFIG_KEY, original_dir)
