import os
from pathlib import Path

import pytest

from foreglass.operators.blocks import BLOCK_ROWS_SETTING
from foreglass.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from foreglass.session import build_local_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_local_session(cores=4, memory="6g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the table folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """Return the path to a dataset large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def at_scale(spark):
    """Force the large-table code paths on small data: split every key into blocks and disable lookup broadcasts."""
    settings = {
        BLOCK_ROWS_SETTING: "16",
        BROADCAST_BYTES_SETTING: "0",
        HOT_KEY_ROWS_SETTING: "16",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["whole", "at_scale"])
def either_scale(request):
    """Run a test once with the default settings and once with ``at_scale``."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
