import os

import pytest

from swipewatch.operators.bounded import BROADCAST_BYTES_SETTING
from swipewatch.operators.slicing import SLICE_ROWS_SETTING
from swipewatch.schemas import TABLE_SCHEMAS
from swipewatch.session import build_session, default_settings
from tests import odd_tables
from tests.support import MODEL_TABLES, DataFolder


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data():
    return get_test_data_dir("sf0.01")


@pytest.fixture
def folder(spark, tmp_path):
    """An empty data directory for a test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def tiny_slices(spark):
    """Reduce the slice size so that small inputs exercise the hot-key code paths."""
    with default_settings(spark, {SLICE_ROWS_SETTING: "25"}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Treat every lookup table as too large to broadcast."""
    with default_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="session")
def odd_data(spark, small_data, tmp_path_factory):
    return odd_tables.fill(
        DataFolder(tmp_path_factory.mktemp("odd") / "data"), small_data
    ).path


@pytest.fixture(scope="session")
def empty_data(spark, small_data, tmp_path_factory):
    """A data directory with registered models and all other tables empty."""
    folder = DataFolder(tmp_path_factory.mktemp("empty") / "data").copy(
        small_data, *MODEL_TABLES
    )
    for name in TABLE_SCHEMAS.keys() - MODEL_TABLES:
        folder.add(name, [])
    return folder.path
