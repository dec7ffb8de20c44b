import os
from pathlib import Path

import pytest

from hazeline import Settings, Warehouse
from hazeline.runtime import session_builder
from tests.support import InputFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session with a deliberately non-UTC time zone, since results must not depend on it."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def inputs(tmp_path):
    """Provide an input directory whose tables are initially empty."""
    return InputFolder(tmp_path / "inputs")


@pytest.fixture
def settings(tmp_path):
    return Settings(warehouse=str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(spark, settings):
    return Warehouse(spark, settings.warehouse)
