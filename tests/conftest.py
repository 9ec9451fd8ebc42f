import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from afterimage.session import build_session
from afterimage.sources.quarantine import Quarantine
from tests.awkward_data import generate_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # The portal source runs in Python workers, which must be able to import the package wherever pytest is started.
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return _test_data_dir("sf0.1")


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture
def quarantine(spark, tmp_path) -> Quarantine:
    return Quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("awkward"))
    write_data_folder(path, awkward)
    return path


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("empty"))
    write_data_folder(path, {})
    return path
