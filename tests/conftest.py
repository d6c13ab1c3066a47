"""Shared test fixtures: a Spark session and the sample and edge-case datasets."""

import os
from pathlib import Path

import pytest

from riskframe.plans.workspace import Workspace
from riskframe.session import build_session
from tests import awkward
from tests.support import force_large_input_paths, capture_materialized_plans


@pytest.fixture(scope="session")
def spark():
    # Tests run thousands of tiny stages, which are fastest with the JVM's C1 compiler.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return awkward.write_all(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_huge(monkeypatch):
    force_large_input_paths(monkeypatch)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    return capture_materialized_plans(monkeypatch)
