"""Shared fixtures: a local SparkSession, a temporary warehouse and the test data directories."""

import os

import pytest

from tests.support.odd_tables import write_edge_case_tables
from tests.support.sessions import create_local_session
from tunehouse.storage import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return {
        "small": f"{root}/sf0.001",
        "medium": f"{root}/sf0.01",
        "large": f"{root}/sf0.1",
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
    }
