"""Shared fixtures for the Spark session and the test datasets."""

import os
from pathlib import Path

import pytest

from inkmill.session import get_session
from inkmill.sources.workspace import Workspace
from tests import odd_tables
from tests.support import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="built,sf0.01",
        help="comma-separated folders of TEST_DATA_DIR; 'built' stands for tests/odd_tables.py",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        names = metafunc.config.getoption("tables", "built,sf0.01").split(",")
        metafunc.parametrize("tables", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[4]",
        {
            "spark.driver.memory": "3g",
            # Let the suite's many streaming queries share their generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def built(tmp_path_factory):
    """Build small tables of edge-case rows."""
    return Tables(odd_tables.build(tmp_path_factory.mktemp("tables")), is_built=True)


@pytest.fixture(scope="session")
def tables(request, built):
    """Provide each dataset selected with ``--tables``."""
    if request.param == "built":
        return built
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def out(spark, tmp_path):
    """Provide an empty output workspace."""
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def setting(spark):
    """Provide a function that overrides a Spark config value until the end of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
