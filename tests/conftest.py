from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.model import made_up
from tests.model.book import ReferenceDataset
from zonetag.operators.lookup import BROADCAST_SETTING
from zonetag.session import build_session

SYNTHETIC = "made_up"
TABLE_BUILDERS = {SYNTHETIC: made_up.awkward_tables, "bare": made_up.bare_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{SYNTHETIC},sf0.001",
        help=f"the tables to check the jobs on: {', '.join(TABLE_BUILDERS)} or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "zonetag-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test runs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    if build_tables := TABLE_BUILDERS.get(request.param):
        return ReferenceDataset(
            made_up.write_tables(tmp_path_factory.mktemp(request.param), build_tables())
        )
    return ReferenceDataset(str(Path(os.environ["TEST_DATA_DIR"]) / request.param))


@pytest.fixture(scope="session")
def large_book():
    """Return a reference dataset large enough to evaluate a model or a sample."""
    return ReferenceDataset(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"))


@pytest.fixture
def book(request, tables):
    """Return the input tables with their reference model.

    Broadcasting is disabled for the ``made_up`` dataset to exercise the code paths for large inputs.
    """
    if Path(tables.folder).name.startswith(SYNTHETIC):
        request.getfixturevalue("no_broadcast")
    return tables


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark config values, which are unset when the test ends."""
    overridden_keys = set()

    def set_conf(overrides):
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcast(settings):
    settings({BROADCAST_SETTING: "-1"})
