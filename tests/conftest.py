"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lotledger.operators import ordered
from lotledger.session import build_session
from lotledger.sources.store import Store
from tests import awkward_data


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        action="append",
        help="a folder under TEST_DATA_DIR, or 'awkward', to compare the queries on (default: awkward)",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("--data-set") or ["awkward"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        # Short runs on small data finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Deliberately not UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, test_data, tmp_path_factory) -> str:
    """Return the dataset path for end-to-end query comparisons. 'awkward' is sf0.01 plus synthetic edge cases."""
    if request.param != "awkward":
        return str(test_data / request.param)
    return awkward_data.build_dataset(
        test_data / "sf0.01", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the size thresholds so groups in small inputs span many blocks, as they do at scale."""
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 2)
    monkeypatch.setattr(ordered, "TOP_K_ROWS", 0)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark SQL settings for the duration of the test."""
    original_conf = {}

    def override_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def interpreted(set_conf):
    """Disable codegen for tests with many small commits, where compiling a plan takes longer than running it."""
    set_conf(
        {
            "spark.sql.codegen.wholeStage": False,
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        }
    )


@pytest.fixture(params=["one block", "many blocks"])
def either_size(request):
    """Run a test with both single-block and multi-block groups."""
    if request.param == "many blocks":
        request.getfixturevalue("tiny_blocks")
