from __future__ import annotations

import os
from pathlib import Path

import pytest

from feedloom.session import build_session
from feedloom.sources.lake import Lake
from feedloom.sources.storage import Folder
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--odd-seed",
        type=int,
        default=1,
        help="seed of the random tables full of faults",
    )
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to compare results on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Many test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def odd_rows(request):
    return generate_edge_case_tables(request.config.getoption("--odd-seed"))


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def make_lake(spark, tmp_path):
    """Return a factory that creates a lake from the given input table rows."""
    return lambda **tables: Lake(
        spark, tmp_path / "lake", write_tables(tmp_path / "inputs", **tables)
    )


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "output")
