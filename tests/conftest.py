"""Shared Spark session and input table fixtures for the test suite."""

from collections.abc import Iterator
from contextlib import chdir
from multiprocessing import get_context
from pathlib import Path

import pytest

from riskframe.session import build_session
from tests.full_size import fit_all
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import REGISTRY_TABLES, add_rows, sample_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    # Start Spark outside the repository so executors cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("executors")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def _full_size_fits(request, tmp_path_factory) -> Iterator:
    """Start the full-size fits up front in a separate process, since they take minutes."""
    if not any("full_size" in item.fixturenames for item in request.session.items):
        yield None
        return
    with get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(fit_all, [str(tmp_path_factory.mktemp("fits"))])


@pytest.fixture(scope="session")
def full_size(_full_size_fits) -> dict:
    """Return the held-out loans with predicted probabilities from each full-size model."""
    return _full_size_fits.get(timeout=3600)


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in (*EDGE_CASE_ROWS, *REGISTRY_TABLES):
        add_rows(tables_dir, name, sample_rows(name))
    for name, rows in EDGE_CASE_ROWS.items():
        add_rows(tables_dir, name, rows)
    return str(tables_dir)


@pytest.fixture
def own_tables(tmp_path) -> Path:
    """Return a directory with only the sample registry tables, for a test to add its own rows."""
    tables_dir = tmp_path / "tables"
    for name in REGISTRY_TABLES:
        add_rows(tables_dir, name, sample_rows(name))
    return tables_dir


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span partitions, as they do at scale."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
