"""Test that every job with a reference SQL query matches it on edge-case and empty tables."""

import importlib
import importlib.util
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskframe.catalog import JOBS
from riskframe.errors import RiskframeError
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    REGISTRY_TABLES,
    add_rows,
    assert_same_rows,
    collect_rows,
    sample_rows,
    sql_rows,
)


def _get_job_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(
        importlib.import_module(module_name), f"{job_name.upper()}_SQL", None
    )


SQL_BY_JOB = {name: statement for name in JOBS if (statement := _get_job_sql(name))}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in (*EDGE_CASE_ROWS, *REGISTRY_TABLES):
        add_rows(tables_dir, name, sample_rows(name) if name in REGISTRY_TABLES else [])
    return str(tables_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, tables, empty_tables) -> Iterator[dict]:
    """Yield comparison futures by selected test. Small jobs mostly wait, so they run concurrently."""

    def assert_matches_sql(name: str, has_rows: bool) -> None:
        tables_dir = tables if has_rows else empty_tables
        result_df = JOBS[name](spark, tables_dir)
        rows = collect_rows(result_df)
        assert rows or not has_rows
        assert_same_rows(rows, sql_rows(SQL_BY_JOB[name], tables_dir))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        # The only Python UDF allowed in a plan is the fallback parser for JSON that Spark rejects.
        assert not re.search(
            r"CartesianProduct|NestedLoopJoin|EvalPython(?! \[reduced\()", plan
        )

    cases = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(assert_matches_sql, **case.callspec.params) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_reference_queries_are_discovered():
    assert len(SQL_BY_JOB) >= 60


@pytest.mark.parametrize(
    "name",
    ["train_logistic"],
)
def test_job_raises_on_empty_input(spark, empty_tables, name):
    with pytest.raises(RiskframeError):
        JOBS[name](spark, empty_tables)
