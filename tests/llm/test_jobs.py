"""Test the exact jobs against their reference SQL on sample documents plus edge-case rows."""

import pytest

from riskframe.llm import jobs, jobs_sql
from tests.llm.corpus import EDGE_CASE_DOCS
from tests.support import (
    add_rows,
    assert_same_rows,
    collect_rows,
    sample_rows,
    sql_rows,
)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_DOCS[:6]
    ]
    add_rows(tables_dir, "documents", sample_rows("documents") + edge_case_rows)
    add_rows(
        tables_dir,
        "benchmark",
        [*sample_rows("benchmark"), {"item_id": 100, "text": "Of the"}],
    )
    return str(tables_dir)


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "rule_verdicts", "near_duplicates"]
)
def test_job_matches_reference_sql(spark, corpus, name):
    expected = sql_rows(getattr(jobs_sql, f"{name.upper()}_SQL"), corpus)
    assert_same_rows(collect_rows(getattr(jobs, name)(spark, corpus)), expected)
