"""Integration tests for the four pipeline stages: persisted outputs, CLI and scheduled run."""

import csv
import shutil
from math import inf

import pandas as pd
import pytest

from riskframe.catalog import JOBS
from riskframe.cli import main
from riskframe.models.classifiers import TRAINERS
from riskframe.plans import scoring
from tests.support import (
    sample_tables,
    parquet_rows,
    table_rows,
)


@pytest.fixture(scope="module")
def trained(tmp_path_factory):
    return tmp_path_factory.mktemp("trained")


def _run_cli(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.mark.parametrize("words", [("--stage", "deploy"), ("--set", "trees=3")])
def test_cli_rejects_unknown_stage_or_setting(output, words):
    with pytest.raises(SystemExit):
        _run_cli("run", "--output", output, *words)


def test_champion_scores_grade_e_riskier_than_grade_a(spark, trained):
    tables = sample_tables("sf0.01")
    scored = scoring.score_with_trained_champion(spark, tables, trained).toPandas()
    by_grade = scored.merge(pd.DataFrame(table_rows(tables, "applications"))).groupby(
        "grade"
    )
    observed = (
        pd.DataFrame(parquet_rows(trained / "features")).groupby("grade").label.mean()
    )
    predicted = by_grade.probability_of_default.mean()
    assert by_grade.size()[["A", "E"]].min() >= 100
    assert observed["a"] < observed["e"] and predicted["A"] < predicted["E"]


def test_cli_lists_and_runs_jobs_by_name(tables, output, capsys):
    assert _run_cli("jobs") == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    assert (
        _run_cli("job", "class_balance_weights", "--tables", tables, "--output", output)
        == 0
    )
    assert len(parquet_rows(output / "results/class_balance_weights")) == 2
