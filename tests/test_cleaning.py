"""Test the outputs, logging and input validation of the cleaning and feature stages."""

import logging

import pytest
from pyspark.sql import functions as F

from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.plans.cleaning import CLEAN_COLUMNS, run_cleaning
from riskframe.plans.exploration import top_default_states
from riskframe.plans.features import (
    engineer_features,
    features_fitted_on_train,
    select_features,
)
from riskframe.plans.features_sql import FEATURES_FITTED_ON_TRAIN_SQL
from riskframe.plans.loans import read_loans
from riskframe.sources.workspace import Workspace
from tests.odd_rows import APPLICATION
from tests.support import add_rows, assert_same_rows, collect_rows, sql_rows, table_rows


def test_drops_constant_and_mostly_null_extra_columns(spark, tables, output, caplog):
    extra_columns = {
        "branch": F.when(F.pmod("id", 3) == 0, " North").when(
            F.pmod("id", 3) == 1, "SOUTH"
        ),
        "currency": F.when(F.pmod("id", 9) > 0, "usd"),
        "rare_score": F.when(F.pmod("id", 5) == 0, F.col("dti")),
        "is joint": F.pmod("id", 2) == 0,
        "value": F.col("grade"),
        "late_change": F.when(F.col("id") == -2, 1.0).otherwise(0.0),
    }
    with caplog.at_level(logging.INFO, "riskframe"):
        cleaned_df = run_cleaning(
            read_loans(spark, tables).withColumns(extra_columns),
            Workspace.open(spark, output),
        )
    assert cleaned_df.columns[: len(CLEAN_COLUMNS)] == list(CLEAN_COLUMNS)
    retained_columns = set(cleaned_df.columns) & {*extra_columns, "url", "recoveries"}
    assert retained_columns == {"branch", "is joint", "value", "late_change"}
    assert {row.branch for row in cleaned_df.collect()} == {"north", "south"}
    steps = Workspace.open(spark, output).load_document("cleaning_funnel", "the test")
    assert steps[-1]["rows_left"] == cleaned_df.count()
    assert f"distinct: {steps[2]['rows_removed']} rows removed" in caplog.text
    assert "missing values in mths_since_last_record" in caplog.text


def test_error_reports_missing_column_name(spark, tables, output):
    loans_df = read_loans(spark, tables)
    with pytest.raises(MissingInputError, match="dti"):
        run_cleaning(loans_df.drop("dti"), Workspace.open(spark, output))
    with pytest.raises(MissingInputError, match="monthly_income"):
        select_features(loans_df, ["id"])


def test_feature_stage_raises_on_duplicate_income_bin_edges(spark, own_tables):
    add_rows(
        own_tables,
        "loans",
        [APPLICATION | {"id": n, "loan_status": "Fully Paid"} for n in range(9)],
    )
    with pytest.raises(UnusableDataError, match="too alike"):
        engineer_features(spark, own_tables)


def test_holdout_loans_do_not_leak_into_training_features(spark, tables, own_tables):
    before = sql_rows(FEATURES_FITTED_ON_TRAIN_SQL, tables)
    holdout_ids = {row["id"] for row in before if row["side"] == "test"}
    outlier_values = {
        "annual_inc": 1e9,
        "dti": -4.0,
        "grade": "Z",
        "emp_length": "1 year",
    }
    loans = [
        loan | outlier_values if loan["id"] in holdout_ids else loan
        for loan in table_rows(tables, "loans")
    ]
    add_rows(own_tables, "loans", loans)
    after = collect_rows(features_fitted_on_train(spark, own_tables))
    assert {row["id"] for row in after if row["side"] == "test"} == holdout_ids
    assert_same_rows(
        *([row for row in rows if row["side"] == "train"] for rows in (after, before))
    )


def test_job_prunes_columns_and_pushes_down_status_filter(spark, tables, capsys):
    top_default_states(spark, tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<id:bigint,loan_status:string,addr_state:string>" in plan
    assert "In(loan_status, [Charged Off,Fully Paid])" in plan
