"""Tests that jobs return complete results when shuffle files are lost during execution."""

import time

import pytest

from riskframe.catalog import JOBS
from tests.failures import losing_shuffles
from tests.support import assert_same_rows, collect_rows, sql_rows
from tests.test_jobs_match_sql import SQL_BY_JOB


def test_shuffle_loss_triggers_recomputation(spark):
    map_calls = spark.sparkContext.accumulator(0)
    shuffled_rdd = (
        spark.sparkContext.range(1, numSlices=1)
        .keyBy(lambda _: map_calls.add(1))
        .groupByKey()
    )
    shuffled_rdd.count()
    with losing_shuffles(spark):
        shuffled_rdd.foreach(lambda _: time.sleep(1))
    assert shuffled_rdd.count() == 1 and map_calls.value == 2


@pytest.mark.parametrize("name", ["stratified_split", "roc_curve_points"])
def test_job_matches_sql_after_shuffle_loss(spark, tables, many_slices, name):
    with losing_shuffles(spark):
        rows = collect_rows(JOBS[name](spark, tables))
    assert_same_rows(rows, sql_rows(SQL_BY_JOB[name], tables))
