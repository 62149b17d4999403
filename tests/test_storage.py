"""Tests for workspaces, scratch directories, and table and session utilities."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.session import RUNTIME_SETTINGS, run_in_parallel, apply_runtime_settings
from riskframe.sources.scratch import shared_folder, stage
from riskframe.sources.tables import collect_bounded, ensure_min_partitions, read_table
from riskframe.sources.workspace import Workspace
from tests.support import inject_write_failure


@pytest.fixture
def workspace(spark, output) -> Workspace:
    return Workspace.open(spark, output)


def _make_failing_df(spark):
    return spark.range(3).select(
        F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error("stop"))
    )


def test_workspace_outputs_round_trip(spark, workspace):
    workspace.save("numbers", spark.range(9))
    workspace.save("numbers", spark.range(3))
    workspace.save_document("edges", {"é": [0.1, None]})
    assert workspace.load("numbers", "the test").count() == 3
    assert workspace.load_document("edges", "the test") == {"é": [0.1, None]}


def test_missing_or_incomplete_output_error_names_upstream_stage(spark, workspace):
    with pytest.raises(Exception, match="stop"):
        workspace.save("numbers", _make_failing_df(spark))
    with pytest.raises(MissingInputError, match="run the first stage"):
        workspace.load("numbers", "the first stage")
    with pytest.raises(MissingInputError, match="run the first stage"):
        workspace.load_document("edges", "the first stage")
    with pytest.raises(MissingInputError, match="loans"):
        read_table(spark, workspace.root, "loans")


@pytest.mark.parametrize("written", [0, 9])
def test_failed_document_write_preserves_previous_version(workspace, written):
    for previous in (None, {"run": 1}):
        with inject_write_failure("state", written), pytest.raises(OSError):
            workspace.save_document("state", {"run": 2})
        assert workspace.has_document("state") == bool(previous)
        assert not previous or workspace.load_document("state", "the test") == previous
        workspace.save_document("state", {"run": 1})


def test_scratch_tables_are_staged_in_checkpoint_dir(spark):
    staged_df = stage(spark.range(3), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(UnusableDataError):
        collect_bounded(spark.range(6), 5, "rows")


def test_repartitions_only_sources_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        ensure_min_partitions(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )


def test_runtime_settings_preserve_user_overrides(spark):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(conf_key, "12345")
    assert (
        apply_runtime_settings(default_session).conf.get(conf_key)
        == RUNTIME_SETTINGS[conf_key]
    )
    assert apply_runtime_settings(custom_session).conf.get(conf_key) == "12345"


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1, lambda: 1 / 0])
