"""Evaluate candidate models from all previous runs using their stored holdout scores."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.text import normalize_or_default
from riskframe.operators import metrics, roc
from riskframe.operators.calibration import fit_calibration
from riskframe.plans import reports
from riskframe.plans.loans import distinct_loans, read_loans
from riskframe.schema import UNKNOWN_GRADE
from riskframe.session import run_in_parallel
from riskframe.sources import files
from riskframe.sources.numbered import NumberedTable
from riskframe.sources.scratch import stage
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import Workspace

BY_MODEL = ("run_id", "model_name")

# Cost of a false negative (a missed default) relative to a false positive.
MISS_COSTS = (2, 5, 10)
RISK_TIERS = 10

# A model has decayed if its ROC AUC drops by more than this from its best previous run.
DECAY_MARGIN = 0.02

# Critical z-value for a two-sided test at the 5% significance level.
Z_95 = 1.96

_SCORE_TABLE = "holdout_scores"
_HISTORY_SCHEMA = "run_id long, model_name string, default_rate double, roc_auc double"


def read_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Read one row per run, model and scored loan, with `score` and a nullable `label`."""
    scores = read_table(spark, tables, _SCORE_TABLE).filter(
        F.col("probability").between(0, 1)
    )
    return scores.selectExpr(
        "bigint(run_id) AS run_id",
        "model_name",
        "loan_id",
        "actual AS label",
        "probability AS score",
    ).distinct()


def record_scores(workspace: Workspace, run_id: int, scores: DataFrame) -> None:
    """Idempotently append a run's model_name, id, label and score to the holdout score table.

    The partition is written to a hidden path and then renamed, so readers see all rows or none.
    """
    spark = workspace.spark
    table = workspace.claim(f"{_SCORE_TABLE}.parquet")
    temp_path = f"{table}/_pending-{uuid.uuid4().hex}"
    partition_path = f"{table}/run_id={run_id}"
    if not files.exists(spark, partition_path):
        columns = (
            "model_name",
            "id AS loan_id",
            "label AS actual",
            "score AS probability",
        )
        scores.selectExpr(*columns).write.parquet(temp_path)
        files.rename(spark, temp_path, partition_path)


def read_labelled_scores(spark: SparkSession, tables: str) -> DataFrame:
    return read_scores(spark, tables).filter(F.col("label").isin(0, 1))


def rank_models(scores: DataFrame) -> DataFrame:
    """Compute metrics for each run and model, and rank the models within each run."""
    return metrics.with_champion(
        metrics.binary_metrics(scores, BY_MODEL), ["run_id"], "model_name"
    )


def model_comparison(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare the candidates of each run on five metrics, pick its champion and write reports."""
    workspace = Workspace.open(spark, output)
    ranked = stage(rank_models(read_labelled_scores(spark, tables)), "ranking")
    run_in_parallel(
        spark,
        [
            lambda: reports.write_model_report(workspace, ranked, ["run_id"]),
            lambda: reports.write_metrics(workspace, ranked, ["run_id"]),
        ],
    )
    row_count = (F.col("positives") + F.col("negatives")).alias("n")
    return ranked.select(
        *BY_MODEL, row_count, *metrics.METRICS, "model_rank", "is_champion"
    )


def confusion_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the confusion matrix for each run and model, one row per cell."""
    counts = metrics.confusion_counts(read_labelled_scores(spark, tables), BY_MODEL)
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(cell).alias("loans"),
        )
        for cell, (actual, predicted) in metrics.CONFUSION_CELLS.items()
    ]
    return counts.select(*BY_MODEL, F.inline(F.array(*cells)))


def classification_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return per-class and average precision, recall and F1 for each run and model."""
    counts = metrics.confusion_counts(read_labelled_scores(spark, tables), BY_MODEL)
    report = metrics.class_report(stage(counts, "confusion"), BY_MODEL)
    reports.write_class_reports(Workspace.open(spark, output), report, BY_MODEL)
    return report


def roc_curve_points(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact ROC curve for each run and model, without redundant points."""
    return roc.roc_curve(read_labelled_scores(spark, tables), BY_MODEL)


def approx_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each model's ROC AUC with guaranteed bounds, without sorting its scores."""
    return roc.bounded_roc_auc(read_labelled_scores(spark, tables), BY_MODEL)


def upsert_history(workspace: Workspace, aucs: DataFrame) -> DataFrame:
    """Upsert default rate and ROC AUC by run and model, and return the updated metric history."""
    history = NumberedTable(workspace.folder("metric_history"), _HISTORY_SCHEMA)
    run_metrics = aucs.dropna(subset="roc_auc").selectExpr(
        "bigint(run_id) AS run_id",
        "model_name",
        "positives / (positives + negatives) AS default_rate",
        "roc_auc",
    )
    if history.last_number():
        run_metrics = stage(run_metrics, "history")
        unchanged = history.read_latest().join(run_metrics, list(BY_MODEL), "left_anti")
        run_metrics = run_metrics.unionByName(unchanged)
    return history.write(run_metrics)


def metric_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert each run's holdout metrics into the history table and flag model decay."""
    aucs = roc.roc_auc(read_labelled_scores(spark, tables), BY_MODEL)
    run_window = Window.partitionBy("model_name").orderBy("run_id")
    auc = F.col("roc_auc")
    best_prior_auc = F.max(auc).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return upsert_history(Workspace.open(spark, output), aucs).withColumns(
        {
            "previous_run": F.lag("run_id").over(run_window),
            "auc_change": auc - F.lag(auc).over(run_window),
            "best_before": best_prior_auc,
            "decayed": F.coalesce(best_prior_auc - auc > DECAY_MARGIN, F.lit(False)),
        }
    )


def champion_margin_test(spark: SparkSession, tables: str) -> DataFrame:
    """Test each pair of models for a significant difference in ROC AUC on the same loans.

    A loan has one score per candidate in its run, which bounds the fan-out of the self-join.
    """
    scores = read_labelled_scores(spark, tables)
    scores_a, scores_b = (
        scores.withColumnsRenamed(
            {"model_name": f"model_{side}", "score": f"score_{side}"}
        )
        for side in "ab"
    )
    paired = scores_a.join(scores_b, ["run_id", "loan_id", "label"]).filter(
        "model_a < model_b"
    )
    results = roc.compare_roc_aucs(paired, ["run_id", "model_a", "model_b"], "loan_id")
    significant = F.abs(F.col("auc_a") - F.col("auc_b")) > Z_95 * F.col("std_error")
    return results.filter("positives > 1 AND negatives > 1").withColumn(
        "significant", significant
    )


def cost_threshold_choice(spark: SparkSession, tables: str) -> DataFrame:
    """Find the minimum-cost decision threshold for each false negative cost in `MISS_COSTS`."""
    return metrics.min_cost_thresholds(
        read_labelled_scores(spark, tables), BY_MODEL, MISS_COSTS
    )


def risk_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Bucket holdout loans into score deciles and compare predicted and observed default rates."""
    tiers = metrics.score_tiers(
        read_labelled_scores(spark, tables), BY_MODEL, RISK_TIERS
    )
    return tiers.selectExpr(
        *BY_MODEL,
        "tier",
        "rows AS loans",
        "positives AS defaults",
        "min_score AS min_probability",
        "max_score AS max_probability",
        "mean_score AS mean_probability",
        "positives / rows AS default_rate",
        "captured",
    )


def recalibrate_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the mapping from class-weighted scores to calibrated default probabilities."""
    calibrations = fit_calibration(read_labelled_scores(spark, tables), BY_MODEL)
    return calibrations.withColumnRenamed("positive_rate", "default_rate")


def auc_within_grade(
    spark: SparkSession, tables: str, trained: str | None = None
) -> DataFrame:
    """Compute ROC AUC per grade to check whether models add signal beyond the lender's grading.

    Scores are read from the `trained` output directory if provided, otherwise from `tables`.
    """
    grades = distinct_loans(read_loans(spark, tables), ["grade"]).withColumnRenamed(
        "id", "loan_id"
    )
    graded = read_labelled_scores(spark, trained or tables).join(
        grades, "loan_id", "left"
    )
    keys = [*BY_MODEL, "grade"]
    aucs = roc.roc_auc(
        graded.withColumn("grade", normalize_or_default("grade", UNKNOWN_GRADE)), keys
    )
    return aucs.selectExpr(*keys, "positives + negatives AS n", "positives", "roc_auc")
