"""Realized performance of deployed models and portfolio risk after the weekly loan updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numbers import double, logit, sigmoid
from riskframe.functions.parsing import parse_month
from riskframe.functions.text import normalize_or_default
from riskframe.models.registry import Registry
from riskframe.models.scorecard import ScorecardScorer
from riskframe.operators.calibration import fit_calibration
from riskframe.operators.lookups import distinct_join_keys
from riskframe.operators.metrics import predicted
from riskframe.operators.roc import roc_auc
from riskframe.plans.cleaning import OUTLIER_COLUMNS, clean
from riskframe.plans.loans import distinct_loans, is_resolved, read_loans
from riskframe.plans.scoring import RUN_DATE, parse_applications, score
from riskframe.plans.updates import (
    VERSION_ORDER,
    overlaid,
    read_updates,
    winning_updates,
)
from riskframe.schema import (
    APPLICATION_FIELDS,
    CHARGED_OFF,
    FULLY_PAID,
    RUNNING,
    UNKNOWN_GRADE,
)
from riskframe.sources.scratch import stage


def realized_performance(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute weekly metrics for every deployed model on loans resolved since the snapshot.

    Each loan is scored from its earliest version to avoid target leakage, and is attributed to the
    week in which its outcome first arrived.
    """
    registry = Registry(spark, tables)
    deployed_run_ids = [row.run_id for row in registry.deployments()]
    run_ids = sorted(set(deployed_run_ids))
    resolved = _newly_resolved_loans(
        read_loans(spark, tables), read_updates(spark, tables)
    )
    exploded_run_id = F.explode(F.lit(run_ids).cast("array<long>"))
    scoring_input = parse_applications(resolved).withColumn("run_id", exploded_run_id)
    keys = ["run_id", "week_start"]
    scorer = ScorecardScorer(registry.scorecards(run_ids), "run_id")
    scored = score(scoring_input, scorer, F.lit(run_date), [*keys, "label"])
    scores = stage(
        scored.selectExpr(*keys, "label", "probability AS score"), "scores"
    ).dropna()

    positives = F.col("positives")
    negatives = F.col("negatives")
    loan_count = positives + negatives
    sum_exprs = {"tp": predicted() * positives, "fp": predicted() * negatives}
    return roc_auc(scores, keys, **sum_exprs, total=F.col("score") * loan_count).select(
        *keys,
        (F.col("run_id") == deployed_run_ids[-1]).alias("is_serving"),
        loan_count.alias("loans"),
        positives,
        *sum_exprs,
        (F.col("total") / loan_count).alias("mean_probability"),
        "roc_auc",
    )


def open_book_risk(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate expected defaults and principal at risk for active loans, by grade and issue year.

    The serving model's scores only rank risk, so they are first calibrated to default rates on the
    cleaned resolved loans. Estimates are null if no calibration can be fitted. Loans with an
    unparseable percentage count as `unscored`; those without a valid issue date get year 0.
    """
    passthrough_columns = ["id", "loan_status", "out_prncp"]
    columns = [*passthrough_columns, *APPLICATION_FIELDS]
    updates = stage(winning_updates(read_updates(spark, tables), columns), "winners")
    raw = F.struct(*passthrough_columns, *OUTLIER_COLUMNS, "grade", "issue_d")
    current_loans = overlaid(read_loans(spark, tables), updates, columns).withColumn(
        "raw", raw
    )
    scorer = Registry(spark, tables).serving_scorer()
    scored = score(parse_applications(current_loans), scorer, F.lit(run_date), ["raw"])
    scored = stage(scored.selectExpr("raw.*", "probability AS score"), "book")

    labeled = clean(scored, fields=(), keep=["score"]).dropna(subset="score")
    calibration = fit_calibration(
        labeled.withColumn("book", F.lit(0)), ["book"]
    ).first()
    slope, intercept = (
        (calibration.slope, calibration.intercept) if calibration else (None, None)
    )
    default_prob = sigmoid(double(intercept) + double(slope) * logit(F.col("score")))
    principal = F.zeroifnull("out_prncp")
    fallback = double(None if slope is None else 0)
    groups = scored.filter(F.col("loan_status") == RUNNING).groupBy(
        normalize_or_default("grade", UNKNOWN_GRADE).alias("grade"),
        F.zeroifnull(F.year(parse_month("issue_d"))).alias("issue_year"),
    )
    return groups.agg(
        F.count("*").alias("loans"),
        F.count_if(F.isnull("score")).alias("unscored"),
        F.sum(principal).alias("principal"),
        F.coalesce(F.sum(default_prob), fallback).alias("expected_defaults"),
        F.coalesce(F.sum(default_prob * principal), fallback).alias(
            "principal_at_risk"
        ),
    )


def _newly_resolved_loans(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the earliest application fields, `label` and `week_start` of newly resolved loans."""
    version = F.struct(*VERSION_ORDER)
    status = F.col("loan_status")
    latest = F.max_by(status, version)
    paid_on, default_on = (
        F.min(F.when(status == outcome, F.col("arrived_at").cast("date")))
        for outcome in (FULLY_PAID, CHARGED_OFF)
    )
    reported_on = F.when(latest == CHARGED_OFF, default_on).when(
        latest == FULLY_PAID, paid_on
    )
    outcomes = updates.groupBy("id").agg(
        (latest == CHARGED_OFF).cast("int").alias("label"),
        F.trunc(reported_on, "week").alias("week_start"),
        F.min_by(F.struct(*APPLICATION_FIELDS), version).alias("first_update"),
    )
    outcomes = stage(outcomes.dropna(subset="week_start"), "outcomes")
    snapshot = loans.join(distinct_join_keys(outcomes, "id"), "id", "semi")
    snapshot = distinct_loans(snapshot, ["loan_status", *APPLICATION_FIELDS]).select(
        "id",
        is_resolved().alias("was_resolved"),
        F.struct(*APPLICATION_FIELDS).alias("snapshot"),
    )
    newly_resolved = outcomes.join(snapshot, "id", "left").filter(
        "was_resolved IS NOT TRUE"
    )
    earliest = newly_resolved.withColumn(
        "oldest", F.coalesce("snapshot", "first_update")
    )
    return earliest.select("oldest.*", "label", "week_start")
