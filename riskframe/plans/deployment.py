"""Model deployment jobs: promotion, rollback and auditing of each model's predictions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.models.classifiers import (
    DEFAULT_SETTINGS,
    Settings,
    TrainingSet,
    fit_logistic,
)
from riskframe.models.registry import Registry
from riskframe.models.scorecard import Scorecard, ScorecardScorer
from riskframe.operators.metrics import METRICS, binary_metrics
from riskframe.operators.splitting import with_train_test_split
from riskframe.plans import reports
from riskframe.plans.cleaning import CleaningRules, stage_resolved
from riskframe.plans.features import FeatureRules
from riskframe.plans.loans import read_loans
from riskframe.plans.preparation import held_out_rows, training_rows
from riskframe.plans.quality import rank_models, read_labelled_scores
from riskframe.plans.scoring import (
    RUN_DATE,
    applications_to_score,
    parse_applications,
    score,
)
from riskframe.schema import APPLICATION_FIELDS
from riskframe.sources.scratch import stage
from riskframe.sources.workspace import Workspace


def model_info(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the serving run's metrics report and return each candidate's metrics and features."""
    registry = Registry(spark, tables)
    workspace = Workspace.open(spark, output)
    run_id = registry.serving_run()
    in_run = F.col("run_id") == run_id
    reports.write_metrics(
        workspace, rank_models(read_labelled_scores(spark, tables).filter(in_run))
    )
    numeric, categorical = (
        registry.table(name)
        .filter(in_run)
        .select(F.sort_array(F.collect_set("feature")))
        .scalar()
        for name in ("numeric_terms", "category_terms")
    )
    features = {"numeric_features": numeric, "categorical_features": categorical}
    return (
        reports.read_metrics(workspace)
        .withColumns(features)
        .select(
            "model_name",
            _run_id_literal(run_id).alias("run_id"),
            "best_model",
            *METRICS,
            sum(map(F.size, features)).alias("feature_count"),
            *features,
        )
    )


def rollback_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    to_run: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Roll back to the previous model, or to `to_run`, and compare predictions before and after.

    The registry and all saved models are copied to the output folder, where the rollback is
    recorded. Scoring from that folder uses the restored model. The job is idempotent.
    """
    registry = Registry(spark, tables)
    from_run, *previous_runs = (row.run_id for row in reversed(registry.deployments()))
    if to_run is None:
        to_run = next((run for run in previous_runs if run != from_run), from_run)
    from_scorer, to_scorer = (
        ScorecardScorer([card]) for card in registry.scorecards([from_run, to_run])
    )
    registry.copy_to(Workspace.open(spark, output).root).deploy(to_run, "rollback")

    parsed = applications_to_score(spark, tables)
    parsed = parsed.filter(~F.col("is_bad") & F.lit(to_run != from_run))
    baseline = score(
        parsed.withColumn("_input", F.struct("*")),
        from_scorer,
        F.lit(run_date),
        ["_input"],
    )
    baseline = baseline.selectExpr(
        "_input.*",
        "probability_of_default AS probability_before",
        "prediction AS prediction_before",
    )
    rescored = score(
        baseline,
        to_scorer,
        F.lit(run_date),
        ["app_id", "probability_before", "prediction_before"],
    )
    return rescored.select(
        "app_id",
        _run_id_literal(from_run).alias("from_run"),
        _run_id_literal(to_run).alias("to_run"),
        "probability_before",
        F.col("probability_of_default").alias("probability_after"),
        "prediction_before",
        F.col("prediction").alias("prediction_after"),
        (F.col("prediction") != F.col("prediction_before")).alias("changed"),
    ).distinct()


def score_as_deployed(spark: SparkSession, tables: str) -> DataFrame:
    """Score each historical application with the model deployed as of its submission time."""
    registry = Registry(spark, tables)
    deployments = sorted(
        registry.deployments(), key=lambda row: (row.deployed_at, row.deploy_id)
    )
    scorecards = registry.scorecards(sorted({row.run_id for row in deployments}))
    submitted_at = F.col("submitted_at")
    parsed = applications_to_score(spark, tables)
    with_run_id = parsed.withColumn(
        "run_id", _deployed_run_at(submitted_at, deployments)
    )
    scored = score(
        with_run_id,
        ScorecardScorer(scorecards, "run_id"),
        submitted_at.cast("date"),
        ["app_id", "run_id"],
    )
    return scored.select(
        "app_id", "run_id", "prediction", "probability_of_default"
    ).distinct()


def publish_scorecard(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a challenger scorecard and promote it if it beats the serving model on ROC AUC.

    Both are evaluated on the new run's test set, parsed with the scoring rules. The challenger is
    always saved to a copy of the registry in the output folder, even if it is not promoted.
    """
    resolved = stage_resolved(read_loans(spark, tables))
    raw = resolved.withColumn("raw", F.struct(*APPLICATION_FIELDS))
    cleaned = CleaningRules.fit(resolved).apply(raw, ["raw"])
    rules = FeatureRules.fit(cleaned).require_rows()
    split = with_train_test_split(
        stage(rules.apply(cleaned, ["raw"]), "features"), "id", "label"
    )
    classifier = fit_logistic(TrainingSet.of(training_rows(split)), settings)

    registry = Registry(spark, tables).copy_to(Workspace.open(spark, output).root)
    challenger = Scorecard.of(classifier, registry.next_run_id(), rules.income_edges)
    registry.publish(challenger)
    incumbents = (
        registry.scorecards([registry.serving_run()]) if registry.is_serving() else []
    )
    held_out = held_out_rows(split).select("label", "raw.*")
    metrics = stage(
        _evaluate_scorecards([*incumbents, challenger], held_out), "contest"
    )
    best_run_id = metrics.orderBy(F.desc("roc_auc"), "run_id").first().run_id
    registry.deploy(best_run_id, "promote")
    return metrics.select(
        "run_id",
        "model_label",
        (F.col("run_id") == challenger.run_id).alias("is_new"),
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        *METRICS,
        (F.col("run_id") == best_run_id).alias("in_service"),
    )


def _evaluate_scorecards(scorecards: list[Scorecard], loans: DataFrame) -> DataFrame:
    """Compute each scorecard's metrics on the same raw loans, which must have a `label` column."""
    run_ids = F.explode(F.array(*(_run_id_literal(card.run_id) for card in scorecards)))
    with_run_id = parse_applications(loans).withColumn("run_id", run_ids)
    scored = score(
        with_run_id,
        ScorecardScorer(scorecards, "run_id"),
        F.lit(RUN_DATE),
        ["run_id", "label"],
    )
    scores = scored.selectExpr(
        "run_id", "model_used AS model_label", "label", "probability AS score"
    )
    return binary_metrics(stage(scores, "scores").dropna(), ["run_id", "model_label"])


def _run_id_literal(run_id: int) -> Column:
    return F.lit(run_id).cast("long")


def _deployed_run_at(timestamp: Column, deployments: list[Row]) -> Column:
    """Build a binary search expression for the latest run deployed at or before `timestamp`."""
    middle = len(deployments) // 2
    is_deployed = timestamp >= F.lit(deployments[middle].deployed_at.isoformat()).cast(
        "timestamp_ntz"
    )
    if len(deployments) == 1:
        return F.when(is_deployed, _run_id_literal(deployments[0].run_id))
    earlier_run = _deployed_run_at(timestamp, deployments[:middle])
    return F.when(
        is_deployed, _deployed_run_at(timestamp, deployments[middle:])
    ).otherwise(earlier_run)
