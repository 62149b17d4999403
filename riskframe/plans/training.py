"""Training stage: split the data, fit and save three candidate models, and select the champion."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.models.champion import SPLIT_TABLE, TrainingRun, has_champion
from riskframe.models.classifiers import (
    DEFAULT_SETTINGS,
    LOGISTIC,
    RANDOM_FOREST,
    TRAINERS,
    TREE_BOOSTING,
    Classifier,
    Settings,
    TrainingSet,
    fit_logistic,
)
from riskframe.operators.metrics import with_champion
from riskframe.operators.roc import roc_auc
from riskframe.operators.splitting import TEST, TRAIN, with_train_test_split
from riskframe.plans.cleaning import run_cleaning
from riskframe.plans.features import FEATURE_TABLE, INCOME_EDGES, run_features
from riskframe.plans.loans import read_loans
from riskframe.plans.preparation import held_out_rows, split_features, training_rows
from riskframe.session import run_in_parallel
from riskframe.sources.scratch import stage
from riskframe.sources.tables import local_table
from riskframe.sources.workspace import Workspace

log = logging.getLogger(__name__)


def materialize_scores(
    classifier: Classifier, df: DataFrame, **tags: int | str
) -> DataFrame:
    """Score the rows and materialize id, label and score, plus literal columns tagging the model."""
    tag_columns = [F.lit(value).alias(name) for name, value in tags.items()]
    scored_df = classifier.with_probability(df).withColumnRenamed(
        "probability", "score"
    )
    return stage(scored_df.select(*tag_columns, "id", "label", "score"), "scores")


def fit_candidates(
    training_set: TrainingSet, fit: Callable[[str], tuple]
) -> list[tuple]:
    """Return `fit(name)` for each candidate, running the fits concurrently when cores allow.

    Boosting runs many short sequential jobs, each tied to the executors that cached its rows. If
    it can saturate the cores, it runs first on its own: its rows are then cached evenly, do not
    compete with the random forest's for memory, and its jobs do not queue behind the forest's
    long tasks.
    """
    spark = training_set.rows.sparkSession
    results = {}
    if training_set.boosting_tasks() >= spark.sparkContext.defaultParallelism:
        results[TREE_BOOSTING] = fit(TREE_BOOSTING)
    pending = [name for name in TRAINERS if name not in results]
    results.update(
        zip(pending, run_in_parallel(spark, [partial(fit, name) for name in pending]))
    )
    return [results[name] for name in TRAINERS]


def run_training(
    workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on the saved features, save the split, models and champion, and return the ranking.

    The candidates share one feature encoding. The previous champion stays active until all
    outputs of the new run are saved.
    """
    ranking_df, promote_champion = fit_run(
        TrainingRun.start(workspace), workspace, settings
    )
    promote_champion()
    return ranking_df


def fit_run(
    run: TrainingRun, workspace: Workspace, settings: Settings
) -> tuple[DataFrame, Callable[[], None]]:
    """Save a run's split and fitted models; return the ranking and a callback to commit the run."""
    spark = workspace.spark
    features_df = workspace.load(FEATURE_TABLE, "the features stage")
    income_edges = workspace.load_document(INCOME_EDGES, "the features stage")
    split_df = run.folder.save(
        SPLIT_TABLE, with_train_test_split(features_df, "id", "label"), by=("side",)
    )
    split_counts = _validate_and_count_splits(split_df)
    training_set = TrainingSet.of(training_rows(split_df))

    def fit_and_score(name: str) -> tuple[Classifier, DataFrame]:
        classifier = TRAINERS[name](training_set, settings)
        return classifier, materialize_scores(
            classifier, held_out_rows(split_df), model_name=name
        )

    classifiers, score_dfs = zip(*fit_candidates(training_set, fit_and_score))
    auc_df = roc_auc(reduce(DataFrame.union, score_dfs), ["model_name"])
    ranking_df = with_champion(auc_df, [], "model_name").select(
        "model_name",
        F.lit(split_counts[TRAIN]).cast("long").alias("train_rows"),
        F.lit(split_counts[TEST]).cast("long").alias("test_rows"),
        "roc_auc",
        "is_champion",
    )
    ranking_df, *_ = run_in_parallel(
        spark,
        [
            partial(run.folder.save, "ranking", ranking_df),
            *(partial(classifier.save, run.folder) for classifier in classifiers),
        ],
    )
    best = ranking_df.filter("is_champion").first()
    log.info(
        "the champion is %s, with a held-out ROC AUC of %.4f",
        best.model_name,
        best.roc_auc,
    )
    champion = next(
        classifier for classifier in classifiers if classifier.name == best.model_name
    )
    return ranking_df, partial(run.finish, champion, income_edges)


def train_from_raw(
    loans: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Run the cleaning, feature and training stages."""
    run_cleaning(loans, workspace)
    run_features(workspace)
    return run_training(workspace, settings)


def ensure_trained_workspace(
    spark: SparkSession, tables: str, output: str | None, settings: Settings
) -> Workspace:
    """Return the workspace, training the models first if it has no champion."""
    workspace = Workspace.open(spark, output)
    if not has_champion(workspace):
        train_from_raw(read_loans(spark, tables), workspace, settings)
    return workspace


def train_models(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the three candidates, and select the champion by held-out ROC AUC."""
    return train_from_raw(
        read_loans(spark, tables), Workspace.open(spark, output), settings
    )


def train_logistic(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the class-balanced logistic model, and score the held-out loans."""
    return _train_single_model(
        LOGISTIC, tables, Workspace.open(spark, output), settings
    )


def train_random_forest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the class-balanced random forest, and score the held-out loans."""
    return _train_single_model(
        RANDOM_FOREST, tables, Workspace.open(spark, output), settings
    )


def train_boosted_trees(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save boosted trees with defaulted loans upweighted, and score the held-out loans."""
    return _train_single_model(
        TREE_BOOSTING, tables, Workspace.open(spark, output), settings
    )


def logistic_coefficients(
    spark: SparkSession, tables: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the class-balanced logistic model and return its coefficients for review."""
    train_df = training_rows(split_features(read_loans(spark, tables)))
    classifier = fit_logistic(TrainingSet.of(train_df), settings)
    rows = [*classifier.coefficients(), ("intercept", "", classifier.model.intercept)]
    return local_table(
        spark, rows, "feature string, category string, coefficient double"
    )


def _train_single_model(
    name: str, tables: str, workspace: Workspace, settings: Settings
) -> DataFrame:
    split_df = split_features(read_loans(workspace.spark, tables))
    classifier = TRAINERS[name](TrainingSet.of(training_rows(split_df)), settings)
    classifier.save(workspace.folder("models"))
    return classifier.with_probability(held_out_rows(split_df)).select(
        "id", "label", "probability"
    )


def _validate_and_count_splits(split_df: DataFrame) -> dict[str, int]:
    """Validate that the train and test sets each have both labels, and return their row counts."""
    counts = {
        (side, label): n
        for side, label, n in split_df.groupBy("side", "label").count().collect()
    }
    if len(counts) < 4:
        raise UnusableDataError(
            f"both sides need both labels, but the split has only {counts}"
        )
    return {side: counts[side, 0] + counts[side, 1] for side in (TRAIN, TEST)}
