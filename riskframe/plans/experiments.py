"""Experiments that each fit several logistic regression models in parallel."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.models.classifiers import (
    DEFAULT_SETTINGS,
    Settings,
    TrainingSet,
    fit_logistic,
    fit_logistic_models,
)
from riskframe.models.encoding import VECTOR, Encoding
from riskframe.operators.metrics import confusion_counts, positive_class_ratios
from riskframe.operators.roc import roc_auc
from riskframe.operators.splitting import with_fold
from riskframe.plans.features import build_features
from riskframe.plans.loans import read_loans
from riskframe.plans.preparation import held_out_rows, split_features, training_rows
from riskframe.plans.training import materialize_scores
from riskframe.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    PROXY_FEATURES,
)
from riskframe.session import run_in_parallel
from riskframe.sources.scratch import stage
from riskframe.sources.tables import local_table

# Features excluded from each model variant.
ABLATIONS = {
    "all": (),
    "no_grading": ("grade", "sub_grade", "int_rate"),
    "no_proxies": PROXY_FEATURES,
}

POSITIVE_WEIGHTS = (1, 3, 6, 9)
FOLDS = 3


def out_of_time_validation(
    spark: SparkSession, tables: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure model decay: evaluate each issue year with a model trained on all earlier years."""
    features = build_features(read_loans(spark, tables)).dropna(subset="issue_year")
    issue_year = F.col("issue_year").cast("int")
    yearly_counts = (
        features.groupBy(issue_year).agg(F.count("*"), F.sum("label")).collect()
    )

    report_rows = []
    test_years = []
    train_rows = 0
    train_positives = 0
    for year, test_rows, test_positives in sorted(yearly_counts):
        if train_rows:
            report_rows.append((year, train_rows, test_rows, test_positives))
        if 0 < train_positives < train_rows and 0 < test_positives < test_rows:
            test_years.append(year)
        train_rows = train_rows + test_rows
        train_positives = train_positives + test_positives

    def score_year(year: int) -> DataFrame:
        classifier = fit_logistic(
            TrainingSet.of(features.filter(issue_year < year)), settings
        )
        return materialize_scores(
            classifier, features.filter(issue_year == year), issue_year=year
        )

    report = local_table(
        spark,
        report_rows,
        "issue_year int, train_rows long, test_rows long, test_positives long",
    )
    if not test_years:
        return report.withColumn("roc_auc", F.lit(None).cast("double"))
    scores = _run_trials(spark, score_year, test_years)
    return report.join(
        roc_auc(scores, ["issue_year"]).select("issue_year", "roc_auc"),
        "issue_year",
        "left",
    )


def feature_group_ablation(
    spark: SparkSession, tables: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the AUC lost by dropping grading features or proxies for protected attributes."""
    split = split_features(read_loans(spark, tables))
    train = training_rows(split)
    encoding = Encoding.fit(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES)

    def score_variant(variant: str) -> DataFrame:
        excluded = ABLATIONS[variant]
        classifier = fit_logistic(
            TrainingSet.of(train, encoding.without(excluded)), settings
        )
        feature_count = len(FEATURES) - len(excluded)
        return materialize_scores(
            classifier,
            held_out_rows(split),
            variant=variant,
            feature_count=feature_count,
        )

    scores = _run_trials(spark, score_variant, ABLATIONS)
    auc = F.col("roc_auc")
    baseline_auc = F.max(F.when(F.col("variant") == "all", auc)).over(
        Window.partitionBy()
    )
    return roc_auc(scores, ["variant", "feature_count"]).select(
        "variant",
        "feature_count",
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        auc,
        (baseline_auc - auc).alias("auc_loss"),
    )


def tune_class_weight(
    spark: SparkSession, tables: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Tune the class weight of defaulted loans by cross-validated F1, without using the test set.

    Each fold's training and validation sets are encoded once and reused for all weights.
    """
    train = training_rows(split_features(read_loans(spark, tables)))
    folds = stage(with_fold(train, "id", "label", FOLDS), "folds")
    fold = F.col("fold")

    def score_fold(fold_id: int) -> DataFrame:
        train_set = TrainingSet.of(folds.filter(fold != fold_id))
        validation = folds.filter(fold == fold_id)
        classifiers = fit_logistic_models(
            train_set, [(1, weight) for weight in POSITIVE_WEIGHTS], settings
        )
        df = train_set.encoding.with_vector(validation).select("label", VECTOR)
        for weight, classifier in zip(POSITIVE_WEIGHTS, classifiers):
            df = classifier.score(df, *df.columns).toDF(*df.columns, str(weight))
        staged = stage(df.drop(VECTOR), "scores")
        scores = staged.unpivot("label", None, "positive_weight", "score")
        return scores.withColumn(
            "positive_weight", F.col("positive_weight").cast("int")
        )

    counts = confusion_counts(
        _run_trials(spark, score_fold, range(FOLDS)), ["positive_weight"]
    )
    ratios = positive_class_ratios()
    rank = F.row_number().over(Window.orderBy(F.desc("f1_score"), "positive_weight"))
    return (
        counts.withColumns(ratios)
        .withColumn("is_best", rank == 1)
        .selectExpr(
            "positive_weight",
            "tn + fp + fn + tp AS n",
            "fn + tp AS positives",
            "tp",
            "fp",
            *ratios,
            "is_best",
        )
    )


def _run_trials(spark: SparkSession, score_fn: Callable, trials: Iterable) -> DataFrame:
    """Run the trials in parallel and union their scores."""
    return reduce(
        DataFrame.union, run_in_parallel(spark, [partial(score_fn, t) for t in trials])
    )
