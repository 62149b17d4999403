"""Tests for logistic regression against exact reference solutions, and for tree model training."""

import hashlib
from dataclasses import replace
from threading import Barrier
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.models import newton
from riskframe.models.classifiers import (
    LOGISTIC,
    TRAINERS,
    TREE_BOOSTING,
    Classifier,
    TrainingSet,
    fit_boosted_trees,
    fit_logistic,
    fit_logistic_models,
    fit_random_forest,
)
from riskframe.models.encoding import Encoding
from riskframe.operators import lookups
from riskframe.plans import experiments, preparation, training
from riskframe.plans.loans import read_loans
from riskframe.plans.preparation_sql import ENCODE_FEATURES_SQL
from riskframe.sources.workspace import Workspace
from tests import brute_force
from tests.support import (
    SMALL_MODEL_SETTINGS,
    add_rows,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    sample_rows,
    sql_rows,
)


@pytest.fixture(scope="module")
def split(tables) -> tuple[pd.DataFrame, pd.DataFrame]:
    return brute_force.split(tables)


def test_logistic_coefficients_minimize_objective(spark, tables, split):
    train, _ = split
    inputs = brute_force.encode(train, train)
    weights = brute_force.balanced_weights(train.label)
    coefficients = {
        row[:2]: row.coefficient
        for row in training.logistic_coefficients(spark, tables).collect()
    }
    assert coefficients.keys() == set(inputs)
    fitted = np.array([coefficients[column] for column in inputs])
    exact = brute_force.fit_logistic(inputs, train.label, weights)
    fitted_loss, min_loss = (
        brute_force.logistic_objective(inputs, train.label, weights, c)
        for c in (fitted, exact)
    )
    assert min_loss <= fitted_loss <= min_loss * 1.0001


def test_logistic_probabilities_match_reference(spark, tables, split):
    scored = training.train_logistic(spark, tables).toPandas().sort_values("id")
    assert scored.id.tolist() == split[1].id.tolist()
    assert scored.probability.tolist() == pytest.approx(
        brute_force.logistic_probabilities(*split), abs=0.002
    )


def test_out_of_time_validation_trains_on_prior_years(spark, tables, split):
    loans = pd.concat(split)
    results = collect_by_key(
        experiments.out_of_time_validation(spark, tables), "issue_year"
    )
    assert sorted(results) == sorted(loans.issue_year.dropna().unique())[1:]
    for year, row in results.items():
        train = loans[loans.issue_year < year]
        holdout = loans[loans.issue_year == year]
        expected_counts = [len(train), len(holdout), holdout.label.sum()]
        assert [
            row["train_rows"],
            row["test_rows"],
            row["test_positives"],
        ] == expected_counts
        expected_auc = brute_force.roc_auc(
            holdout.label, brute_force.logistic_probabilities(train, holdout)
        )
        assert row["roc_auc"] == pytest.approx(expected_auc, abs=0.01)


def test_ablation_variants_exclude_their_feature_groups(spark, tables, split):
    results = collect_by_key(
        experiments.feature_group_ablation(spark, tables), "variant"
    )
    for variant, omitted in experiments.ABLATIONS.items():
        row = results[variant]
        expected_auc = brute_force.roc_auc(
            split[1].label, brute_force.logistic_probabilities(*split, omitted)
        )
        assert (row["feature_count"], row["test_rows"]) == (
            31 - len(omitted),
            len(split[1]),
        )
        assert row["roc_auc"] == pytest.approx(expected_auc, abs=0.005)
        assert row["auc_loss"] == results["all"]["roc_auc"] - row["roc_auc"]


def test_each_class_weight_is_cross_validated(spark, tables, split):
    train = split[0].assign(
        draw=[hashlib.md5(f"42:{n}".encode()).hexdigest() for n in split[0].id]
    )
    train["fold"] = train.sort_values("draw").groupby("label").cumcount() % 3
    results = collect_by_key(
        experiments.tune_class_weight(spark, tables), "positive_weight"
    )
    for weight in experiments.POSITIVE_WEIGHTS:
        flagged = []
        for fold, validation in train.groupby("fold"):
            fold_train = train[train.fold != fold]
            p = brute_force.logistic_probabilities(
                fold_train, validation, weights=np.where(fold_train.label, weight, 1)
            )
            flagged += validation.label[p >= 0.5].tolist()
        row = results[weight]
        assert (row["n"], row["positives"]) == (len(train), train.label.sum())
        assert (row["tp"], row["fp"]) == pytest.approx(
            (flagged.count(1), flagged.count(0)), abs=1
        )
    best_weight = max(sorted(results), key=lambda weight: results[weight]["f1_score"])
    assert [weight for weight, row in results.items() if row["is_best"]] == [
        best_weight
    ]


def test_random_forest_is_deterministic_across_core_counts(spark, tables):
    df = preparation.split_features(read_loans(spark, tables))
    prediction_sets = set()
    for cores in (2, 5):
        with patch.object(SparkContext, "defaultParallelism", cores):
            doubled_df = df.union(df.withColumn("id", -F.col("id") - 99))
            data = TrainingSet.of(doubled_df.repartition(cores))
            scored_df = fit_random_forest(data, SMALL_MODEL_SETTINGS).with_probability(
                df
            )
        prediction_sets.add(
            frozenset(scored_df.select("id", F.round("probability", 9)).collect())
        )
    assert len(prediction_sets) == 1


def test_tree_models_subsample_only_when_configured(spark):
    df = spark.range(1000).selectExpr(
        "id", "int(id % 5 = 0) AS label", "double(id) AS size", "string(id % 3) AS kind"
    )
    data = TrainingSet.of(df, Encoding.fit(df, ["size"], ["kind"]))
    assert (
        data.at_most(SMALL_MODEL_SETTINGS.max_tree_rows, 1)
        is data.at_most(1000, 1)
        is data
    )
    sample = data.at_most(500, SMALL_MODEL_SETTINGS.seed)
    assert (sample.negatives, sample.positives, sample.rows.count()) == (400, 100, 500)
    for fit in (fit_random_forest, fit_boosted_trees):
        models = fit(data, replace(SMALL_MODEL_SETTINGS, max_tree_rows=500)), fit(
            sample, SMALL_MODEL_SETTINGS
        )
        assert_same_rows(
            *(collect_rows(model.with_probability(df)) for model in models)
        )


def test_training_requires_both_classes(spark, own_tables):
    add_rows(
        own_tables,
        "loans",
        [row for row in sample_rows("loans") if row["loan_status"] == "Fully Paid"],
    )
    with pytest.raises(UnusableDataError, match="both labels"):
        training.train_models(spark, own_tables)


def test_encoding_matches_sql_when_categories_exceed_broadcast_limit(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 300)
    assert_same_rows(
        collect_rows(preparation.encode_features(spark, tables)),
        sql_rows(ENCODE_FEATURES_SQL, tables),
    )


def test_logistic_model_one_hot_encodes_high_cardinality_column(spark):
    df = spark.range(240_000).selectExpr(
        "id",
        "int(id % 3 = 0) AS label",
        "double(id % 7) AS size",
        "string(id % 120000) AS kind",
    )
    classifier = fit_logistic(TrainingSet.of(df, Encoding.fit(df, ["size"], ["kind"])))
    _, *indicators = classifier.coefficients()
    assert len(indicators) == 120_000
    assert all(
        (weight > 0) == (int(category) % 3 == 0) for _, category, weight in indicators
    )


def test_boosting_partitions_large_inputs_into_full_task_waves(spark):
    df = spark.range(100).selectExpr(
        "id", "int(id % 2) AS label", "1d AS size", "'a' AS kind"
    )
    encoding = Encoding.fit(df, ["size"], ["kind"])
    for rows_per_label, expected_partitions in (
        (20_000, 2),
        (225_000, 12),
        (2_250_000, 24),
    ):
        with patch.object(GBTClassifier, "fit") as mock_fit:
            fit_boosted_trees(TrainingSet(encoding, df, rows_per_label, rows_per_label))
        assert mock_fit.call_args.args[0].rdd.getNumPartitions() == expected_partitions


@pytest.mark.parametrize(("cores", "alone"), [(12, [TREE_BOOSTING]), (48, [])])
def test_boosting_runs_serially_only_when_it_saturates_cores(spark, cores, alone):
    barrier = Barrier(len(TRAINERS) - len(alone), timeout=60)
    finished = []

    def fake_fit(name: str) -> tuple:
        finished_at_start = list(finished)
        if name not in alone:
            barrier.wait()
        finished.append(name)
        return name, finished_at_start

    data = TrainingSet(None, spark.range(0), 400_000, 50_000)
    with patch.object(SparkContext, "defaultParallelism", cores):
        results = training.fit_candidates(data, fake_fit)
    assert results == [(name, [] if name in alone else alone) for name in TRAINERS]


def test_paired_encoding_preserves_boosting_predictions_with_fewer_features(
    spark, output
):
    df = spark.range(12_000).selectExpr(
        "id",
        "int(pmod(hash(id), 100) < 5 + id % 12 * 7 % 12 * 4 + id % 7) AS label",
        "double(id % 7) AS size",
        "CASE WHEN id < 20 THEN 'rare' WHEN id % 101 > 0 THEN string(id % 12) END AS kind",
    )
    data = TrainingSet.of(df, Encoding.fit(df, ["size"], ["kind"]))
    workspace = Workspace.open(spark, str(output))
    fit_boosted_trees(data, SMALL_MODEL_SETTINGS).save(workspace)
    paired = Classifier.load(workspace, TREE_BOOSTING)
    with patch.object(Encoding, "paired", return_value=data.encoding):
        one_hot = fit_boosted_trees(data, SMALL_MODEL_SETTINGS)
    assert (one_hot.model.numFeatures, paired.model.numFeatures) == (14, 9)
    test_df = df.where("id < 200").union(spark.sql("SELECT -1L, 0, 3d, 'unseen'"))
    assert_same_rows(
        *(collect_rows(model.with_probability(test_df)) for model in (paired, one_hot))
    )


def test_large_logistic_fit_converges_in_few_iterations_for_all_class_weights(
    spark, output
):
    df = spark.range(100_000, numPartitions=3).selectExpr(
        "id",
        "int(pmod(hash(id), 100) < 3 + id % 7 * 3 + id % 4 * 5) AS label",
        "double(id % 7) AS size",
        "string(id % 4) AS kind",
    )
    data = TrainingSet.of(df, Encoding.fit(df.where("kind != '3'"), ["size"], ["kind"]))
    loans = df.toPandas()
    scaling = data.encoding.scalings["size"]
    scaled_size = (loans["size"] - scaling.center) / scaling.spread
    inputs = np.column_stack(
        [scaled_size, *(loans.kind == kind for kind in "012"), np.ones(len(loans))]
    )
    class_weights = [(1, 1), (1, 9)]
    classifiers = fit_logistic_models(
        data, class_weights, replace(SMALL_MODEL_SETTINGS, max_iterations=7)
    )
    for weights, classifier in zip(class_weights, classifiers, strict=True):
        coefficients = classifier.model.coefficients.toArray()
        expected = 1 / (
            1 + np.exp(-inputs @ [*coefficients, classifier.model.intercept])
        )
        weighted_residuals = np.take(weights, loans.label) * (
            expected - loans.label.to_numpy()
        )
        assert inputs.T @ weighted_residuals + [*coefficients, 0] == pytest.approx(
            0, abs=1e-4
        )
    workspace = Workspace.open(spark, str(output))
    classifier.save(workspace)
    scored_df = Classifier.load(workspace, LOGISTIC).with_probability(
        df.where("id < 28")
    )
    assert scored_df.toPandas().sort_values("id").probability.tolist() == pytest.approx(
        expected[:28]
    )


def test_newton_step_is_halved_after_overshooting():
    fit = newton.LogisticFit((1, 1), np.zeros(1))
    ridge = np.zeros(1)
    fit.advance(np.array([5.0, -8.0, 1.0]), ridge)
    fit.advance(np.array([6.0, 3.0, 1.0]), ridge)
    assert (fit.coefficients.tolist(), fit.has_converged) == ([4.0], False)
