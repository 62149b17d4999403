"""Test the binned tree models for large datasets against MLlib models fit on the same rows."""

from dataclasses import replace

import numpy as np
import pytest

from riskframe.models import classifiers
from riskframe.models.classifiers import Classifier, TrainingSet
from riskframe.models.encoding import Encoding
from riskframe.sources.workspace import Workspace
from tests.support import SMALL_MODEL_SETTINGS


def make_synthetic_loans(spark, num_rows: int) -> TrainingSet:
    df = spark.range(num_rows, numPartitions=3).selectExpr(
        "id",
        "int(pmod(hash(id), 100) < 5 + id % 12 * 7 % 12 * 4 + id % 7 + id % 997 / 50) AS label",
        "double(id % 7) AS size",
        "CASE WHEN id % 53 > 0 THEN sqrt(id % 997) END AS amount",
        "1d AS constant",
        "CASE WHEN id < 20 THEN 'rare' WHEN id % 101 > 0 THEN string(id % 12) END AS kind",
    )
    return TrainingSet.of(
        df, Encoding.fit(df, ["size", "amount", "constant"], ["kind"])
    )


def predict_probabilities(classifier: Classifier, data: TrainingSet) -> list[float]:
    unseen_df = data.rows.sparkSession.sql("SELECT -1L, 0, 99d, NULL, 2d, 'unseen'")
    scored_df = classifier.with_probability(
        data.rows.filter("id < 2000").union(unseen_df)
    )
    return [row.probability for row in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    return make_synthetic_loans(spark, 6000)


@pytest.fixture(scope="module")
def long_data(spark) -> TrainingSet:
    return make_synthetic_loans(spark, 100_000)


def test_binned_boosting_matches_mllib(data, monkeypatch):
    settings = replace(SMALL_MODEL_SETTINGS, boosting_trees=12, boosting_depth=4)
    expected = predict_probabilities(
        classifiers.fit_boosted_trees(data, settings), data
    )
    monkeypatch.setattr(classifiers, "_MIN_LONG_ROWS", 0)
    binned_classifier = classifiers.fit_boosted_trees(data, settings)
    assert len(binned_classifier.model.trees) == 12
    assert predict_probabilities(binned_classifier, data) == pytest.approx(
        expected, abs=1e-6
    )


def test_saved_mllib_and_binned_models_overwrite_each_other(
    spark, data, long_data, output
):
    workspace = Workspace.open(spark, str(output))
    mllib, binned = (
        classifiers.fit_boosted_trees(dataset, SMALL_MODEL_SETTINGS)
        for dataset in (data, long_data)
    )
    for classifier in (mllib, binned, mllib):
        classifier.save(workspace)
        loaded = Classifier.load(workspace, classifier.name)
        assert predict_probabilities(loaded, data) == predict_probabilities(
            classifier, data
        )


def test_binned_forest_matches_mllib_within_sampling_noise(data, monkeypatch):
    settings = replace(SMALL_MODEL_SETTINGS, forest_trees=200)
    expected = predict_probabilities(
        classifiers.fit_random_forest(data, settings), data
    )
    monkeypatch.setattr(classifiers, "_MIN_LONG_ROWS", 0)
    actual = predict_probabilities(classifiers.fit_random_forest(data, settings), data)
    assert np.abs(np.subtract(actual, expected)).mean() < 0.015
    assert np.corrcoef(actual, expected)[0, 1] > 0.98
