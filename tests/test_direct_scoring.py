"""Test that a logistic model with few features is scored with a native Spark expression."""

import pytest

from riskframe.models import encoding
from riskframe.models.classifiers import fit_logistic
from tests.test_binned_trees import make_synthetic_loans


@pytest.mark.parametrize("most_listed", [100, 0])
def test_expression_scoring_matches_mllib(spark, monkeypatch, capsys, most_listed):
    monkeypatch.setattr(encoding, "_MAX_LISTED", most_listed)
    data = make_synthetic_loans(spark, 1000)
    classifier = fit_logistic(data)
    edge_case_values = (
        "(-1L, 0, 1e9d, NULL, 2d, 'unseen'), (-2L, 0, -1e9d, 3d, NULL, NULL)"
    )
    df = data.rows.union(spark.sql(f"VALUES {edge_case_values}"))
    expected_df = classifier.score(classifier.encoding.with_vector(df), "id")
    actual_df = classifier.with_probability(df).select("id", "probability")
    assert dict(actual_df.collect()) == pytest.approx(
        dict(expected_df.collect()), abs=1e-14
    )
    actual_df.explain()
    plan = capsys.readouterr().out
    assert "UDF" not in plan
    assert ("Join" in plan) == (most_listed == 0)
