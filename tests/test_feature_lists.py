"""Test that training on large datasets passes features to Python workers as array columns."""

from unittest.mock import patch

import pytest

from riskframe.models import classifiers
from tests.support import SMALL_MODEL_SETTINGS
from tests.test_binned_trees import make_synthetic_loans, predict_probabilities


@pytest.mark.parametrize("name", classifiers.TRAINERS)
def test_fit_passes_three_columns_regardless_of_feature_count(spark, monkeypatch, name):
    data = make_synthetic_loans(spark, 2000)
    df_class = type(data.rows)
    monkeypatch.setattr(classifiers, "_MIN_LONG_ROWS", 0)
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as spy:
        classifier = classifiers.TRAINERS[name](data, SMALL_MODEL_SETTINGS)
    assert {len(call.args[0].columns) for call in spy.call_args_list} == {3}
    assert len(set(predict_probabilities(classifier, data))) > 1
