"""Tests for models trained at their default sizes and evaluated on holdout loans."""

import pytest

from tests import brute_force
from tests.full_size import MARGINS


@pytest.mark.parametrize(("job", "scale"), MARGINS)
def test_auc_meets_interest_rate_baseline_within_margin(
    full_size, record_property, job, scale
):
    scored = full_size[job, scale]
    assert scored.probability.between(0, 1).all()
    model_auc, baseline_auc = (
        brute_force.roc_auc(scored.label, scored[c])
        for c in ("probability", "int_rate")
    )
    record_property("roc_auc", model_auc)
    assert model_auc > baseline_auc - MARGINS[job, scale]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_random_forest_uses_balanced_class_weights(full_size, scale):
    scored = full_size["train_random_forest", scale]
    assert 0.3 < scored.groupby("label").probability.mean().mean() < 0.6
