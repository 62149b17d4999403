"""Test that model files round-trip and only complete models of the expected kind are loaded."""

import numpy as np
import pytest

from riskframe.errors import MissingInputError, OutputTakenError, UnusableDataError
from riskframe.llm.model_files import read_model, write_model


@pytest.fixture
def saved(spark, tmp_path):
    path = tmp_path / "model.npz"
    write_model(
        spark, str(path), "language", names=["é", ""], matrix=np.eye(2, dtype="f4") / 3
    )
    return path


def test_values_and_arrays_round_trip_exactly(spark, saved):
    fields = read_model(spark, str(saved), "language")
    np.testing.assert_array_equal(
        fields.pop("matrix"), np.eye(2, dtype="f4") / 3, strict=True
    )
    assert fields == {"kind": "language", "names": ["é", ""]}


def test_existing_model_is_not_overwritten(spark, saved):
    with pytest.raises(OutputTakenError):
        write_model(spark, str(saved), "quality")


def test_missing_model_and_wrong_kind_are_rejected(spark, saved):
    with pytest.raises(MissingInputError):
        read_model(spark, str(saved.parent), "language")
    with pytest.raises(UnusableDataError, match="not a model of toxicity"):
        read_model(spark, str(saved), "toxicity")


def test_truncated_and_pickled_files_are_rejected(spark, saved, tmp_path):
    # Both files are synthetic test inputs.
    (tmp_path / "cut.npz").write_bytes(saved.read_bytes()[:-30])
    np.savez(
        tmp_path / "pickled.npz", header='{"kind": "language"}', code=np.array([len])
    )
    for name in ("cut.npz", "pickled.npz"):
        with pytest.raises(UnusableDataError, match="not a whole model"):
            read_model(spark, str(tmp_path / name), "language")
