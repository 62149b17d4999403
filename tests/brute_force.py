"""Brute-force reference implementations of the library's distributed computations."""

import csv
import io
import math
import re

import numpy as np
import pandas as pd

from riskframe.plans.features_sql import ENGINEER_FEATURES_SQL
from riskframe.plans.preparation_sql import STRATIFIED_SPLIT_SQL
from riskframe.schema import CATEGORICAL_FEATURES, LOAN_SCHEMA, NUMERIC_FEATURES
from riskframe.sources.csv_files import NULL_MARKERS
from tests.support import sql_rows


def split(tables: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the train and test features, each sorted by loan id."""
    features = pd.DataFrame(sql_rows(ENGINEER_FEATURES_SQL, tables))
    loans = features.merge(
        pd.DataFrame(sql_rows(STRATIFIED_SPLIT_SQL, tables))
    ).sort_values("id")
    return loans[loans.side == "train"], loans[loans.side == "test"]


def pairwise_wins(labels, scores) -> np.ndarray:
    """Compare each positive-negative pair: 1 if the positive scores higher, 0.5 if tied, else 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0])) / 2


def roc_auc(labels, scores) -> float:
    return pairwise_wins(labels, scores).mean()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def encode(train: pd.DataFrame, df: pd.DataFrame, excluded=()) -> pd.DataFrame:
    """Impute, scale and one-hot encode `df` using training statistics; the intercept comes last."""
    columns = {}
    for name in (name for name in NUMERIC_FEATURES if name not in excluded):
        imputed = train[name].fillna(train[name].median())
        scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
        columns[name, ""] = (
            df[name].fillna(train[name].median()) - imputed.mean()
        ) / scale
    for name in (name for name in CATEGORICAL_FEATURES if name not in excluded):
        columns |= {
            (name, category): df[name] == category for category in train[name].unique()
        }
    return pd.DataFrame(columns | {("intercept", ""): 1}).astype(float)


def balanced_weights(labels: pd.Series) -> np.ndarray:
    return (len(labels) / (2 * labels.map(labels.value_counts()))).to_numpy()


def logistic_objective(inputs, labels, weights, coefficients) -> float:
    margins = np.asarray(inputs) @ coefficients
    losses = np.logaddexp(0, margins) - np.asarray(labels) * margins
    return weights @ losses + coefficients[:-1] @ coefficients[:-1] / 2


def fit_logistic(inputs, labels, weights, penalty: float = 1.0) -> np.ndarray:
    """Solve L2-regularized logistic regression with damped Newton's method (step size 0.5)."""
    inputs = np.asarray(inputs)
    labels = np.asarray(labels)
    ridge = np.diag([penalty] * (inputs.shape[1] - 1) + [0.0])
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(60):
        p = sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (weights * (p - labels)) + ridge @ coefficients
        hessian = inputs.T * (weights * p * (1 - p)) @ inputs + ridge
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    return coefficients


def logistic_probabilities(
    train: pd.DataFrame, df: pd.DataFrame, excluded=(), weights=None
):
    """Fit a logistic model on `train` and return its predicted probabilities for `df`."""
    weights = balanced_weights(train.label) if weights is None else weights
    coefficients = fit_logistic(encode(train, train, excluded), train.label, weights)
    return sigmoid(encode(train, df, excluded).to_numpy() @ coefficients)


def parse_csv_record(text: str) -> list | None:
    """Parse a record into typed values with Python's CSV reader, or return None if invalid."""
    try:
        (fields,) = csv.reader(io.StringIO(text, newline=""), strict=True)
        values = [
            _cast_field(raw, field.dataType.simpleString())
            for raw, field in zip(fields, LOAN_SCHEMA, strict=True)
        ]
    except (csv.Error, ValueError):
        return None
    return None if values[0] is None else values


def _cast_field(field: str, data_type: str):
    if field in NULL_MARKERS or data_type == "string":
        return None if field in NULL_MARKERS else field
    number = int(field) if data_type == "bigint" else float(field)
    if not math.isfinite(number) or re.search(r"[^-+.eE0-9\s]", field):
        raise ValueError(field)
    return number
