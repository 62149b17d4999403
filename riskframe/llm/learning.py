"""Shared text classifier utilities: fold assignment, label sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42

_MAX_NEWTON_STEPS = 100


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return `doc_id` and `label` for documents whose labels are all 0 or all 1, ignoring nulls."""
    non_null = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).dropna()
    min_max = F.min("label").alias("label"), F.max("label").alias("top")
    label_ranges = non_null.groupBy("doc_id").agg(*min_max)
    return label_ranges.filter("label = top AND label IN (0, 1)").drop("top")


def sample_by_hash(df: DataFrame, max_rows: int, seed: int = SEED) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by a hash of their values."""
    return df.orderBy(F.xxhash64(F.lit(seed), *df.columns), *df.columns).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights, minimising log loss + `penalty` / 2 * ||weights - prior||^2.

    Uses Newton's method with step halving, which suits a small number of dense features. Returns
    the prior for empty input.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_losses = np.logaddexp(0, logits) - labels * logits
        return log_losses.sum() + penalty / 2 * np.square(weights - prior).sum()

    weights = prior.astype(float)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights
