"""Fit the models at their default sizes on the larger sample tables."""

from functools import partial

import pandas as pd

from riskframe.catalog import JOBS
from riskframe.session import build_session, run_in_parallel
from tests import brute_force
from tests.support import sample_tables

# How far each model's held-out ROC AUC may fall below the interest-rate-only baseline.
MARGINS = {
    ("train_boosted_trees", "sf0.1"): 0.07,
    ("train_boosted_trees", "sf0.01"): 0.05,
    ("train_random_forest", "sf0.1"): 0.01,
    ("train_random_forest", "sf0.01"): 0.05,
    ("train_logistic", "sf0.1"): 0.01,
}


def fit_all(scratch: str) -> dict[tuple[str, str], pd.DataFrame]:
    """Return features, labels and probabilities for the held-out loans, keyed by job and scale."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": scratch,
    }
    spark = build_session("local[4]", settings)
    spark.sparkContext.setLogLevel("ERROR")

    def fit_and_score(job: str, scale: str) -> pd.DataFrame:
        tables = sample_tables(scale)
        return (
            JOBS[job](spark, tables)
            .toPandas()
            .merge(brute_force.split(tables)[1], how="outer")
        )

    with spark:
        return dict(
            zip(
                MARGINS,
                run_in_parallel(
                    spark, [partial(fit_and_score, *args) for args in MARGINS]
                ),
            )
        )
