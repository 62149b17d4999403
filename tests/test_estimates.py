"""Test that approximate jobs meet their error bounds on a dataset larger than their sketches."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from riskframe.plans.cleaning import approx_outlier_filter
from riskframe.plans.profiling import (
    approx_distinct_counts,
    approx_frequent_values,
    approx_quantiles,
)
from tests.support import add_rows, collect_by_key, collect_rows, parquet_rows

LOANS = 60_000
COPIES = 20_000


@pytest.fixture(scope="module")
def loans() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    return pd.DataFrame(
        {
            "id": range(LOANS),
            "loan_status": "Fully Paid",
            "annual_inc": np.where(
                rng.random(LOANS) < 0.1, np.nan, rng.lognormal(11, 1, LOANS)
            ),
            "loan_amnt": rng.choice([1000.0, 5000.0, 9000.0], LOANS),
            "dti": rng.normal(15, 5, LOANS),
            "int_rate": rng.gamma(5, 2, LOANS).round(2),
            "policy_code": rng.choice([0.0, -0.0, np.nan], LOANS),
            "emp_title": rng.zipf(1.2, LOANS).astype(str),
        }
    )


@pytest.fixture(scope="module")
def raw(loans) -> pd.DataFrame:
    with_duplicates = pd.concat([loans, loans.iloc[[1] * COPIES]])
    return with_duplicates.assign(int_rate=with_duplicates.int_rate.astype(str) + "%")


@pytest.fixture(scope="module")
def book(raw, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("book")
    for start in range(3):
        add_rows(tables_dir, "loans", raw.iloc[start::3].to_dict("records"))
    return str(tables_dir)


def _assert_near_quantile(estimate: float, values: pd.Series, fraction: float) -> None:
    assert (values < estimate).mean() <= fraction + 0.001
    assert (values <= estimate).mean() >= fraction - 0.001


def test_quantiles(spark, book, loans):
    rows = collect_rows(approx_quantiles(spark, book))
    assert len(rows) == 75
    for row in rows:
        if row["column_name"] in loans:
            values = loans[row["column_name"]].dropna()
            assert row["n"] == len(values)
            _assert_near_quantile(
                row["estimate"], values, float(Fraction(row["fraction"]))
            )
        else:
            assert (row["n"], row["estimate"]) == (0, None)


def test_outlier_filter(spark, book, loans, output):
    remaining = loans
    for step in approx_outlier_filter(spark, book, output).orderBy("step_no").collect():
        values = remaining[step.column_name]
        iqr_margin = 1.5 * (step.q3 - step.q1)
        _assert_near_quantile(step.q1, values.dropna(), 0.25)
        _assert_near_quantile(step.q3, values.dropna(), 0.75)
        remaining = remaining[
            values.between(step.q1 - iqr_margin, step.q3 + iqr_margin)
        ]
        assert (step.rows_in, step.rows_out) == (len(values), len(remaining))
    written_rows = parquet_rows(output / "loans_without_outliers")
    assert sorted(row["id"] for row in written_rows) == list(remaining.id)


def test_distinct_counts(spark, book, raw):
    for name, row in collect_by_key(
        approx_distinct_counts(spark, book), "column_name"
    ).items():
        values = raw.get(name, pd.Series())
        assert row["non_null"] == values.count()
        assert row["distinct_estimate"] == pytest.approx(values.nunique(), rel=0.05)
        assert row["is_constant"] == (values.nunique() <= 1)


def test_frequent_values(spark, book, raw):
    actual = approx_frequent_values(spark, book).toPandas()
    assert set(actual.column_name) == {"emp_title", "int_rate"}
    for name, reported in actual.set_index("raw_text").groupby("column_name"):
        frequencies = raw[name].value_counts(normalize=True)
        assert set(frequencies.index[frequencies >= 0.01]) <= set(reported.index)
        assert (frequencies[reported.index] >= 0.005).all()
        assert (
            reported.estimate / reported.n - frequencies[reported.index]
        ).abs().max() <= 0.005
