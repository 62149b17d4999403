"""Tests for quantiles, imputation, IQR fences, moments, correlations and KDE vs. NumPy/pandas."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.operators import quantiles
from riskframe.operators.columns import columns_by_name
from riskframe.operators.correlation import correlations
from riskframe.operators.distributions import densities, histograms
from riskframe.operators.imputation import fill, fit_fill_values
from riskframe.operators.moments import accumulate_summaries, sample_std, summarize
from riskframe.operators.outliers import Fence, fit_fences
from riskframe.operators.profile import constant_columns
from riskframe.plans.cleaning_sql import CLEAN_LOANS_SQL
from riskframe.plans.exploration import amount_rate_density
from riskframe.sources.tables import local_table
from tests.support import sql_rows

ROWS = 3001
FRACTIONS = [
    Fraction(n, d) for n, d in [(0, 1), (1, 10), (1, 4), (1, 3), (1, 2), (5, 7), (1, 1)]
]


@pytest.fixture(scope="module")
def numbers() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    gaussian = rng.normal(size=ROWS)
    return pd.DataFrame(
        {
            "spread": gaussian,
            "tied": rng.choice([-1.0, -0.0, 0.0, 5.0], ROWS),
            "hot": np.where(rng.random(ROWS) < 1 / 3, 0.25, gaussian),
            "crowded": 1e9 + rng.integers(0, 2000, ROWS) * 2.0**-23,
            "wide": np.sign(gaussian) * 10.0 ** rng.uniform(-300, 300, ROWS),
            "gappy": np.where(
                rng.random(ROWS) < 0.5, np.nan, gaussian + rng.normal(size=ROWS)
            ),
            "constant": 0.1,
            "empty": np.nan,
        }
    )


def _make_df(spark, data: pd.DataFrame):
    return spark.createDataFrame(data).replace(np.nan, None)


def _exact_density(values: np.ndarray, points: int) -> tuple[np.ndarray, np.ndarray]:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min(), values.max(), points)
    kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2)
    return x, kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))


def _assert_densities_match(
    actual: pd.DataFrame, data: pd.DataFrame, points: int
) -> None:
    assert set(actual.measure) == set(data)
    for name, curve in actual.sort_values("point_no").groupby("measure"):
        x, density = _exact_density(data[name].dropna().to_numpy(), points)
        assert curve.x.tolist() == pytest.approx(x)
        assert curve.density.tolist() == pytest.approx(
            density, abs=0.003 * density.max()
        )


@pytest.mark.parametrize("cells", [4096, 8])
def test_quantiles_are_exact_regardless_of_pass_count(
    spark, numbers, monkeypatch, cells
):
    monkeypatch.setattr(quantiles, "_CELLS", cells)
    results = quantiles.exact_quantiles(
        _make_df(spark, numbers), columns_by_name(numbers), FRACTIONS
    )
    assert results.pop("empty").interpolated(Fraction(1, 2)) is None
    for name, result in results.items():
        values = numbers[name].dropna()
        probabilities = [float(fraction) for fraction in FRACTIONS]
        assert result.count == len(values)
        expected_interpolated = pytest.approx(
            np.quantile(values, probabilities), rel=1e-11, abs=0
        )
        assert [
            result.interpolated(fraction) for fraction in FRACTIONS
        ] == expected_interpolated
        expected_nearest_rank = np.quantile(
            values, probabilities, method="inverted_cdf"
        ).tolist()
        assert [
            result.nearest_rank(fraction) for fraction in FRACTIONS
        ] == expected_nearest_rank


def test_imputes_nulls_with_median_or_smallest_mode(spark):
    rows = zip([1.0, 2.0, 3.0, 10.0, None], ["b", "a", "b", "a", None], [None] * 5)
    df = local_table(spark, rows, "number double, text string, nothing string")
    fill_values = fit_fill_values(df)
    assert fill_values == {"number": 2.5, "text": "a", "nothing": None}
    assert fill(df, fill_values).collect()[-1] == (2.5, "a", None)


def test_column_differing_only_in_last_row_is_not_constant(spark):
    df = spark.range(5000).selectExpr(
        "id",
        "id = 4999 AS late",
        "if(id % 2 = 0, 'a', NULL) AS gappy",
        "array(0D, -0D, double('nan'))[id % 3] AS zero",
        "string(NULL) AS empty",
    )
    assert constant_columns(df) == ["gappy", "zero", "empty"]


def test_outlier_fences_are_fitted_sequentially_on_filtered_rows(spark):
    rows = [
        (1.0, 1.0),
        (2.0, 2.0),
        (3.0, 3.0),
        (4.0, 4.0),
        (99.0, 500.0),
        (None, 500.0),
    ]
    fences = fit_fences(local_table(spark, rows, "a double, b double"), ["a", "b"])
    assert fences == [Fence("a", 2.0, 4.0), Fence("b", 1.75, 3.25)]
    assert (fences[0].lower, fences[0].upper) == (-1.0, 7.0)


def test_merged_moments_are_numerically_stable_with_large_mean(spark):
    values = 1e9 + np.random.default_rng(2).normal(size=90)
    rows = [(n // 30 * 2, value) for n, value in enumerate(values)] + [(1, None)]
    df = local_table(spark, rows, "day int, value double").withColumn(
        "group", F.lit("all")
    )
    merged_df = accumulate_summaries(
        summarize(df, ["group", "day"], "value"), ["group"], "day"
    )
    actual = [row[0] for row in merged_df.orderBy("day").select(sample_std()).collect()]
    assert actual == pytest.approx(
        [values[:n].std(ddof=1) for n in (30, 30, 60, 90)], rel=1e-6
    )


def test_correlations_use_pairwise_complete_rows(spark, numbers):
    subset = numbers[["spread", "tied", "hot", "gappy", "constant", "empty"]]
    actual = correlations(
        _make_df(spark, subset), list(subset), list(subset)
    ).toPandas()
    matrix = actual.pivot(index="column_a", columns="column_b", values="correlation")
    np.testing.assert_allclose(
        matrix.loc[list(subset), list(subset)], subset.corr(), atol=1e-12
    )
    assert all(
        row.n == len(subset[[row.column_a, row.column_b]].dropna())
        for row in actual.itertuples()
    )


def test_constant_column_histogram_spans_unit_range(spark):
    bins_df = histograms(local_table(spark, [(3.0,), (3.0,)], "x double"), ["x"], 2)
    assert sorted(bins_df.collect()) == [("x", 0, 2.5, 3.0, 0), ("x", 1, 3.0, 3.5, 2)]


def test_densities_approximate_exact_kde(spark, numbers):
    samples = numbers[["spread", "tied", "hot", "gappy"]].assign(
        far=[*numbers.spread[1:], 1e5]
    )
    measures = [*samples, "constant", "empty"]
    result_df = densities(
        _make_df(spark, samples.assign(constant=0.1, empty=np.nan)), measures, 50
    )
    _assert_densities_match(result_df.toPandas(), samples, 50)


def test_density_job_matches_kde_of_cleaned_loans(spark, tables):
    cleaned = pd.DataFrame(sql_rows(CLEAN_LOANS_SQL, tables))[["loan_amnt", "int_rate"]]
    _assert_densities_match(amount_rate_density(spark, tables).toPandas(), cleaned, 200)
