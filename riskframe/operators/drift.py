"""Population stability index (PSI): the drift of a column's distribution from a baseline."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.banding import assign_band
from riskframe.operators.columns import columns_by_name, to_long_form
from riskframe.operators.quantiles import exact_quantiles

_DECILES = tuple(Fraction(step, 10) for step in range(1, 10))
_NULL_BIN = len(_DECILES) + 1
_NUM_BINS = _NULL_BIN + 1

# Added to every bin count to avoid log(0) for empty bins.
_SMOOTHING = 0.5


def stability_index(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return column_name, rows and psi for each group in `current`.

    The bins are the baseline's exact deciles plus one for nulls. The baseline is scanned several
    times, so it should be materialized.
    """
    bins = {}
    for name, stats in exact_quantiles(
        baseline, columns_by_name(columns), _DECILES
    ).items():
        edges = (
            [stats.nearest_rank(decile) for decile in _DECILES] if stats.count else []
        )
        bins[name] = F.coalesce(
            assign_band(F.col(name), edges, range(len(edges) + 1)), F.lit(_NULL_BIN)
        )
    expected = _bin_shares(baseline, bins, []).select(
        "column_name", F.col("shares").alias("expected")
    )
    joined = _bin_shares(current, bins, by).join(
        F.broadcast(expected), "column_name", "left"
    )
    uniform = F.array_repeat(F.lit(1 / _NUM_BINS), _NUM_BINS)
    terms = F.zip_with(
        "shares", F.coalesce("expected", uniform), lambda a, b: (a - b) * F.log(a / b)
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    return joined.select(*by, "column_name", "rows", psi.alias("psi"))


def _bin_shares(df: DataFrame, bins: dict[str, Column], by: Sequence[str]) -> DataFrame:
    smoothed_count = F.count("*") + _SMOOTHING * _NUM_BINS
    shares = [
        (F.count_if(F.col("value") == n) + _SMOOTHING) / smoothed_count
        for n in range(_NUM_BINS)
    ]
    groups = to_long_form(df, bins, keep=by).groupBy(*by, "column_name")
    return groups.agg(F.count("*").alias("rows"), F.array(*shares).alias("shares"))
