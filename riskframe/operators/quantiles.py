"""Exact and approximate quantiles for columns of any size.

Spark's exact `percentile` collects every distinct value of a column in one task. This module uses
iterative histogram refinement instead, so only bucket counts are shuffled. Each pass counts values
in narrow buckets and finds the bucket containing each target rank; the next pass subdivides only
those buckets. A pass narrows the search 4,096-fold, so two or three are enough for any realistic
column, and all columns share the same passes.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)
QUARTILES = (Fraction(1, 4), MEDIAN, Fraction(3, 4))

# The relative rank error of an estimate is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

_CELLS = 4096


@dataclass
class Quantiles:
    """A column's value count and selected order statistics, keyed by 0-based rank."""

    count: int = 0
    values: dict[int, float] = field(default_factory=dict)

    def interpolated(self, q: Fraction) -> float | None:
        """Linearly interpolate the value at rank q * (count - 1), rounding only once."""
        if not self.count:
            return None
        rank = q * (self.count - 1)
        lower = Fraction(self.values[math.floor(rank)])
        upper = Fraction(self.values[math.ceil(rank)])
        return float(lower + (upper - lower) * (rank % 1))

    def nearest_rank(self, q: Fraction) -> float | None:
        """Return the smallest value with at least a fraction `q` of all values at or below it."""
        return (
            self.values[max(math.ceil(q * self.count) - 1, 0)] if self.count else None
        )


def exact_quantiles(
    df: DataFrame, series: Mapping[Hashable, Column], probabilities: Sequence[Fraction]
) -> dict[Hashable, Quantiles]:
    """Find the order statistics around each quantile of each series, ignoring nulls.

    Values must be finite. `df` is scanned once per pass, so materialize it first.
    """
    results = {name: Quantiles() for name in series}
    pending: dict[Hashable, list[Row]] = {name: [] for name in series}
    while pending:
        names = list(pending)
        bucket_id = (
            _bucket_within_ranges(list(pending.values()))
            if pending[names[0]]
            else _bucket_by_magnitude()
        )
        buckets = _collect_quantile_buckets(
            df, [series[name] for name in names], bucket_id, probabilities
        )
        pending = {}
        for bucket in buckets:
            name = names[bucket.series]
            if not _resolve_bucket(results[name], bucket, probabilities):
                pending.setdefault(name, []).append(bucket)
    return results


def exact_quartiles(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Return the interpolated first and third quartiles of a column."""
    q1, _, q3 = QUARTILES
    quantiles = exact_quantiles(df, {column: F.col(column)}, (q1, q3))[column]
    return quantiles.interpolated(q1), quantiles.interpolated(q3)


def estimated_quantiles(
    value: Column | str, probabilities: Sequence[Fraction | float]
) -> Column:
    """Build an aggregate that picks an input value near each quantile from a fixed-size sketch."""
    probability_array = F.expr(
        f"array({', '.join(f'{float(q)!r}D' for q in probabilities)})"
    )
    return F.percentile_approx(value, probability_array, SKETCH_ACCURACY)


def estimated_quartiles(
    df: DataFrame, column: str
) -> tuple[float | None, float | None]:
    """Estimate the first and third quartiles of a column in a single pass."""
    q1, _, q3 = (
        df.select(estimated_quantiles(column, QUARTILES)).first()[0] or [None] * 3
    )
    return q1, q3


def _bucket_by_magnitude() -> Column:
    """Assign log-scale buckets, which need no prior knowledge of the value range."""
    value = F.col("value")
    return F.floor(F.log(F.abs(value)) * _CELLS) * 2 + (value > 0).cast("long")


def _bucket_within_ranges(search_ranges: Sequence[Sequence[Row]]) -> Column:
    """Assign equal-width buckets within each series' search ranges, plus one bucket per gap."""
    value = F.col("value")

    def bucketize(low: float, high: float) -> Column:
        bucket_id = F.floor((value - low) / (high - low) * _CELLS)
        return (
            F.when(value < low, -1).when(value > high, _CELLS + 1).otherwise(bucket_id)
        )

    return F.coalesce(
        *(
            F.when(
                F.col("series") == i,
                sum(bucketize(row.low, row.high) for row in ranges),
            )
            for i, ranges in enumerate(search_ranges)
        )
    )


def _collect_quantile_buckets(
    df: DataFrame,
    series: Sequence[Column],
    bucket_id: Column,
    probabilities: Sequence[Fraction],
) -> list[Row]:
    """Collect the buckets around each quantile, at most two per series and quantile."""
    values_df = df.select(
        F.posexplode(F.array(*series)).alias("series", "value")
    ).dropna()
    buckets_df = values_df.groupBy("series", bucket_id).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    window = Window.partitionBy("series").orderBy("low")
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = buckets_df.withColumns(
        {"stop": F.sum("size").over(window), "total": F.sum("size").over(full_frame)}
    )
    contains_target = " OR ".join(
        f"(total - 1) * {q.numerator} DIV {q.denominator} BETWEEN stop - size - 1 AND stop - 1"
        for q in probabilities
    )
    return cumulative_df.filter(contains_target).collect()


def _resolve_bucket(
    quantiles: Quantiles, bucket: Row, probabilities: Sequence[Fraction]
) -> bool:
    """Update `quantiles` from a bucket and return whether all its target ranks are resolved."""
    quantiles.count = bucket.total
    first = bucket.stop - bucket.size
    last = bucket.stop - 1
    quantiles.values.update({first: bucket.low, last: bucket.high})
    targets = {
        fn(q * (bucket.total - 1))
        for q in probabilities
        for fn in (math.floor, math.ceil)
    }
    unresolved = [
        rank for rank in targets - quantiles.values.keys() if first < rank < last
    ]
    if bucket.low == bucket.high:
        quantiles.values.update(dict.fromkeys(unresolved, bucket.low))
        return True
    return not unresolved
