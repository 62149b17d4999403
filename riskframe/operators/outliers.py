"""Tukey outlier fences, fitted column by column on the rows that pass the preceding fences."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numbers import double
from riskframe.operators.quantiles import exact_quartiles

# Distance from a quartile to its fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fence:
    """The valid range of one column. Rejects every row if the quartiles are missing."""

    column: str
    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        return (
            None if self.q1 is None else self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    @property
    def upper(self) -> float | None:
        return (
            None if self.q3 is None else self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    def admits(self) -> Column:
        """Return a predicate for values within the inclusive bounds; nulls never match."""
        return F.col(self.column).between(double(self.lower), double(self.upper))


def fit_fences(
    df: DataFrame,
    columns: Sequence[str],
    quartile_fn: Callable[[DataFrame, str], tuple] = exact_quartiles,
) -> list[Fence]:
    """Fit one fence per column, in order. `df` is scanned for each, so materialize it first."""
    fences = []
    for column in columns:
        fences.append(
            Fence(column, *quartile_fn(df.filter(within_fences(fences)), column))
        )
    return fences


def within_fences(fences: Sequence[Fence]) -> Column:
    """Return a predicate for rows that lie within every fence."""
    return reduce(lambda acc, fence: acc & fence.admits(), fences, F.lit(True))


def fence_report(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per fence with its bounds and its input, rejected and output row counts."""
    steps = []
    for i, fence in enumerate(fences):
        passed_previous = within_fences(fences[:i])
        value = F.col(fence.column)
        metrics = {
            "step_no": F.lit(i + 1),
            "column_name": F.lit(fence.column),
            "rows_in": F.count_if(passed_previous),
            "q1": double(fence.q1),
            "q3": double(fence.q3),
            "lower_fence": double(fence.lower),
            "upper_fence": double(fence.upper),
            "below": F.count_if(passed_previous & (value < double(fence.lower))),
            "above": F.count_if(passed_previous & (value > double(fence.upper))),
            "null_count": F.count_if(passed_previous & value.isNull()),
            "rows_out": F.count_if(passed_previous & fence.admits()),
        }
        steps.append(F.struct(*(expr.alias(name) for name, expr in metrics.items())))
    return df.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))
