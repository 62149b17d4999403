"""Summary statistics (count, mean, variance, range) that can be merged without the source rows.

A summary has `n` (the non-null count), `null_count`, `mean`, `squares` (the sum of squared
deviations from the mean), `minimum` and `maximum`. Merging follows Chan, Golub and LeVeque (1979),
which, unlike raw sums of squares, is numerically stable when the mean is large relative to the
standard deviation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.ordered import cumulative_frame


def summarize(
    df: DataFrame, by: Sequence[str], column: str, *extra_aggregates: Column
) -> DataFrame:
    """Compute a column's summary statistics per group, along with any extra aggregates."""
    count = F.count(column)
    summaries = df.groupBy(*by).agg(
        count.alias("n"),
        (F.count("*") - count).alias("null_count"),
        F.avg(column).alias("mean"),
        (F.var_pop(column) * count).alias("squares"),
        F.min(column).alias("minimum"),
        F.max(column).alias("maximum"),
        *extra_aggregates,
    )
    return _exact_if_constant(summaries)


def accumulate_summaries(
    summaries: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge summaries cumulatively within each group. Groups must be small, e.g. one row per day."""
    window = Window.partitionBy(*by).orderBy(order_by)
    cumulative = cumulative_frame(window)
    n, mean = F.col("n"), F.col("mean")
    running_stats = summaries.withColumns(
        {
            "_n": F.sum(n).over(cumulative),
            "_mean": F.try_divide(
                F.sum(n * mean).over(cumulative), F.sum(n).over(cumulative)
            ),
        }
    )
    delta = mean - F.lag("_mean").over(window)
    correction = delta * delta * n * F.try_divide(F.col("_n") - n, "_n")
    increments = running_stats.withColumn(
        "_added", F.col("squares") + F.coalesce(correction, F.lit(0.0))
    )
    merged = increments.withColumns(
        {
            "n": F.col("_n"),
            "null_count": F.sum("null_count").over(cumulative),
            "mean": F.col("_mean"),
            "squares": F.sum("_added").over(cumulative),
            "minimum": F.min("minimum").over(cumulative),
            "maximum": F.max("maximum").over(cumulative),
        }
    )
    return _exact_if_constant(merged.select(*summaries.columns))


def sample_std() -> Column:
    """Return a summary's sample standard deviation, or null for fewer than two values."""
    return F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1)))


def _exact_if_constant(summaries: DataFrame) -> DataFrame:
    """Give constant columns an exact mean and zero variance, removing rounding error."""
    is_constant = F.col("minimum") == F.col("maximum")
    return summaries.withColumns(
        {
            "mean": F.when(is_constant, F.col("minimum")).otherwise(F.col("mean")),
            "squares": F.when(is_constant, 0.0).otherwise(F.col("squares")),
        }
    )
