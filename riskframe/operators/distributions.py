"""Statistics for summary tables, box plots, histograms and density curves.

Each operator first computes a few statistics per column, then broadcasts them for a second scan,
so the input should be materialized. Nulls are ignored.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.operators.columns import columns_by_name, to_long_form
from riskframe.operators.moments import sample_std, summarize
from riskframe.operators.outliers import IQR_MULTIPLIER
from riskframe.operators.quantiles import QUARTILES, exact_quantiles
from riskframe.sources.tables import local_table

# Values are pooled at their mean in bins 1/64 of a bandwidth wide, and the kernel is truncated at
# 9 bandwidths. Together, these keep the density within 0.3% of the unpooled estimate.
_POOLS_PER_BANDWIDTH = 64
_KERNEL_RADIUS = 9


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return measure, n, mean, sample std, minimum, exact quartiles and maximum per column."""
    quantiles = exact_quantiles(df, columns_by_name(columns), QUARTILES)
    quartiles_df = local_table(
        df.sparkSession,
        [
            (name, stats.count, *map(stats.interpolated, QUARTILES))
            for name, stats in quantiles.items()
        ],
        "measure string, n long, q1 double, median double, q3 double",
    )
    summaries = quartiles_df.join(
        _summarize_columns(df, columns).drop("n"), "measure", "left"
    )
    return summaries.select(
        "measure", "n", "mean", "std", "minimum", "q1", "median", "q3", "maximum"
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], by: str, groups: Sequence[str]
) -> DataFrame:
    """Return n, quartiles, whiskers and outlier count per measure and non-empty listed group."""
    series = {
        (name, group): F.when(F.col(by) == group, F.col(name))
        for name in columns
        for group in groups
    }
    quantiles = exact_quantiles(df, series, QUARTILES)
    boxes = local_table(
        df.sparkSession,
        [
            (*key, stats.count, *map(stats.interpolated, QUARTILES))
            for key, stats in quantiles.items()
        ],
        f"measure string, {by} string, n long, q1 double, median double, q3 double",
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = value.between(
        q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
    )
    values = to_long_form(df, columns, "measure", keep=[by]).dropna()
    return (
        values.join(F.broadcast(boxes), ["measure", by])
        .groupBy(*boxes.columns)
        .agg(
            F.least(F.min(F.when(is_inlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q3).alias("whisker_high"),
            F.count_if(~is_inlier).alias("outliers"),
        )
    )


def histograms(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Return measure, bin_no, bin_start, bin_end and rows for equal-width bins from min to max.

    Empty bins are included, and a constant column is given a range of width 1.
    """
    ranges = []
    for row in _collect_nonempty_summaries(df, columns):
        margin = 0.5 if row.minimum == row.maximum else 0.0
        ranges.append((row.measure, row.minimum - margin, row.maximum + margin))
    ranges = local_table(
        df.sparkSession, ranges, "measure string, low double, high double"
    )
    low = F.col("low")
    width = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    assigned_bin = F.least(
        F.floor(num_bins * (F.col("value") - low) / width), F.lit(num_bins - 1)
    )
    values = (
        to_long_form(df, columns, "measure")
        .dropna()
        .join(F.broadcast(ranges), "measure")
    )
    binned = values.withColumn("bin_no", assigned_bin.cast("int"))
    all_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    grouped = binned.unionByName(all_bins, allowMissingColumns=True).groupBy(
        *all_bins.columns
    )
    return grouped.agg(F.count("value").alias("rows")).select(
        "measure",
        "bin_no",
        (low + bin_no * width / num_bins).alias("bin_start"),
        (low + (bin_no + 1) * width / num_bins).alias("bin_end"),
        "rows",
    )


def densities(df: DataFrame, columns: Sequence[str], points: int) -> DataFrame:
    """Return measure, point_no, x, bandwidth and Gaussian kernel density on a min-to-max grid.

    The bandwidth follows Scott's rule. Values are pooled first, so the kernel is evaluated once
    per pool and nearby point instead of once per row and point. Constant columns produce no rows.
    """
    kde_params = local_table(
        df.sparkSession,
        [
            (row.measure, row.n, row.minimum, row.maximum, row.std * row.n**-0.2)
            for row in _collect_nonempty_summaries(df, columns)
            if row.minimum < row.maximum
        ],
        "measure string, n long, low double, high double, bandwidth double",
    )
    low, high, bandwidth, center = map(F.col, ("low", "high", "bandwidth", "center"))
    point_no = F.col("point_no")
    last_point = F.lit(points - 1)
    spacing = (high - low) / last_point
    x = F.when(point_no == last_point, high).otherwise(low + point_no * spacing)

    values = (
        to_long_form(df, columns, "measure")
        .dropna()
        .join(F.broadcast(kde_params), "measure")
    )
    pool = F.floor((F.col("value") - low) / bandwidth * _POOLS_PER_BANDWIDTH)
    pools = values.groupBy(*kde_params.columns, pool).agg(
        F.count("*").alias("rows"), F.avg("value").alias("center")
    )
    nearby_points = F.sequence(
        F.greatest(
            F.floor((center - _KERNEL_RADIUS * bandwidth - low) / spacing), F.lit(0)
        ),
        F.least(
            F.ceil((center + _KERNEL_RADIUS * bandwidth - low) / spacing), last_point
        ),
    )
    distance = (x - center) / bandwidth
    masses = pools.withColumn(
        "point_no", F.explode(nearby_points.cast("array<int>"))
    ).withColumn("mass", F.col("rows") * F.exp(-distance * distance / 2))
    grid = kde_params.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), last_point))
    )
    summed = masses.unionByName(grid, allowMissingColumns=True).groupBy(*grid.columns)
    summed = summed.agg(F.coalesce(F.sum("mass"), F.lit(0.0)).alias("mass"))
    density = F.col("mass") / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
    return summed.select(
        "measure", "point_no", x.alias("x"), "bandwidth", density.alias("density")
    )


def _summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    summaries = summarize(to_long_form(df, columns, "measure"), ["measure"], "value")
    return summaries.withColumn("std", sample_std())


def _collect_nonempty_summaries(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    return _summarize_columns(df, columns).filter("n > 0").collect()
