"""Pearson correlations of many column pairs in one scan, using pairwise-complete rows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.constants import constant
from riskframe.functions.numbers import is_finite
from riskframe.sources.tables import local_table

_PAIR_COLUMNS = ("column_a", "column_b")


def correlations(
    df: DataFrame, columns: Sequence[str], other_columns: Sequence[str]
) -> DataFrame:
    """Return column_a, column_b, n and correlation for each pair in `columns` x `other_columns`.

    The correlation is null for fewer than two rows or if either column is constant. Rows are
    aggregated by null pattern, so a column's mean and variance are computed once rather than once
    per pair. Each pair then merges the patterns in which both of its columns are non-null.
    """
    summaries = _summarize_by_null_pattern(
        df, list(dict.fromkeys([*other_columns, *columns])), other_columns
    )
    pattern_moments = F.collect_list(F.struct("column_a", "a")).over(
        Window.partitionBy("pattern")
    )
    exploded = summaries.withColumn(
        "moments", F.map_from_entries(pattern_moments)
    ).select(
        "*",
        F.posexplode(constant(list(other_columns), "array<string>")).alias(
            "position", "column_b"
        ),
    )
    partials = exploded.selectExpr(
        *_PAIR_COLUMNS,
        "rows",
        "a",
        "moments[column_b] AS b",
        "covariances[position] AS covariance",
    )
    pairs = local_table(
        df.sparkSession,
        product(columns, other_columns),
        "column_a string, column_b string",
    )
    return pairs.join(
        _merge_moments(partials.dropna(subset="b")), list(_PAIR_COLUMNS), "left"
    ).fillna({"n": 0})


def _summarize_by_null_pattern(
    df: DataFrame, names: Sequence[str], other_columns: Sequence[str]
) -> DataFrame:
    """Compute moments `a` and covariances with `other_columns` per pattern and non-null column.

    One group per column keeps the aggregate narrow enough for whole-stage code generation.
    """
    null_flags = ", ".join(f"if(`{name}` IS NULL, '-', 'x')" for name in names)
    numeric_df = df.selectExpr(
        f"concat({null_flags}) AS pattern", *(f"double(`{n}`) `{n}`" for n in names)
    )
    values = numeric_df.select(
        "*", F.posexplode(F.array(*names)).alias("number", "value")
    )
    moments = {"mean": F.avg, "variance": F.var_pop, "low": F.min, "high": F.max}
    summaries = (
        values.dropna(subset="value")
        .groupBy("pattern", "number")
        .agg(
            F.count("*").alias("rows"),
            F.struct(
                *(moment("value").alias(name) for name, moment in moments.items())
            ).alias("a"),
            F.array(*(F.covar_pop("value", other) for other in other_columns)).alias(
                "covariances"
            ),
        )
    )
    return summaries.withColumn(
        "column_a", constant(names, "array<string>")[F.col("number")]
    )


def _merge_moments(partials: DataFrame) -> DataFrame:
    """Combine within-pattern and between-pattern co-moments into each pair's correlation."""
    rows = F.col("rows")
    pair_window = Window.partitionBy(*_PAIR_COLUMNS)

    def center_mean(mean: Column) -> Column:
        return mean - F.sum(rows * mean).over(pair_window) / F.sum(rows).over(
            pair_window
        )

    def comoment(within: str, first: str, second: str) -> Column:
        return F.sum(
            rows * (F.col(within) + F.col(f"shift_{first}") * F.col(f"shift_{second}"))
        )

    centered = partials.withColumns(
        {f"shift_{side}": center_mean(F.col(side).mean) for side in "ab"}
    )
    denominator = F.sqrt(comoment("a.variance", "a", "a")) * F.sqrt(
        comoment("b.variance", "b", "b")
    )
    coefficient = F.try_divide(comoment("covariance", "a", "b"), denominator)
    correlation = (
        F.when(
            (F.min("a.low") == F.max("a.high")) | (F.min("b.low") == F.max("b.high")),
            None,
        )
        .when(F.col("column_a") == F.col("column_b"), 1.0)
        .when(
            is_finite(coefficient),
            F.greatest(F.least(coefficient, F.lit(1.0)), F.lit(-1.0)),
        )
    )
    return centered.groupBy(*_PAIR_COLUMNS).agg(
        F.sum(rows).alias("n"), correlation.alias("correlation")
    )
