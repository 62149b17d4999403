"""Data profiles with one row per column. NaN counts as null, and an empty table yields zeros."""

from collections.abc import Sequence
from itertools import batched, compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskframe.functions.constants import constant
from riskframe.operators.columns import columns_of_type, to_long_form

# 2^14 retained hashes: exact up to that many distinct values, then a standard error of 0.8%.
_LOG_THETA_SIZE = 14

# With this many counters a frequent value's count is off by less than 0.1% of the rows.
_TRACKED_VALUES = 3000

# Merge sketches in two stages so that no single task has to read all of them.
_MERGE_GROUPS = 256

_BITS_PER_MASK = 63
_HEAD_ROWS = 200


def aggregate_per_column(
    df: DataFrame, names: Sequence[str], *shared_aggs: str, **metrics: Sequence[str]
) -> DataFrame:
    """Return one row per column, from one SQL aggregate per column and metric plus shared ones."""
    array_exprs = [
        f"array({', '.join(aggs)}) AS {name}" for name, aggs in metrics.items()
    ]
    columns = F.posexplode(constant(list(names), "array<string>")).alias(
        "column_no", "column_name"
    )
    exploded_df = df.selectExpr(*array_exprs, *shared_aggs).select(columns, "*")
    position = F.col("column_no")
    metric_cols = {name: F.col(name)[position] for name in metrics}
    return exploded_df.withColumns(metric_cols | {"column_no": position + 1})


def null_counts(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return column_no, column_name, null_count and total_rows for each column.

    If `key` is given, rows are deduplicated on the key and their null bitmask, so only the key
    and one bit per column are shuffled.
    """
    flags = [f"bigint({value} IS NULL)" for value in _value_exprs(df)]
    masks = [
        " + ".join(f"shiftleft({flag}, {bit})" for bit, flag in enumerate(batch))
        + f" AS mask{i}"
        for i, batch in enumerate(batched(flags, _BITS_PER_MASK))
    ]
    masks_df = df.selectExpr(key, *masks).distinct() if key else df.selectExpr(*masks)
    bit_positions = [divmod(position, _BITS_PER_MASK) for position in range(len(flags))]
    sums = [f"coalesce(sum(bit_get(mask{i}, {bit})), 0)" for i, bit in bit_positions]
    return aggregate_per_column(
        masks_df, df.columns, "count(*) AS total_rows", null_count=sums
    )


def constant_columns(df: DataFrame) -> list[str]:
    """Return the columns that have at most one distinct value.

    Most columns are ruled out by two distinct values in the first few rows. Only the remaining
    candidates need a full scan, which compares their minimum and maximum.
    """
    head_rows = df.selectExpr(*_hash_exprs(df)).head(_HEAD_ROWS)
    candidates = [
        name
        for i, name in enumerate(df.columns)
        if len({r[i] for r in head_rows} - {None}) < 2
    ]
    if not candidates:
        return []
    checks = [
        f"min({value}) <=> max({value})"
        for value in _value_exprs(df.select(*candidates))
    ]
    return list(compress(candidates, df.selectExpr(*checks).first()))


def column_profile(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return the output of `null_counts` with an is_constant flag."""
    is_constant = F.col("column_name").isin(constant_columns(df))
    return null_counts(df, key).withColumn("is_constant", is_constant)


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return column_no, column_name, the exact non_null count and distinct_estimate per column.

    A theta sketch depends only on the set of values, not on row order or duplicates.
    """
    hashes = {f"hash{i}": expr for i, expr in enumerate(_hash_exprs(df))}
    hashed_df = _with_merge_group(
        df.selectExpr(*(f"{expr} AS {h}" for h, expr in hashes.items()))
    )
    sketches = [
        f"struct(count({h}), theta_sketch_agg({h}, {_LOG_THETA_SIZE}))" for h in hashes
    ]
    partials_df = hashed_df.groupBy("merge_group").agg(
        F.expr(f"array({', '.join(sketches)}) AS parts")
    )
    positions = range(len(hashes))
    return aggregate_per_column(
        partials_df,
        df.columns,
        non_null=[f"coalesce(sum(parts[{i}].col1), 0)" for i in positions],
        distinct_estimate=[
            f"theta_sketch_estimate(theta_union_agg(parts[{i}].col2, {_LOG_THETA_SIZE}))"
            for i in positions
        ],
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find the values whose estimated relative frequency is at least `min_support`.

    Returns column_name, value, its estimated count (estimate) and the column's exact non-null
    count (n). Each task keeps a fixed number of counters, regardless of cardinality.
    """
    values_df = _with_merge_group(to_long_form(df, columns).dropna())
    partials_df = values_df.groupBy("column_name", "merge_group").agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(value, {_TRACKED_VALUES})").alias("sketch"),
    )
    merged_df = partials_df.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES})").alias("sketch"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {_TRACKED_VALUES})")
    estimates_df = merged_df.select(
        "column_name", F.inline(top_k).alias("value", "estimate"), "n"
    )
    return estimates_df.filter(F.col("estimate") >= min_support * F.col("n"))


def _value_exprs(df: DataFrame) -> list[str]:
    """Return SQL for each column's value. SQL builds wide plans much faster than Column calls."""
    float_cols = columns_of_type(df, DoubleType, FloatType)
    finite_sql = "if(abs(`{0}`) < double('inf'), `{0}` + 0D, NULL)"
    return [
        finite_sql.format(name) if name in float_cols else f"`{name}`"
        for name in df.columns
    ]


def _hash_exprs(df: DataFrame) -> list[str]:
    return [f"nvl2({value}, xxhash64({value}), NULL)" for value in _value_exprs(df)]


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
