"""Skew-resistant running sums, row numbers and lag/lead values within groups.

A plain window processes a whole group in one task. Here the rows are range-partitioned at sampled
boundaries into slices of roughly equal size, regardless of group size, and the window runs within
each slice. Carry-over values for groups that span slices are computed separately and broadcast. At
most one group crosses each boundary, so that table has fewer than two rows per shuffle partition.

`order_by` sorts ascending with nulls first; negate a numeric column to sort descending. Rows with
equal sort keys share a slice, so pre-aggregate heavily repeated keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskframe.session import shuffle_partitions
from riskframe.sources.scratch import stage

SLICE_COLUMN = "_slice"

_SAMPLES_PER_SLICE = 32

Order = Sequence[Column | str]


def sliced(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Add a slice ID to each row and repartition to one slice per partition."""
    sliced_df, num_slices = _with_slice(df, by, order_by)
    return sliced_df.repartitionById(num_slices, SLICE_COLUMN)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame of an ordered window to run from its first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sum_before(column: str, window: WindowSpec) -> Column:
    """Sum a count column over the preceding rows of an ordered window; 0 for the first row."""
    return F.sum(column).over(cumulative_frame(window)) - F.col(column)


def with_running_sums(
    df: DataFrame, by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum `<column>_so_far` and the group total `<column>_total`."""
    slice_window = Window.partitionBy(SLICE_COLUMN, *by).orderBy(*order_by)
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_window = Window.partitionBy(*by)
    local, carry = {}, {}
    for column in columns:
        local[f"{column}_so_far"] = F.sum(column).over(cumulative_frame(slice_window))
        local[f"{column}_total"] = F.sum(column).over(full_frame)
        carry[f"{column}_so_far"] = sum_before(
            column, group_window.orderBy(SLICE_COLUMN)
        )
        carry[f"{column}_total"] = F.sum(column).over(group_window) - F.col(column)
    aggs = {column: F.sum(column) for column in columns}
    sums = {
        name: F.col(name) + F.coalesce(f"_carry.{name}", F.lit(0)) for name in local
    }
    return (
        _with_carry(df, by, order_by, local, aggs, carry)
        .withColumns(sums)
        .drop("_carry")
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Add the 1-based row number within each group."""
    numbered_df = with_running_sums(
        df.withColumn("_rows", F.lit(1)), by, order_by, ["_rows"]
    )
    return numbered_df.withColumn(name, F.col("_rows_so_far")).drop(
        "_rows", "_rows_so_far", "_rows_total"
    )


def with_neighbours(
    df: DataFrame, by: Sequence[str], order_by: Order, col: Column
) -> DataFrame:
    """Add the lag (`previous`) and lead (`next`) of a non-null column; null at group boundaries."""
    slice_window = Window.partitionBy(SLICE_COLUMN, *by).orderBy(*order_by)
    local = {
        "previous": F.lag(col).over(slice_window),
        "next": F.lead(col).over(slice_window),
    }
    aggs = {
        "_first": F.min_by(col, F.struct(*order_by)),
        "_last": F.max_by(col, F.struct(*order_by)),
    }
    group_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    carry = {
        "previous": F.lag("_last").over(group_window),
        "next": F.lead("_first").over(group_window),
    }
    neighbours = {name: F.coalesce(name, f"_carry.{name}") for name in local}
    return (
        _with_carry(df, by, order_by, local, aggs, carry)
        .withColumns(neighbours)
        .drop("_carry")
    )


def _with_slice(
    df: DataFrame, by: Sequence[str], order_by: Order
) -> tuple[DataFrame, int]:
    """Return the staged rows with slice IDs assigned by binary search, and the slice count."""
    staged_df = stage(df, "ordered")
    num_partitions = shuffle_partitions(df.sparkSession)
    row_count = staged_df.count()
    num_slices = max(min(num_partitions, row_count // _SAMPLES_PER_SLICE), 1)
    if num_slices == 1:
        return staged_df.withColumn(SLICE_COLUMN, F.lit(0)), 1
    sort_cols = [
        F.col(col) if isinstance(col, str) else col for col in (*by, *order_by)
    ]
    sort_key = F.struct(*(col.alias(f"part{i}") for i, col in enumerate(sort_cols)))
    sample_df = staged_df.sample(num_slices * _SAMPLES_PER_SLICE / row_count, seed=0)
    keys_df = sample_df.select(F.sort_array(F.collect_list(sort_key)).alias("keys"))
    splits = F.transform(
        F.sequence(F.lit(1), F.lit(num_slices - 1)),
        lambda i: F.get("keys", (i / num_slices * F.size("keys")).cast("int")),
    )
    # Pass the boundaries as JSON so the plan holds a single literal instead of one per value.
    bounds = F.from_json(
        F.lit(keys_df.select(F.to_json(splits)).first()[0]), keys_df.schema[0].dataType
    )
    steps = F.lit(
        [2**power for power in reversed(range((num_slices - 1).bit_length()))]
    )

    def search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return (
        staged_df.withColumn(SLICE_COLUMN, F.aggregate(steps, F.lit(0), search_step)),
        num_slices,
    )


def _with_carry(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    local_exprs: Mapping[str, Column],
    aggs: Mapping[str, Column],
    carry_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add slice-local window columns and a `_carry` struct from the group's other slices."""
    sliced_df, num_slices = _with_slice(df, by, order_by)
    join_key = F.struct(SLICE_COLUMN, *by)
    partials_df = sliced_df.groupBy(SLICE_COLUMN, *by).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    carry_df = partials_df.select(
        join_key.alias("_piece"),
        F.struct(*(expr.alias(name) for name, expr in carry_exprs.items())).alias(
            "_carry"
        ),
        (F.count("*").over(Window.partitionBy(*by)) > 1).alias("_was_cut"),
    )
    split_groups_df = F.broadcast(carry_df.filter("_was_cut").drop("_was_cut"))
    windowed_df = sliced_df.repartitionById(num_slices, SLICE_COLUMN).withColumns(
        {**local_exprs, "_piece": join_key}
    )
    return windowed_df.join(split_groups_df, "_piece", "left").drop(
        "_piece", SLICE_COLUMN
    )
