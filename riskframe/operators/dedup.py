"""Deduplication. Both operators aggregate map-side before the shuffle, so each task emits even a
heavily duplicated row only once."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.columns import nan_to_null


def distinct_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the distinct rows over the given columns, treating NaN as null.

    If rows sharing a key are exact duplicates, passing only the key and the required columns is
    equivalent to deduplicating whole rows, without reading or shuffling the other columns.
    """
    return nan_to_null(df.select(*dict.fromkeys(columns))).distinct()


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to the `order_by` columns; nulls sort first.

    A column named in `aggregates` takes that aggregate over all the key's rows instead.
    """
    value_columns = [
        name for name in df.columns if name != key and name not in aggregates
    ]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_newest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(key, "_newest.*", *aggregates).select(*df.columns)
