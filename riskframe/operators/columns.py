"""Helpers for selecting columns by type and unpivoting them to long form."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskframe.functions.numbers import finite


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def columns_by_name(names: Iterable[str]) -> dict[str, Column]:
    """Map each name to its Column."""
    return {name: F.col(name) for name in names}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, so that null is the only missing-value marker."""
    float_columns = columns_of_type(df, DoubleType, FloatType)
    return df.withColumns({name: finite(name) for name in float_columns})


def to_long_form(
    df: DataFrame,
    values: Sequence[str] | Mapping[str, Column],
    name: str = "column_name",
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and value column, retaining nulls and the `keep` columns.

    Grouping the long form by `name` needs a few aggregates instead of a few per column. That
    keeps the generated code small and spreads the final merge over one task per column.
    """
    if isinstance(values, Mapping):
        df = df.withColumns(dict(values))
    return df.unpivot(list(keep), list(values), name, value)
