"""Missing-value imputation: the exact median for numeric columns, the mode for string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskframe.operators.columns import columns_by_name, columns_of_type, to_long_form
from riskframe.operators.quantiles import MEDIAN, exact_quantiles
from riskframe.session import run_in_parallel

FillValues = dict[str, float | str | None]


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no values."""
    quantiles = exact_quantiles(df, columns_by_name(columns), [MEDIAN])
    return {name: stats.interpolated(MEDIAN) for name, stats in quantiles.items()}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `value` and row count `n` for each distinct non-null value."""
    values = to_long_form(df, columns).dropna()
    return values.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def most_frequent(counts: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's mode from `value_counts` (lowest on ties), or None if it has none."""
    mode = F.min_by("value", F.struct(-F.col("n"), "value"))
    return dict.fromkeys(columns) | dict(
        counts.groupBy("column_name").agg(mode).collect()
    )


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the most frequent value of each string column."""
    return most_frequent(value_counts(df, columns), columns) if columns else {}


def fit_fill_values(df: DataFrame) -> FillValues:
    """Compute each column's fill value, or None if it is neither numeric nor string."""
    numeric_columns = columns_of_type(df, NumericType)
    string_columns = columns_of_type(df, StringType)
    numeric_fills, string_fills = run_in_parallel(
        df.sparkSession,
        [lambda: medians(df, numeric_columns), lambda: modes(df, string_columns)],
    )
    return dict.fromkeys(df.columns) | numeric_fills | string_fills


def fill(df: DataFrame, fill_values: Mapping[str, float | str | None]) -> DataFrame:
    """Impute missing values, leaving columns without a fill value unchanged."""
    replacements = {
        name: value for name, value in fill_values.items() if value is not None
    }
    return df.fillna(replacements) if replacements else df
