"""Base views of the raw loan book, used as job inputs.

Rows that share an `id` are exact duplicates, so deduplication uses only `id` and the columns a job
reads. This avoids scanning or shuffling the long free-text columns.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.parsing import parse_percent
from riskframe.operators.dedup import distinct_rows
from riskframe.schema import CHARGED_OFF, PERCENT_FIELDS, RESOLVED_STATUSES
from riskframe.sources.tables import read_table, require_columns


def read_loans(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "loans")


def is_resolved() -> Column:
    """Return whether the raw status is a final outcome; active loans have no label yet."""
    return F.col("loan_status").isin(*RESOLVED_STATUSES)


def distinct_loans(loans: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Deduplicate loans of any status, returning `id` and `columns` with NaN replaced by null."""
    required = ["id", *columns]
    return distinct_rows(require_columns(loans, required, "the loan book"), required)


def resolved_loans(loans: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Return `id`, `loan_status`, `columns` and `label` (1 = default) for each resolved loan."""
    resolved = require_columns(loans, ["loan_status"], "the loan book").filter(
        is_resolved()
    )
    label = (F.col("loan_status") == CHARGED_OFF).cast("int")
    return distinct_loans(resolved, ["loan_status", *columns]).withColumn(
        "label", label
    )


def with_parsed_percents(df: DataFrame) -> DataFrame:
    """Parse any percentage columns present in `df` as numbers."""
    return df.withColumns(
        {name: parse_percent(name) for name in PERCENT_FIELDS if name in df.columns}
    )
