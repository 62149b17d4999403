"""Profiling jobs for raw loans: missing values, constants, parse failures and target leakage."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskframe.functions.constants import constant
from riskframe.functions.numbers import percent, rounded_percent
from riskframe.functions.parsing import parse_month
from riskframe.functions.text import normalize
from riskframe.operators.columns import columns_of_type, to_long_form
from riskframe.operators.imputation import value_counts
from riskframe.operators.ordered import with_running_sums
from riskframe.operators.profile import (
    column_profile,
    distinct_estimates,
    frequent_values,
    null_counts,
)
from riskframe.operators.quantiles import estimated_quantiles
from riskframe.operators.roc import roc_auc
from riskframe.plans.cleaning import PARSERS
from riskframe.plans.features import employment_years
from riskframe.plans.loans import (
    distinct_loans,
    is_resolved,
    read_loans,
    resolved_loans,
    with_parsed_percents,
)
from riskframe.schema import (
    CATEGORY_FIELDS,
    IDENTIFIER_COLUMNS,
    NUMBER_FIELDS,
    PERCENT_FIELDS,
    POST_OUTCOME_COLUMNS,
)
from riskframe.sources.tables import local_table

_HIGH_CARDINALITY_COLUMNS = (
    "emp_title",
    "title",
    "zip_code",
    "addr_state",
    *PERCENT_FIELDS,
    "earliest_cr_line",
)

# Midway between 1% (values at or above must be reported) and 0.5% (values below must not be).
_DOMINANT_SHARE = 0.0075

_CLEANING_QUANTILES = ("1/4", "1/3", "1/2", "2/3", "3/4")


def table_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw table's row counts and each column's data type and non-null count."""
    loans = read_loans(spark, tables)
    types = constant(dict(loans.dtypes), "map<string, string>")
    return null_counts(loans).select(
        "column_name",
        "column_no",
        types[F.col("column_name")].alias("data_type"),
        "total_rows",
        loans.select(F.count_distinct("id")).scalar().alias("distinct_rows"),
        (F.col("total_rows") - F.col("null_count")).alias("non_null"),
    )


def missing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rank columns with missing values among resolved loans by descending null count."""
    counts = null_counts(read_loans(spark, tables).filter(is_resolved()), key="id")
    missing = F.col("null_count")
    rank_window = Window.partitionBy("total_rows").orderBy(
        missing.desc(), "column_name"
    )
    return counts.filter(missing > 0).select(
        "column_name",
        missing.alias("missing"),
        rounded_percent(missing, F.col("total_rows")).alias("missing_pct"),
        F.row_number().over(rank_window).alias("missing_rank"),
        F.sum(missing).over(Window.partitionBy("total_rows")).alias("all_missing"),
    )


def column_drop_decisions(spark: SparkSession, tables: str) -> DataFrame:
    """Profile resolved loans and label each raw column with `keep` or a reason to drop it."""
    profile = column_profile(read_loans(spark, tables).filter(is_resolved()), key="id")
    name = F.col("column_name")
    mostly_missing = 2 * F.col("null_count") > F.col("total_rows")
    decision = (
        F.when(name == "loan_status", "keep")
        .when(name.isin(*IDENTIFIER_COLUMNS), "identifier")
        .when(name.isin(*POST_OUTCOME_COLUMNS), "leakage")
        .when(F.col("is_constant"), "constant")
        .when(mostly_missing & (name != "mths_since_last_delinq"), "mostly_missing")
        .otherwise("keep")
    )
    return profile.select(
        "column_name", "null_count", "is_constant", decision.alias("decision")
    )


def parse_failure_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count unparsable or invalid raw terms, percentages, dates and employment lengths.

    Filters to failures before deduplicating, so only those rows are shuffled.
    """
    parsers = PARSERS | {"emp_length": lambda name: employment_years(normalize(name))}
    errors = {
        name: F.when(parse(name).isNull(), "unparsable")
        for name, parse in parsers.items()
    }
    is_after_issue = parse_month("earliest_cr_line") > parse_month("issue_d")
    errors["earliest_cr_line"] = errors["earliest_cr_line"].when(
        is_after_issue, "after_issue"
    )
    checks = {
        name: F.struct(F.col(name).alias("raw_text"), error.alias("problem"))
        for name, error in errors.items()
    }
    check_results = to_long_form(read_loans(spark, tables), checks, keep=["id"])
    failures = check_results.select("id", "column_name", "value.*").dropna().distinct()
    return failures.groupBy("column_name", "raw_text", "problem").agg(
        F.count("*").alias("loans")
    )


def category_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each normalized status and category, with its share and number of raw variants."""
    columns = ("loan_status", "emp_length", *CATEGORY_FIELDS)
    raw_counts = value_counts(
        distinct_loans(read_loans(spark, tables), columns), columns
    )
    categories = raw_counts.groupBy(
        "column_name", normalize("value").alias("category")
    ).agg(
        F.sum("n").alias("loans"),
        F.count("*").alias("spellings"),
        F.lit(1).alias("categories"),
    )
    sort_keys = [-F.col("loans"), "category"]
    ranked = with_running_sums(
        categories, ["column_name"], sort_keys, ["loans", "categories"]
    )
    return ranked.select(
        "column_name",
        "category",
        "loans",
        percent(F.col("loans"), "loans_total").alias("share_pct"),
        "spellings",
        F.col("categories_so_far").cast("int").alias("size_rank"),
    )


def leakage_screen(spark: SparkSession, tables: str) -> DataFrame:
    """Screen raw double columns for target leakage using univariate ROC AUC."""
    loans = read_loans(spark, tables)
    columns = columns_of_type(loans, DoubleType)
    values = to_long_form(
        resolved_loans(loans, columns), columns, value="score", keep=["label"]
    )
    aucs = roc_auc(values.dropna(), ["column_name"])
    auc = F.col("roc_auc")
    return _include_empty_columns(aucs, columns).select(
        "column_name",
        F.zeroifnull(F.col("positives") + F.col("negatives")).alias("n"),
        auc,
        F.greatest(auc, 1 - auc).alias("separation"),
        F.col("column_name").isin(*POST_OUTCOME_COLUMNS).alias("post_outcome"),
    )


def approx_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the medians, quartiles and terciles of the numeric fields in one pass."""
    columns = (*NUMBER_FIELDS, *PERCENT_FIELDS)
    loans = with_parsed_percents(resolved_loans(read_loans(spark, tables), columns))
    quantiles = (
        to_long_form(loans, columns)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n"),
            estimated_quantiles(
                "value", [Fraction(q) for q in _CLEANING_QUANTILES]
            ).alias("estimates"),
        )
    )
    fractions = F.posexplode(F.lit(list(_CLEANING_QUANTILES))).alias(
        "position", "fraction"
    )
    return (
        _include_empty_columns(quantiles, columns)
        .select("*", fractions)
        .select(
            "column_name",
            "fraction",
            F.zeroifnull("n").alias("n"),
            F.get("estimates", "position").alias("estimate"),
        )
    )


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each raw column's cardinality to distinguish constants, categoricals and keys."""
    estimates = distinct_estimates(read_loans(spark, tables)).drop("column_no")
    return estimates.withColumn("is_constant", F.col("distinct_estimate") <= 1)


def approx_frequent_values(spark: SparkSession, tables: str) -> DataFrame:
    """Find frequent values in high-cardinality columns to guide imputation and detect skew."""
    items = frequent_values(
        read_loans(spark, tables), _HIGH_CARDINALITY_COLUMNS, _DOMINANT_SHARE
    )
    return items.select(
        "column_name", F.col("value").alias("raw_text"), "n", "estimate"
    )


def _include_empty_columns(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the statistics for `columns`, with a row of nulls for any missing from `stats`."""
    names = local_table(stats.sparkSession, zip(columns), "column_name string")
    return names.join(stats, "column_name", "left")
