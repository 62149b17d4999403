"""Chart tables for exploratory data analysis: repayment outcomes and amount and rate distributions.

The chart builders expect loans with a `label` column. The report runs them on the cleaned loans,
while the single-chart jobs run them on all resolved loans, including outliers.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from riskframe.functions.numbers import percent, rounded_percent
from riskframe.functions.parsing import parse_month
from riskframe.functions.text import normalize
from riskframe.operators.columns import columns_of_type, to_long_form
from riskframe.operators.correlation import correlations
from riskframe.operators.distributions import box_stats, densities, describe, histograms
from riskframe.operators.ordered import with_row_number
from riskframe.plans.cleaning import clean
from riskframe.plans.features import build_features, employment_years
from riskframe.plans.loans import read_loans, resolved_loans, with_parsed_percents
from riskframe.schema import (
    EMPLOYMENT_LABELS,
    NUMBER_FIELDS,
    NUMERIC_FEATURES,
    PERCENT_FIELDS,
    RESOLVED_STATUSES,
)
from riskframe.session import run_in_parallel
from riskframe.sources.scratch import stage
from riskframe.sources.workspace import Workspace

DIMENSIONS = ("grade", "emp_length", "home_ownership", "purpose", "addr_state")
OUTCOME_MEASURES = ("annual_inc", "int_rate")
DISTRIBUTION_MEASURES = ("loan_amnt", "int_rate")
TOP_STATES = 15
HISTOGRAM_BINS = 30
DENSITY_POINTS = 200

# These dimensions report 0 for a status with no loans; the others report null.
_ZERO_FILLED_DIMENSIONS = ("home_ownership", "addr_state")


def outcome_by_category(
    loans: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate repayment outcomes by category, ranked by loan count within each dimension."""
    categories = to_long_form(
        loans, dimensions, "dimension", "category", keep=["label"]
    ).dropna()
    counts = _count_outcomes(categories, "dimension", "category")
    sort_order = [-F.col("fully_paid") - F.col("charged_off"), "category"]
    ranked = with_row_number(counts, ["dimension"], sort_order, "size_rank")
    repayment_columns = _repayment_columns(
        blank_zeros=~F.col("dimension").isin(*_ZERO_FILLED_DIMENSIONS)
    )
    return ranked.select(
        "dimension", "category", *repayment_columns, F.col("size_rank").cast("int")
    )


def outcome_by_amount(
    loans: DataFrame, measures: Sequence[str] = OUTCOME_MEASURES
) -> DataFrame:
    """Aggregate repayment outcomes by distinct value of each measure."""
    amounts = to_long_form(
        loans, measures, "measure", "amount", keep=["label"]
    ).dropna()
    counts = _count_outcomes(amounts, "measure", "amount")
    return counts.select(
        "measure", "amount", *_repayment_columns(blank_zeros=F.lit(False))
    )


def class_balance(loans: DataFrame) -> DataFrame:
    """Return the loan count, share and training class weights for each label."""
    counts = loans.groupBy("label").agg(F.count("*").alias("loans"))
    class_size = F.col("loans")
    global_window = Window.partitionBy()
    total = F.sum(class_size).over(global_window)
    num_classes = F.count("*").over(global_window)
    return counts.withColumns(
        {
            "share_pct": rounded_percent(class_size, total),
            "balanced_weight": total / (num_classes * class_size),
            "boosting_weight": F.when(
                F.col("label") == 1, (total - class_size) / class_size
            ).otherwise(1.0),
        }
    )


def states_with_most_defaults(loans: DataFrame, top: int = TOP_STATES) -> DataFrame:
    """Return the states with the most charged-off loans, breaking ties alphabetically."""
    counts = (
        loans.dropna(subset="addr_state")
        .groupBy("addr_state")
        .agg(
            F.count_if(F.col("label") == 1).alias("charged_off"),
            F.count("*").alias("loans"),
        )
    )
    sort_order = [F.desc("charged_off"), "addr_state"]
    return (
        counts.filter("charged_off > 0")
        .orderBy(*sort_order)
        .limit(top)
        .select(
            "addr_state",
            F.row_number().over(Window.orderBy(*sort_order)).alias("state_rank"),
            "charged_off",
            "loans",
            percent(F.col("charged_off"), "loans").alias("default_pct"),
        )
    )


def volume_by_year(loans: DataFrame) -> DataFrame:
    """Count loans and defaults by issue year. `issue_d` must already be parsed as a date."""
    by_year = loans.groupBy(F.year("issue_d").alias("issue_year"))
    counts = by_year.agg(
        F.count("*").alias("loans"),
        F.count_if(F.col("label") == 1).alias("charged_off"),
    )
    return counts.dropna()


def numeric_correlations(cleaned: DataFrame) -> DataFrame:
    """Compute correlations for all ordered pairs of numeric columns, excluding `id` and `label`."""
    columns = columns_of_type(cleaned.drop("id", "label"), IntegerType, DoubleType)
    return correlations(cleaned, columns, columns)


def eda_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all chart tables from the same cleaned loans and return the outcomes by category."""
    loans = stage(clean(read_loans(spark, tables)), "cleaned")
    statuses = [status.lower() for status in RESOLVED_STATUSES]
    chart_builders = {
        "outcome_by_category": outcome_by_category,
        "correlations": numeric_correlations,
        "box_stats": partial(
            box_stats, columns=OUTCOME_MEASURES, by="loan_status", groups=statuses
        ),
        "densities": partial(
            densities, columns=DISTRIBUTION_MEASURES, points=DENSITY_POINTS
        ),
        "histograms": _build_histograms,
        "outcome_by_amount": outcome_by_amount,
        "class_balance": class_balance,
        "top_default_states": states_with_most_defaults,
        "loans_per_year": volume_by_year,
    }
    folder = Workspace.open(spark, output).folder("charts")

    def save_chart(name: str) -> DataFrame:
        return folder.save(name, chart_builders[name](loans))

    return run_in_parallel(
        spark, [partial(save_chart, name) for name in chart_builders]
    )[0]


def class_balance_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Measure class imbalance and compute the class weights that correct for it."""
    return class_balance(resolved_loans(read_loans(spark, tables)))


def outcome_by_emp_length(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate repayment outcomes for the eleven employment lengths, ranked shortest first."""
    loans = resolved_loans(read_loans(spark, tables), ["emp_length"])
    normalized = loans.withColumn("emp_length", normalize("emp_length"))
    valid_loans = normalized.filter(F.col("emp_length").isin(*EMPLOYMENT_LABELS))
    counts = _count_outcomes(valid_loans, "emp_length")
    position = F.row_number().over(Window.orderBy(employment_years("emp_length")))
    return counts.select(
        "emp_length",
        position.alias("sort_no"),
        *_repayment_columns(blank_zeros=F.lit(True))
    )


def outcome_by_income_and_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate repayment outcomes for each distinct income and each distinct interest rate."""
    return outcome_by_amount(_read_outcome_measures(spark, tables))


def top_default_states(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 15 states with the most charged-off loans."""
    loans = resolved_loans(read_loans(spark, tables), ["addr_state"])
    return states_with_most_defaults(
        loans.withColumn("addr_state", normalize("addr_state"))
    )


def loans_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Count resolved loans and defaults by issue year."""
    loans = resolved_loans(read_loans(spark, tables), ["issue_d"])
    return volume_by_year(loans.withColumn("issue_d", parse_month("issue_d")))


def box_stats_by_status(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of income and interest rate for repaid and defaulted loans."""
    loans = _read_outcome_measures(spark, tables).select(
        "loan_status", *OUTCOME_MEASURES
    )
    return box_stats(
        stage(loans, "measures"), OUTCOME_MEASURES, "loan_status", RESOLVED_STATUSES
    )


def amount_rate_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 30-bin histograms of loan amount and interest rate over the cleaned loans."""
    return _build_histograms(clean(read_loans(spark, tables), DISTRIBUTION_MEASURES))


def amount_rate_density(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate density curves of loan amount and interest rate over the cleaned loans."""
    cleaned = clean(read_loans(spark, tables), DISTRIBUTION_MEASURES)
    return densities(cleaned, DISTRIBUTION_MEASURES, DENSITY_POINTS)


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix for the numeric columns of the cleaned loans."""
    fields = ["term", *NUMBER_FIELDS, *PERCENT_FIELDS]
    return numeric_correlations(clean(read_loans(spark, tables), fields))


def describe_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics for each numeric feature, with exact quartiles."""
    features = build_features(read_loans(spark, tables))
    return describe(features, NUMERIC_FEATURES).withColumnRenamed("measure", "feature")


def target_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the numeric features by their correlation with loan default."""
    features = build_features(read_loans(spark, tables))
    label_correlations = correlations(features, NUMERIC_FEATURES, ["label"])
    # Round so that features differing only by a scale factor rank deterministically.
    rounded_corr = F.round("correlation", 10)
    rank_window = Window.partitionBy("column_b").orderBy(
        rounded_corr.desc(), "column_a"
    )
    return label_correlations.select(
        F.col("column_a").alias("feature"),
        "n",
        "correlation",
        F.row_number().over(rank_window).alias("corr_rank"),
    )


def _read_outcome_measures(spark: SparkSession, tables: str) -> DataFrame:
    return with_parsed_percents(
        resolved_loans(read_loans(spark, tables), OUTCOME_MEASURES)
    )


def _build_histograms(cleaned: DataFrame) -> DataFrame:
    return histograms(cleaned, DISTRIBUTION_MEASURES, HISTOGRAM_BINS).withColumnRenamed(
        "rows", "loans"
    )


def _count_outcomes(loans: DataFrame, *by: str) -> DataFrame:
    label = F.col("label")
    return loans.groupBy(*by).agg(
        F.count_if(label == 0).alias("fully_paid"),
        F.count_if(label == 1).alias("charged_off"),
    )


def _repayment_columns(blank_zeros: Column) -> list[Column]:
    """Return both outcome counts, plus the total and percent repaid (null if either count is)."""

    def count_or_null(name: str) -> Column:
        return F.when(~blank_zeros | (F.col(name) > 0), F.col(name))

    fully_paid = count_or_null("fully_paid")
    charged_off = count_or_null("charged_off")
    return [
        fully_paid.alias("fully_paid"),
        charged_off.alias("charged_off"),
        (fully_paid + charged_off).alias("total"),
        percent(fully_paid, fully_paid + charged_off).alias("approval_pct"),
    ]
