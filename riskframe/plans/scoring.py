"""Score raw applications. Batch and streaming share one projection for features and scores.

Applications are scored independently, so missing values get fixed defaults where training imputes
medians. `training_scoring_skew` counts the loans affected by this difference.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numbers import finite
from riskframe.functions.parsing import joined_digits, parse_decimal, parse_month
from riskframe.models.champion import Champion
from riskframe.models.classifiers import DEFAULT_SETTINGS, Settings
from riskframe.models.registry import Registry
from riskframe.models.scorecard import Scorer
from riskframe.operators.columns import nan_to_null
from riskframe.operators.metrics import THRESHOLD
from riskframe.plans.features import (
    INCOME_BANDS,
    credit_history_years,
    employment_band,
    employment_years,
    loan_income_ratio,
    select_features,
)
from riskframe.plans.loans import with_parsed_percents
from riskframe.plans.training import ensure_trained_workspace
from riskframe.schema import (
    APPLICATION_SCHEMA,
    CATEGORY_FIELDS,
    CHARGED_OFF,
    EVENT_FIELDS,
    FULLY_PAID,
    MONTH_FIELDS,
    PERCENT_FIELDS,
)
from riskframe.sources.tables import ensure_min_partitions, read_table, require_columns

# Default run date, used as the issue date for applications that have none.
RUN_DATE = date(2026, 3, 1)

RESULT_COLUMNS = (
    "prediction",
    "probability_of_default",
    "probability_of_full_repayment",
)

_DECIMALS = 4


def read_applications(spark: SparkSession, tables: str) -> DataFrame:
    applications = read_table(spark, tables, "applications")
    columns = APPLICATION_SCHEMA.names
    return require_columns(applications, columns, "the application table").select(
        *columns
    )


def parse_applications(raw: DataFrame) -> DataFrame:
    """Parse percentages, convert NaN to null and flag unparsable percentages with `is_bad`."""
    presence_flags = {f"_{name}_given": F.isnotnull(name) for name in PERCENT_FIELDS}
    parsed = with_parsed_percents(nan_to_null(raw).withColumns(presence_flags))
    failures = [
        F.col(flag) & F.isnull(name)
        for flag, name in zip(presence_flags, PERCENT_FIELDS)
    ]
    return parsed.withColumn("is_bad", F.greatest(*failures)).drop(*presence_flags)


def applications_to_score(spark: SparkSession, tables: str) -> DataFrame:
    """Return parsed applications with duplicates; jobs deduplicate their narrower results."""
    return parse_applications(ensure_min_partitions(read_applications(spark, tables)))


def scoring_features(
    parsed: DataFrame,
    income_edges: Sequence[Column],
    run_date: Column,
    passthrough_columns: Sequence[str],
    delinquency_fill: float | None = None,
) -> DataFrame:
    """Return `passthrough_columns` and the 31 features for applications with parsed percentages.

    A null `mths_since_last_delinq` is replaced with `delinquency_fill`; if that is None, the
    model's fill value applies. Incomes outside the bin edges go in the middle band. An optional
    `emp_length_years` input column is the fallback when there is no valid employment label.
    """
    low, middle, high = INCOME_BANDS
    minimum, first_cut, second_cut, maximum = income_edges
    income = F.col("annual_inc")
    issue_date = F.coalesce("issue_d", run_date)
    fallback_years = [
        parse_decimal(name) for name in parsed.columns if name == "emp_length_years"
    ]
    normalized = parsed.withColumns(
        {
            **{name: parse_month(name) for name in MONTH_FIELDS},
            **{name: F.lower(name) for name in CATEGORY_FIELDS},
            **{f"has_{name}": F.isnull(name) for name in EVENT_FIELDS},
            "term": finite(joined_digits("term").try_cast("double")),
            "emp_length_years": F.coalesce(
                employment_years("emp_length"), *fallback_years, F.lit(0.0)
            ),
        }
    )
    derived = normalized.withColumns(
        {
            "mths_since_last_delinq": F.coalesce(
                "mths_since_last_delinq", F.lit(delinquency_fill)
            ),
            "employment_category": employment_band(F.col("emp_length_years")),
            "credit_history_years": F.zeroifnull(
                credit_history_years("issue_d", "earliest_cr_line")
            ),
            "loan_income_ratio": F.when(income == 0, 0.0).otherwise(
                loan_income_ratio()
            ),
            "monthly_income": income / 12,
            "income_category": F.when(income.between(minimum, first_cut), low)
            .when((income > second_cut) & (income <= maximum), high)
            .otherwise(middle),
            "issue_year": F.year(issue_date),
            "issue_month": F.month(issue_date),
        }
    )
    return select_features(derived, passthrough_columns)


def score(
    parsed: DataFrame,
    scorer: Scorer,
    run_date: Column,
    passthrough_columns: Sequence[str],
    delinquency_fill: float | None = None,
) -> DataFrame:
    """Return `passthrough_columns`, is_bad, unrounded probability, `RESULT_COLUMNS` and model_used.

    Invalid applications get null results instead of being filtered out, so every row is preserved.
    """
    columns = [*passthrough_columns, "is_bad"]
    features = scoring_features(
        parsed, scorer.income_edges(), run_date, columns, delinquency_fill
    )
    probability = F.col("probability")
    is_valid = ~F.col("is_bad")
    scored = scorer.with_probability(features)
    scored = scored.withColumn("probability", F.when(is_valid, probability))
    is_flagged = probability >= THRESHOLD
    prediction = F.when(is_flagged, CHARGED_OFF).when(~is_flagged, FULLY_PAID)
    results = (
        prediction,
        F.round(probability, _DECIMALS),
        F.round(1 - probability, _DECIMALS),
    )
    return scored.select(
        *columns,
        probability,
        *(result.alias(name) for name, result in zip(RESULT_COLUMNS, results)),
        F.when(is_valid, scorer.label()).alias("model_used"),
    )


def application_features(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the 31 features from raw applications using the deployed run's income bin edges."""
    edges = Registry(spark, tables).serving_scorer().income_edges()
    parsed = parse_applications(read_applications(spark, tables))
    return scoring_features(parsed, edges, F.lit(run_date), ["app_id", "is_bad"])


def score_with_trained_champion(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Score applications with the saved champion and save the results, training first if needed."""
    parsed = applications_to_score(spark, tables)
    workspace = ensure_trained_workspace(spark, tables, output, settings)
    scored = score(parsed, Champion.load(workspace), F.lit(run_date), ["app_id"])
    return workspace.save("scored_applications", scored.drop("probability").distinct())
