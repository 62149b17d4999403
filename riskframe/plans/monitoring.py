"""Model monitoring: unseen categories, feature drift and training-serving skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.constants import constant
from riskframe.functions.numbers import double, percent
from riskframe.functions.text import strip
from riskframe.models.registry import Registry
from riskframe.operators.dedup import distinct_rows
from riskframe.operators.drift import stability_index
from riskframe.operators.imputation import value_counts
from riskframe.operators.profile import aggregate_per_column
from riskframe.plans.cleaning import CleaningRules, stage_resolved
from riskframe.plans.features import FeatureRules
from riskframe.plans.loans import read_loans, resolved_loans, with_parsed_percents
from riskframe.plans.scoring import (
    RUN_DATE,
    parse_applications,
    read_applications,
    scoring_features,
)
from riskframe.schema import (
    APPLICATION_FIELDS,
    CATEGORY_FIELDS,
    FEATURES,
    NUMERIC_FEATURES,
    PERCENT_FIELDS,
)
from riskframe.sources.scratch import stage

DRIFT_FEATURES = ("loan_amnt", "annual_inc", "dti", *PERCENT_FIELDS)

# Tolerance for numeric equality, relative to the larger absolute value.
_TOLERANCE = 1e-9


def unseen_categories(spark: SparkSession, tables: str) -> DataFrame:
    """List the categories in new applications that the serving model silently ignores."""
    registry = Registry(spark, tables)
    (scorecard,) = registry.scorecards([registry.serving_run()])
    vocabulary = {
        name: list(scorecard.category_weights.get(name, ())) for name in CATEGORY_FIELDS
    }
    known_categories = constant(vocabulary, "map<string, array<string>>")[
        F.col("feature")
    ]

    applications = distinct_rows(
        read_applications(spark, tables), ["app_id", *CATEGORY_FIELDS]
    )
    raw_counts = value_counts(applications, CATEGORY_FIELDS)
    counts = raw_counts.groupBy(
        F.col("column_name").alias("feature"), F.lower("value").alias("category")
    ).agg(F.sum("n").alias("applications"))
    total = applications.select(F.count_distinct("app_id")).scalar()
    return counts.filter(
        ~F.array_contains(known_categories, F.col("category"))
    ).withColumns(
        {
            "share_pct": percent(F.col("applications"), total),
            "known_if_stripped": F.array_contains(known_categories, strip("category")),
        }
    )


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the weekly population stability index (PSI) of applications vs. resolved loans."""
    loans = with_parsed_percents(
        resolved_loans(read_loans(spark, tables), DRIFT_FEATURES)
    )
    baseline = stage(loans.select(*DRIFT_FEATURES), "baseline")
    submitted_date = F.col("submitted_at").cast("date")
    applications = read_applications(spark, tables).filter(F.isnotnull("submitted_at"))
    weekly = applications.withColumn(
        "week_start", F.date_sub(submitted_date, F.weekday(submitted_date))
    )
    observed = with_parsed_percents(
        distinct_rows(weekly, ["app_id", "week_start", *DRIFT_FEATURES])
    )
    psi = stability_index(baseline, observed, DRIFT_FEATURES, ["week_start"])
    return psi.withColumnsRenamed({"column_name": "feature", "rows": "applications"})


def training_scoring_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Count, per feature, the loans whose value differs between training and scoring.

    Raw fields are passed through in a struct alongside the training features to avoid a join.
    """
    resolved = stage_resolved(read_loans(spark, tables))
    raw = resolved.withColumn("raw", F.struct(*APPLICATION_FIELDS))
    cleaned = CleaningRules.fit(resolved).apply(raw, ["raw"])
    rules = FeatureRules.fit(cleaned)
    training = rules.apply(cleaned, ["raw"]).select(
        "raw.*", F.struct(*FEATURES).alias("trained")
    )
    edges = [double(edge) for edge in rules.income_edges]
    combined = scoring_features(
        parse_applications(training), edges, F.lit(RUN_DATE), ["trained"]
    )
    mismatch_flags = combined.selectExpr(
        *(
            f"if({_feature_match_expr(name)}, NULL, {name} IS NULL) AS {name}"
            for name in FEATURES
        )
    )
    counts = aggregate_per_column(
        mismatch_flags,
        FEATURES,
        "count(*) AS compared",
        differing=[f"count({name})" for name in FEATURES],
        null_at_scoring=[f"count_if({name})" for name in FEATURES],
    )
    return counts.select(
        F.col("column_name").alias("feature"),
        "compared",
        "differing",
        "null_at_scoring",
        percent(F.col("differing"), "compared").alias("differing_pct"),
    )


def _feature_match_expr(feature: str) -> str:
    scoring_col = feature
    training_col = f"trained.{feature}"
    exact_match = f"{scoring_col} <=> {training_col}"
    if feature not in NUMERIC_FEATURES:
        return exact_match
    max_abs = f"greatest(abs({scoring_col}), abs({training_col}))"
    return f"{exact_match} OR abs({scoring_col} - {training_col}) <= {_TOLERANCE} * {max_abs}"
