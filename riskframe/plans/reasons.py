"""Scorecard decline reasons for underwriting review and adverse action notices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.registry import Registry
from riskframe.operators.metrics import predicted
from riskframe.plans.scoring import RUN_DATE, applications_to_score, scoring_features
from riskframe.schema import PROXY_FEATURES

# An adverse action notice usually lists up to four principal reasons.
PRINCIPAL_REASONS = 4


def decline_reasons(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return up to four features that most increase each flagged application's risk.

    `log_odds` is a feature's contribution to the margin, relative to the training mean for numeric
    features and to no category for categorical ones. Only positive contributions are included, with
    ties broken by ascending feature name. `is_proxy` marks a possible proxy for a protected trait.

    Contributions are ranked within each row, so deduplication shuffles only the selected reasons.
    """
    scorer = Registry(spark, tables).serving_scorer()
    parsed = applications_to_score(spark, tables).filter(~F.col("is_bad"))
    features = scoring_features(
        parsed, scorer.income_edges(), F.lit(run_date), ["app_id"]
    )
    terms = [
        F.struct((-term).alias("relief"), F.lit(feature).alias("feature"))
        for feature, term in scorer.terms().items()
    ]
    top_terms = F.slice(F.sort_array(F.array(*terms)), 1, PRINCIPAL_REASONS)
    reasons = F.posexplode(F.when(predicted("probability") == 1, top_terms)).alias(
        "place", "term"
    )
    return (
        scorer.with_probability(features)
        .select("app_id", reasons)
        .selectExpr(
            "app_id",
            "place + 1 AS reason_rank",
            "term.feature",
            "-term.relief log_odds",
        )
        .filter("log_odds > 0")
        .distinct()
        .withColumn("is_proxy", F.col("feature").isin(*PROXY_FEATURES))
    )
