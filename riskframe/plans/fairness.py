"""Fair-lending checks on the approval decisions implied by the held-out scores."""

from collections.abc import Iterable, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.banding import assign_band
from riskframe.functions.numbers import exact_product
from riskframe.functions.text import normalize
from riskframe.operators.columns import to_long_form
from riskframe.operators.lookups import join_lookup
from riskframe.operators.metrics import predicted
from riskframe.plans.loans import distinct_loans, read_loans
from riskframe.plans.quality import BY_MODEL, read_scores
from riskframe.sources.scratch import stage
from riskframe.sources.tables import read_table, require_columns

# Application fields that can act as proxies for protected attributes.
PROXY_ATTRIBUTES = ("addr_state", "emp_length", "home_ownership")

PROTECTED_ATTRIBUTES = ("race", "sex", "age")
AGE_BANDS = ("under 25", "25 to 44", "45 to 61", "62 and over")
AGE_CUTS = (24, 44, 61)

# Groups with fewer loans are neither tested nor used as the benchmark.
MIN_GROUP_LOANS = 30

FALSE_ALARM_RATE = 0.025

_COUNT_COLUMNS = ("loans", "approved", "good", "good_declined", "bad", "bad_approved")

# Products of per-borrower counts, summed to compute the between-borrower variance.
_PRODUCTS = {
    "declined_squared": "double(good_declined) * good_declined",
    "crossed": "double(good_declined) * good",
    "good_squared": "double(good) * good",
}

_BY_ATTRIBUTE = (*BY_MODEL, "attribute")
_IMPACT_COLUMNS = (
    *_BY_ATTRIBUTE,
    *("category", "loans", "approved", "approval_rate", "impact_ratio", "flagged"),
)


def disparate_impact(
    spark: SparkSession, tables: str, trained: str | None = None
) -> DataFrame:
    """Compare approval rates across states, employment lengths and home ownership.

    A category is flagged under the four-fifths rule if its rate is below 80% of the highest rate.
    Scores are read from the `trained` output folder, if provided.
    """
    loans = distinct_loans(read_loans(spark, tables), PROXY_ATTRIBUTES)
    normalized = loans.withColumns({name: normalize(name) for name in PROXY_ATTRIBUTES})
    decisions = _build_decisions(read_scores(spark, trained or tables), normalized)
    return _compare_groups(decisions, PROXY_ATTRIBUTES, _COUNT_COLUMNS).select(
        *_IMPACT_COLUMNS
    )


def protected_class_bias_review(
    spark: SparkSession, tables: str, trained: str | None = None
) -> DataFrame:
    """Test decisions and errors for bias by race, sex and age. Requires the `borrowers` table."""
    borrowers = read_table(spark, tables, "borrowers")
    scores = read_scores(spark, trained or tables)
    return bias_review(scores, read_loans(spark, tables), borrowers)


def bias_review(scores: DataFrame, loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Compute approval and error rates for each run and model by race, sex and age band.

    `scores` is the output of `read_scores`. `borrowers` has one row per member_id with race, sex
    and age, which lenders store separately from loan data. The four-fifths rule compares each group
    with the group that has the highest approval rate for the same attribute.

    `unequal_errors` flags a group whose false decline rate is significantly higher than that of all
    other borrowers. A borrower's loans tend to be correlated, so the test clusters by borrower. A
    Bonferroni correction across a model's groups keeps the family-wise error rate at or below
    `FALSE_ALARM_RATE`.
    """
    require_columns(
        borrowers, ["member_id", *PROTECTED_ATTRIBUTES], "the borrower table"
    )
    demographics = borrowers.select(
        "member_id",
        normalize("race").alias("race"),
        normalize("sex").alias("sex"),
        assign_band(F.col("age"), AGE_CUTS, AGE_BANDS).alias("age"),
    )
    members = _build_decisions(scores, distinct_loans(loans, ["member_id"]))
    members = members.groupBy(*BY_MODEL, "member_id").agg(*_sum_columns(_COUNT_COLUMNS))
    good = F.col("good")
    good_declined = F.col("good_declined")
    members = members.join(demographics.distinct(), "member_id").withColumns(
        {name: F.expr(product) for name, product in _PRODUCTS.items()}
    )
    groups = stage(
        _compare_groups(members, PROTECTED_ATTRIBUTES, [*_COUNT_COLUMNS, *_PRODUCTS]),
        "groups",
    )
    num_tests = (
        groups.filter(_meets_min_group_size())
        .groupBy(*BY_MODEL)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    critical_z = NormalDist().inv_cdf(1 - FALSE_ALARM_RATE / (num_tests or 1))
    return _with_z_score(groups).select(
        *_IMPACT_COLUMNS,
        F.try_divide("bad", good + F.col("bad")).alias("default_rate"),
        F.try_divide("bad_approved", "bad").alias("missed_default_rate"),
        F.try_divide(good_declined, good).alias("false_decline_rate"),
        "false_decline_z",
        F.coalesce(F.col("false_decline_z") > critical_z, F.lit(False)).alias(
            "unequal_errors"
        ),
    )


def _with_z_score(groups: DataFrame) -> DataFrame:
    """Add the z-statistic of a cluster-robust score test for each group's excess false declines."""
    totals = F.struct(*_sum_columns(["good", "good_declined", *_PRODUCTS])).alias("all")
    groups = join_lookup(
        groups, groups.groupBy(*_BY_ATTRIBUTE).agg(totals), _BY_ATTRIBUTE, ["category"]
    )
    pooled_rate = F.try_divide("all.good_declined", "all.good")
    share = F.try_divide("good", "all.good")

    def sum_squared_residuals(prefix: str) -> Column:
        declined_squared, cross_product, good_squared = (
            F.col(prefix + name) for name in _PRODUCTS
        )
        return (
            declined_squared
            - 2 * pooled_rate * cross_product
            + pooled_rate**2 * good_squared
        )

    group_ssr = sum_squared_residuals("")
    total_ssr = sum_squared_residuals("all.")
    variance = (1 - share) ** 2 * group_ssr + share**2 * (total_ssr - group_ssr)
    z_score = (F.col("good_declined") - pooled_rate * F.col("good")) / F.sqrt(variance)
    return groups.withColumn(
        "false_decline_z", F.when(_meets_min_group_size() & (variance > 1e-9), z_score)
    )


def _meets_min_group_size() -> Column:
    return F.col("loans") >= MIN_GROUP_LOANS


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _build_decisions(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """Join scores to loans and add a 0/1 indicator for each of `_COUNT_COLUMNS`."""
    is_approved = predicted() == 0
    is_good = F.col("label") == 0
    is_bad = F.col("label") == 1
    conditions = (
        F.lit(True),
        is_approved,
        is_good,
        is_good & ~is_approved,
        is_bad,
        is_bad & is_approved,
    )
    indicators = {
        name: F.when(cond, 1).otherwise(0)
        for name, cond in zip(_COUNT_COLUMNS, conditions)
    }
    return scores.join(loans.withColumnRenamed("id", "loan_id"), "loan_id").withColumns(
        indicators
    )


def _compare_groups(
    decisions: DataFrame, attributes: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` by category and compare each approval rate with its attribute's highest."""
    categories = to_long_form(
        decisions, attributes, "attribute", "category", [*BY_MODEL, *measures]
    )
    counts = categories.dropna(subset="category").groupBy(*_BY_ATTRIBUTE, "category")
    counts = counts.agg(*_sum_columns(measures))
    counts = stage(
        counts.withColumn("approval_rate", F.col("approved") / F.col("loans")), "groups"
    )
    benchmarks = (
        counts.filter(_meets_min_group_size())
        .groupBy(*_BY_ATTRIBUTE)
        .agg(F.max(F.struct("approval_rate", "loans", "approved")).alias("best"))
    )
    benchmark_columns = [
        F.col(f"best.{name}").alias(f"best_{name}") for name in ("loans", "approved")
    ]
    with_benchmark = join_lookup(
        counts,
        benchmarks.select(*_BY_ATTRIBUTE, *benchmark_columns),
        _BY_ATTRIBUTE,
        ["category"],
    )

    approvals = F.col("approved")
    loans = F.col("loans")
    best_approvals = F.col("best_approved")
    best_loans = F.col("best_loans")
    impact_ratio = F.try_divide("approval_rate", best_approvals / best_loans)
    below_threshold = exact_product(5 * approvals, best_loans) < exact_product(
        4 * best_approvals, loans
    )
    return with_benchmark.withColumns(
        {
            "impact_ratio": F.when(_meets_min_group_size(), impact_ratio),
            "flagged": F.coalesce(
                _meets_min_group_size() & below_threshold, F.lit(False)
            ),
        }
    )
