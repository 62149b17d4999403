"""Risk-based pricing: derive an application's offered rate from its probability of default (PD)."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numbers import logit, sigmoid
from riskframe.functions.parsing import first_digits
from riskframe.models.registry import Registry
from riskframe.plans.scoring import RUN_DATE, applications_to_score, score


@dataclass(frozen=True)
class PricingPolicy:
    """Lender pricing assumptions. Defaults are examples; costs and rates are annual percentages."""

    book_default_share: float = 0.14
    loss_given_default: float = 0.6
    funding_cost: float = 4.0
    servicing_cost: float = 1.5
    profit_margin: float = 2.5
    highest_rate: float = 30.0


DEFAULT_POLICY = PricingPolicy()


def price_loans(scored: DataFrame, policy: PricingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add offer columns to rows with a class-balanced `probability`, `amount` and `term_months`.

    Models are trained on balanced classes, so the odds are first prior-corrected to the portfolio
    default rate. This lifetime PD is annualized assuming a constant hazard rate. The offered rate
    is the lowest at which loans surviving a year cover costs, margin and default losses.
    An application is declined if that rate exceeds the cap, and referred if it cannot be priced.
    """
    base_rate = policy.book_default_share
    months = F.col("term_months")
    lifetime_pd = sigmoid(
        logit(F.col("probability")) + math.log(base_rate / (1 - base_rate))
    )
    annual_pd = 1 - F.pow(1 - F.col("lifetime_default_probability"), 12 / months)
    scored_with_pd = scored.withColumn(
        "lifetime_default_probability", lifetime_pd
    ).withColumn(
        "yearly_default_probability",
        F.when((months > 0) & (F.col("amount") > 0), annual_pd),
    )

    annual_pd = F.col("yearly_default_probability")
    min_yield = policy.funding_cost + policy.servicing_cost + policy.profit_margin
    fair_rate = F.try_divide(
        min_yield + 100 * policy.loss_given_default * annual_pd, 1 - annual_pd
    )
    offers = scored_with_pd.withColumn(
        "offered_rate",
        F.when(fair_rate <= policy.highest_rate, F.ceil(fair_rate * 100) / 100),
    )

    monthly_rate = F.col("offered_rate") / 1200
    installment = F.try_divide(
        F.col("amount") * monthly_rate, 1 - F.pow(1 + monthly_rate, -months)
    )
    decision = (
        F.when(annual_pd.isNull(), "refer")
        .when(monthly_rate.isNull(), "decline")
        .otherwise("offer")
    )
    return offers.withColumns(
        {"offered_installment": F.round(installment, 2), "decision": decision}
    )


def risk_based_pricing(
    spark: SparkSession,
    tables: str,
    policy: PricingPolicy = DEFAULT_POLICY,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Price each application with an interest rate and installment that cover its expected loss."""
    loan_terms = {
        "amount": F.col("loan_amnt"),
        "term_months": first_digits("term"),
        "quoted_rate": F.col("int_rate"),
    }
    parsed = applications_to_score(spark, tables).withColumns(loan_terms)
    scorer = Registry(spark, tables).serving_scorer()
    scored = score(parsed, scorer, F.lit(run_date), ["app_id", *loan_terms])
    return price_loans(
        scored.select("app_id", *loan_terms, "probability").distinct(), policy
    )
