"""DuckDB reference queries for application feature engineering and scoring."""

from riskframe.functions.sql import (
    render_each,
    finite_or_null,
    month,
    parse_percent,
    union_all,
)
from riskframe.plans.features_sql import (
    EMPLOYMENT_BAND,
    EMPLOYMENT_YEARS,
    FEATURE_COLUMNS,
)
from riskframe.plans.scoring import RUN_DATE
from riskframe.schema import (
    CATEGORICAL_FEATURES,
    CATEGORY_FIELDS,
    EVENT_FIELDS,
    MONTH_FIELDS,
    NUMBER_FIELDS,
    NUMERIC_FEATURES,
    PERCENT_FIELDS,
)

SERVING_RUN = "(SELECT arg_max(run_id, deploy_id) FROM deployments)"

# Per-row settings for file scoring; `no_delinquency` fills a null `mths_since_last_delinq`.
FILE_SETTINGS = f"DATE '{RUN_DATE}' AS run_date, NULL::DOUBLE AS no_delinquency"

_HAS_INVALID_PERCENT = render_each(
    f"@ IS NOT NULL AND {parse_percent('@')} IS NULL", PERCENT_FIELDS, " OR "
)

# Builds features (`inputs`) from `given`: raw applications with key, run, income edges and settings.
SCORING_FEATURE_CTES = f"""
parsed AS (
    SELECT * REPLACE (
        {render_each(finite_or_null("@") + " AS @", NUMBER_FIELDS)},
        {render_each(parse_percent("@") + " AS @", PERCENT_FIELDS)},
        {render_each(month("@") + " AS @", MONTH_FIELDS)},
        {render_each("lower(@) AS @", CATEGORY_FIELDS)},
        try_cast(regexp_replace(term, '[^0-9]', '', 'g') AS DOUBLE) AS term),
        {_HAS_INVALID_PERCENT} AS is_bad, coalesce({EMPLOYMENT_YEARS}, 0) AS emp_length_years
    FROM given),
inputs AS MATERIALIZED (
    SELECT key, run_id, is_bad, {FEATURE_COLUMNS}
    FROM (
        SELECT
            * REPLACE (coalesce(mths_since_last_delinq, no_delinquency) AS mths_since_last_delinq),
            {render_each("@ IS NULL AS has_@", EVENT_FIELDS)}, {EMPLOYMENT_BAND} AS employment_category,
            greatest(year(issue_d) - year(earliest_cr_line), 0) AS credit_history_years,
            if(annual_inc = 0, 0, loan_amnt / annual_inc) AS loan_income_ratio,
            annual_inc / 12 AS monthly_income,
            CASE WHEN annual_inc BETWEEN income_min AND income_cut1 THEN 'Low'
                WHEN annual_inc > income_cut2 AND annual_inc <= income_max THEN 'High'
                ELSE 'Medium' END AS income_category,
            year(coalesce(issue_d, run_date)) AS issue_year,
            month(coalesce(issue_d, run_date)) AS issue_month
        FROM parsed))"""

_VALUES = (
    "SELECT DISTINCT key, run_id, '@' AS feature, @ AS x FROM inputs WHERE NOT is_bad"
)

# Builds `scores` for the valid rows of `asked`: raw applications with key, run and settings.
SCORING_CTES = f"""
given AS (SELECT * FROM asked JOIN saved_models USING (run_id)),
{SCORING_FEATURE_CTES},
terms AS (
    SELECT key, run_id, feature, weight * (coalesce(x, fill_value) - center) / spread AS term
    FROM ({union_all(_VALUES, NUMERIC_FEATURES)}) JOIN numeric_terms USING (run_id, feature)
    UNION ALL
    SELECT key, run_id, feature, weight
    FROM ({union_all(_VALUES, CATEGORICAL_FEATURES)}) JOIN category_terms USING (run_id, feature)
    WHERE category = x),
scores AS MATERIALIZED (
    SELECT key, run_id, model_label AS model_used, 1 / (1 + exp(-(intercept + sum(term)))) AS p,
        if(p >= 0.5, 'Charged Off', 'Fully Paid') AS prediction,
        round(p, 4) AS probability_of_default, round(1 - p, 4) AS probability_of_full_repayment
    FROM terms JOIN saved_models USING (run_id) GROUP BY key, run_id, model_label, intercept)"""

WITH_SCORED_APPLICATIONS = f"""
WITH asked AS (SELECT *, app_id AS key, {SERVING_RUN} AS run_id, {FILE_SETTINGS} FROM applications),
{SCORING_CTES}"""

APPLICATION_FEATURES_SQL = f"""{WITH_SCORED_APPLICATIONS}
SELECT key AS app_id, * EXCLUDE (key, run_id) FROM inputs"""
