"""DuckDB SQL equivalents of the feature jobs."""

from riskframe.functions.sql import render_each, quoted_list, quantile
from riskframe.plans.cleaning_sql import CLEANING_CTES, WITH_CLEANED
from riskframe.plans.loans_sql import RESOLVED_LOANS_SQL
from riskframe.schema import CATEGORICAL_FEATURES, EMPLOYMENT_LABELS, NUMERIC_FEATURES

EMPLOYMENT_YEARS = (
    f"(list_position([{quoted_list(EMPLOYMENT_LABELS)}], emp_length) - 1)"
)
EMPLOYMENT_BAND = """CASE WHEN emp_length_years <= 2 THEN 'New'
    WHEN emp_length_years <= 6 THEN 'Mid' WHEN emp_length_years > 6 THEN 'Experienced'
    ELSE 'nan' END"""
FEATURE_COLUMNS = f"{render_each('@::DOUBLE AS @', NUMERIC_FEATURES)}, {render_each('@', CATEGORICAL_FEATURES)}"

# Stratified train/test assignment from id and label. Must be evaluated over the full table.
SPLIT_ASSIGNMENT = """CASE WHEN row_number() OVER (PARTITION BY label ORDER BY md5('42:' || id), id) <= abs(
        (1 - label) * ((count(*) OVER () + 4) // 5)
        - (2 * ((count(*) OVER () + 4) // 5) * sum(label) OVER () + count(*) OVER ())
            // (2 * count(*) OVER ()))
    THEN 'test' ELSE 'train' END"""

_IMPUTED_FEATURES = ("emp_length_years", "credit_history_years", "loan_income_ratio")
_MEDIAN = f"(SELECT {quantile('@', 1, 2)} FROM derived WHERE is_fitted)"

_FEATURE_CTES = f"""
edges AS MATERIALIZED (
    SELECT {", ".join(f"{quantile('annual_inc', n, 3)} AS edge{n}" for n in range(4))}
    FROM cleaned),
derived AS MATERIALIZED (
    SELECT *, {EMPLOYMENT_YEARS} AS emp_length_years,
        CASE WHEN year(issue_d) < year(earliest_cr_line) THEN 0
            ELSE year(issue_d) - year(earliest_cr_line) END AS credit_history_years,
        loan_amnt / nullif(annual_inc, 0) AS loan_income_ratio
    FROM (FROM cleaned UNION ALL FROM prepared WHERE NOT is_fitted)),
features AS MATERIALIZED (
    SELECT id, member_id, issue_d, is_fitted, label, {FEATURE_COLUMNS}
    FROM (
        SELECT *, {EMPLOYMENT_BAND} AS employment_category, annual_inc / 12 AS monthly_income,
            CASE WHEN annual_inc <= (SELECT edge1 FROM edges) THEN 'Low'
                WHEN annual_inc <= (SELECT edge2 FROM edges) THEN 'Medium'
                ELSE 'High' END AS income_category,
            year(issue_d) AS issue_year, month(issue_d) AS issue_month
        FROM (SELECT * REPLACE ({render_each(f"coalesce(@, {_MEDIAN}) AS @", _IMPUTED_FEATURES)}) FROM derived)))"""

WITH_FEATURES = f"{WITH_CLEANED}, {_FEATURE_CTES}"

ENGINEER_FEATURES_SQL = (
    f"{WITH_FEATURES} SELECT id, label, {FEATURE_COLUMNS} FROM features"
)

INCOME_TERCILE_EDGES_SQL = f"""{WITH_FEATURES}
SELECT income_category, lower_edge, upper_edge, count(label) AS loans, avg(label) AS default_rate
FROM (
    SELECT unnest(['Low', 'Medium', 'High']) AS income_category,
        unnest([edge0, edge1, edge2]) AS lower_edge, unnest([edge1, edge2, edge3]) AS upper_edge
    FROM edges)
LEFT JOIN features USING (income_category) GROUP BY ALL"""

FEATURES_FITTED_ON_TRAIN_SQL = f"""
WITH resolved AS MATERIALIZED (SELECT *, {SPLIT_ASSIGNMENT} = 'train' AS is_fitted FROM ({RESOLVED_LOANS_SQL})),
{CLEANING_CTES}, {_FEATURE_CTES}
SELECT id, if(is_fitted, 'train', 'test') AS side, label, {FEATURE_COLUMNS} FROM features"""
