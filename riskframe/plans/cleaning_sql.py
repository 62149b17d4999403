"""DuckDB SQL reference queries for the cleaning jobs."""

from riskframe.functions.sql import (
    render_each,
    first_digits,
    month,
    normalize,
    parse_percent,
    quantile,
    union_all,
)
from riskframe.plans.cleaning import CLEAN_COLUMNS, IMPUTED_FIELDS, OUTLIER_COLUMNS
from riskframe.plans.loans_sql import RESOLVED_LOANS_SQL
from riskframe.schema import (
    CATEGORY_FIELDS,
    EVENT_FIELDS,
    MONTH_FIELDS,
    NUMBER_FIELDS,
    PERCENT_FIELDS,
    TEXT_FIELDS,
)

_MEDIAN_TEMPLATE = f"(SELECT {quantile('@', 1, 2)} FROM fitted)"
_MODE = "(SELECT @ FROM fitted WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"

# Each step computes one column's IQR fences and keeps the rows within them. `step0` is the input.
_OUTLIER_FILTER_CTES = ",".join(
    f"""
fence{step_no} AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT {quantile(name, 1, 4)} AS q1, {quantile(name, 3, 4)} AS q3 FROM step{step_no - 1})),
step{step_no} AS MATERIALIZED (
    SELECT * FROM step{step_no - 1}
    WHERE {name} BETWEEN (SELECT lower_fence FROM fence{step_no})
        AND (SELECT upper_fence FROM fence{step_no}))"""
    for step_no, name in enumerate(OUTLIER_COLUMNS, start=1)
)

# Builds `prepared` and `cleaned` from `resolved`. All statistics come from the `is_fitted` rows.
CLEANING_CTES = f"""
fitted AS MATERIALIZED (SELECT * FROM resolved WHERE is_fitted),
filled AS (
    SELECT id, member_id, loan_status, label, is_fitted,
        {render_each("(@ IS NULL)::INTEGER AS has_@", EVENT_FIELDS)},
        {render_each(f"coalesce(@, {_MEDIAN_TEMPLATE}) AS @", NUMBER_FIELDS)},
        {render_each(f"coalesce(@, {_MODE}) AS @", TEXT_FIELDS)}
    FROM resolved),
prepared AS MATERIALIZED (
    SELECT * REPLACE (
        {first_digits("term")} AS term,
        {render_each(parse_percent("@") + " AS @", PERCENT_FIELDS)},
        {render_each(month("@") + " AS @", MONTH_FIELDS)},
        {render_each(normalize("@") + " AS @", ("loan_status", "emp_length", *CATEGORY_FIELDS))})
    FROM filled),
step0 AS (SELECT * FROM prepared WHERE is_fitted),
{_OUTLIER_FILTER_CTES},
cleaned AS MATERIALIZED (SELECT * FROM step4 WHERE {render_each("@ >= 0", OUTLIER_COLUMNS, " AND ")})"""

WITH_CLEANED = f"""
WITH resolved AS MATERIALIZED (SELECT *, true AS is_fitted FROM ({RESOLVED_LOANS_SQL})),
{CLEANING_CTES}"""

CLEAN_LOANS_SQL = f"{WITH_CLEANED} SELECT {', '.join(CLEAN_COLUMNS)} FROM cleaned"

_FUNNEL_TABLES = {
    "raw": "loans",
    "resolved": "loans WHERE loan_status IN ('Fully Paid', 'Charged Off')",
    "distinct": "resolved",
    **{
        name: f"resolved SEMI JOIN step{n} USING (id)"
        for n, name in enumerate(OUTLIER_COLUMNS, 1)
    },
    "non_negative": "resolved SEMI JOIN cleaned USING (id)",
}
_FUNNEL_ROW_COUNTS = " UNION ALL ".join(
    f"""
    SELECT {step_no} AS step_no, '{step}' AS step, count(*) AS rows_left,
        count(*) FILTER (loan_status = 'Charged Off') AS defaults FROM {table}"""
    for step_no, (step, table) in enumerate(_FUNNEL_TABLES.items())
)
CLEANING_FUNNEL_SQL = f"""{WITH_CLEANED}
SELECT step_no, step, rows_left,
    coalesce(lag(rows_left) OVER steps - rows_left, 0) AS rows_removed,
    coalesce(lag(defaults) OVER steps - defaults, 0) AS charged_off_removed
FROM ({_FUNNEL_ROW_COUNTS}) WINDOW steps AS (ORDER BY step_no)"""

_NULL_COUNTS = "SELECT '@' AS column_name, count(*) - count(@) AS null_count"
FILL_VALUES_SQL = f"""
WITH fitted AS MATERIALIZED ({RESOLVED_LOANS_SQL})
{union_all(f"{_NULL_COUNTS}, {_MEDIAN_TEMPLATE} AS fill_number, NULL AS fill_text FROM fitted", NUMBER_FIELDS)}
UNION ALL {union_all(f"{_NULL_COUNTS}, NULL, {_MODE} FROM fitted", TEXT_FIELDS)}"""

_IMPUTATION_COUNTS = """
SELECT '@' AS column_name, count(*) AS loans,
    count(cleaned.@) FILTER (resolved.@ IS NULL) AS filled,
    count(*) - count(cleaned.@) AS still_missing
FROM cleaned JOIN resolved USING (id)"""
REMAINING_GAPS_SQL = f"{WITH_CLEANED} {union_all(_IMPUTATION_COUNTS, IMPUTED_FIELDS)}"

_FENCE_STATS = " UNION ALL ".join(f"""
    SELECT {step_no} AS step_no, '{name}' AS column_name,
        (SELECT count(*) FROM step{step_no - 1}) AS rows_in, q1, q3, lower_fence, upper_fence,
        (SELECT count(*) FROM step{step_no - 1} WHERE {name} < lower_fence) AS below,
        (SELECT count(*) FROM step{step_no - 1} WHERE {name} > upper_fence) AS above,
        (SELECT count(*) FROM step{step_no - 1} WHERE {name} IS NULL) AS null_count,
        (SELECT count(*) FROM step{step_no}) AS rows_out
    FROM fence{step_no}""" for step_no, name in enumerate(OUTLIER_COLUMNS, start=1))
OUTLIER_FENCES_SQL = f"""
WITH step0 AS MATERIALIZED (
    SELECT * REPLACE ({parse_percent("int_rate")} AS int_rate) FROM ({RESOLVED_LOANS_SQL})),
{_OUTLIER_FILTER_CTES}
{_FENCE_STATS}"""
