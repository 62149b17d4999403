"""DuckDB SQL reference queries for the exploration jobs."""

from riskframe.functions.sql import (
    quoted_list,
    month,
    names_table,
    normalize,
    parse_percent,
    quantile,
    rounded_percent,
    union_all,
)
from riskframe.plans.cleaning import CLEAN_COLUMNS
from riskframe.plans.cleaning_sql import WITH_CLEANED
from riskframe.plans.exploration import DIMENSIONS, DISTRIBUTION_MEASURES
from riskframe.plans.features_sql import EMPLOYMENT_YEARS, WITH_FEATURES
from riskframe.plans.loans_sql import RESOLVED_LOANS_SQL
from riskframe.schema import EMPLOYMENT_LABELS, NUMERIC_FEATURES

_OUTCOME_COUNTS = (
    "count(*) FILTER (label = 0) AS paid, count(*) FILTER (label = 1) AS lost"
)
_REPAYMENT_COLUMNS = (
    "fully_paid + charged_off AS total, 100 * fully_paid / total AS approval_pct"
)
_QUARTILES = f"{quantile('x', 1, 4)} AS q1, {quantile('x', 1, 2)} AS median, {quantile('x', 3, 4)} AS q3"
_WITH_MEASURES = f"""
WITH measures AS MATERIALIZED (
    SELECT * FROM (
        SELECT label, loan_status, unnest(['annual_inc', 'int_rate']) AS measure,
            unnest([annual_inc, {parse_percent("int_rate")}]) AS x
        FROM ({RESOLVED_LOANS_SQL}))
    WHERE x IS NOT NULL)"""

EDA_REPORT_SQL = f"""{WITH_CLEANED}
SELECT dimension, category,
    nullif(paid, blank) AS fully_paid, nullif(lost, blank) AS charged_off, {_REPAYMENT_COLUMNS},
    row_number() OVER (PARTITION BY dimension ORDER BY paid + lost DESC, category)::INTEGER
        AS size_rank
FROM (
    SELECT dimension, category, {_OUTCOME_COUNTS},
        if(dimension IN ('home_ownership', 'addr_state'), -1, 0) AS blank
    FROM ({union_all("SELECT '@' AS dimension, @ AS category, label FROM cleaned", DIMENSIONS)})
    WHERE category IS NOT NULL GROUP BY dimension, category)"""

CLASS_BALANCE_WEIGHTS_SQL = f"""
SELECT label, loans, {rounded_percent("loans", "n")} AS share_pct,
    n / (labels * loans) AS balanced_weight,
    if(label = 0, 1, (n - loans) / loans) AS boosting_weight
FROM (
    SELECT label, count(*) AS loans, sum(count(*)) OVER () AS n, count(*) OVER () AS labels
    FROM ({RESOLVED_LOANS_SQL}) GROUP BY label)"""

OUTCOME_BY_EMP_LENGTH_SQL = f"""
SELECT emp_length, row_number() OVER (ORDER BY {EMPLOYMENT_YEARS})::INTEGER AS sort_no,
    nullif(paid, 0) AS fully_paid, nullif(lost, 0) AS charged_off, {_REPAYMENT_COLUMNS}
FROM (
    SELECT {normalize("emp_length")} AS emp_length, {_OUTCOME_COUNTS}
    FROM ({RESOLVED_LOANS_SQL}) GROUP BY 1)
WHERE emp_length IN ({quoted_list(EMPLOYMENT_LABELS)})"""

OUTCOME_BY_INCOME_AND_RATE_SQL = f"""{_WITH_MEASURES}
SELECT measure, x AS amount, paid AS fully_paid, lost AS charged_off, {_REPAYMENT_COLUMNS}
FROM (SELECT measure, x, {_OUTCOME_COUNTS} FROM measures GROUP BY measure, x)"""

TOP_DEFAULT_STATES_SQL = f"""
SELECT addr_state, row_number() OVER (ORDER BY lost DESC, addr_state)::INTEGER AS state_rank,
    lost AS charged_off, paid + lost AS loans, 100 * lost / (paid + lost) AS default_pct
FROM (
    SELECT {normalize("addr_state")} AS addr_state, {_OUTCOME_COUNTS}
    FROM ({RESOLVED_LOANS_SQL}) GROUP BY 1)
WHERE addr_state IS NOT NULL AND lost > 0 QUALIFY state_rank <= 15"""

LOANS_PER_YEAR_SQL = f"""
SELECT year({month("issue_d")})::INTEGER AS issue_year, count(*) AS loans,
    count(*) FILTER (label = 1) AS charged_off
FROM ({RESOLVED_LOANS_SQL}) WHERE issue_year IS NOT NULL GROUP BY issue_year"""

BOX_STATS_BY_STATUS_SQL = f"""{_WITH_MEASURES},
boxes AS (SELECT measure, loan_status, count(*) AS n, {_QUARTILES} FROM measures GROUP BY 1, 2),
whiskers AS (
    SELECT measure, loan_status, n, q1, median, q3,
        least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
        greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high
    FROM measures JOIN boxes USING (measure, loan_status) GROUP BY 1, 2, 3, 4, 5, 6)
SELECT whiskers.*, count(*) FILTER (x NOT BETWEEN whisker_low AND whisker_high) AS outliers
FROM whiskers JOIN measures USING (measure, loan_status) GROUP BY ALL"""

AMOUNT_RATE_HISTOGRAMS_SQL = f"""{WITH_CLEANED},
measures AS ({union_all("SELECT '@' AS measure, @ AS x FROM cleaned", DISTRIBUTION_MEASURES)}),
ranges AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM measures GROUP BY measure),
binned AS (
    SELECT measure, least(floor(30 * (x - lo) / (hi - lo)), 29)::INTEGER AS bin_no, x
    FROM measures JOIN ranges USING (measure))
SELECT measure, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start,
    lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end, count(x) AS loans
FROM (SELECT *, unnest(range(30))::INTEGER AS bin_no FROM ranges)
LEFT JOIN binned USING (measure, bin_no) GROUP BY ALL"""

_CLEAN_NUMERIC_COLUMNS = [name for name in CLEAN_COLUMNS if name in NUMERIC_FEATURES]
_CORRELATION = """count(x + y) AS n,
    CASE WHEN count(DISTINCT x + 0 * y) > 1 AND count(DISTINCT y + 0 * x) > 1
        THEN corr(x, y) END AS correlation"""

CORRELATION_MATRIX_SQL = f"""{WITH_CLEANED},
cells AS MATERIALIZED ({union_all("SELECT id, '@', @::DOUBLE FROM cleaned", _CLEAN_NUMERIC_COLUMNS)})
SELECT column_a, column_b, {_CORRELATION}
FROM cells AS a(id, column_a, x) JOIN cells AS b(id, column_b, y) USING (id)
RIGHT JOIN (
    SELECT *, unnest([{quoted_list(_CLEAN_NUMERIC_COLUMNS)}]) AS column_b
    FROM {names_table("column_a", _CLEAN_NUMERIC_COLUMNS)}) USING (column_a, column_b)
GROUP BY ALL"""

_FEATURE_VALUES = f"""
FROM {names_table("feature", NUMERIC_FEATURES)} NATURAL LEFT JOIN (
    {union_all("SELECT '@' AS feature, @ AS x, label AS y FROM features", NUMERIC_FEATURES)})"""

DESCRIBE_FEATURES_SQL = f"""{WITH_FEATURES}
SELECT feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    {_QUARTILES}, max(x) AS maximum
FROM ({_FEATURE_VALUES}) GROUP BY feature"""

TARGET_CORRELATION_SQL = f"""{WITH_FEATURES}
SELECT feature, {_CORRELATION},
    row_number() OVER (ORDER BY round(correlation, 10) DESC NULLS LAST, feature)::INTEGER
        AS corr_rank
FROM ({_FEATURE_VALUES}) GROUP BY feature"""
