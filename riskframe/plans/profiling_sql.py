"""DuckDB reference queries for the profiling jobs."""

from riskframe.functions.sql import (
    first_digits,
    quoted_list,
    month,
    normalize,
    parse_percent,
    roc_auc,
    rounded_percent,
    union_all,
)
from riskframe.plans.loans_sql import (
    ALL_LOANS_SQL,
    DISTINCT_LOANS_SQL,
    DOUBLE_COLUMNS,
    RESOLVED_LOANS_SQL,
)
from riskframe.schema import (
    CATEGORY_FIELDS,
    EMPLOYMENT_LABELS,
    IDENTIFIER_COLUMNS,
    LOAN_COLUMNS,
    MONTH_FIELDS,
    PERCENT_FIELDS,
    POST_OUTCOME_COLUMNS,
)

_WITH_RESOLVED = f"WITH book AS MATERIALIZED ({RESOLVED_LOANS_SQL})"
_WITH_DISTINCT = f"WITH book AS MATERIALIZED ({DISTINCT_LOANS_SQL})"

_NON_NULL_COUNTS = """SELECT '@' AS column_name, lower(typeof(any_value(@))) AS type,
    count(*) AS total_rows, count(@) AS non_null FROM book"""
TABLE_OVERVIEW_SQL = f"""
WITH book AS MATERIALIZED ({ALL_LOANS_SQL})
SELECT column_name, list_position([{quoted_list(LOAN_COLUMNS)}], column_name) AS column_no,
    replace(type, 'varchar', 'string') AS data_type, total_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM book)) AS distinct_rows, non_null
FROM ({union_all(_NON_NULL_COUNTS, LOAN_COLUMNS)})"""

_PROFILE = union_all(
    """SELECT '@' AS column_name, count(*) AS n, count(*) - count(@) AS null_count,
        count(DISTINCT @) <= 1 AS is_constant FROM book""",
    LOAN_COLUMNS,
)

MISSING_REPORT_SQL = f"""{_WITH_RESOLVED}
SELECT column_name, null_count AS missing, {rounded_percent("null_count", "n")} AS missing_pct,
    row_number() OVER (ORDER BY null_count DESC, column_name)::INTEGER AS missing_rank,
    sum(null_count) OVER ()::BIGINT AS all_missing
FROM ({_PROFILE}) WHERE null_count > 0"""

COLUMN_DROP_DECISIONS_SQL = f"""{_WITH_RESOLVED}
SELECT column_name, null_count, is_constant,
    CASE WHEN column_name = 'loan_status' THEN 'keep'
        WHEN column_name IN ({quoted_list(IDENTIFIER_COLUMNS)}) THEN 'identifier'
        WHEN column_name IN ({quoted_list(POST_OUTCOME_COLUMNS)}) THEN 'leakage'
        WHEN is_constant THEN 'constant'
        WHEN null_count > n / 2 AND column_name <> 'mths_since_last_delinq' THEN 'mostly_missing'
        ELSE 'keep' END AS decision
FROM ({_PROFILE})"""

_PARSED_FIELDS = ("term", "emp_length", *PERCENT_FIELDS, *MONTH_FIELDS)
PARSE_FAILURE_REPORT_SQL = f"""{_WITH_DISTINCT}
SELECT column_name, raw_text,
    CASE WHEN column_name = 'term' AND {first_digits("raw_text")} IS NULL
            OR column_name IN ({quoted_list(PERCENT_FIELDS)}) AND {parse_percent("raw_text")} IS NULL
            OR column_name IN ({quoted_list(MONTH_FIELDS)}) AND {month("raw_text")} IS NULL
            OR column_name = 'emp_length'
                AND {normalize("raw_text")} NOT IN ({quoted_list(EMPLOYMENT_LABELS)})
            THEN 'unparsable'
        WHEN column_name = 'earliest_cr_line' AND {month("raw_text")} > {month("issued")}
            THEN 'after_issue' END AS problem,
    count(*) AS loans
FROM ({union_all("SELECT '@', @, issue_d FROM book", _PARSED_FIELDS)})
    AS cells(column_name, raw_text, issued)
WHERE raw_text IS NOT NULL AND problem IS NOT NULL GROUP BY ALL"""

_VALUE_COUNT_COLUMNS = ("loan_status", "emp_length", *CATEGORY_FIELDS)
CATEGORY_VALUE_COUNTS_SQL = f"""{_WITH_DISTINCT}
SELECT column_name, {normalize("raw")} AS category, count(*) AS loans,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct,
    count(DISTINCT raw) AS spellings,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INTEGER
        AS size_rank
FROM ({union_all("SELECT '@' AS column_name, @ AS raw FROM book", _VALUE_COUNT_COLUMNS)})
WHERE raw IS NOT NULL GROUP BY column_name, category"""

_SCORES = "SELECT '@' AS column_name, label, @ AS score FROM book WHERE @ IS NOT NULL"
LEAKAGE_SCREEN_SQL = f"""{_WITH_RESOLVED}
SELECT column_name, coalesce(n, 0) AS n, roc_auc, greatest(roc_auc, 1 - roc_auc) AS separation,
    column_name IN ({quoted_list(POST_OUTCOME_COLUMNS)}) AS post_outcome
FROM (SELECT unnest([{quoted_list(DOUBLE_COLUMNS)}]) AS column_name)
LEFT JOIN ({roc_auc(union_all(_SCORES, DOUBLE_COLUMNS), "column_name")}) USING (column_name)"""
