"""DuckDB batch reference queries for the final output of the loan export streams."""

from riskframe.functions.sql import normalize
from riskframe.plans.updates_sql import MERGE_LOAN_UPDATES_SQL

APPEND_UPDATES_STREAM_SQL = """
SELECT arrived_at::DATE AS arrived_on, count(*) AS updates, count(DISTINCT id) AS distinct_loans,
    count(*) FILTER (loan_status IN ('Fully Paid', 'Charged Off')) AS resolved,
    count(*) FILTER (arrived_at - as_of > INTERVAL 7 DAYS) AS late,
    count(*) FILTER (as_of IS NULL) AS undated
FROM (SELECT DISTINCT * FROM loan_updates) GROUP BY ALL"""

STREAM_OUTCOME_BY_GRADE_SQL = f"""
SELECT coalesce(nullif({normalize("grade")}, ''), 'unknown') AS grade,
    count(*) FILTER (loan_status = 'Fully Paid') AS fully_paid,
    count(*) FILTER (loan_status = 'Charged Off') AS charged_off,
    count(*) - fully_paid - charged_off AS unresolved,
    100 * fully_paid / nullif(fully_paid + charged_off, 0) AS approval_pct
FROM ({MERGE_LOAN_UPDATES_SQL}) GROUP BY 1"""
