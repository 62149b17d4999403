"""DuckDB reference queries for the jobs that process the weekly exports."""

from riskframe.functions.sql import render_each, union_all
from riskframe.plans.loans_sql import NAN_AS_NULL
from riskframe.schema import LOAN_COLUMNS, NUMBER_FIELDS

MERGE_LOAN_UPDATES_SQL = f"""
SELECT {NAN_AS_NULL} FROM (
    SELECT {render_each("@", LOAN_COLUMNS)},
        if(id IN (SELECT id FROM loans), 'updated', 'inserted') AS merge_action, update_id
    FROM loan_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY as_of DESC NULLS LAST, update_id DESC) = 1
    UNION ALL
    SELECT DISTINCT {render_each("@", LOAN_COLUMNS)}, 'kept', NULL
    FROM loans ANTI JOIN loan_updates USING (id))"""

_VALUES = "SELECT arrived_at, '@' AS column_name, @ AS x FROM updates"
INCREMENTAL_COLUMN_PROFILE_SQL = f"""
WITH updates AS MATERIALIZED (SELECT DISTINCT {NAN_AS_NULL} FROM loan_updates)
SELECT arrived_on, column_name, count(x) AS n, count(*) - count(x) AS null_count, avg(x) AS mean,
    stddev_samp(x) AS std, min(x) AS minimum, max(x) AS maximum
FROM (SELECT DISTINCT arrived_at::DATE AS arrived_on FROM updates)
JOIN ({union_all(_VALUES, NUMBER_FIELDS)}) ON arrived_at::DATE <= arrived_on GROUP BY ALL"""

_OUTCOME = "if(@ IN ('Fully Paid', 'Charged Off'), @, 'unresolved')"
STATUS_TRANSITIONS_SQL = f"""
SELECT if(snapshot.id IS NULL, 'absent', {render_each(_OUTCOME, ["snapshot.loan_status"])}) AS from_status,
    {render_each(_OUTCOME, ["merged.loan_status"])} AS to_status, count(*) AS loans
FROM ({MERGE_LOAN_UPDATES_SQL}) AS merged
LEFT JOIN (SELECT DISTINCT id, loan_status FROM loans) AS snapshot ON snapshot.id = merged.id
GROUP BY ALL"""
