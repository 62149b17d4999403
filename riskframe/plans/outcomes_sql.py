"""DuckDB SQL for the realized performance of deployed models on newly resolved loans."""

from riskframe.functions.sql import render_each, roc_auc
from riskframe.plans.scoring_sql import FILE_SETTINGS, SCORING_CTES, SERVING_RUN
from riskframe.plans.updates_sql import MERGE_LOAN_UPDATES_SQL
from riskframe.schema import APPLICATION_FIELDS

_RESOLVED = "loan_status IN ('Fully Paid', 'Charged Off')"
_FIELDS = render_each("@", APPLICATION_FIELDS)

REALIZED_PERFORMANCE_SQL = f"""
WITH outcomes AS MATERIALIZED (
    SELECT id, (loan_status = 'Charged Off')::INTEGER AS label,
        date_trunc('week', min(arrived_at))::DATE AS week_start
    FROM (SELECT id, loan_status FROM ({MERGE_LOAN_UPDATES_SQL}))
    JOIN loan_updates USING (id, loan_status)
    WHERE {_RESOLVED} AND id NOT IN (SELECT id FROM loans WHERE {_RESOLVED})
    GROUP BY id, loan_status),
oldest AS (
    FROM (
        SELECT id, 0 AS is_update, NULL AS as_of, NULL AS update_id, {_FIELDS} FROM loans
        UNION ALL
        SELECT id, 1, as_of, update_id, {_FIELDS} FROM loan_updates)
    SEMI JOIN outcomes USING (id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY is_update, as_of NULLS FIRST, update_id) = 1),
asked AS MATERIALIZED (
    SELECT *, id AS key, unnest((SELECT list(DISTINCT run_id) FROM deployments)) AS run_id,
        {FILE_SETTINGS}
    FROM oldest),
{SCORING_CTES},
judged AS MATERIALIZED (
    SELECT run_id, week_start, label, p AS score FROM scores JOIN outcomes ON key = id)
SELECT run_id, week_start, run_id = {SERVING_RUN} AS is_serving, n AS loans, positives, tp, fp,
    mean_probability, roc_auc
FROM ({roc_auc("FROM judged", "run_id, week_start")})
JOIN (
    SELECT run_id, week_start, count(*) FILTER (label = 1 AND score >= 0.5) AS tp,
        count(*) FILTER (label = 0 AND score >= 0.5) AS fp, avg(score) AS mean_probability
    FROM judged GROUP BY ALL) USING (run_id, week_start)"""
