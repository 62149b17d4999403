"""DuckDB SQL reference query for the disparate impact job."""

from riskframe.functions.sql import normalize, union_all
from riskframe.plans.fairness import PROXY_ATTRIBUTES
from riskframe.plans.quality_sql import SCORES_SQL

_SELECT_ATTRIBUTE = (
    f"SELECT DISTINCT id, '@' AS attribute, {normalize('@')} AS category FROM loans"
)

DISPARATE_IMPACT_SQL = f"""
WITH counts AS (
    SELECT run_id, model_name, attribute, category, count(*) AS loans,
        count(*) FILTER (score < 0.5) AS approved, approved / count(*) AS approval_rate
    FROM ({SCORES_SQL}) JOIN ({union_all(_SELECT_ATTRIBUTE, PROXY_ATTRIBUTES)}) ON id = loan_id
    WHERE category IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (best),
    CASE WHEN loans >= 30 THEN approval_rate / nullif(best.rate, 0) END AS impact_ratio,
    coalesce(loans >= 30 AND 5 * approved * best.loans < 4 * best.approved * loans, false)
        AS flagged
FROM (
    SELECT *, max({{'rate': approval_rate, 'approved': approved, 'loans': loans}})
        FILTER (loans >= 30) OVER (PARTITION BY run_id, model_name, attribute) AS best
    FROM counts)"""
