"""DuckDB reference query for the principal decline reasons of flagged applications."""

from riskframe.functions.sql import quoted_list
from riskframe.plans.scoring_sql import WITH_SCORED_APPLICATIONS
from riskframe.schema import PROXY_FEATURES

DECLINE_REASONS_SQL = f"""{WITH_SCORED_APPLICATIONS}
SELECT key AS app_id,
    (row_number() OVER (PARTITION BY key ORDER BY term DESC, feature))::INTEGER AS reason_rank,
    feature, term AS log_odds, feature IN ({quoted_list(PROXY_FEATURES)}) AS is_proxy
FROM terms JOIN scores USING (key) WHERE p >= 0.5 AND term > 0 QUALIFY reason_rank <= 4"""
