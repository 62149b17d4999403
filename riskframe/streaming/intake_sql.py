"""DuckDB batch reference queries for the final output of the request and application streams."""

from riskframe.plans.requests_sql import (
    RESPONSE_COLUMNS,
    STATUS,
    WITH_RESPONSES,
    WITH_VIOLATIONS,
)
from riskframe.plans.scoring_sql import WITH_SCORED_APPLICATIONS

SCORE_REQUEST_STREAM_SQL = f"""{WITH_RESPONSES}
SELECT id AS request_id, {STATUS}, {RESPONSE_COLUMNS}
FROM items LEFT JOIN scores USING (key) WHERE channel = 'single'"""

STREAM_REQUEST_HEALTH_SQL = f"""{WITH_VIOLATIONS}
SELECT received_at::DATE AS received_on, hour(received_at)::INTEGER AS hour_of_day,
    count(*) AS requests, count(*) FILTER (key IN (SELECT key FROM faults)) AS rejected,
    count(*) FILTER (key IN (SELECT key FROM faults WHERE field = 'body')) AS unreadable,
    count(body) - count(DISTINCT body) AS resent
FROM items WHERE channel = 'single' GROUP BY ALL"""

STREAM_SCORE_MONITOR_SQL = f"""{WITH_SCORED_APPLICATIONS}
SELECT submitted_at::DATE - back::INTEGER AS period_start, count(*) AS applications,
    count(*) FILTER (p >= 0.5) AS flagged, avg(p) AS mean_probability
FROM (SELECT DISTINCT app_id, submitted_at, unnest(range(7)) AS back FROM applications)
JOIN scores ON key = app_id WHERE submitted_at IS NOT NULL GROUP BY ALL"""
