"""DuckDB SQL equivalents of the monitoring jobs."""

from riskframe.functions.sql import (
    render_each,
    finite_or_null,
    quoted_list,
    names_table,
    parse_percent,
    union_all,
    strip,
)
from riskframe.plans.features_sql import WITH_FEATURES
from riskframe.plans.loans_sql import RESOLVED_LOANS_SQL
from riskframe.plans.monitoring import DRIFT_FEATURES
from riskframe.plans.scoring_sql import FILE_SETTINGS, SCORING_FEATURE_CTES, SERVING_RUN
from riskframe.schema import (
    CATEGORICAL_FEATURES,
    CATEGORY_FIELDS,
    NUMERIC_FEATURES,
    PERCENT_FIELDS,
)

UNSEEN_CATEGORIES_SQL = f"""
WITH forms AS MATERIALIZED (SELECT DISTINCT * FROM applications),
seen AS (SELECT [feature, category] FROM category_terms WHERE run_id = {SERVING_RUN})
SELECT feature, category, count(*) AS applications,
    100 * count(*) / (SELECT count(*) FROM forms) AS share_pct,
    [feature, {strip("category")}] IN (FROM seen) AS known_if_stripped
FROM ({union_all("SELECT '@' AS feature, lower(@) AS category FROM forms", CATEGORY_FIELDS)})
WHERE category IS NOT NULL AND [feature, category] NOT IN (FROM seen) GROUP BY feature, category"""

_PARSED_FEATURES = [
    parse_percent(name) if name in PERCENT_FIELDS else finite_or_null(name)
    for name in DRIFT_FEATURES
]
_VALUES = f"unnest([{quoted_list(DRIFT_FEATURES)}]) AS feature, unnest([{render_each('@', _PARSED_FEATURES)}]) AS x"
_BIN = "if(x IS NULL, 10, len(list_filter(edges, lambda edge: edge < x)))"

FEATURE_DRIFT_SQL = f"""
WITH baseline AS MATERIALIZED (SELECT {_VALUES} FROM ({RESOLVED_LOANS_SQL})),
compared AS MATERIALIZED (
    SELECT date_trunc('week', submitted_at)::DATE AS week_start, {_VALUES}
    FROM (SELECT DISTINCT * FROM applications) WHERE submitted_at IS NOT NULL),
deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * m + 9) // 10]) AS edges
    FROM (SELECT feature, list(x ORDER BY x NULLS LAST) AS sorted, count(x) AS m
        FROM baseline GROUP BY feature)),
expected AS (
    SELECT feature, {_BIN} AS bin, count(*) AS n
    FROM baseline JOIN deciles USING (feature) GROUP BY ALL),
observed AS (
    SELECT week_start, feature, coalesce({_BIN}, 0) AS bin, count(*) AS n
    FROM compared LEFT JOIN deciles USING (feature) GROUP BY ALL),
shares AS (
    SELECT week_start, feature, applications,
        (coalesce(observed.n, 0) + 0.5) / (applications + 5.5) AS a,
        (coalesce(expected.n, 0) + 0.5) / ((SELECT count(*) FROM baseline) / 5 + 5.5) AS b
    FROM (SELECT week_start, feature, count(*) AS applications, unnest(range(11)) AS bin
        FROM compared GROUP BY week_start, feature)
    LEFT JOIN observed USING (week_start, feature, bin) LEFT JOIN expected USING (feature, bin))
SELECT week_start, feature, applications, sum((a - b) * ln(a / b)) AS psi
FROM shares GROUP BY ALL"""

_JOINED_FEATURES = (
    "s.@ IS NULL AS is_null FROM features AS t JOIN inputs AS s ON s.key = t.id"
)
_CATEGORICAL_MATCH = (
    f"SELECT '@' AS feature, s.@ IS NOT DISTINCT FROM t.@ AS agrees, {_JOINED_FEATURES}"
)
_NUMERIC_MATCH = f"""SELECT '@', coalesce(abs(s.@ - t.@) <= 1e-9 * greatest(abs(s.@), abs(t.@)),
    s.@ IS NULL AND t.@ IS NULL), {_JOINED_FEATURES}"""

TRAINING_SCORING_SKEW_SQL = f"""{WITH_FEATURES},
given AS (
    SELECT *, id AS key, 0 AS run_id, {FILE_SETTINGS},
        (SELECT edge0 FROM edges) AS income_min, (SELECT edge1 FROM edges) AS income_cut1,
        (SELECT edge2 FROM edges) AS income_cut2, (SELECT edge3 FROM edges) AS income_max
    FROM resolved),
{SCORING_FEATURE_CTES}
SELECT feature, count(agrees) AS compared, count(*) FILTER (NOT agrees) AS differing,
    count(*) FILTER (NOT agrees AND is_null) AS null_at_scoring,
    100 * differing / nullif(compared, 0) AS differing_pct
FROM {names_table("feature", NUMERIC_FEATURES + CATEGORICAL_FEATURES)} NATURAL LEFT JOIN (
    {union_all(_CATEGORICAL_MATCH, CATEGORICAL_FEATURES)}
    UNION ALL {union_all(_NUMERIC_MATCH, NUMERIC_FEATURES)})
GROUP BY feature"""
