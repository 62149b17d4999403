"""DuckDB SQL equivalents of the train/test split and encoding jobs."""

from riskframe.functions.sql import render_each, names_table, quantile, union_all
from riskframe.plans.features_sql import SPLIT_ASSIGNMENT, WITH_FEATURES
from riskframe.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_WITH_SPLIT = f"""{WITH_FEATURES},
split AS MATERIALIZED (SELECT *, {SPLIT_ASSIGNMENT} AS side FROM features),
train AS MATERIALIZED (SELECT * FROM split WHERE side = 'train')"""

STRATIFIED_SPLIT_SQL = f"{_WITH_SPLIT} SELECT id, label, side FROM split"

_WITH_ENCODING = f"""{_WITH_SPLIT},
numbers AS (
    FROM {names_table("feature", NUMERIC_FEATURES)}
    NATURAL LEFT JOIN ({union_all("SELECT '@' AS feature, @ AS x FROM train", NUMERIC_FEATURES)})),
medians AS (
    SELECT feature, coalesce({quantile("x", 1, 2)}, 0) AS fill_value FROM numbers GROUP BY 1),
encoding AS MATERIALIZED (
    SELECT feature, '' AS category, count(x) AS n, fill_value,
        avg(coalesce(x, fill_value)) AS center,
        if(min(x) < max(x), stddev_pop(coalesce(x, fill_value)), 1) AS spread, NULL AS is_fill
    FROM numbers JOIN medians USING (feature) GROUP BY feature, fill_value
    UNION ALL
    SELECT feature, x, count(*), NULL, NULL, NULL,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x) = 1
    FROM ({union_all("SELECT '@' AS feature, @ AS x FROM train", CATEGORICAL_FEATURES)})
    WHERE x IS NOT NULL GROUP BY feature, x)"""

FIT_PREPROCESSOR_SQL = f"{_WITH_ENCODING} SELECT * FROM encoding"

_FILL, _CENTER, _SPREAD = (
    f"(SELECT {name} FROM encoding WHERE feature = '@')"
    for name in ("fill_value", "center", "spread")
)
_CATEGORY = (
    "coalesce(@, (SELECT category FROM encoding WHERE feature = '@' AND is_fill))"
)
ENCODE_FEATURES_SQL = f"""{_WITH_ENCODING}
SELECT id, side, {render_each(f"(coalesce(@, {_FILL}) - {_CENTER}) / {_SPREAD} AS @", NUMERIC_FEATURES)},
    list_sort(list_intersect(
        [{render_each(f"'@=' || {_CATEGORY}", CATEGORICAL_FEATURES)}],
        (SELECT list(feature || '=' || category) FROM encoding))) AS active
FROM split"""

SPLIT_MEMBER_OVERLAP_SQL = f"""{_WITH_SPLIT}
SELECT held.id, held.member_id, held.label, count(train.id) AS train_loans,
    count(*) FILTER (train.label = 1) AS train_defaults,
    count(*) FILTER (train.issue_d > held.issue_d) AS later_train_loans
FROM split AS held LEFT JOIN train ON train.member_id = held.member_id
WHERE held.side = 'test' GROUP BY ALL"""
