"""What the request jobs return, in DuckDB SQL.

DuckDB reads JSON more leniently than the jobs do: it takes NaN and trailing commas, and the first
of repeated keys. These statements hold for bodies without those; other tests cover them.
"""

from riskframe.functions.sql import parse_decimal, quoted_list, parse_percent
from riskframe.plans.requests import REQUEST_RULES
from riskframe.plans.scoring_sql import SCORING_CTES, SERVING_RUN
from riskframe.schema import (
    APPLICATION_FIELDS,
    EVENT_FIELDS,
    MONTH_FIELDS,
    NUMBER_FIELDS,
    PERCENT_FIELDS,
)

_DOCUMENT = "CASE WHEN json_valid(body) THEN body::JSON END"

# `items` has one row per request or list element, and one for a batch without a list.
WITH_VIOLATIONS = f"""
WITH batches AS MATERIALIZED (
    SELECT batch_id, received_at,
        CASE WHEN json_type(doc, '$.applications') = 'ARRAY'
            THEN json_extract(doc, '$.applications[*]') END AS elements
    FROM (SELECT *, {_DOCUMENT} AS doc FROM (SELECT DISTINCT * FROM batch_requests))),
items AS MATERIALIZED (
    SELECT row_number() OVER () AS key, * FROM (
        SELECT 'single' AS channel, request_id AS id, 0 AS item_no, received_at, body,
            {_DOCUMENT} AS doc
        FROM (SELECT DISTINCT * FROM score_requests)
        UNION ALL
        SELECT 'batch', batch_id, unnest(range(len(elements)))::INTEGER, received_at, NULL,
            unnest(elements)
        FROM batches
        UNION ALL
        SELECT 'batch', batch_id, -1, received_at, NULL, NULL FROM batches WHERE elements IS NULL)),
fields AS (
    SELECT key, field, json_type(doc, '$.' || field) AS type,
        json_extract_string(doc, '$.' || field) AS text
    FROM (SELECT *, unnest([{quoted_list(APPLICATION_FIELDS)}]) AS field FROM items)
    WHERE json_type(doc) = 'OBJECT'),
faults AS MATERIALIZED (
    SELECT key, field, CASE
        WHEN type IS NULL THEN
            if(field IN ('loan_amnt', 'installment', 'annual_inc', 'dti', 'int_rate'),
                'absent', NULL)
        WHEN type = 'NULL' THEN if(field IN ({quoted_list(EVENT_FIELDS + MONTH_FIELDS)}), NULL, 'null')
        WHEN field IN ({quoted_list(PERCENT_FIELDS)}) THEN if({parse_percent("text")} IS NULL, 'type', NULL)
        WHEN field IN ({quoted_list(NUMBER_FIELDS)}) THEN CASE
            WHEN number IS NULL THEN 'type'
            WHEN field IN ('loan_amnt', 'installment') AND number = 0 THEN 'range'
            WHEN field NOT IN ({quoted_list(EVENT_FIELDS)}) AND number < 0 THEN 'range' END
        WHEN type <> 'VARCHAR' THEN 'type'
        WHEN field = 'term' AND regexp_replace(text, '[^0-9]', '', 'g')
            NOT IN ({quoted_list(range(6, 61, 6))}) THEN 'range' END AS fault
    FROM (SELECT *, {parse_decimal("text")} AS number FROM fields) WHERE fault IS NOT NULL
    UNION ALL
    SELECT key, 'body', 'type' FROM items WHERE json_type(doc) IS DISTINCT FROM 'OBJECT')"""

VALIDATE_REQUESTS_SQL = f"""{WITH_VIOLATIONS}
SELECT id AS request_id, count(field) = 0 AS is_valid,
    coalesce(list(field ORDER BY field) FILTER (field IS NOT NULL), []) AS errors
FROM items LEFT JOIN faults USING (key) WHERE channel = 'single' GROUP BY id"""

RULE_VIOLATION_COUNTS_SQL = f"""{WITH_VIOLATIONS}
SELECT channel, field, fault, count(*) AS violations, count(DISTINCT id) AS requests
FROM items JOIN faults USING (key) GROUP BY ALL"""


def _field_or_default(name: str) -> str:
    default = REQUEST_RULES[name].default
    text = f"coalesce(doc ->> '{name}', {'NULL' if default is None else quoted_list([default])})"
    return f"{parse_decimal(text) if name in NUMBER_FIELDS else text} AS {name}"


WITH_RESPONSES = f"""{WITH_VIOLATIONS},
asked AS MATERIALIZED (
    SELECT key, {SERVING_RUN} AS run_id, received_at::DATE AS run_date, 0 AS no_delinquency,
        {", ".join(map(_field_or_default, APPLICATION_FIELDS))}
    FROM items ANTI JOIN (FROM items SEMI JOIN faults USING (key)) USING (channel, id)),
{SCORING_CTES}"""

STATUS = "if(p IS NULL, 'rejected', 'scored') AS status"
RESPONSE_COLUMNS = (
    "prediction, probability_of_default, probability_of_full_repayment, model_used"
)

SCORE_REQUEST_BATCHES_SQL = f"""{WITH_RESPONSES}
SELECT id AS batch_id, item_no, {STATUS},
    CASE WHEN item_no >= 0 THEN key NOT IN (SELECT key FROM faults) END AS item_valid, {RESPONSE_COLUMNS}
FROM items LEFT JOIN scores USING (key) WHERE channel = 'batch'
UNION ALL BY NAME
SELECT batch_id, -1 AS item_no, 'scored' AS status FROM batches WHERE len(elements) = 0"""
