"""DuckDB SQL equivalents of the raw loan book views."""

from pyspark.sql.types import DoubleType

from riskframe.functions.sql import render_each, finite_or_null, quoted_list
from riskframe.schema import LOAN_SCHEMA, RESOLVED_STATUSES

DOUBLE_COLUMNS = tuple(
    field.name for field in LOAN_SCHEMA if field.dataType == DoubleType()
)

NAN_AS_NULL = (
    f"* REPLACE ({render_each(finite_or_null('@') + ' AS @', DOUBLE_COLUMNS)})"
)

ALL_LOANS_SQL = f"SELECT {NAN_AS_NULL} FROM loans"

DISTINCT_LOANS_SQL = f"SELECT DISTINCT {NAN_AS_NULL} FROM loans"

RESOLVED_LOANS_SQL = f"""
SELECT *, (loan_status = 'Charged Off')::INTEGER AS label
FROM ({DISTINCT_LOANS_SQL}) WHERE loan_status IN ({quoted_list(RESOLVED_STATUSES)})"""
