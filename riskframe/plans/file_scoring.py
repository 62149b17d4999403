"""Score user-supplied CSV, reading missing-value markers as null and quarantining bad records.

Unparseable numbers are never imputed, since an imputed value can turn a decline into an approval.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.errors import MissingInputError
from riskframe.models.registry import Registry
from riskframe.models.scorecard import Scorer
from riskframe.plans.ingest import is_data_record
from riskframe.plans.scoring import RESULT_COLUMNS, RUN_DATE, parse_applications, score
from riskframe.schema import (
    APPLICATION_FIELDS,
    APPLICATION_SCHEMA,
    EVENT_FIELDS,
    LOAN_COLUMNS,
    LOAN_SCHEMA,
    NUMBER_FIELDS,
    PERCENT_FIELDS,
)
from riskframe.session import run_in_parallel
from riskframe.sources.csv_files import (
    CsvRecords,
    read_records,
    with_fields,
    with_typed_fields,
    cast_to_schema,
)
from riskframe.sources.scratch import stage
from riskframe.sources.tables import ensure_min_partitions, read_table
from riskframe.sources.workspace import Workspace

log = logging.getLogger(__name__)

BAD_PERCENT = "bad_percent"

# Default values for columns that are entirely absent from an application file.
ABSENT_COLUMN_DEFAULTS = {
    **{name: 0.0 for name in NUMBER_FIELDS if name not in EVENT_FIELDS},
    **dict.fromkeys(PERCENT_FIELDS, "0"),
    "term": "36",
    "grade": "c",
    "sub_grade": "c1",
    "home_ownership": "rent",
    "verification_status": "not verified",
    "purpose": "debt_consolidation",
    "addr_state": "ca",
}


def score_file(
    spark: SparkSession,
    source: str,
    output: str | None,
    scorer: Scorer,
    run_date: date = RUN_DATE,
    multi_line: bool = True,
    missing_marks: bool = True,
) -> DataFrame:
    """Score application CSV files and return every input row with its three result columns.

    The rows are also written to `scored` under the output directory. A record with an unclosed
    quote, the wrong field count, an unparseable number or percentage, or a missing value in an `id`
    column gets null results and is also written to `quarantine` with its file, text and reason.
    Disable `missing_marks` for machine-generated exports, where strings like 'n/a' are literal.
    """
    csv_records = read_records(spark, source, multi_line)
    missing_columns = [
        name for name in APPLICATION_FIELDS if name not in csv_records.header
    ]
    if len(missing_columns) == len(APPLICATION_FIELDS):
        raise MissingInputError(
            f"{source} has no header that names an application field"
        )
    if missing_columns:
        log.warning(
            "%s lacks the columns %s, which take their defaults",
            source,
            missing_columns,
        )
    scored = _score_records(csv_records, scorer, run_date, missing_marks)
    results = scored.select("_input.*", *RESULT_COLUMNS)
    _save_results(Workspace.open(spark, output), results, scored)
    return cast_to_schema(results, APPLICATION_SCHEMA)


def score_dropped_csv(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Score the raw CSV records with the serving model and quarantine malformed records."""
    scorer = Registry(spark, tables).serving_scorer()
    records = read_table(spark, tables, "loan_csv").filter(is_data_record())
    records = ensure_min_partitions(
        records.select("file_name", "record_no", "record_text")
    )
    scored = _score_records(
        CsvRecords(list(LOAN_COLUMNS), records), scorer, run_date, True
    )
    results = scored.filter(F.isnull("reason")).select("_input.*", *RESULT_COLUMNS)
    _save_results(Workspace.open(spark, output), results, scored)
    reason = F.col("reason")
    status = F.when(reason.isNull(), "scored").when(reason == BAD_PERCENT, reason)
    scored_with_id = scored.withColumn(
        "id", F.when(status.isNotNull(), F.col("_input.id"))
    )
    return cast_to_schema(scored_with_id, LOAN_SCHEMA).select(
        "file_name",
        "record_no",
        "id",
        status.otherwise("bad_record").alias("status"),
        *RESULT_COLUMNS,
    )


def _score_records(
    csv_records: CsvRecords, scorer: Scorer, run_date: date, missing_marks: bool
) -> DataFrame:
    """Score and stage records, with raw fields in `_input` and results or a rejection `reason`."""
    header, records = csv_records
    fields = {name: F.get("fields", index) for index, name in enumerate(header)}
    if missing_marks:
        fields = {name: F.nullif(field, F.lit("")) for name, field in fields.items()}
    inputs = [
        field.alias(name)
        for name, field in fields.items()
        if name not in RESULT_COLUMNS
    ]
    tokenized = with_fields(records, "record_text", missing_marks)
    tokenized = tokenized.withColumn("_input", F.struct(*inputs))
    defaults = {
        name: F.lit(ABSENT_COLUMN_DEFAULTS.get(name)).cast(
            APPLICATION_SCHEMA[name].dataType
        )
        for name in APPLICATION_FIELDS
        if name not in header
    }
    schema = StructType([*LOAN_SCHEMA]).add("emp_length_years", "double")
    typed = with_typed_fields(
        tokenized, header, schema, "id", missing_marks
    ).withColumns(defaults)
    reason = F.coalesce("problem", F.when(F.col("is_bad"), BAD_PERCENT))
    parsed = parse_applications(typed).withColumns(
        {"reason": reason, "is_bad": reason.isNotNull()}
    )
    delinquency_fill = 0.0 if "mths_since_last_delinq" in defaults else None
    passthrough_columns = [*records.columns, "reason", "_input"]
    scored = score(
        parsed, scorer, F.lit(run_date), passthrough_columns, delinquency_fill
    )
    scored = scored.withColumn(
        "record_text", F.when(F.col("is_bad"), F.col("record_text"))
    )
    return stage(scored.select(*passthrough_columns, *RESULT_COLUMNS), "scored")


def _save_results(workspace: Workspace, results: DataFrame, scored: DataFrame) -> None:
    rejected = scored.filter(F.isnotnull("reason")).drop("_input", *RESULT_COLUMNS)
    run_in_parallel(
        workspace.spark,
        [
            lambda: workspace.save_csv("scored", results),
            lambda: workspace.save_csv("quarantine", rejected),
        ],
    )
