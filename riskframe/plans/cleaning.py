"""Cleaning stage: deduplicate, impute and parse resolved loans, then remove outliers.

The raw loan book is shuffled once for deduplication, and the required columns are staged. Fill
values and outlier fences are then fitted by column-pruned scans of the staged copy, so cleaning
itself is a single projection and filter.
"""

import logging
import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.functions.parsing import first_digits, parse_month, parse_percent
from riskframe.functions.text import normalize
from riskframe.operators.columns import columns_of_type
from riskframe.operators.imputation import FillValues, fill, fit_fill_values
from riskframe.operators.outliers import Fence, fence_report, fit_fences, within_fences
from riskframe.operators.profile import (
    column_profile,
    null_counts,
    aggregate_per_column,
)
from riskframe.operators.quantiles import estimated_quartiles
from riskframe.plans.loans import (
    is_resolved,
    read_loans,
    resolved_loans,
    with_parsed_percents,
)
from riskframe.schema import (
    APPLICATION_FIELDS,
    CHARGED_OFF,
    EVENT_FIELDS,
    IDENTIFIER_COLUMNS,
    LOAN_COLUMNS,
    MONTH_FIELDS,
    NUMBER_FIELDS,
    PERCENT_FIELDS,
    POST_OUTCOME_COLUMNS,
)
from riskframe.session import run_in_parallel
from riskframe.sources.scratch import stage
from riskframe.sources.tables import local_table
from riskframe.sources.workspace import Workspace

log = logging.getLogger(__name__)

CLEAN_TABLE = "clean_loans"
FUNNEL_DOCUMENT = "cleaning_funnel"

# Checked for outliers in this order; all must be non-negative.
OUTLIER_COLUMNS = ("annual_inc", "loan_amnt", "dti", "int_rate")

# Months since the last public record is almost always null; models use only its missing indicator.
IMPUTED_FIELDS = tuple(
    name for name in APPLICATION_FIELDS if name != "mths_since_last_record"
)

# Columns always included in the cleaned table, even if constant or entirely null.
CLEAN_COLUMNS = (
    *(name for name in LOAN_COLUMNS if name in ("id", "loan_status", *IMPUTED_FIELDS)),
    *(f"has_{name}" for name in EVENT_FIELDS),
)

PARSERS = {
    "term": first_digits,
    **dict.fromkeys(PERCENT_FIELDS, parse_percent),
    **dict.fromkeys(MONTH_FIELDS, parse_month),
}
_KNOWN_COLUMNS = {
    "loan_status",
    "label",
    *IMPUTED_FIELDS,
    *IDENTIFIER_COLUMNS,
    *POST_OUTCOME_COLUMNS,
}


@dataclass(frozen=True)
class CleaningRules:
    """Fitted fill values and outlier fences. `fills` also determines the extra columns to keep."""

    fills: FillValues
    fences: list[Fence]

    @classmethod
    def fit(
        cls, resolved_df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> "CleaningRules":
        """Fit rules for the application fields and `extra_cols` on `stage_resolved` output."""
        fields = [name for name in IMPUTED_FIELDS if name in resolved_df.columns]
        fills = fit_fill_values(resolved_df.select(*fields, *extra_cols))
        measure_fills = {name: fills[name] for name in OUTLIER_COLUMNS}
        measures_df = with_parsed_percents(
            fill(resolved_df.select(*measure_fills), measure_fills)
        )
        return cls(fills, fit_fences(measures_df, OUTLIER_COLUMNS))

    def prepare(self, resolved_df: DataFrame) -> DataFrame:
        """Flag nulls, impute, parse and normalize, keeping all rows. Other columns pass through.

        Strings are imputed before parsing, so a missing rate gets the most frequent rate.
        `has_X` is 1 where X is missing, because the saved models were trained with that encoding.
        """
        event_cols = [name for name in EVENT_FIELDS if name in resolved_df.columns]
        indicators = {f"has_{name}": F.isnull(name).cast("int") for name in event_cols}
        imputed_df = fill(resolved_df.withColumns(indicators), self.fills)
        str_cols = set(columns_of_type(resolved_df, StringType)) & {
            "loan_status",
            *self.fills,
        }
        return imputed_df.withColumns(
            {name: PARSERS.get(name, normalize)(name) for name in str_cols}
        )

    def checks(self) -> dict[str, Column]:
        """Return the predicates a prepared row must satisfy, keyed by name and in order."""
        outlier_checks = {fence.column: fence.admits() for fence in self.fences}
        return outlier_checks | {"non_negative": F.least(*OUTLIER_COLUMNS) >= 0}

    def accepts(self) -> Column:
        """Return a predicate for prepared rows that pass every check."""
        return reduce(operator.and_, self.checks().values())

    def apply(self, resolved_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the cleaned table, including any additional columns in `keep`."""
        cleaned_df = self.prepare(resolved_df).filter(self.accepts())
        base_cols = [name for name in CLEAN_COLUMNS if name in cleaned_df.columns]
        return cleaned_df.select(*dict.fromkeys([*base_cols, *self.fills, *keep]))


def stage_resolved(
    loans_df: DataFrame, columns: Sequence[str] = APPLICATION_FIELDS
) -> DataFrame:
    """Materialize the given columns of the deduplicated resolved loans."""
    return stage(resolved_loans(loans_df, columns), "resolved")


def clean(
    loans_df: DataFrame,
    fields: Sequence[str] = APPLICATION_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the cleaned loans with their `label` and any identifier columns in `keep`.

    Passing fewer fields returns the same loans without reading or fitting the other columns.
    """
    resolved_df = stage_resolved(loans_df, [*OUTLIER_COLUMNS, *fields, *keep])
    return CleaningRules.fit(resolved_df).apply(resolved_df, ["label", *keep])


def run_cleaning(loans_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Save the cleaned table, the fitted rules and the number of rows removed by each step."""
    resolved_df = stage_resolved(
        loans_df, [*APPLICATION_FIELDS, *_extra_columns(loans_df)]
    )
    rules = CleaningRules.fit(resolved_df, _informative_extra_columns(resolved_df))
    workspace.save_document("cleaning_rules", asdict(rules))
    cleaned_df, steps, _ = run_in_parallel(
        workspace.spark,
        [
            lambda: workspace.save(CLEAN_TABLE, rules.apply(resolved_df)),
            lambda: build_funnel(loans_df, resolved_df, rules),
            lambda: _log_missing_values(resolved_df),
        ],
    )
    workspace.save_document(FUNNEL_DOCUMENT, [step._asdict() for step in steps])
    for step in steps:
        log.info(
            "%s: %d rows removed, %d left", step.step, step.rows_removed, step.rows_left
        )
    return cleaned_df


class FunnelStep(NamedTuple):
    step_no: int
    step: str
    rows_left: int
    rows_removed: int
    charged_off_removed: int


def build_funnel(
    loans_df: DataFrame, resolved_df: DataFrame, rules: CleaningRules
) -> list[FunnelStep]:
    """Count the rows and defaulted loans removed by each cleaning step."""
    labeled_df = loans_df.withColumn(
        "label", (F.col("loan_status") == CHARGED_OFF).cast("int")
    )
    pre_dedup, post_dedup = run_in_parallel(
        loans_df.sparkSession,
        [
            lambda: _count_remaining_rows(
                labeled_df, {"raw": F.lit(True), "resolved": is_resolved()}
            ),
            lambda: _count_remaining_rows(
                rules.prepare(resolved_df), {"distinct": F.lit(True)} | rules.checks()
            ),
        ],
    )
    steps, (rows_in, defaults_in) = [], pre_dedup["raw"]
    for step_no, (name, (rows_left, defaults_left)) in enumerate(
        (pre_dedup | post_dedup).items()
    ):
        steps.append(
            FunnelStep(
                step_no,
                name,
                rows_left,
                rows_in - rows_left,
                defaults_in - defaults_left,
            )
        )
        rows_in, defaults_in = rows_left, defaults_left
    return steps


def clean_loans(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean the raw loan book and save the result as input to the feature stage."""
    cleaned_df = run_cleaning(read_loans(spark, tables), Workspace.open(spark, output))
    return cleaned_df.select(*CLEAN_COLUMNS)


def cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many raw rows and defaulted loans each cleaning step removes."""
    loans_df = read_loans(spark, tables)
    resolved_df = stage_resolved(loans_df, OUTLIER_COLUMNS)
    return local_table(
        spark,
        build_funnel(loans_df, resolved_df, CleaningRules.fit(resolved_df)),
        "step_no int, step string, rows_left long, rows_removed long, charged_off_removed long",
    )


def fill_values(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median or mode used to impute each application field."""
    fields_df = stage_resolved(read_loans(spark, tables)).select(*APPLICATION_FIELDS)
    nulls_df = null_counts(fields_df).select("column_name", "null_count")
    fills, counts = run_in_parallel(
        spark, [lambda: fit_fill_values(fields_df), nulls_df.collect]
    )
    rows = [
        (
            name,
            nulls,
            *((fills[name], None) if name in NUMBER_FIELDS else (None, fills[name])),
        )
        for name, nulls in counts
    ]
    schema = "column_name string, null_count long, fill_number double, fill_text string"
    return local_table(spark, rows, schema)


def remaining_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Count the imputed values and remaining nulls in each field of the cleaned loans.

    Imputation runs before parsing, so unparseable strings end up null.
    """
    resolved_df = stage_resolved(read_loans(spark, tables), IMPUTED_FIELDS)
    flagged_df = resolved_df.withColumn(
        "was_missing", F.array(*map(F.isnull, IMPUTED_FIELDS))
    )
    counts_df = aggregate_per_column(
        CleaningRules.fit(resolved_df).apply(flagged_df, ["was_missing"]),
        IMPUTED_FIELDS,
        "count(*) AS loans",
        filled=[
            f"count_if(was_missing[{i}] AND {n} IS NOT NULL)"
            for i, n in enumerate(IMPUTED_FIELDS)
        ],
        still_missing=[f"count_if({name} IS NULL)" for name in IMPUTED_FIELDS],
    )
    return counts_df.select("column_name", "loans", "filled", "still_missing")


def outlier_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Compute outlier bounds for income, loan amount, DTI and interest rate before imputation."""
    measures_df = _stage_measures(read_loans(spark, tables), OUTLIER_COLUMNS)
    return fence_report(measures_df, fit_fences(measures_df, OUTLIER_COLUMNS))


def approx_outlier_filter(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Remove outliers using approximate quartiles (one pass per column) and save the result."""
    loans_df = _stage_measures(read_loans(spark, tables), APPLICATION_FIELDS)
    fences = fit_fences(loans_df, OUTLIER_COLUMNS, estimated_quartiles)
    Workspace.open(spark, output).save(
        "loans_without_outliers", loans_df.filter(within_fences(fences))
    )
    report_df = fence_report(loans_df, fences)
    return report_df.select("step_no", "column_name", "rows_in", "q1", "q3", "rows_out")


def _log_missing_values(resolved_df: DataFrame) -> None:
    """Log the columns that have missing values, by descending null count."""
    null_stats = null_counts(resolved_df).filter("null_count > 0").collect()
    for row in sorted(null_stats, key=lambda row: (-row.null_count, row.column_name)):
        null_pct = 100 * row.null_count / row.total_rows
        log.info(
            "missing values in %s: %d (%.2f%%)",
            row.column_name,
            row.null_count,
            null_pct,
        )


def _stage_measures(loans_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return stage(with_parsed_percents(resolved_loans(loans_df, columns)), "measures")


def _extra_columns(loans_df: DataFrame) -> list[str]:
    """Return the columns not listed in `_KNOWN_COLUMNS`."""
    return [name for name in loans_df.columns if name not in _KNOWN_COLUMNS]


def _informative_extra_columns(resolved_df: DataFrame) -> list[str]:
    """Return the extra columns that are non-constant and at most 50% null."""
    extra_cols = _extra_columns(resolved_df)
    if not extra_cols:
        return []
    profile_df = column_profile(resolved_df.select(*extra_cols))
    rows = profile_df.filter(
        "NOT is_constant AND 2 * null_count <= total_rows"
    ).collect()
    selected_cols = [row.column_name for row in rows]
    log.info(
        "dropped as constant or mostly missing: %s",
        [c for c in extra_cols if c not in selected_cols],
    )
    return selected_cols


def _count_remaining_rows(
    df: DataFrame, checks: dict[str, Column]
) -> dict[str, tuple[int, int]]:
    """Count the rows and defaulted loans remaining after each successive check."""
    counts = [
        F.struct(F.count_if(passed), F.count_if(passed & (F.col("label") == 1))).alias(
            name
        )
        for name, passed in zip(checks, accumulate(checks.values(), operator.and_))
    ]
    return df.agg(*counts).first().asDict()
