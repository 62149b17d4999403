"""Read and write lender CSV exports: quotes are doubled, backslashes are literal, 'NA' is null.

Spark's built-in CSV reader is not used. It silently closes unterminated quotes and pads short
records, and it reads each multiline file in a single task.
"""

import csv
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.functions.constants import constant
from riskframe.functions.parsing import parse_decimal, parse_integer
from riskframe.operators.lookups import join_lookup
from riskframe.operators.ordered import cumulative_frame
from riskframe.session import apply_runtime_settings
from riskframe.sources import files
from riskframe.sources.scratch import stage
from riskframe.sources.tables import ensure_min_partitions

# Field values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Match one field and its trailing comma. A quote opens only at the start of a field, and `\G`
# stops matching at an unterminated quote.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"([^,]*+)'
_FIELD_PATTERN = rf'\G({_QUOTED_FIELD_PATTERN}|(?!")[^,]*+),'
_CLOSED_QUOTES_PATTERN = rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+),)*+\z'


class CsvRecords(NamedTuple):
    header: list[str]
    records: DataFrame  # file_name and record_text


def read_records(spark: SparkSession, path: str, multi_line: bool = True) -> CsvRecords:
    """Read CSV files and return their shared header and non-empty data records.

    Large files are read in splits. Each split is parsed for both possible initial quote states
    (outside and inside quotes); one summary row per split then resolves the actual state. If
    `multi_line` is False, each line is a record, so an unterminated quote corrupts only that line
    instead of every line up to the next quote.
    """
    if not files.glob_paths(spark, path):
        raise MissingInputError(f"there is no CSV file at {path}")
    header = F.when(F.col("is_header"), _strip_trailing_cr("text"))
    lines_df = stage(_read_lines(apply_runtime_settings(spark), path), "lines")
    min_header, max_header, open_quotes = lines_df.select(
        F.min(header), F.max(header), F.sum("after_0")
    ).first()
    if min_header is None:
        raise MissingInputError(f"the CSV files at {path} have no header")
    if min_header != max_header:
        raise UnusableDataError(f"the CSV files at {path} have different headers")
    records_df = ensure_min_partitions(lines_df.filter(~F.col("is_header")))
    if multi_line and open_quotes:
        records_df = _assemble_records(records_df, lines_df)
    records_df = records_df.select(
        "file_name", _strip_trailing_cr("text").alias("record_text")
    )
    return CsvRecords(
        _column_names(min_header), records_df.filter(F.col("record_text") != "")
    )


def with_fields(
    df: DataFrame, text_col: str, use_null_markers: bool = True
) -> DataFrame:
    """Add `fields` (the record's unquoted values) and `is_closed` (no unterminated quote).

    If `use_null_markers` is False, an unquoted empty field is null and a quoted one stays empty.
    """
    use_fast_path = ~F.col(text_col).contains('"') & F.lit(use_null_markers)
    matches = F.regexp_extract_all(
        F.concat(text_col, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    fields_df = df.withColumn(
        "fields", F.when(use_fast_path, F.split(text_col, ",")).otherwise(matches)
    )
    unquoted = F.when(use_fast_path, F.col("fields")).otherwise(
        F.transform("fields", _unquote_field)
    )
    is_closed = use_fast_path | (
        F.octet_length(F.array_join("fields", ",")) == F.octet_length(text_col)
    )
    return fields_df.withColumns({"is_closed": is_closed, "fields": unquoted})


def with_typed_fields(
    fields_df: DataFrame,
    header: Sequence[str],
    schema: StructType,
    key_col: str | None = None,
    use_null_markers: bool = True,
) -> DataFrame:
    """Replace `fields` and `is_closed` with the schema columns found in the header, plus `problem`.

    `problem` is null for a valid record. Otherwise it is 'open_quote', 'field_count',
    'missing_key' or 'bad_number', and the typed columns hold any values that could be parsed.
    """
    present_fields = [field for field in schema if field.name in header]
    field_values = {
        field.name: F.get("fields", header.index(field.name))
        for field in present_fields
    }
    raw_df = fields_df.withColumns(
        {
            f"_{name}": _nullify_markers(text) if use_null_markers else text
            for name, text in field_values.items()
        }
    )
    raw_columns = {name: F.col(f"_{name}") for name in field_values}
    typed_df = raw_df.withColumns(
        {f.name: _cast_field(raw_columns[f.name], f.dataType) for f in present_fields}
    )
    cast_failures = [
        raw_columns[field.name].isNotNull() & F.isnull(field.name)
        for field in present_fields
        if field.dataType != StringType()
    ]
    error_code = (
        F.when(~F.col("is_closed"), "open_quote")
        .when(F.size("fields") != len(header), "field_count")
        .when(
            raw_columns[key_col].isNull() if key_col in raw_columns else F.lit(False),
            "missing_key",
        )
        .when(
            F.array_contains(F.array(F.lit(False), *cast_failures), True), "bad_number"
        )
    )
    passthrough_columns = fields_df.drop("fields", "is_closed").columns
    return typed_df.select(
        *passthrough_columns, *field_values, error_code.alias("problem")
    )


def parse_records(
    df: DataFrame, text_col: str, schema: StructType, key_col: str
) -> DataFrame:
    """Parse one CSV record per row in schema order, adding the typed columns and `problem`."""
    return with_typed_fields(with_fields(df, text_col), schema.names, schema, key_col)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns listed in the schema to their types; invalid values become null."""
    present_fields = [field for field in schema if field.name in df.columns]
    return df.withColumns(
        {f.name: _cast_field(F.col(f.name), f.dataType) for f in present_fields}
    )


def write_csv(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> None:
    """Write CSV files with a header, in the dialect that this module reads."""
    writer = df.write.mode("overwrite").partitionBy(*by).options(**_DIALECT)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, tracking quote state for a split starting outside (0) and inside (1) quotes.

    For initial state N, `after_N` is 1 if the line ends inside quotes. `record_N` is the position
    of the record's first line, or null if the record starts in an earlier split.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("text"),
    )

    def ends_inside_quotes(initial_state: int) -> Column:
        fields = F.concat(F.lit('"' * initial_state), "text", F.lit(","))
        has_open_quote = (~fields.rlike(_CLOSED_QUOTES_PATTERN)).cast("int")
        return F.when(F.col("text").contains('"'), has_open_quote).otherwise(
            initial_state
        )

    split_window = Window.partitionBy("file_name", "split").orderBy("position")
    is_non_empty = ~F.col("text").isin("", "\r")
    is_first = is_non_empty & (
        F.count_if(is_non_empty).over(cumulative_frame(split_window)) == 1
    )
    state_columns = {"is_header": (F.col("split") == 0) & is_first}
    record_columns = {}
    for state in (0, 1):
        state_columns[f"after_{state}"] = _quote_state_after(split_window, state)
        record_start = F.when(
            F.lag(f"after_{state}", 1, state).over(split_window) == 0, F.col("position")
        )
        record_columns[f"record_{state}"] = F.max(record_start).over(
            cumulative_frame(split_window)
        )
    transitions = {f"from_{state}": ends_inside_quotes(state) for state in (0, 1)}
    return (
        lines_df.withColumns(transitions)
        .withColumns(state_columns)
        .withColumns(record_columns)
        .drop(*transitions)
    )


def _quote_state_after(window: WindowSpec, initial_state: int) -> Column:
    """Return the quote state after each row, given transitions 0 -> `from_0` and 1 -> `from_1`.

    Each row preserves the state, toggles it or resets it to a fixed value, so the result is the
    parity of the toggles from the last reset onward.
    """
    toggles = F.sum("from_0").over(cumulative_frame(window))
    toggles_before_reset = F.when(
        F.col("from_0") == F.col("from_1"), toggles - F.col("from_0")
    )
    reset_offset = F.last(toggles_before_reset, ignorenulls=True).over(
        cumulative_frame(window)
    )
    return ((toggles - F.coalesce(reset_offset, F.lit(-initial_state))) % 2).cast("int")


def _assemble_records(lines_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Assemble lines into complete records. Only lines of multiline records are shuffled."""
    splits_df = all_lines_df.groupBy("file_name", "split").agg(
        *(
            F.max_by(f"after_{state}", "position").alias(f"from_{state}")
            for state in (0, 1)
        ),
        *(F.max(f"record_{state}").alias(f"record_{state}") for state in (0, 1)),
    )

    def select_by_state(prefix: str) -> Column:
        return F.when(F.col("began") == 0, F.col(f"{prefix}_0")).otherwise(
            F.col(f"{prefix}_1")
        )

    file_window = Window.partitionBy("file_name").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    states_df = splits_df.withColumn("ended", _quote_state_after(file_window, 0))
    states_df = states_df.withColumn("began", F.lag("ended", 1, 0).over(file_window))
    previous_start = (
        F.last(select_by_state("record"), ignorenulls=True)
        .over(preceding_window)
        .alias("unfinished")
    )
    states_df = states_df.select("file_name", "split", "began", previous_start)

    lines_df = join_lookup(lines_df, states_df, ["file_name", "split"], ["position"])
    record_start = F.coalesce(select_by_state("record"), "unfinished")
    is_single_line = (record_start == F.col("position")) & (
        select_by_state("after") == 0
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "position", "text")))
    multiline_df = lines_df.filter(~is_single_line).groupBy("file_name", record_start)
    multiline_df = multiline_df.agg(
        F.array_join(sorted_lines["text"], "\n").alias("text")
    )
    return (
        lines_df.filter(is_single_line)
        .select("file_name", "text")
        .union(multiline_df["file_name", "text"])
    )


def _column_names(header: str) -> list[str]:
    """Parse column names from the header, suffixing empty or duplicate names with their index."""
    names = []
    for index, name in enumerate(next(csv.reader([header]))):
        is_available = name and name.lower() not in map(str.lower, names)
        names.append(name if is_available else f"{name}_c{index}")
    return names


def _strip_trailing_cr(text_col: str) -> Column:
    return F.rtrim(text_col, F.lit("\r"))


def _cast_field(text: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return text
    if data_type == DoubleType():
        return parse_decimal(text)
    if data_type == LongType():
        return parse_integer(text)
    return text.try_cast(data_type)


def _nullify_markers(text: Column) -> Column:
    return F.when(
        ~F.array_contains(constant(NULL_MARKERS, "array<string>"), text), text
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, rf"\A{_QUOTED_FIELD_PATTERN}", 1),
        F.lit('""'),
        F.lit('"'),
    )
    trailing = F.regexp_extract(field, rf"\A{_QUOTED_FIELD_PATTERN}", 2)
    return F.when(field.startswith('"'), F.concat(unescaped, trailing)).when(
        field != "", field
    )
