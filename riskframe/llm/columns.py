"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sorted, disjoint [start, end) ranges of zero-based UTF-8 byte offsets into a text.
SPANS_TYPE = "array<struct<start: int, end: int>>"

ROW_COLUMN = "_row"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def content_hash(seed: int = 0) -> Column:
    """Return a uniformly distributed, non-null 64-bit hash of `doc_id` and `text`."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a struct alongside `extra_cols` to avoid column name collisions."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *(col.alias(name) for name, col in extra_cols.items())
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse `pack_rows` and append `result_cols`, replacing input columns of the same name."""
    input_cols = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in input_cols), *result_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column."""
    flattened = pack_rows(df, found=struct).select(ROW_COLUMN, "found.*")
    return unpack_rows(flattened, *flattened.columns[1:])


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given byte spans from the text."""

    def concat_segments(text_bytes: Column) -> Column:
        def extract_segment(index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, index)["start"], F.length(text_bytes))
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), extract_segment), ""
        )

    return F.when(
        F.size(spans) > 0, let(text.cast("binary"), concat_segments)
    ).otherwise(text)
