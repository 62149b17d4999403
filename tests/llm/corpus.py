"""Synthetic documents and edge-case rows for the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import local_table

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()

# Output and intermediate column names that may collide with input columns.
COLLIDING_COLUMNS = (
    "_row _salt _slice found size rank hash task bucket page slot score n_words row_key "
    "text_hash copies failure_bits contaminated leads tokens window"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate `n_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Größe  naïve 𝒳 日本語 x \x00 end"),
    (9007, generate_text(9007, 150_000)),
    (9008, "x" * 100_000),
    (9009, generate_text(9009, 70)),
    (9009, generate_text(9009, 70)),
    (9009, generate_text(9010, 70)),
    (None, generate_text(9011, 70)),
    (None, None),
    (-(2**63), "again " * 200),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with `doc_id`, `text` and any `extra_schema` columns."""
    return local_table(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("own").alias(name) for name in (*COLLIDING_COLUMNS, "a.b `c`"))
    )


def assert_input_columns_preserved(
    df: DataFrame, rows: list[dict], output_columns: Iterable[str] = ()
) -> None:
    """Assert names are unique and `with_colliding_columns` values are intact, except for outputs."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    passthrough_columns = {*COLLIDING_COLUMNS, "a.b `c`"} - set(output_columns)
    assert {row[name] for row in rows for name in passthrough_columns} == {"own"}
