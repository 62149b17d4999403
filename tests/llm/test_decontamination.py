"""Test benchmark contamination detection against a brute-force n-gram search."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import decontamination
from riskframe.llm.words import Words
from riskframe.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_rows

BENCHMARK_ITEMS = [
    (10, generate_text(10, 40)),
    (10, generate_text(10, 40)),
    (9, generate_text(10, 13)),
    (2, "What is the ÉTAT?"),
    (3, None),
    (4, "?!"),
    (None, "nameless item"),
]
CORPUS = [
    (1, f"{generate_text(1, 20)} {generate_text(10, 40).upper().replace(' ', ', ')}."),
    (2, f"{generate_text(2, 247)} {generate_text(10, 13)}"),
    (3, f"{generate_text(3, 248)} {generate_text(10, 13)}"),
    (4, generate_text(10, 12)),
    (5, "Ä: what_is the\nÉtat, or what is the état"),
    (6, "a nameless item"),
    (7, "what is"),
    (8, "the ÉTAT"),
    *EDGE_CASE_DOCS,
]


def _tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def _expected_contamination(text: str | None) -> tuple:
    ids_by_ngram = defaultdict(set)
    for item_id, tokens in (
        (key, _tokenize(item)) for key, item in BENCHMARK_ITEMS if _tokenize(item)
    ):
        for start in range(max(len(tokens) - 13, 0) + 1):
            ids_by_ngram[tokens[start : start + 13]].add(item_id)
    words = _tokenize(text)
    hit_positions = set()
    item_ids = set()
    for ngram_size in set(map(len, ids_by_ngram)):
        for start in range(len(words) - ngram_size + 1):
            if matched_ids := ids_by_ngram.get(words[start : start + ngram_size]):
                hit_positions.update(range(start, start + ngram_size))
                item_ids |= matched_ids
    non_null_ids = tuple(sorted(map(str, item_ids - {None})))
    return (
        len(words),
        len(hit_positions),
        non_null_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return with_colliding_columns(
        local_table(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 150])
def test_contamination_matches_brute_force(spark, benchmark, block_bytes):
    docs_df = with_colliding_columns(documents(spark, CORPUS))
    result_df = decontamination.find_contamination(
        docs_df, benchmark, block_bytes=block_bytes
    )
    rows = collect_rows(result_df)
    assert Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            tuple(row["item_ids"]),
            row["contaminated"],
        )
        for row in rows
    ) == Counter((doc_id, *_expected_contamination(text)) for doc_id, text in CORPUS)
    assert_input_columns_preserved(result_df, rows, ["n_words", "contaminated"])


def test_only_contaminated_documents_are_dropped(spark, benchmark):
    clean_df = decontamination.drop_contaminated(documents(spark, CORPUS), benchmark)
    assert Counter(clean_df.collect()) == Counter(
        row for row in CORPUS if row[0] not in (1, 2, 5, 6)
    )


def test_contaminated_spans_are_removed(spark, benchmark):
    text_by_id = dict(
        decontamination.cut_contamination(documents(spark, CORPUS), benchmark).collect()
    )
    assert (text_by_id[1], text_by_id[5]) == (
        f"{generate_text(1, 20)} .",
        "Ä: , or what is the état",
    )
    assert (text_by_id[4], text_by_id[9001]) == (generate_text(10, 12), None)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.ones(len(words), np.uint64))
    windows = decontamination._WindowSet.of(
        pa.table({"item_id": ["1"], "text": ["b c"]}), 13
    )
    assert list(windows.occurrences(Words.of(pa.array(["a b c d"])))) == [(1, 3, {"1"})]


def test_empty_tables(spark, benchmark):
    docs_df = documents(spark, CORPUS[:3])
    assert decontamination.drop_contaminated(docs_df, benchmark.limit(0)).count() == 3
    assert (
        decontamination.find_contamination(documents(spark, []), benchmark).collect()
        == []
    )
