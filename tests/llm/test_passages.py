"""Test repeated passage removal against a brute-force n-gram index."""

import random
from collections import Counter, defaultdict

from riskframe.llm import passages
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import collect_by_key, collect_rows


def _expected_summary(rows: list[tuple], min_words: int) -> Counter:
    """Return each row's expected ID, repeated word count and retained words."""
    ngram_index = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words = split_words(row[1])
        for start in range(len(words) - min_words + 1):
            ngram_index[" ".join(words[start : start + min_words])].append((row, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for matches in (matches for matches in ngram_index.values() if len(matches) > 1):
        for positions_by_row, occurrences in (
            (repeated, matches),
            (removed, matches[1:]),
        ):
            for row, start in occurrences:
                positions_by_row[row].update(range(start, start + min_words))
    return Counter(
        (
            row[0],
            len(repeated[row]),
            tuple(
                word
                for i, word in enumerate(split_words(row[1]))
                if i not in removed[row]
            ),
        )
        for row in rows
    )


def _summarize(rows: list[dict]) -> Counter:
    assert all(
        row["n_words"] - row["removed_words"] == len(split_words(row["text"]))
        for row in rows
    )
    return Counter(
        (row["doc_id"], row["repeated_words"], tuple(split_words(row["text"])))
        for row in rows
    )


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(3)
    shared_passages = [
        generate_text(length, length) for length in (20, 49, 50, 51, 130)
    ]
    texts = [
        f"{generate_text(1000 + n, rng.randint(0, 90))} é{n}\n"
        f"{rng.choice(shared_passages)}\tü{n} {generate_text(2000 + n, 30)}"
        for n in range(450)
    ]
    corpus = [
        *enumerate(
            [
                *texts,
                *texts[:5],
                f"{generate_text(7, 60)} between {generate_text(7, 60)}",
            ]
        ),
        *EDGE_CASE_DOCS,
    ]
    deduplicated_df = passages.remove_repeated_passages(
        with_colliding_columns(documents(spark, corpus))
    )
    rows = collect_rows(deduplicated_df)
    assert _summarize(rows) == _expected_summary(corpus, 50)
    assert_input_columns_preserved(deduplicated_df, rows, ["n_words"])


def test_finds_all_matches_with_small_vocabulary_and_split_partitions(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(passages, "_LARGEST_PART", 9)
    rng = random.Random(4)
    corpus = [
        (n, " ".join(rng.choices("abc", k=rng.randint(0, 80)))) for n in range(100)
    ]
    rows = collect_rows(
        passages.remove_repeated_passages(documents(spark, corpus), min_words=9)
    )
    assert _summarize(rows) == _expected_summary(corpus, 9)


def test_spans_use_byte_offsets_and_first_occurrence_is_kept(spark):
    corpus = [(2, "ä one two\n three ö"), (1, "one two three"), (3, None)]
    rows = collect_by_key(
        passages.remove_repeated_passages(documents(spark, corpus), 3), "doc_id"
    )
    assert [rows[doc_id]["text"] for doc_id in (1, 2, 3)] == [
        "one two three",
        "ä  ö",
        None,
    ]
    assert rows[2]["removed_spans"] == [{"start": 3, "end": 17}]
    assert (rows[1]["repeated_spans"], rows[1]["removed_spans"]) == (
        [{"start": 0, "end": 13}],
        [],
    )


def test_empty_input_produces_no_passages(spark):
    assert passages.remove_repeated_passages(documents(spark, [])).collect() == []
