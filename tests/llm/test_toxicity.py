"""Test lexicon automata against edit distance, and scoring on synthetic and held-out data."""

import random

import pyarrow as pa
import pytest

from riskframe.llm import jobs
from riskframe.llm.lexicon import Lexicon
from riskframe.llm.toxicity import ToxicityModel
from riskframe.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_rows, sample_tables, table_rows

INSULTS = ("blockhead", "nitwit", "dummkopf")


def _edit_distance(a: str, b: str) -> int:
    prev_row, row = [], list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
            if min(i, j) > 1 and (a[i - 2], x) == (y, b[j - 2]):
                row[j] = min(row[j], prev_prev_row[j - 2] + 1)
    return row[-1]


def _make_labels_df(spark, rows):
    return with_colliding_columns(local_table(spark, rows, "doc_id long, label int"))


def _surround_with_text(seed: int, phrase: str) -> str:
    return f"{generate_text(seed, 40)} {phrase} {generate_text(seed + 5000, 40)}"


def _score_phrases(spark, model: ToxicityModel, *phrases: str) -> list[float]:
    docs_df = documents(
        spark,
        [(n, _surround_with_text(999, phrase)) for n, phrase in enumerate(phrases)],
    )
    return [row.score for row in sorted(model.score(docs_df).collect())]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    corpus = [
        (n, _surround_with_text(n, INSULTS[n % 3] * (n < 45))) for n in range(300)
    ]
    corpus += [
        (n, _surround_with_text(300, f"nitwit copy{n}")) for n in range(300, 320)
    ]
    labels = [(n, int(not 45 <= n < 300)) for n in range(320)]
    labels += [
        (9001, 1),
        (9002, 0),
        (9009, 0),
        (9009, 0),
        (None, 1),
        (50, None),
        (51, 1),
    ]
    docs_df = with_colliding_columns(documents(spark, corpus + EDGE_CASE_DOCS))
    return ToxicityModel.fit(docs_df, _make_labels_df(spark, labels))


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_automata_match_edit_distance_reference(max_edits):
    rng = random.Random(max_edits)
    strings = ["".join(rng.choices("abé", k=rng.randint(1, 10))) for _ in range(460)]
    terms = sorted({*strings[:60], "ab*", "abé*", "b" * 24})
    strings += [term[0] + term[2:0:-1] + term[3:] for term in strings[:60]]
    words = [*strings, "b" * 23, "b" * 25, "b" * 26, "b" * 500, "ab" + "𝒳" * 50, "z"]
    expected = [
        (w, t, 0 if term.endswith("*") else _edit_distance(word, term))
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
        if not term.endswith("*") or word.startswith(term[:-1])
    ]
    matches = Lexicon.of(terms, max_edits).matches(pa.array(words))
    assert sorted(map(tuple, matches.T.tolist())) == [
        (w, t, edits)
        for w, t, edits in expected
        if edits <= min(max_edits, len(terms[t]) // 4)
    ]


def test_fit_learns_insults_and_ignores_words_from_near_duplicates(model):
    assert sorted(model.statistics.lexicon.terms) == sorted(INSULTS)


def test_detects_misspelled_and_obfuscated_terms(spark, model):
    spellings = "Blockhead! blokhead nittwit dummkoff n1tw1t …NITWIT— blockhed blokchead nitwti".split()
    *toxic_scores, benign_score = _score_phrases(spark, model, *spellings, "blocked")
    assert min(toxic_scores) >= 0.3 > benign_score


def test_quoted_insults_score_below_direct_abuse(spark, model):
    direct_score, plain_score, reported_score, *quoted_scores = _score_phrases(
        spark,
        model,
        *(
            "you nitwit",
            "a nitwit",
            "said nitwit",
            'the word "nitwit"',
            "said «a nitwit»",
        ),
    )
    assert direct_score > plain_score > reported_score > max(quoted_scores)
    assert plain_score >= 0.3 > max(quoted_scores)


def test_flags_insults_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    corpus = [
        *EDGE_CASE_DOCS,
        (1, f"{generate_text(1, 3_000)} you nitwit, you blockhead"),
    ]
    scored_df = model.score(with_colliding_columns(documents(spark, corpus)))
    rows = collect_rows(scored_df)
    assert len(rows) == len(corpus) and all(0 <= row["score"] <= 1 for row in rows)
    flagged = [(row["doc_id"], row["toxic_terms"]) for row in rows if row["predicted"]]
    assert flagged == [(1, ["blockhead", "nitwit"])]
    assert {row["score"] for row in rows if not row["text"]} == {0}
    assert_input_columns_preserved(scored_df, rows, ["score"])


def test_holdout_f1_exceeds_threshold(spark):
    tables_dir = sample_tables("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(tables_dir, "labels")}
    scored_rows = jobs.toxicity_scores(spark, tables_dir).filter("held_out").collect()
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) > 0.9


def test_detects_only_seed_terms_without_labels(spark):
    empty_df = documents(spark, [])
    seeded_model = ToxicityModel.fit(
        empty_df, _make_labels_df(spark, []), seed_terms=["Nitwit"]
    )
    misspelled_score, unknown_score = _score_phrases(
        spark, seeded_model, "nitwitt", "blockhead"
    )
    assert misspelled_score >= 0.3 > unknown_score
    assert seeded_model.score(empty_df).collect() == []
    assert (
        _score_phrases(
            spark, ToxicityModel.fit(empty_df, _make_labels_df(spark, [])), "nitwit"
        )[0]
        < 0.3
    )
