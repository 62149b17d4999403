"""Test language identification on held-out documents and edge cases."""

import numpy as np
import pytest

from riskframe.llm import jobs, language
from riskframe.llm.language import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_rows, sample_tables, table_rows

# Synthetic languages. The first two share the same letters and differ only in letter order.
SYLLABLES = {
    "aa": ["ta", "ki", "mo"],
    "bb": ["ti", "ko", "ma"],
    "cc": ["да", "не", "жу"],
}
LABELLED = [
    (n, generate_text(n, 30, SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for n in range(20)
]
EDGE_CASE_LABELLED = [
    (1, None, "dd"),
    (2, "12 !", "dd"),
    (None, "taki", "aa"),
    (3, "moki", None),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [*LABELLED, *EDGE_CASE_LABELLED]
    return LanguageModel.fit(
        with_colliding_columns(documents(spark, rows, ", lang string"))
    )


def test_accuracy_on_held_out_documents(spark):
    tables = sample_tables("sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in table_rows(tables, "documents")}
    held_out = [
        row
        for row in jobs.language_predictions(spark, tables).collect()
        if row.held_out
    ]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_predicts_language_of_unseen_text_regardless_of_case(spark, model):
    rows = [
        (n, generate_text(n, 4, SYLLABLES[lang]).upper(), lang)
        for lang in SYLLABLES
        for n in range(50, 70)
    ]
    rows.append(
        (
            0,
            f"{generate_text(1, 2_000, SYLLABLES['aa'])} {generate_text(1, 3_000, SYLLABLES['bb'])}",
            "bb",
        )
    )
    predictions = model.predict(documents(spark, rows, ", lang string")).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    corpus = [*EDGE_CASE_DOCS, (1, "12 + ½ = Ⅷ … 😀")]
    predictions_df = model.predict(with_colliding_columns(documents(spark, corpus)))
    rows = collect_rows(predictions_df)
    assert len(rows) == len(corpus)
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter == (0 < row["score"] <= 1)
    assert_input_columns_preserved(predictions_df, rows, ["score"])


def test_matrix_size_is_bounded_and_ties_resolve_to_first_language(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_CELLS", 1000)
    docs_df = documents(spark, [(1, "same", "zz"), (2, "same", "yy")], ", lang string")
    model = LanguageModel.fit(docs_df)
    assert model.log_probabilities.size <= 1000
    assert set(model.predict(docs_df).select("lang_pred", "score").collect()) == {
        ("yy", 0.5)
    }


def test_empty_tables(spark, model):
    empty_model = LanguageModel.fit(documents(spark, [], ", lang string"))
    assert empty_model.predict(documents(spark, [(1, "word")])).collect() == [
        (1, "word", "und", 0.0)
    ]
    assert model.predict(documents(spark, [])).collect() == []
