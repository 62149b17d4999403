"""Test the pairwise ranker's recovery of known weights, held-out accuracy and edge cases."""

import numpy as np
import pytest

from riskframe.llm import jobs
from riskframe.llm.learning import sigmoid
from riskframe.llm.quality_ranker import (
    FEATURES,
    QualityRanker,
    classify_quality,
    pairs_from_labels,
)
from riskframe.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import sample_tables, table_rows

FEATURE_SCHEMA = "doc_id long, features array<double>"


def _make_labels_df(spark, rows):
    return with_colliding_columns(local_table(spark, rows, "doc_id long, label int"))


def test_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(9)
    features = rng.normal(size=(500, len(FEATURES)))
    weights = rng.normal(size=len(FEATURES)) / 3
    pairs = rng.integers(500, size=(20_000, 2))
    margins = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    swap_mask = rng.random(len(pairs)) > sigmoid(margins)
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    ranker = QualityRanker.fit(
        local_table(spark, enumerate(features.tolist()), FEATURE_SCHEMA),
        local_table(
            spark, [*pairs.tolist(), (1, None), (1, 999)], "winner long, loser long"
        ),
    )
    assert list(ranker.weights.values()) == pytest.approx(weights, abs=0.05)


def test_bottom_quantile_fails_and_ties_at_threshold_pass(spark):
    feature_values = [1, 2, 3, 3, 3, 4, 5, 6, 7, 1e6, -1e6]
    rows = [
        (n, [value] + [0] * (len(FEATURES) - 1))
        for n, value in enumerate(feature_values)
    ]
    ranker = QualityRanker(dict.fromkeys(FEATURES, 1.0))
    predictions = sorted(
        ranker.classify(local_table(spark, rows, FEATURE_SCHEMA), 0.4).collect()
    )
    assert [row.predicted for row in predictions] == [0, 0, 1, 1, 1, 1, 1, 1, 1, 1, 0]
    assert [predictions[n].score for n in (2, 9, 10)] == [0.3, 1, 0]


def test_accuracy_on_held_out_documents(spark):
    tables = sample_tables("sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in table_rows(tables, "labels")}
    held_out = jobs.quality_scores(spark, tables).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.94


def test_handles_edge_case_documents_and_labels(spark):
    # Mix synthetic low-quality documents with clean ones.
    corpus = [
        (n, generate_text(n, 80).replace(" ", "$$ " if n % 4 == 0 else " "))
        for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(40)] * 2
    labels += [(None, 1), (41, None), (1, 0), (777, 1)]
    docs_df = with_colliding_columns(documents(spark, corpus + EDGE_CASE_DOCS))
    rows = classify_quality(docs_df, _make_labels_df(spark, labels)).collect()
    assert len(rows) == len(corpus) + len(EDGE_CASE_DOCS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert max(scores[n] for n in range(0, 80, 4)) < min(
        scores[n] for n in range(80) if n % 4
    )
    assert {
        scores[doc_id]
        for doc_id, text in EDGE_CASE_DOCS
        if doc_id and not split_words(text)
    } == {0}


def test_label_sample_size_is_bounded(spark):
    pairs = pairs_from_labels(
        _make_labels_df(spark, [(n, n % 2) for n in range(100)]), 10, 3
    ).collect()
    assert len(pairs) == 30 and all(winner % 2 > loser % 2 for winner, loser in pairs)


def test_empty_tables(spark):
    predictions_df = classify_quality(
        documents(spark, [(1, "word")]), _make_labels_df(spark, [])
    )
    assert predictions_df.collect() == [(1, 0.0, 0.3, 1)]
    assert (
        classify_quality(
            documents(spark, []), _make_labels_df(spark, [(1, 1), (2, 0)])
        ).collect()
        == []
    )
