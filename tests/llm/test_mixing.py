"""Test mix targets against iterative redistribution, and samples against targets and probabilities."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.llm import mixing
from riskframe.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_input_columns_preserved,
    documents,
    with_colliding_columns,
    split_words,
)
from tests.support import collect_rows

_RNG = random.Random(6)
_SOURCES = (
    ["hot"] * 900
    + ["Tiny"] * 5
    + ["é"] * 150
    + [""] * 100
    + [None] * 200
    + ["web"] * 300
)
CORPUS = [
    *((n, "w " * _RNG.randint(1, 400), source) for n, source in enumerate(_SOURCES)),
    *((*row, "odd") for row in EDGE_CASE_DOCS),
    (8000, None, "wordless"),
]
WEIGHTS = {
    "": 5,
    "Tiny": 2,
    "hot": 1,
    "odd": 5,
    "web": 2,
    "wordless": 1,
    "é": 5,
    None: 2,
}


def _expected_targets(sizes: dict) -> dict:
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(WEIGHTS[source] for source in sizes.keys() - capped.keys())
        targets = {
            source: remaining * WEIGHTS[source] / total_weight
            for source in sizes.keys() - capped.keys()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def _make_weights_df(spark, rows):
    return local_table(spark, rows, "source string, weight double")


@pytest.fixture(scope="module")
def plan(spark) -> list[dict]:
    docs_df = with_colliding_columns(documents(spark, CORPUS, ", source string"))
    plan_df = mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, (5, 2, 1)))
    rows = collect_rows(plan_df)
    assert_input_columns_preserved(plan_df, rows, ["size", "copies"])
    return rows


def test_each_source_is_within_half_a_document_of_target(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        assert row["size"] == len(split_words(row["text"]))
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    assert len(plan) == len(CORPUS)
    for source, target in _expected_targets(sizes).items():
        rows = rows_by_source[source]
        full_epochs = target // sizes[source] if sizes[source] else 0
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert {row["copies"] for row in rows} <= {full_epochs, full_epochs + 1}
        sampled_size = sum(row["taken"] for row in rows)
        max_doc_size = max(row["size"] for row in rows)
        assert abs(sampled_size - target) <= max_doc_size / 2


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(
    spark, plan, at_scale
):
    docs_df = documents(spark, CORPUS[::-1], ", source string").repartition(5)
    mixed_df = mixing.mix_sources(docs_df, _make_weights_df(spark, WEIGHTS.items()))
    expected = [
        (row["doc_id"], row["text"], row["source"])
        for row in plan
        for _ in range(row["copies"])
    ]
    assert Counter(mixed_df.collect()) == Counter(expected)


def test_sampling_rates_match_weighted_inclusion_probabilities(spark):
    corpus = [
        (n, "a b", "only" if n < 9000 else "unweighted", 1 + n % 3)
        for n in range(10_000)
    ]
    docs_df = documents(spark, corpus, ", source string, merit int")
    weights_df = _make_weights_df(
        spark, [("only", 1.0), ("only", None), ("absent", 4.0)]
    )
    plan_df = mixing.plan_mix(
        docs_df, weights_df, 0.36, preference=lambda _: F.col("merit")
    )
    rates = (
        plan_df.groupBy("source", "merit")
        .agg(F.avg("inclusion"), F.avg("copies"))
        .collect()
    )
    for source, preference, probability, rate in rates:
        assert probability == pytest.approx(0.2 * preference * (source == "only"))
        assert rate == pytest.approx(probability, abs=0.025)


def test_excess_probability_is_redistributed_to_uncapped_documents(spark):
    # The top decile is capped at 1 immediately; the next only after the excess is redistributed.
    expected = {1000: 1, 20: 1, 3: 0.6, 1: 0.2}
    preferences = [1000, 20, 3, 3, 3, 3, 1, 1, 1, 1]
    corpus = [(n, "a b", "only", preferences[n % 10]) for n in range(10_000)]
    docs_df = documents(spark, corpus, ", source string, merit int")
    weights_df = _make_weights_df(spark, [("only", 1.0)])
    plan_df = mixing.plan_mix(
        docs_df, weights_df, 0.52, preference=lambda _: F.col("merit")
    )
    rates = plan_df.groupBy("merit").agg(F.avg("inclusion"), F.avg("copies")).collect()
    assert {
        preference: probability for preference, probability, _ in rates
    } == pytest.approx(expected)
    assert {preference: rate for preference, _, rate in rates} == pytest.approx(
        expected, abs=0.025
    )


def test_expected_sample_size_matches_target_per_source(plan):
    expected_sizes, targets = Counter(), {}
    for row in plan:
        full_epochs = row["target"] // (row["source_size"] or 1)
        expected_sizes[row["source"]] += (full_epochs + row["inclusion"]) * row["size"]
        targets[row["source"]] = row["target"]
    assert dict(expected_sizes) == pytest.approx(targets)


def test_empty_input_produces_empty_plan(spark):
    docs_df = documents(spark, [], ", source string")
    assert (
        mixing.plan_mix(docs_df, mixing.cyclic_weights(docs_df, (5, 2, 1))).collect()
        == []
    )
