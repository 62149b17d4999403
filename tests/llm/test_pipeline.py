"""Test the pipeline stages in order on synthetic documents with an injected case for each."""

from collections import Counter

import pytest

import corpus_pipeline
from riskframe.errors import OutputTakenError
from riskframe.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_input_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_colliding_columns,
)
from tests.failures import losing_shuffles
from tests.support import add_rows, assert_same_rows, collect_rows, parquet_rows

CLEAN_DOCS = [(n, generate_text(n, 200), ("a", "b", None)[n % 3]) for n in range(60)]
JUNK, COPY, NEAR_COPY, LEAK = 100, 101, 102, 103
INJECTED_DOCS = [
    (JUNK, generate_text(JUNK, 200).replace(" ", "### "), "a"),
    (COPY, generate_text(1, 200), "a"),
    (NEAR_COPY, replace_words(generate_text(2, 200), [50], "typo"), "b"),
    (LEAK, f"{generate_text(LEAK, 100)} {generate_text(999, 30)}", None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("planted")
    add_rows(
        tables_dir, "benchmark", [{"item_id": 1, "text": generate_text(999, 30)}, {}]
    )
    columns = ("doc_id", "text", "source")
    add_rows(
        tables_dir,
        "documents",
        [dict(zip(columns, row)) for row in CLEAN_DOCS + INJECTED_DOCS],
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def whole_run(spark, folder) -> list[dict]:
    return collect_rows(corpus_pipeline.run(spark, folder))


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, folder):
    corpus = [*CLEAN_DOCS, *INJECTED_DOCS, *((*row, "odd") for row in EDGE_CASE_DOCS)]
    docs_df = with_colliding_columns(documents(spark, corpus, ", source string"))
    columns = docs_df.columns
    id_counts = [Counter(row[0] for row in corpus)]
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, folder), name)
        rows = collect_rows(docs_df)
        assert_input_columns_preserved(docs_df, rows)
        id_counts.append(Counter(row["doc_id"] for row in rows))
    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert set(raw - filtered) == {
        JUNK,
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9008,
        None,
        -(2**63),
    }
    assert filtered - deduplicated == Counter([COPY, NEAR_COPY, 9009])
    assert deduplicated - decontaminated == Counter([LEAK])
    assert set(mixed) <= set(decontaminated) and {
        mixed[doc_id] for doc_id, *_ in CLEAN_DOCS
    } == {3}
    assert sharded == mixed


def test_full_run_matches_target_source_proportions(whole_run):
    counts = Counter(row["source"] for row in whole_run)
    assert [counts["a"], counts["b"], counts[None]] == pytest.approx(
        [37.5, 15, 7.5], abs=0.5
    )
    assert all(row["doc_id"] < 60 and row["shard_id"] for row in whole_run)


def test_shards_are_deterministic_under_shuffle_loss(spark, folder, output, whole_run):
    with losing_shuffles(spark):
        corpus_pipeline.run(spark, folder, str(output))
    assert_same_rows(parquet_rows(output), whole_run)


def test_existing_output_is_rejected_before_any_stage_runs(spark, tmp_path):
    with pytest.raises(OutputTakenError):
        corpus_pipeline.run(spark, str(tmp_path / "no tables"), str(tmp_path))


def test_every_stage_handles_empty_input(spark, folder):
    docs_df = documents(spark, [], ", source string")
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, folder), name)
        assert docs_df.isEmpty()
