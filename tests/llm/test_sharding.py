"""Test sharding against a reference implementation that splits hash buckets recursively."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from riskframe.llm import sharding
from riskframe.llm.columns import content_hash
from riskframe.session import with_setting
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_input_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import collect_rows, parquet_rows

LIMIT = 5_000

_RNG = random.Random(7)
CORPUS = [
    (n, "é" * _RNG.choice([10, 100, 200, 2_499])) for n in range(400)
] + EDGE_CASE_DOCS


def _bucket_prefixes(rows: list[tuple[str, int]], depth: int = 0) -> dict[str, str]:
    """Map each row's hash bits to the bit prefix of its bucket."""
    if sum(size for _, size in rows) <= LIMIT or len({bits for bits, _ in rows}) == 1:
        return {bits: bits[:depth] for bits, _ in rows}
    zeros, ones = ([row for row in rows if row[0][depth] == bit] for bit in "01")
    return _bucket_prefixes(zeros, depth + 1) | _bucket_prefixes(ones, depth + 1)


def test_only_oversized_buckets_split(spark):
    docs_df = with_colliding_columns(documents(spark, CORPUS)).withColumn(
        "key", content_hash(sharding.SEED)
    )
    shards_df = sharding.assign_shards(docs_df, LIMIT)
    rows = collect_rows(shards_df)
    hashed_rows = [
        (f"{row['key'] % 2**64:064b}", len((row["text"] or "").encode()))
        for row in rows
    ]
    prefixes = _bucket_prefixes(hashed_rows)
    assert len(rows) == len(CORPUS)
    assert [(row["shard_id"], row["local_depth"], row["n_bytes"]) for row in rows] == [
        (f"s{prefixes[bits]}", len(prefixes[bits]), size) for bits, size in hashed_rows
    ]
    assert_input_columns_preserved(shards_df, rows)


def test_write_preserves_rows_and_splits_hot_key_into_overflow_shards(
    spark, output, at_scale
):
    corpus = [*CORPUS[:40], *EDGE_CASE_DOCS, *[(77, "copy " * 60)] * 100]
    shards_df = sharding.write_shards(documents(spark, corpus), str(output), LIMIT)
    assert Counter(shards_df.select("doc_id", "text").collect()) == Counter(corpus)
    manifest = sharding.shard_manifest(shards_df).collect()
    assert all(shard.n_bytes <= LIMIT or shard.documents == 1 for shard in manifest)
    assert sum("-" in shard.shard_id for shard in manifest) == 6
    assert len(list(output.glob("shard_id=*/*.parquet"))) == len(manifest)


def test_row_order_is_deterministic_and_separates_duplicates(spark, tmp_path):
    corpus = [(n, f"text {n}") for n in range(300)] * 3
    row_orders = []
    for num_partitions in ("1", "5"):
        with with_setting(spark, "spark.sql.shuffle.partitions", num_partitions):
            sharding.write_shards(
                documents(spark, corpus), str(tmp_path / num_partitions), LIMIT
            )
        row_orders.append(
            [row["doc_id"] for row in parquet_rows(tmp_path / num_partitions)]
        )
        corpus.reverse()
    assert row_orders[0] == row_orders[1] and len(row_orders[0]) == len(corpus)
    assert sum(a == b for a, b in pairwise(row_orders[0])) < 20


def test_existing_path_is_not_overwritten(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(Exception, match="already exists"):
        sharding.write_shards(documents(spark, CORPUS[:2]), str(tmp_path))


def test_empty_input_produces_no_shards(spark, output):
    assert sharding.write_shards(documents(spark, []), str(output)).collect() == []
