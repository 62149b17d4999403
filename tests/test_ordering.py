"""Tests for running sums, splits and lookup joins on skewed data."""

import hashlib
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.operators import lookups, splitting
from riskframe.operators.dedup import get_latest_per_key
from riskframe.operators.ordered import (
    SLICE_COLUMN,
    sliced,
    with_neighbours,
    with_running_sums,
)
from riskframe.sources.tables import local_table

pytestmark = pytest.mark.usefixtures("many_slices")

GROUP_SIZES = {"hot": 300, "small": 3, None: 90, "single": 1}
ROWS = [
    (group, n, n * 7 % 11) for group, size in GROUP_SIZES.items() for n in range(size)
]
LABELLED = [(key, int(key % 7 == 0)) for key in range(-500, 1503)]


@pytest.fixture
def table(spark):
    return local_table(spark, ROWS[::-1], "group string, position int, amount int")


def _group_rows() -> list[list[tuple]]:
    return [list(rows) for _, rows in groupby(ROWS, key=lambda row: row[0])]


def _keys_in_hash_order(label: int) -> list[int]:
    keys = [key for key, row_label in LABELLED if row_label == label]
    return sorted(keys, key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest())


def test_skewed_group_is_distributed_across_slices(table):
    sizes = Counter(
        row[SLICE_COLUMN] for row in sliced(table, ["group"], ["position"]).collect()
    )
    assert max(sizes.values()) < len(ROWS) / 4


def test_slicing_shuffles_once(table, capsys):
    window = Window.partitionBy(SLICE_COLUMN, "group").orderBy("position")
    sliced(table, ["group"], ["position"]).select(
        F.sum("amount").over(window)
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_running_sums_span_slice_boundaries(table):
    expected = set()
    for rows in _group_rows():
        sums = list(accumulate(amount for *_, amount in rows))
        expected |= {
            (*row, running_sum, sums[-1]) for row, running_sum in zip(rows, sums)
        }
    assert (
        set(with_running_sums(table, ["group"], ["position"], ["amount"]).collect())
        == expected
    )


def test_lag_and_lead_span_slice_boundaries(table):
    expected = set()
    for rows in _group_rows():
        amounts = [None, *(amount for *_, amount in rows), None]
        expected |= {(*row, amounts[n], amounts[n + 2]) for n, row in enumerate(rows)}
    result_df = with_neighbours(table, ["group"], ["position"], F.col("amount"))
    assert set(result_df.collect()) == expected


@pytest.mark.parametrize("broadcast_bytes", [lookups.MAX_BROADCAST_BYTES, 0])
def test_broadcast_and_salted_lookup_joins_match(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    lookup_df = local_table(
        spark, [("hot", "h"), ("single", "s"), (None, "n")], "group string, name string"
    )
    actual = lookups.join_lookup(table, lookup_df, ["group"], ["position"]).collect()
    assert Counter(actual) == Counter(
        (*row, {"hot": "h", "single": "s"}.get(row[0])) for row in ROWS
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(80, "BroadcastHashJoin"), (79, "SortMergeJoin")]
)
def test_join_keys_are_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", limit)
    keys_df = spark.range(5_000_000).selectExpr("id % 10 AS id")
    spark.range(10**9).join(
        lookups.distinct_join_keys(keys_df, "id"), "id", "left_anti"
    ).explain()
    assert join in capsys.readouterr().out


def test_dedup_keeps_latest_row_and_preserves_nulls(spark):
    rows = [
        (1, None, 9, "undated"),
        (1, 5, 1, "older"),
        (1, 5, 2, None),
        (2, None, 1, "only"),
    ]
    df = local_table(spark, rows, "key int, time int, tie int, text string")
    assert set(get_latest_per_key(df, "key", ["time", "tie"]).collect()) == {
        rows[2],
        rows[3],
    }


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ({0: 30_958, 1: 5_240}, {0: 6_192, 1: 1_048}),
        ({0: 2, 1: 2}, {0: 0, 1: 1}),
        ({0: 6}, {0: 2, 1: 0}),
        ({}, {0: 0, 1: 0}),
    ],
)
def test_holdout_quotas_per_label(counts, quotas):
    assert splitting.held_out_quotas(counts) == quotas


@pytest.mark.parametrize("candidates", [20_000, 3])
def test_split_holds_out_lowest_hashes_per_label(spark, monkeypatch, candidates):
    monkeypatch.setattr(splitting, "_MAX_CANDIDATES", candidates)
    quotas = splitting.held_out_quotas(Counter(label for _, label in LABELLED))
    expected = {
        key for label in (0, 1) for key in _keys_in_hash_order(label)[: quotas[label]]
    }
    split_df = splitting.with_train_test_split(
        local_table(spark, LABELLED, "id long, label int"), "id", "label"
    )
    assert {row.id for row in split_df.collect() if row.side == "test"} == expected


def test_split_rejects_null_keys(spark):
    df = local_table(spark, [(1, 0), (None, 0)], "id long, label int")
    with pytest.raises(UnusableDataError, match="no key"):
        splitting.with_train_test_split(df, "id", "label")


def test_folds_are_assigned_round_robin(spark):
    expected = {
        (key, label, n % 3)
        for label in (0, 1)
        for n, key in enumerate(_keys_in_hash_order(label))
    }
    folds_df = splitting.with_fold(
        local_table(spark, LABELLED, "id long, label int"), "id", "label", 3
    )
    assert set(folds_df.collect()) == expected
