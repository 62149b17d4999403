"""Deterministic stratified train/test splits and folds with exact class proportions.

Rows are ordered by a hash of their key, so assignments depend neither on input order nor on
cluster size.
"""

import math
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.operators.ordered import with_row_number
from riskframe.sources.tables import collect_bounded

TRAIN, TEST = "train", "test"
SEED = 42
TEST_SHARE = Fraction(1, 5)

_DIGEST_LENGTH = 32
_DIGITS_PER_PASS = 2
_MAX_CANDIDATES = 20_000


def digest(key: str, seed: int = SEED) -> Column:
    """Return the key's seeded MD5 hex digest, a deterministic substitute for a random value."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def held_out_quotas(
    counts: dict[int, int], test_share: Fraction = TEST_SHARE
) -> dict[int, int]:
    """Return the number of rows to hold out for labels 0 and 1, given their row counts."""
    total_rows = sum(counts.values())
    if not total_rows:
        return {0: 0, 1: 0}
    test_size = math.ceil(total_rows * test_share)
    positives = math.floor(
        Fraction(test_size * counts.get(1, 0), total_rows) + Fraction(1, 2)
    )
    return {0: test_size - positives, 1: positives}


def with_train_test_split(
    df: DataFrame,
    key: str,
    label: str,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add `side`: 'test' for each label's quota of rows with the lowest hashes, else 'train'.

    The label must be 0 or 1 and the key unique. The input is never sorted or shuffled: counting
    hash prefixes locates the last holdout row of each label, and every row is compared with that
    cutoff. `df` is scanned several times, so materialize it first.
    """
    hashed_df = df.select(
        F.col(label).alias("label"), digest(key, seed).alias("draw"), key
    )
    sort_key = F.struct(digest(key, seed), key)
    is_test = F.lit(False)
    for label_value, cutoff in _find_holdout_cutoffs(hashed_df, test_share).items():
        bound = F.struct(
            F.lit(cutoff[0]), F.lit(cutoff[1]).cast(df.schema[key].dataType).alias(key)
        )
        is_test |= (F.col(label) == label_value) & (sort_key <= bound)
    return df.withColumn("side", F.when(is_test, TEST).otherwise(TRAIN))


def with_fold(
    df: DataFrame, key: str, label: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add `fold`, assigning the rows of each label to folds round-robin in hash order."""
    hashed_df = df.withColumn("_draw", digest(key, seed))
    ranked_df = with_row_number(hashed_df, [label], ["_draw", key], "fold")
    return ranked_df.withColumn(
        "fold", ((F.col("fold") - 1) % num_folds).cast("int")
    ).drop("_draw")


def _find_holdout_cutoffs(
    hashed_df: DataFrame, test_share: Fraction
) -> dict[int, tuple]:
    """Return the hash and key of the last holdout row for each label with a non-zero quota."""
    prefix_length = _DIGITS_PER_PASS
    buckets = _count_prefixes(hashed_df, prefix_length)
    quotas = held_out_quotas(
        {label: sum(counts.values()) for label, counts in buckets.items()}, test_share
    )
    ranks = {label: quota for label, quota in quotas.items() if quota}
    while True:
        is_candidate, num_candidates = F.lit(False), 0
        for label, rank in ranks.items():
            prefix, ranks[label] = _find_bucket_by_rank(buckets[label], rank)
            is_candidate |= (F.col("label") == label) & F.col("draw").startswith(prefix)
            num_candidates += buckets[label][prefix]
        if num_candidates <= _MAX_CANDIDATES or prefix_length >= _DIGEST_LENGTH:
            break
        prefix_length += _DIGITS_PER_PASS
        buckets = _count_prefixes(hashed_df.filter(is_candidate), prefix_length)
    rows = collect_bounded(
        hashed_df.filter(is_candidate), _MAX_CANDIDATES, "rows share one key"
    )
    return {
        label: sorted(row[1:] for row in rows if row.label == label)[rank - 1]
        for label, rank in ranks.items()
    }


def _count_prefixes(
    hashed_df: DataFrame, prefix_length: int
) -> dict[int, dict[str, int]]:
    counts = defaultdict(dict)
    prefixes_df = hashed_df.groupBy(
        "label", F.substring("draw", 1, prefix_length)
    ).count()
    for label, prefix, num_rows in prefixes_df.collect():
        if prefix is None:
            raise UnusableDataError(
                f"{num_rows} rows of label {label} have no key to split them by"
            )
        counts[label][prefix] = num_rows
    return counts


def _find_bucket_by_rank(buckets: dict[str, int], rank: int) -> tuple[str, int]:
    """Return the prefix of the bucket containing `rank`, and the rank within that bucket."""
    for prefix, num_rows in sorted(buckets.items()):
        if rank <= num_rows:
            return prefix, rank
        rank -= num_rows
    raise ValueError("the share to hold out is more than the whole")
