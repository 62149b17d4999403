"""Split a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose hash starts with its prefix, and splits on the next bit only while
it exceeds the byte limit. As the corpus grows, a row therefore moves only if its own shard
splits. A bucket ID is a leading 1 bit followed by the prefix: the root is 1, and the children of n
are 2n and 2n + 1. Only built-in SQL functions are used, and only byte counts are shuffled to
compute the shard boundaries.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.columns import (
    ROW_COLUMN,
    content_hash,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from riskframe.llm.stored import materialize
from riskframe.operators.lookups import measure
from riskframe.operators.ordered import with_row_number
from riskframe.session import shuffle_partitions

MAX_SHARD_BYTES = 32 << 20
SEED = 7

_HASH_BITS = 62
_SPARE_BITS, _BITS_PER_PASS = 2, 8

_RESULT_COLUMNS = ("n_bytes", "local_depth", "shard_id")


def assign_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = SEED
) -> DataFrame:
    """Add each row's text size (`n_bytes`) and `shard_id`, limiting shards to `max_bytes`.

    The shard ID is `s` followed by the first `local_depth` bits of the hash of document ID and text.
    Duplicate rows share a hash and cannot be split, so they spill into overflow shards named
    `s<bits>-<page>`. A shard exceeds the limit only if it consists of a single oversized text.
    Null text counts as 0 bytes, and a null ID is hashed like any other. Empty input returns an
    empty DataFrame.
    """
    return unpack_rows(_with_shard_ids(docs, max_bytes, seed), *_RESULT_COLUMNS)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, seed: int = SEED
) -> DataFrame:
    """Write the output of `assign_shards` to a new path, one file per shard, and read it back.

    Rows within a file are in a deterministic pseudorandom order. Each duplicate gets its own sort
    key, so the copies of an upsampled document are spread throughout the file.
    """
    spark = docs.sparkSession
    num_partitions = shuffle_partitions(spark)
    partition_id = F.pmod(F.col("bucket") + F.col("page"), num_partitions).cast("int")
    partitioned = (
        _with_shard_ids(docs, max_bytes, seed)
        .withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
    )
    copy_number = F.row_number().over(
        Window.partitionBy("task", "hash", "page").orderBy("n_bytes")
    )
    with_sort_key = partitioned.withColumn("place", F.xxhash64("hash", copy_number))
    shards = unpack_rows(
        with_sort_key.sortWithinPartitions("shard_id", "place"), *_RESULT_COLUMNS
    )
    shards.write.partitionBy("shard_id").parquet(path, compression="zstd")
    return spark.read.schema(shards.schema).parquet(path)


def shard_manifest(shards: DataFrame) -> DataFrame:
    """Return the row count (`documents`) and total text size (`n_bytes`) of each shard."""
    return shards.groupBy("shard_id", "local_depth").agg(
        F.count("*").alias("documents"), F.sum("n_bytes").alias("n_bytes")
    )


def _ancestor_bucket(node: Column | str, levels: Column | int) -> Column:
    """Return the ancestor bucket `levels` levels above `node`."""
    node = F.col(node) if isinstance(node, str) else node
    return F.call_function("shiftright", node, F.lit(levels))


def _first_descendant_bucket(node: Column, levels: Column) -> Column:
    """Return the leftmost descendant bucket `levels` levels below `node`."""
    return F.call_function("shiftleft", node, levels)


def _with_shard_ids(docs: DataFrame, max_bytes: int, seed: int) -> DataFrame:
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    rows = pack_rows(
        docs,
        hash=F.shiftrightunsigned(content_hash(seed), 64 - _HASH_BITS)
        + (1 << _HASH_BITS),
        n_bytes=F.octet_length(text_or_empty()).cast("long"),
    )
    sizes = measure(
        materialize(rows.drop(ROW_COLUMN), "shard-sizes"), text=F.sum("n_bytes")
    )
    min_shards = min((sizes.totals["text"] or 0) // max_bytes, sizes.count)
    global_depth = min_shards.bit_length()
    buckets, has_overflow = _find_leaf_buckets(
        sizes.rows, max_bytes, global_depth + _SPARE_BITS
    )

    directory = measure(
        materialize(_build_directory(buckets, global_depth), "shard-directory")
    )
    rows = rows.withColumn("slot", _ancestor_bucket("hash", _HASH_BITS - global_depth))
    entry = F.array_max(
        F.filter("entries", lambda entry: entry["first"] <= F.col("hash"))
    )
    rows = directory.onto(rows, ["slot"], spread_by=["hash"]).withColumn("entry", entry)
    rows = rows.select(
        ROW_COLUMN, "hash", "n_bytes", "entry.*", F.lit(0).cast("long").alias("page")
    )
    if has_overflow:
        duplicates = rows.filter(F.isnotnull("page_rows")).withColumn(
            "task", F.spark_partition_id()
        )
        duplicates = with_row_number(duplicates, ["bucket"], ["task"], "page").drop(
            "task"
        )
        duplicates = duplicates.withColumn("page", F.expr("(page - 1) DIV page_rows"))
        rows = rows.filter(F.isnull("page_rows")).unionByName(duplicates)
    shard_prefix = F.concat(F.lit("s"), F.substr(F.bin("bucket"), F.lit(2)))
    return rows.withColumn(
        "shard_id", F.concat_ws("-", shard_prefix, F.nullif(F.col("page"), F.lit(0)))
    )


def _find_leaf_buckets(
    sizes: DataFrame, max_bytes: int, initial_depth: int
) -> tuple[DataFrame, bool]:
    """Return the leaf buckets and whether any of them needs overflow pages.

    Each pass sums the bytes at one depth and rolls them up, resolving all levels down to that depth.
    Only rows in buckets that are still oversized are processed in the next pass.
    """
    min_depth = 0
    max_depth = min(initial_depth, _HASH_BITS)
    hash_ranges = sizes.select(
        F.col("hash").alias("low"),
        F.col("hash").alias("high"),
        "n_bytes",
        F.col("n_bytes").alias("largest"),
    )
    agg_exprs = [F.min("low"), F.max("high"), F.sum("n_bytes"), F.max("largest")]
    agg_exprs = [
        expr.alias(name)
        for expr, name in zip(agg_exprs, hash_ranges.columns, strict=True)
    ]
    depth = F.col("local_depth")
    size = F.col("n_bytes")
    sibling_window = Window.partitionBy(_ancestor_bucket("bucket", 1))
    parent_splits = (F.sum(size).over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )
    state_columns = {
        "is_reached": (depth == min_depth) | parent_splits,
        "splits": (size > max_bytes) & (F.col("low") < F.col("high")),
        "page_rows": F.when(
            (size > F.greatest(F.lit(max_bytes), "largest"))
            & (F.col("low") == F.col("high")),
            F.greatest(F.expr(f"{max_bytes} DIV largest"), F.lit(1)),
        ),
    }
    leaf_dfs, has_overflow = [], False
    while True:
        deepest = hash_ranges.groupBy(
            _ancestor_bucket("low", _HASH_BITS - max_depth).alias("cell")
        ).agg(*agg_exprs)
        levels = deepest.withColumn(
            "local_depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        nodes = levels.groupBy(
            _ancestor_bucket("cell", max_depth - depth).alias("bucket"), depth
        ).agg(*agg_exprs)
        needs_next_pass = F.col("splits") & (depth == max_depth)
        reachable = materialize(
            nodes.withColumns(state_columns).filter("is_reached"), "buckets"
        )
        reachable = measure(
            reachable,
            open=F.count_if(needs_next_pass),
            overflowing=F.count("page_rows"),
        )
        leaf_dfs.append(
            reachable.rows.filter(~F.col("splits")).select("bucket", depth, "page_rows")
        )
        has_overflow |= reachable.totals["overflowing"] > 0
        if not reachable.totals["open"]:
            return reduce(DataFrame.union, leaf_dfs), has_overflow
        oversized = measure(
            materialize(
                reachable.rows.filter(needs_next_pass).select("bucket"), "oversized"
            )
        )
        hash_ranges = oversized.filter(
            hash_ranges.withColumn(
                "bucket", _ancestor_bucket("low", _HASH_BITS - max_depth)
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)


def _build_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Map each directory `slot`, a prefix of `global_depth` bits, to its bucket `entries`.

    A shallower bucket is listed in every slot it covers. Deeper buckets share a slot, so a single
    skewed bucket does not double the directory size with each additional bit.
    """
    suffix_bits = _HASH_BITS - F.col("local_depth")
    first_hash = _first_descendant_bucket(F.col("bucket"), suffix_bits)
    last_hash = first_hash + (
        _first_descendant_bucket(F.lit(1).cast("long"), suffix_bits) - 1
    )
    slots = F.sequence(
        *(
            _ancestor_bucket(bound, _HASH_BITS - global_depth)
            for bound in (first_hash, last_hash)
        )
    )
    entry = F.struct(first_hash.alias("first"), "bucket", "local_depth", "page_rows")
    slot_entries = buckets.select(F.explode(slots).alias("slot"), entry.alias("entry"))
    return slot_entries.groupBy("slot").agg(F.collect_list("entry").alias("entries"))
