"""Exact Jaccard similarity join of documents on word shingles, using vertical partitioning.

Shingles are globally ordered by ascending frequency, and the ordering is split into fragments. Each
document has one segment per fragment; the overlap of a pair is computed per fragment and summed
(Rong et al., 2017). A link is a pair that meets the similarity threshold. Lossless filters prune
the candidate pairs:

1. Documents with identical shingles are deduplicated into one set.
2. Sets with too many shingles that occur in no other set are dropped, as they cannot match.
3. Shingles that occur in the same sets are merged into one weighted token.
4. Candidates must share a prefix token, and their bit sketches must be close in Hamming distance.

Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle yields
a single shingle; a null or blank text has none and matches nothing. Shingles and sets are
identified by 64-bit hashes.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.columns import content_hash, pack_rows, unpack_rows
from riskframe.llm.components import connected_components
from riskframe.llm.stored import materialize
from riskframe.llm.words import (
    Words,
    to_list_array,
    mix64,
    counts_to_offsets,
    apply_text_udf,
    to_struct_array,
)
from riskframe.operators.lookups import Measured, measure
from riskframe.session import shuffle_partitions

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_SKETCH_WORDS = 16
_TILE_SETS = 256
_HOT_SHINGLES_PER_TASK = 20
_MOST_HOT_SHINGLES = 1_000_000

_SET = "set_key long, size long, shingles array<long>, sketch array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized corpus index for querying similar pairs and near-duplicate groups."""

    min_percent: int
    members: DataFrame  # doc_id, row_key, set_key, size: one row per input row
    segments: (
        DataFrame  # set_key, fragment, weights: the tokens of a set in one fragment
    )
    prefixes: DataFrame  # token, set_key, size, rest, sketch, centrality: inverted prefix index

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        min_percent: int = MIN_PERCENT,
    ) -> "JaccardJoin":
        """Index the documents for a Jaccard similarity threshold of `min_percent` percent."""
        if not 0 < min_percent <= 100 or shingle_words < 1:
            raise ValueError(
                "min_percent must be from 1 to 100, and a shingle at least one word"
            )
        members, sets = _find_candidate_sets(docs, shingle_words, min_percent)
        in_prefix = 100 * F.col("rest") >= min_percent * F.col("size")
        fragment = F.floor(F.log2("frequency")).alias("fragment")
        segments = (
            _build_weighted_tokens(sets)
            .groupBy("set_key", "size", "centrality", fragment)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("token", "weight"))).alias(
                    "weights"
                ),
                F.collect_list(F.when(in_prefix, F.struct("token", "rest"))).alias(
                    "prefix"
                ),
            )
        )
        with_sketches = segments.join(sets.select("set_key", "sketch"), "set_key")
        index = materialize(with_sketches, "segments")
        prefixes = index.select(
            F.inline("prefix"), "set_key", "size", "sketch", "centrality"
        )
        return cls(
            min_percent,
            members,
            index.select("set_key", "fragment", "weights"),
            prefixes,
        )

    def links(self) -> DataFrame:
        """Return all links between distinct sets as `left`, `right`, `shared` and `jaccard`.

        Use `members` to map sets to documents. The output has one row per link, so it grows
        quadratically with the size of a near-duplicate group; `groups` avoids enumerating them.
        """
        links = self._links_across(self.prefixes.withColumn("group", F.col("set_key")))
        return links.select("left", "right", "shared", "jaccard")

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other rows linked to each row.

        Rows with identical sets are counted without being paired, and a blank text gets 0. The cost
        is the same as for `links`.
        """
        row_counts = measure(
            materialize(
                self.members.filter("size > 0").groupBy("set_key").count(), "copies"
            )
        )
        edges = self.links().select(F.stack(F.lit(2), "left", "right", "right", "left"))
        neighbours = row_counts.onto(
            materialize(edges.toDF("own", "set_key"), "links"), ["set_key"], ["own"]
        )
        duplicate_counts = row_counts.rows.withColumn("count", F.col("count") - 1)
        totals = duplicate_counts.union(neighbours.select("own", "count")).groupBy(
            "set_key"
        )
        totals = totals.agg(F.sum("count").alias("n_links")).filter("n_links > 0")
        with_counts = measure(materialize(totals, "link-counts")).onto(
            self.members, ["set_key"], ["row_key"]
        )
        return with_counts.fillna({"n_links": 0})

    def groups(self) -> DataFrame:
        """Return `members` with `leader`: the `doc_id` and `row_key` of each component's first row.

        Sets sharing a token are first compared with the most central one (the hub), which connects
        a near-duplicate group in linear time. All pairs that still span two groups are then
        checked, so only links that cannot change the connected components are skipped.
        """
        hub_links = measure(
            materialize(self._links_to_hubs().select("left", "right"), "links")
        )
        hub_roots = connected_components(hub_links)
        grouped = _resolve_group_roots(
            self.prefixes.withColumn("group", F.col("set_key")), hub_roots, "token"
        )
        cross_group_links = self._links_across(grouped).select(
            "left_group", "right_group"
        )
        roots = connected_components(measure(materialize(cross_group_links, "links")))

        members = self.members.withColumn("group", F.col("set_key"))
        members = _resolve_group_roots(
            _resolve_group_roots(members, hub_roots, "row_key"), roots, "row_key"
        )
        sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "row_key")
        leaders = members.filter("size > 0").groupBy("group")
        leaders = leaders.agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("rows")
        )
        leaders = measure(
            materialize(leaders.filter("rows > 1").drop("rows"), "leaders")
        )
        with_leaders = leaders.onto(members, ["group"], spread_by=["row_key"])
        return with_leaders.withColumn("leader", F.coalesce("leader", sort_key))

    def _links_to_hubs(self) -> DataFrame:
        buckets = self.prefixes.groupBy("token").agg(
            F.count("*").alias("sets"),
            F.lit(1).alias("probes"),
            F.max(F.struct("centrality", "set_key"))["set_key"].alias("hub"),
        )
        entries = self.prefixes.withColumn("group", F.col("set_key"))
        return self._links(
            entries, buckets.filter("sets > 1"), F.col("set_key") == F.col("hub")
        )

    def _links_across(self, entries: DataFrame) -> DataFrame:
        """Return all cross-group links, avoiding a self-join of each token's largest group."""
        group_sizes = entries.groupBy("token", "group").count()
        buckets = group_sizes.groupBy("token").agg(
            F.sum("count").alias("sets"),
            (F.sum("count") - F.max("count")).alias("probes"),
            F.max(F.struct("count", "group"))["group"].alias("largest"),
        )
        return self._links(
            entries, buckets.filter("probes > 0"), F.col("group") != F.col("largest")
        )

    def _links(
        self, entries: DataFrame, buckets: DataFrame, is_probe: Column
    ) -> DataFrame:
        """Verify candidate pairs by summing their per-fragment overlaps.

        A hub is a hot key among the pairs. Both sides of each join with the segments are shuffled
        just for that join, which lets adaptive query execution split the hub's skewed partition.
        """
        entries = measure(materialize(buckets, "buckets")).onto(
            entries, ["token"], ["set_key"], "inner"
        )
        pairs = _find_candidate_pairs(
            entries.withColumn("is_probe", is_probe), self.min_percent
        )
        intersection = F.map_zip_with(
            "of_left", "of_right", lambda _, a, b: F.when(a == b, a)
        )
        overlap = F.aggregate(
            F.array_compact(F.map_values(intersection)),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        overlaps = (
            pairs.join(self.segments.toDF("left", "fragment", "of_left"), "left")
            .join(
                self.segments.toDF("right", "fragment", "of_right"),
                ["right", "fragment"],
            )
            .select(*pairs.columns, overlap.alias("overlap"))
            .groupBy(*pairs.columns)
            .agg(F.sum("overlap").alias("shared"))
        )
        intersection_size = F.col("shared")
        union_size = F.col("sizes") - F.col("shared")
        links = overlaps.filter(
            100 * intersection_size >= self.min_percent * union_size
        )
        return links.withColumn("jaccard", intersection_size / union_size)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its group).

    Duplicate rows are preserved, and rows that share only an id are separate documents. Rows with a
    null id are grouped as usual, but `component_id` is null only if every id in the group is null.
    Empty input gives empty output.
    """
    groups = JaccardJoin.of(docs, shingle_words, min_percent).groups()
    return groups.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each group of `near_duplicate_groups`."""
    groups = JaccardJoin.of(docs, shingle_words, min_percent).groups()
    is_leader = (F.col("row_key") == F.col("leader.row_key")).alias("leads")
    row_counts = groups.groupBy("row_key", is_leader).count()
    duplicates = materialize(row_counts.filter("count > 1 OR NOT leads"), "surplus")
    duplicates = measure(duplicates, led=F.count_if("leads"))
    rows = pack_rows(docs, row_key=content_hash())
    deduplicated = replace(duplicates, rows=duplicates.rows.select("row_key")).filter(
        rows, "anti"
    )
    if duplicates.totals["led"]:
        duplicate_leaders = replace(
            duplicates, rows=duplicates.rows.filter("leads").select("row_key")
        )
        deduplicated = deduplicated.union(
            duplicate_leaders.filter(rows).dropDuplicates(["row_key"])
        )
    return unpack_rows(deduplicated)


def _shingle_sets(width: int, share: float, texts: pa.Array) -> pa.Array:
    """Compute the key, size, shingles and sketch of each text's shingle set.

    Only shingles in the lowest `share` of the hash range are included in `shingles`.
    """
    words = Words.of(texts, lower=True)
    starts = np.flatnonzero(
        words.remaining() >= np.minimum(words.counts(), width)[words.text]
    )
    shingles = words.grams(words.hashes(), width)[starts]
    text_ids = words.text[starts]
    for text_shingles in np.split(shingles, np.cumsum(words.count_per_text(starts))):
        text_shingles.sort()
    is_first = np.ones(len(text_ids), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    shingles = shingles[is_first]
    text_ids = text_ids[is_first]
    sizes = np.bincount(text_ids, minlength=len(texts))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])

    # Each shingle flips one bit, so Hamming distance is a lower bound on the symmetric difference.
    n_bits = 64 * _SKETCH_WORDS
    bit_indices = text_ids * n_bits + (shingles.view(np.int64) & (n_bits - 1))
    sketches = np.packbits(
        np.bincount(bit_indices, minlength=len(texts) * n_bits).astype(np.uint8) & 1
    )
    is_sampled = shingles <= np.uint64(min(math.floor(share * 2**64), 2**64 - 1))
    return to_struct_array(
        set_key=mix64(np.diff(prefix_sums[counts_to_offsets(sizes)])).view(np.int64),
        size=sizes,
        shingles=to_list_array(
            shingles[is_sampled].view(np.int64),
            np.bincount(text_ids[is_sampled], minlength=len(texts)),
        ),
        sketch=to_list_array(
            sketches.view(np.int64), np.full(len(texts), _SKETCH_WORDS)
        ),
    )


def _find_candidate_sets(
    docs: DataFrame, width: int, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping and the full shingle sets that may match another set.

    In a linked set, at most 100 - `min_percent` percent of the shingles are exclusive to that set.
    Counting exclusive shingles in a slightly larger fraction of the hash range is enough to prune
    most sets; any set that cannot be ruled out remains a candidate.
    """
    sample_fraction = 1.5 * (100 - min_percent) / 100
    rows = docs.select(
        F.col("doc_id").cast("long"), content_hash().alias("row_key"), "text"
    )
    shingle_set = apply_text_udf(
        partial(_shingle_sets, width, sample_fraction), _SET, "text"
    )
    samples = (
        rows.withColumn("found", shingle_set)
        .select("doc_id", "row_key", "found.*")
        .drop("sketch")
    )
    samples = materialize(samples, "shingle-heads")
    key_ranges = samples.select(
        "set_key", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    key_ranges = key_ranges.agg(
        F.min("set_key").alias("set_key"), F.max("set_key").alias("last")
    )
    exclusive_counts = (
        key_ranges.filter("set_key = last")
        .groupBy("set_key")
        .agg(F.count("*").alias("alone"))
    )
    distinct_sets = samples.groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.min("size").alias("size")
    )
    max_overlap = F.col("size") - F.coalesce("alone", F.lit(0))
    candidates = distinct_sets.join(exclusive_counts, "set_key", "left").filter(
        (max_overlap > 0) & (100 * max_overlap >= min_percent * F.col("size"))
    )
    candidates = measure(materialize(candidates.select("row_key"), "wanted"))
    texts = candidates.filter(rows).select("text").distinct()
    sets = texts.select(
        apply_text_udf(partial(_shingle_sets, width, 1), _SET, "text").alias("found")
    )
    return samples.drop("shingles"), materialize(sets.select("found.*"), "sets")


def _build_weighted_tokens(sets: DataFrame) -> DataFrame:
    """Merge each set's shared shingles into weighted tokens; `rest` is the inclusive suffix weight.

    To avoid skew, hot shingles get their counts from a broadcast join and the others from a regular
    join. A shingle is hot above a fixed fraction of all occurrences, which bounds the broadcast size.
    """
    postings = sets.select("set_key", "size", F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.bit_xor("set_key").alias("token")
    )
    counts = materialize(counts.filter("frequency > 1"), "shingle-counts")
    n_partitions = shuffle_partitions(counts.sparkSession)
    max_hot_shingles = min(_HOT_SHINGLES_PER_TASK * n_partitions, _MOST_HOT_SHINGLES)
    is_hot = (
        F.col("frequency")
        > (sets.select(F.sum("size")).first()[0] or 0) / max_hot_shingles
    )
    hot_counts = F.broadcast(counts.filter(is_hot))
    cold_postings = postings.join(hot_counts, "shingle", "anti").join(
        counts.filter(~is_hot), "shingle"
    )
    tokens = cold_postings.unionByName(postings.join(hot_counts, "shingle"))
    tokens = tokens.groupBy("set_key", "size", "frequency", "token")
    tokens = tokens.agg(F.count("*").alias("weight"))
    suffix_window = Window.partitionBy("set_key").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    set_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_frequency = F.sum(F.col("weight") * F.col("frequency")).over(set_window)
    window_columns = {
        "rest": F.sum("weight").over(suffix_window),
        "centrality": total_frequency / F.col("size"),
    }
    return tokens.withColumns(window_columns)


def _find_candidate_pairs(entries: DataFrame, min_percent: int) -> DataFrame:
    """Pair each probe with sets in other groups that share its token and may meet the threshold.

    Both sides of a hot token are split into tiles, so a task never holds more than a few hundred of
    its sets. The overlap bounds are in the join condition, so failing pairs are never emitted.
    """

    def add_tile_keys(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_tiles = {
            name: F.ceil(F.col(name) / _TILE_SETS) for name in (side, other_side)
        }
        return df.withColumn(
            f"tile_of_{side}", F.pmod("set_key", n_tiles[side])
        ).withColumn(
            f"tile_of_{other_side}",
            F.explode(F.sequence(F.lit(0), n_tiles[other_side] - 1)),
        )

    total_size = F.col("a.size") + F.col("b.size")
    hamming_distance = sum(
        F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i]))
        for i in range(_SKETCH_WORDS)
    )
    max_overlap = F.least(
        "a.rest", "b.rest", F.shiftright(total_size - hamming_distance, 1)
    )
    key_conditions = [
        F.col(f"a.{key}") == F.col(f"b.{key}")
        for key in ("token", "tile_of_probes", "tile_of_sets")
    ]
    pair_filters = [
        F.col("a.group") != F.col("b.group"),
        ~F.col("b.is_probe") | (F.col("a.set_key") < F.col("b.set_key")),
        100 * max_overlap >= min_percent * (total_size - max_overlap),
    ]
    probes = add_tile_keys(entries.filter("is_probe"), "probes", "sets").alias("a")
    pairs = probes.join(
        add_tile_keys(entries, "sets", "probes").alias("b"),
        key_conditions + pair_filters,
    )
    pairs = pairs.select("a.set_key", "b.set_key", "a.group", "b.group", total_size)
    return pairs.toDF("left", "right", "left_group", "right_group", "sizes").distinct()


def _resolve_group_roots(rows: DataFrame, roots: Measured, spread_by: str) -> DataFrame:
    """Replace each row's `group` with its component root, if it has one."""
    with_roots = roots.renamed("group", "root").onto(rows, ["group"], [spread_by])
    return with_roots.withColumn("group", F.coalesce("root", "group")).drop("root")
