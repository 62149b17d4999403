"""Passage-level deduplication using a sparse suffix array.

Each sliding window of `min_words` words selects one position, its minimiser: the start of the seed
(a short word n-gram) with the smallest hash. Identical windows select the same position, so only
the suffixes at those positions are kept, about one in twenty. Spark sorts them, and adjacent
suffixes are compared to extend each match to the right. They are then re-sorted by left context to
extend it to the left. Suffixes that match for `min_words` words across both directions share a
window. Overlapping windows are merged into passages of any length.

The result is equivalent to an all-pairs comparison of windows, barring collisions between 32-bit
word hashes. Words are split on ASCII whitespace, and matching is case-sensitive.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.columns import (
    ROW_COLUMN,
    SPANS_TYPE,
    pack_rows,
    unpack_rows,
    remove_spans,
)
from riskframe.llm.stored import materialize
from riskframe.llm.words import (
    Words,
    to_binary_array,
    iter_chunks,
    expand_counts,
    hash_rows,
    concat_texts,
    to_list_array,
    apply_text_udf,
    to_struct_array,
)
from riskframe.operators.lookups import measure
from riskframe.session import shuffle_partitions

MIN_WORDS = 50

# To limit skew, a seed is salted into parts once its suffixes exceed 1/16 of a task's share.
_PARTS_PER_TASK = 16
_SMALLEST_PART = 64
_LARGEST_PART = 20_000

_DOCUMENT = ["rank", "text_hash"]
_SEEDS = "array<struct<seed: long, position: int>>"
_SUFFIX = (
    "rank long, text_hash long, position int, seed long, after binary, before binary"
)
_MATCH = "rank long, text_hash long, start int, end int, is_later boolean, window long"
_FOUND = (
    "n_words long, repeated_words long, removed_words long, "
    f"repeated_spans {SPANS_TYPE}, removed_spans {SPANS_TYPE}"
)


def find_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Annotate each document with its duplicated passages of at least `min_words` words.

    `repeated_words` counts how many of its `n_words` fall in such passages, and `repeated_spans`
    holds their byte ranges. `removed_words` and `removed_spans` exclude each passage's first
    occurrence, ordered by id and then position, so removing them keeps one copy. Duplicates within
    a document also count.

    Null, empty and short texts have no passages. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort last. Empty input gives empty output.
    """
    if min_words < 1:
        raise ValueError("a passage must have at least one word")
    packed = pack_rows(
        docs,
        rank=F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        text_hash=F.xxhash64("text"),
    )
    text = F.col(ROW_COLUMN)["text"]
    suffixes = _build_suffix_array(
        packed.select(*_DOCUMENT, text.alias("text")), min_words
    )
    matches = materialize(
        suffixes.mapInArrow(partial(_find_matches, min_words), _MATCH), "matches"
    )
    ranges = F.collect_list(F.struct("start", "end", "is_later")).alias("ranges")
    doc_ranges = materialize(
        _merge_split_matches(matches).groupBy(*_DOCUMENT).agg(ranges), "ranges"
    )
    annotated = packed.join(doc_ranges, _DOCUMENT, "left")
    annotated = annotated.withColumn(
        "found", apply_text_udf(_summarize_passages, _FOUND, text, "ranges")
    )
    annotated = annotated.select(ROW_COLUMN, "found.*")
    return unpack_rows(annotated, *annotated.columns[1:])


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Run `find_repeated_passages` and strip `removed_spans` from `text`. No rows are dropped."""
    annotated = find_repeated_passages(docs, min_words)
    return annotated.withColumn(
        "text", remove_spans(F.col("text"), F.col("removed_spans"))
    )


def _build_suffix_array(texts: DataFrame, min_words: int) -> DataFrame:
    """Build the sparse suffix array, excluding suffixes whose seed occurs only once.

    Seeds are counted first so that most suffixes are never materialized. Documents are joined to
    their singleton seeds rather than their shared ones, which avoids a skewed join on hot seeds.
    """
    seeds = texts.withColumn(
        "seeds", apply_text_udf(partial(_extract_seeds, min_words), _SEEDS, "text")
    )
    location_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT, "position")]
    counts = seeds.select(*_DOCUMENT, F.inline("seeds")).groupBy("seed")
    counts = materialize(counts.agg(F.count("*").alias("n"), *location_aggs), "seeds")

    singletons = counts.filter("n = 1").groupBy(*_DOCUMENT)
    singletons = singletons.agg(F.collect_list("position").alias("lone"))
    suffixes = texts.dropDuplicates(_DOCUMENT).join(singletons, _DOCUMENT, "left")
    suffixes = suffixes.mapInArrow(partial(_extract_suffixes, min_words), _SUFFIX)

    rows_per_task = (counts.select(F.sum("n")).first()[0] or 0) // shuffle_partitions(
        texts.sparkSession
    )
    part_size = min(
        max(rows_per_task // _PARTS_PER_TASK, _SMALLEST_PART), _LARGEST_PART
    )
    part_counts = counts.select("seed", F.ceil(F.col("n") / part_size).alias("parts"))
    suffix_key = [*_DOCUMENT, "position"]
    suffixes = measure(materialize(part_counts.filter("parts > 1"), "crowded")).onto(
        suffixes, ["seed"], suffix_key
    )
    salt = F.coalesce(F.pmod(F.xxhash64(*suffix_key), "parts") + 1, F.lit(0))
    salted = suffixes.withColumn("part", salt).drop("parts")
    return salted.repartition("seed", "part").sortWithinPartitions(
        "seed", "part", "after"
    )


def _merge_split_matches(matches: DataFrame) -> DataFrame:
    """Resolve matches across the parts of salted seeds. Each part emits a window at most once."""
    window_spec = Window.partitionBy("window").orderBy(*_DOCUMENT, "start")
    candidates = matches.filter(F.isnotnull("window")).withColumns(
        {
            "is_later": F.row_number().over(window_spec) > 1,
            "next": F.lead("start").over(window_spec),
        }
    )
    duplicates = candidates.filter("is_later OR next IS NOT NULL").drop("next")
    return matches.filter(F.isnull("window")).unionByName(duplicates)


def _select_minimisers(
    words: Words, hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return each minimiser's word index and seed, and the first and last window selecting it."""
    seed_length = -(-min_words // 4)
    seeds_per_window = min_words - seed_length + 1
    seeds = words.grams(hashes, seed_length)
    index_mask = np.uint64(0xFFFFFFFF)
    rolling_min = (seeds & ~index_mask) | np.arange(len(words), dtype=np.uint64)
    width = 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        rolling_min[:-step] = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    window_starts = np.flatnonzero(words.remaining() >= min_words)
    selected = (rolling_min[window_starts] & index_mask).astype(np.int64)
    is_first = np.diff(selected, prepend=-1) != 0
    is_last = np.diff(selected, append=-1) != 0
    anchors = selected[is_first]
    return (
        anchors,
        seeds[anchors].view(np.int64),
        window_starts[is_first],
        window_starts[is_last],
    )


def _extract_seeds(min_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    anchors, seeds, _, _ = _select_minimisers(words, words.hashes(), min_words)
    positions = (anchors - words.first[words.text[anchors]]).astype(np.int32)
    return to_list_array(
        to_struct_array(seed=seeds, position=positions), words.count_per_text(anchors)
    )


def _extract_suffixes(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shared minimiser's suffix and reversed left context, bounded by its windows."""
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
    ):
        words = Words.of(docs["text"])
        hashes = words.hashes()
        minimisers = _select_minimisers(words, hashes, min_words)
        singletons = docs["lone"].flatten().to_numpy() + _first_word_indices(
            words, docs["lone"]
        )
        is_shared = ~np.isin(minimisers[0], singletons)
        anchors, seeds, first, last = (values[is_shared] for values in minimisers)
        doc_idx, codes = words.text[anchors], hashes.astype(np.uint32)
        columns = {name: docs[name].take(doc_idx) for name in _DOCUMENT}
        columns["position"] = (anchors - words.first[doc_idx]).astype(np.int32)
        columns["seed"] = seeds
        columns["after"] = _encode_word_sequences(
            codes, anchors, last + min_words - anchors, direction=1
        )
        columns["before"] = _encode_word_sequences(
            codes, anchors - 1, anchors - first, direction=-1
        )
        yield pa.record_batch(columns)


def _encode_word_sequences(
    codes: np.ndarray, starts: np.ndarray, counts: np.ndarray, direction: int
) -> pa.Array:
    sequence_idx, offset = expand_counts(counts)
    return to_binary_array(codes[starts[sequence_idx] + direction * offset], counts)


def _first_word_indices(words: Words, lists: pa.Array) -> np.ndarray:
    """Given one list per text, return the index of that text's first word for each element."""
    return np.repeat(
        words.first[:-1], pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _find_matches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes, buffering each batch's last part until it is complete."""
    buffered = []
    for batch in batches:
        suffixes = (
            pa.Table.from_batches([*buffered, batch]).combine_chunks().to_batches()[0]
        )
        part_ids = _part_numbers(suffixes)
        last_part_start = int(np.searchsorted(part_ids, part_ids[-1]))
        buffered = [suffixes[last_part_start:]]
        if last_part_start:
            yield from _compare_suffixes(suffixes[:last_part_start], min_words)
    for suffixes in buffered:
        yield from _compare_suffixes(suffixes, min_words)


def _part_numbers(suffixes: pa.RecordBatch) -> np.ndarray:
    seed = suffixes["seed"].to_numpy()
    part = suffixes["part"].to_numpy()
    return np.cumsum(
        np.append(False, (seed[1:] != seed[:-1]) | (part[1:] != part[:-1]))
    )


def _to_padded_matrix(sequences: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of word codes and the unpadded length of each row."""
    data, offsets = concat_texts(sequences)
    lengths = np.diff(offsets) // 4
    matrix = np.zeros((len(lengths), width), np.uint32)
    matrix[np.arange(width) < lengths[:, None]] = np.frombuffer(data, np.uint32)
    return matrix, lengths


def _common_prefix_lengths(matrix: np.ndarray, part_ids: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with the previous row, or -1 where a part starts."""
    mismatches = matrix[1:] != matrix[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), matrix.shape[1])
    return np.append(-1, np.where(part_ids[1:] == part_ids[:-1], lcp, -1))


def _compare_suffixes(
    suffixes: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate word ranges within complete parts, and candidate windows for salted seeds."""
    part_ids = _part_numbers(suffixes)
    rank, text_hash, position = (
        suffixes[name].to_numpy() for name in (*_DOCUMENT, "position")
    )
    is_salted = suffixes["part"].to_numpy() > 0
    after, words_after = _to_padded_matrix(suffixes["after"], min_words)
    before, words_before = _to_padded_matrix(suffixes["before"], min_words)
    keys = pa.table({"part": part_ids, "before": suffixes["before"]})
    before_order = pc.sort_indices(
        keys, [(key, "ascending") for key in keys.column_names]
    ).to_numpy()
    lcp_after = _common_prefix_lengths(after, part_ids)
    lcp_before = _common_prefix_lengths(before[before_order], part_ids[before_order])
    before_rank = np.argsort(before_order)
    corpus_order = np.lexsort((position, text_hash, rank))

    def build_match_batch(
        rows, start_offset, end_offset, is_later: bool, window_hashes=None
    ) -> pa.RecordBatch:
        columns = {"rank": rank[rows], "text_hash": text_hash[rows]}
        columns["start"] = (position[rows] - start_offset).astype(np.int32)
        columns["end"] = (position[rows] - end_offset + min_words).astype(np.int32)
        columns["is_later"] = np.full(len(rows), is_later)
        columns["window"] = (
            pa.nulls(len(rows), pa.int64()) if window_hashes is None else window_hashes
        )
        return pa.record_batch(columns)

    # Left offsets of each suffix's duplicate windows: row 0 for first occurrences, 1 for later ones.
    min_left = np.full((2, len(part_ids)), min_words)
    max_left = np.full((2, len(part_ids)), -1)
    for left in range(words_before.max() + 1):
        right = min_words - left
        rows = corpus_order[
            ((words_before >= left) & (words_after >= right))[corpus_order]
        ]
        group_keys = np.cumsum(lcp_after < right)[rows] * (len(part_ids) + 1)
        group_keys += np.cumsum(lcp_before < left)[before_rank[rows]]
        _, first_idx, group_ids, group_sizes = np.unique(
            group_keys, return_index=True, return_inverse=True, return_counts=True
        )
        duplicates = np.flatnonzero(group_sizes[group_ids] > 1)
        cells = (first_idx[group_ids[duplicates]] != duplicates).astype(int), rows[
            duplicates
        ]
        min_left[cells], max_left[cells] = np.minimum(min_left[cells], left), left
        candidates = rows[first_idx][is_salted[rows[first_idx]]]
        if len(candidates):
            windows = np.hstack(
                [before[candidates, :left][:, ::-1], after[candidates, :right]]
            )
            yield build_match_batch(
                candidates, left, left, False, hash_rows(windows).view(np.int64)
            )
    for later in (0, 1):
        rows = np.flatnonzero(max_left[later] >= 0)
        yield build_match_batch(
            rows, max_left[later, rows], min_left[later, rows], bool(later)
        )


def _summarize_passages(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    words = Words.of(texts)
    start, end, is_later = (
        field.to_numpy(zero_copy_only=False) for field in ranges.flatten().flatten()
    )
    doc_offsets = _first_word_indices(words, ranges)
    start = start + doc_offsets
    end = end + doc_offsets
    repeated = words.covered(start, end)
    removed = words.covered(start[is_later], end[is_later])
    return to_struct_array(
        n_words=words.counts(),
        repeated_words=words.count_per_text(repeated),
        removed_words=words.count_per_text(removed),
        repeated_spans=words.spans(repeated),
        removed_spans=words.spans(removed),
    )
