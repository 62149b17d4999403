"""Detect benchmark contamination in training text, and remove the matching spans or documents.

Both sides use the same normalisation: A to Z are lower-cased, and words are runs of ASCII letters,
ASCII digits and non-ASCII characters. A hash index of the benchmark's word windows (n-grams) is
broadcast. Every document window is looked up in the index, and each hit is verified against the
item's words to rule out hash collisions. The corpus is not shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.columns import (
    ROW_COLUMN,
    SPANS_TYPE,
    pack_rows,
    unpack_rows,
    remove_spans,
)
from riskframe.llm.stored import broadcast
from riskframe.llm.words import ALPHANUMERIC, Words, apply_text_udf, to_struct_array
from riskframe.sources.scratch import stage

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Benchmark text per broadcast block. Its index takes about 10x this much memory in each worker.
BLOCK_BYTES = 16 << 20

_MATCH_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, hit_spans: {SPANS_TYPE}>"
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "hit_spans", "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of `item_id` and `text`.

    A window is `window_words` consecutive words of an item, or all words of a shorter item. `n_hit`
    of a document's `n_words` are covered by a matching window, at the byte ranges `hit_spans`.
    `item_ids` lists the matched items as sorted strings. A document is `contaminated` if it has
    hits and they make up at least `min_hit_percent` of its words.

    The benchmark size is computed first. If it exceeds `block_bytes`, it is broadcast in blocks of
    about that size. Each block costs one pass over the corpus; the result is the same.

    Null texts are treated as empty on both sides. Items with a null id match but are omitted from
    `item_ids`, and duplicate items are listed once. Each document row is evaluated independently,
    regardless of its id. An empty benchmark matches nothing.
    """
    return unpack_rows(
        _flag_contaminated(docs, benchmark, window_words, min_hit_percent, block_bytes),
        *_RESULT_COLUMNS,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, and return the rest unchanged."""
    flagged = _flag_contaminated(
        docs, benchmark, window_words, min_hit_percent, block_bytes
    )
    return unpack_rows(flagged.filter(~F.col("contaminated")))


def cut_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return every row with the spans reported by `find_contamination` removed from its text."""
    flagged = _flag_contaminated(docs, benchmark, window_words, 0, block_bytes)
    clean_text = remove_spans(F.col(ROW_COLUMN)["text"], F.col("hit_spans"))
    return unpack_rows(
        flagged.withColumn(ROW_COLUMN, F.col(ROW_COLUMN).withField("text", clean_text))
    )


@dataclass(frozen=True)
class _WindowSet:
    """Index of benchmark windows sorted by hash, with a bitmap prefilter to reject most misses."""

    item_ids: list[str | None]
    words: Words
    widths: list[int]
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_taken: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_WindowSet":
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        word_hashes = words.hashes()
        width_at = np.minimum(words.counts(), window_words)[words.text]
        starts = np.flatnonzero(words.remaining() >= width_at)
        width_at = width_at[starts]
        widths = np.unique(width_at).tolist()
        hashes = np.zeros(len(starts), np.int64)
        for width in widths:
            ngrams = words.grams(word_hashes, width).view(np.int64)
            hashes[width_at == width] = ngrams[starts[width_at == width]]
        bitmap = np.zeros(1 << max(20, (4 * len(hashes)).bit_length()), bool)
        bitmap[hashes & (len(bitmap) - 1)] = True
        order = np.argsort(hashes)
        ids = items["item_id"].to_pylist()
        ends = starts + width_at
        return cls(
            ids, words, widths, hashes[order], starts[order], ends[order], bitmap
        )

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield the start word index, exclusive end index and item ids of each verified match."""
        word_hashes = words.hashes()
        remaining = words.remaining()
        match_cache = {}
        for width in self.widths:
            ngrams = words.grams(word_hashes, width).view(np.int64)
            is_candidate = self.is_taken[ngrams & (len(self.is_taken) - 1)] & (
                remaining >= width
            )
            starts = np.flatnonzero(is_candidate)
            low = np.searchsorted(self.hashes, ngrams[starts], "left")
            high = np.searchsorted(self.hashes, ngrams[starts], "right")
            for start, *index_range in np.column_stack([starts, low, high])[
                low < high
            ].tolist():
                window = _join_words(words, start, start + width)
                if window not in match_cache:
                    match_cache[window] = self._items_with(window, range(*index_range))
                if match_cache[window]:
                    yield start, start + width, match_cache[window]

    def _items_with(self, window: bytes, candidates: range) -> set[str | None]:
        return {
            self.item_ids[self.words.text[self.starts[index]]]
            for index in candidates
            if _join_words(self.words, self.starts[index], self.ends[index]) == window
        }


def _join_words(words: Words, first: int, end: int) -> bytes:
    ranges = zip(
        words.starts[first:end].tolist(), words.ends[first:end].tolist(), strict=True
    )
    return b" ".join(words.data[start:stop] for start, stop in ranges)


def _scan_block(
    windows: Broadcast, texts: pa.Array, earlier: pa.Array | None = None
) -> pa.Array:
    """Match texts against one benchmark block and merge in the hits from previous blocks."""
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    is_hit = np.zeros(len(words), bool)
    item_ids_by_text = defaultdict(set)
    if earlier is not None:
        item_ids_by_text.update(
            enumerate(map(set, earlier.field("item_ids").to_pylist()))
        )
        spans = earlier.field("hit_spans")
        text_offsets = np.repeat(
            words.offsets[:-1], pc.list_value_length(spans).to_numpy()
        )
        bounds = [
            text_offsets + offsets.to_numpy() for offsets in spans.flatten().flatten()
        ]
        is_hit = words.covered(*np.searchsorted(words.starts, bounds))
    for start, end, item_ids in windows.value.occurrences(words):
        is_hit[start:end] = True
        item_ids_by_text[int(words.text[start])] |= item_ids
    sorted_item_ids = [sorted(item_ids_by_text[i] - {None}) for i in range(len(texts))]
    return to_struct_array(
        n_words=words.counts(),
        n_hit=words.count_per_text(is_hit),
        item_ids=pa.array(sorted_item_ids, pa.list_(pa.string())),
        hit_spans=words.spans(is_hit),
    )


def _flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_hit_percent: int,
    block_bytes: int,
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    items = items.dropna(subset="text").distinct()
    n_bytes = items.select(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = max(math.ceil((n_bytes or 0) / block_bytes), 1)
    rows = pack_rows(docs)
    inputs = [F.col(ROW_COLUMN)["text"]]
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        )
        windows = broadcast(
            docs.sparkSession, _WindowSet.of(block_items.toArrow(), window_words)
        )
        rows = rows.withColumn(
            "found",
            apply_text_udf(partial(_scan_block, windows), _MATCH_SCHEMA, *inputs),
        )
        if block + 1 < n_blocks:
            rows = stage(rows, "scanned")
            inputs = [inputs[0], "found"]
            windows.destroy()
    hits = F.col("n_hit")
    is_contaminated = (hits > 0) & (100 * hits >= min_hit_percent * F.col("n_words"))
    return rows.select(ROW_COLUMN, "found.*").withColumn(
        "contaminated", is_contaminated
    )
