"""Splitting and hashing Arrow batches of text with NumPy, without a Python step per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are worked on in chunks of about this size, which bounds a task's arrays.
CHUNK_BYTES = 1 << 20

# For each byte value, whether it can be part of a word. Bytes of non-ASCII characters can.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_SECOND_MIX)
    return values ^ (values >> np.uint64(31))


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each row of a matrix of hashes; their order counts."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes *= np.uint64(_STEP)
        hashes += column
    return mix64(hashes)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For `counts[i]` items of each owner `i`: every item's owner, and its number there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """The values cut into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The bytes of the values, cut into consecutive strings of so many values each."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Consecutive rows with about `CHUNK_BYTES` of text between them. No text is cut."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = [
        0,
        *(np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, cuts, cuts[1:])


def apply_text_udf(
    function: Callable[..., pa.Array], returns: str, *columns: Column | str
) -> Column:
    """A function of Arrow arrays, of which the first holds texts, applied chunk by chunk."""

    def in_chunks(*arrays: pa.Array) -> pa.Array:
        parts = [
            function(*(array[rows] for array in arrays))
            for rows in iter_chunks(arrays[0])
        ]
        return pa.concat_arrays(parts)

    in_chunks.__name__ = getattr(function, "func", function).__name__.strip("_")
    # Otherwise the optimizer calls the function once more for each filter on its result.
    return F.arrow_udf(in_chunks, returns).asNondeterministic()(*columns)


@dataclass(frozen=True)
class Words:
    """The words of several texts, numbered through, as ranges of one byte string."""

    data: bytes
    offsets: np.ndarray  # per text: its first byte; then the end of the data
    first: np.ndarray  # per text: its first word; then the number of all words
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # per word: the number of its text

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ) -> "Words":
        """The longest runs of `word_bytes` in each text; `lower` lower-cases A to Z."""
        data, offsets = concat_texts(texts)
        inside = np.frombuffer(data.translate(word_bytes), bool)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = inside[1:] != inside[:-1]
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        runs = np.flatnonzero(inside[cuts[:-1]])
        starts = cuts[runs]
        first = np.searchsorted(starts, offsets)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        return cls(
            data.lower() if lower else data,
            offsets,
            first,
            starts,
            cuts[runs + 1],
            text,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first)

    def count_per_text(self, chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen words, given by number or by mask, each text has."""
        return np.bincount(self.text[chosen], minlength=len(self.first) - 1)

    def remaining(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text, itself included."""
        return self.first[1:][self.text] - np.arange(len(self))

    def strings(self) -> pa.Array:
        """The words themselves."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), 2 * len(self), buffers
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every whole word, which is read eight bytes at a time."""
        eight_from = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def piece(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            left = end - start
            value = eight_from[start] & _LOW_BYTES[np.minimum(left, 8)]
            return mix64(value + left.view(np.uint64) * np.uint64(_STEP))

        hashes = piece(self.starts, self.ends)
        word, step = expand_counts((self.ends - self.starts - 1) >> 3)
        np.add.at(
            hashes, word, piece(self.starts[word] + 8 * (step + 1), self.ends[word])
        )
        return hashes

    def grams(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """For each word, a hash of `width` words from it on, or of all that its text has left."""
        places = np.arange(len(self)) + self.text * width
        padded = np.zeros(len(self) + len(self.first) * width, np.uint64)
        padded[places] = hashes
        return hash_rows(np.lib.stride_tricks.sliding_window_view(padded, width))[
            places
        ]

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word, whether it lies in any of the ranges of word numbers."""
        size = len(self) + 1
        depth = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(depth[:-1]) > 0

    def spans(self, is_chosen: np.ndarray) -> pa.Array:
        """For each text, the byte spans of its runs of chosen words."""
        chosen = np.flatnonzero(is_chosen)
        apart = chosen + self.text[chosen]
        opening = chosen[np.diff(apart, prepend=-2) != 1]
        closing = chosen[np.diff(apart, append=-2) != 1]
        origin = self.offsets[self.text[opening]]
        ranges = to_struct_array(
            start=(self.starts[opening] - origin).astype(np.int32),
            end=(self.ends[closing] - origin).astype(np.int32),
        )
        return to_list_array(ranges, self.count_per_text(opening))
