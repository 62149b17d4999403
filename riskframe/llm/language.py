"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, with map-side aggregation before the shuffle.
The log-probability matrix is broadcast, and each batch of texts is scored as a sparse matrix
product. Letters are lower-cased, and each run of other characters is collapsed to one space.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.columns import text_or_empty, with_struct_fields
from riskframe.llm.model_files import read_model, write_model
from riskframe.llm.stored import broadcast
from riskframe.llm.words import (
    iter_chunks,
    concat_texts,
    counts_to_offsets,
    apply_text_udf,
    to_struct_array,
)

UNDETERMINED = "und"

LONGEST_GRAM = 4
HASH_BITS = 17
SMOOTHING = 0.1

# Matrix size limit. With many languages, the number of hash buckets is reduced to stay within it.
MAX_CELLS = 1 << 23

_SPACE = ord(" ")
# An odd constant close to 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray  # shape: (n_languages, n_buckets)
    hash_bits: int
    longest_gram: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        longest_gram: int = LONGEST_GRAM,
        hash_bits: int = HASH_BITS,
        smoothing: float = SMOOTHING,
    ) -> "LanguageModel":
        """Train on all rows with a `lang` and at least one letter in `text`, including duplicates."""
        labelled = docs.select("lang", F.make_valid_utf8("text").alias("text"))
        n_languages = labelled.select(F.count_distinct("lang")).first()[0]
        bits = max(
            min(hash_bits, (MAX_CELLS // max(n_languages, 1)).bit_length() - 1), 1
        )
        partial_counts = labelled.dropna().mapInArrow(
            partial(_count_ngrams, bits, longest_gram),
            "lang string, bucket int, n long",
        )
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = pc.unique(totals["lang"]).sort()
        counts = np.zeros((len(languages), (1 << bits) + 1))
        row_indices = pc.index_in(totals["lang"], languages).to_numpy()
        counts[row_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        ngram_counts = counts[:, :-1]
        doc_counts = counts[:, -1]
        ngram_totals = ngram_counts.sum(axis=1, keepdims=True)
        # Use one smoothing floor for all languages so unseen n-grams do not favour rare languages.
        floor = smoothing * len(languages) / max(ngram_totals.sum(), 1)
        probs = (ngram_counts / ngram_totals + floor) / (
            1 + floor * ngram_counts.shape[1]
        )
        log_priors = np.log(doc_counts / doc_counts.sum())
        log_probs = np.log(probs).astype(np.float32)
        return cls(languages.to_pylist(), log_priors, log_probs, bits, longest_gram)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        params = read_model(spark, path, "language")
        return cls(*(params[field.name] for field in fields(cls)))

    def save(self, spark: SparkSession, path: str) -> None:
        write_model(spark, path, "language", **vars(self))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of the whole text, and its probability `score`.

        Returns `und` and 0 if the text is null or has no letters, or if the model has no languages.
        Ties go to the language that sorts first. Each prediction depends only on that row's text.
        """
        model = broadcast(docs.sparkSession, SimpleNamespace(**vars(self)))
        text = F.make_valid_utf8(text_or_empty())
        prediction = apply_text_udf(
            partial(_predict_language, model), "lang_pred string, score double", text
        )
        return with_struct_fields(docs, prediction)


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points of all texts, each padded with spaces, and their offsets.

    A text with no letters becomes a single space.
    """
    data, _ = concat_texts(texts)
    codes = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
    codes = np.insert(codes, np.repeat(offsets, 2)[1:-1], _SPACE)
    offsets += 2 * np.arange(len(offsets))
    code_counts = np.bincount(codes)
    translation_table = np.full(len(code_counts), _SPACE, np.uint32)
    for letter in filter(str.isalpha, map(chr, np.flatnonzero(code_counts))):
        translation_table[ord(letter)] = ord(letter.lower()[0])
    codes = translation_table.take(codes)
    is_extra_space = codes == _SPACE
    is_extra_space[1:] &= codes[:-1] == _SPACE
    is_extra_space[offsets[:-1]] = False
    return codes[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _hash_ngrams(
    codes: np.ndarray, offsets: np.ndarray, bits: int, longest: int
) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram at every position.

    N-grams that cross a text boundary get the sentinel bucket 2^bits.
    """
    hashes = np.ones(len(codes), np.uint32)
    crosses_boundary = np.zeros(len(codes), bool)
    for shift in range(longest):
        hashes = (hashes + np.roll(codes, -shift)) * np.uint32(_MULTIPLIER)
        buckets = (hashes >> np.uint32(32 - bits)).astype(np.intp)
        buckets[crosses_boundary] = 1 << bits
        yield buckets
        crosses_boundary[np.maximum(offsets[1:] - shift - 1, offsets[:-1])] = True


def _count_ngrams(
    bits: int, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. An extra last bucket counts documents."""
    counts_by_language = {}
    for docs in (
        batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
    ):
        for language in pc.unique(docs["lang"]):
            codes, offsets = _normalize_code_points(
                docs["text"].filter(pc.equal(docs["lang"], language))
            )
            if n_docs_with_letters := np.count_nonzero(np.diff(offsets) > 1):
                counts = counts_by_language.setdefault(
                    language.as_py(), np.zeros((1 << bits) + 1, np.int64)
                )
                counts[-1] += n_docs_with_letters
                for buckets in _hash_ngrams(codes, offsets, bits, longest):
                    buckets[offsets[:-1][np.diff(offsets) == 1]] = 1 << bits
                    counts[:-1] += np.bincount(buckets, minlength=len(counts))[:-1]
    for language, counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
        labels = pa.repeat(language, len(nonzero_buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
        )


def _predict_language(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    label_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages and len(texts):
        codes, offsets = _normalize_code_points(texts)
        log_joint = np.tile(model.log_priors, (len(texts), 1))
        for buckets in _hash_ngrams(
            codes, offsets, model.hash_bits, model.longest_gram
        ):
            for lang_index, log_probs in enumerate(model.log_probabilities):
                terms = np.append(log_probs, np.float32(0)).take(buckets)
                log_joint[:, lang_index] += np.add.reduceat(
                    terms, offsets[:-1], dtype=np.float64
                )
        has_letter = np.diff(offsets) > 1
        log_joint = log_joint[has_letter]
        label_indices[has_letter] = log_joint.argmax(axis=1)
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return to_struct_array(lang_pred=labels.take(label_indices), score=scores)
