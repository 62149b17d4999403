"""Score toxicity using fuzzy lexicon matching and the context around each match.

The lexicon is learned from labelled documents and optional seed terms, and is matched with
Levenshtein automata. A hit is downweighted inside quotation marks or after reported-speech cues,
and upweighted near direct-address cues. Logistic regression converts the features into a score.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.columns import text_or_empty, with_struct_fields
from riskframe.llm.learning import (
    fit_logistic,
    get_consistent_labels,
    sample_by_hash,
    sigmoid,
)
from riskframe.llm.lexicon import MAX_TERM_LENGTH, STEM_WILDCARD, Lexicon
from riskframe.llm.model_files import read_model, write_model
from riskframe.llm.stored import broadcast, materialize
from riskframe.llm.words import (
    ALPHANUMERIC,
    Words,
    iter_chunks,
    expand_counts,
    to_list_array,
    counts_to_offsets,
    apply_text_udf,
    to_struct_array,
)
from riskframe.operators.lookups import measure

MAX_LABELLED = 20_000
MAX_TERMS = 2_000
MAX_EDITS = 1
FLAG_SCORE = 0.3

CONTEXT_WORDS = 6
QUOTED_FACTOR = 0.15
REPORTED_FACTOR = 0.5
ADDRESSED_FACTOR = 1.5

# Common insults for seeding a lexicon when labels are scarce: English, German, French, Spanish.
COMMON_INSULTS = """
    idiot moron imbecile stupid dumbass loser scum scumbag bastard asshole
    dummkopf arschloch trottel crétin connard abruti idiota imbécil estúpido gilipollas
""".split()

# Cue words for reported or mentioned speech and for direct address, in English, German, French
# and Spanish.
REPORTING_WORDS = """
    said says wrote called quoted word term slur
    sagte nannte wort disait écrit mot dijo llamó palabra
""".split()
ADDRESSING_WORDS = "you your yourself dich dein bist toi vous tú eres usted".split()

# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@", b"oieasta")
_WORD_BYTES = bytes(
    is_word or byte == ord("@") for byte, is_word in enumerate(ALPHANUMERIC)
)
_QUOTATION_MARKS = "[“”„«»]"
_OTHER_MARKS = r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"

_STEM_LENGTHS = range(3, 9)
_SEED_SUPPORT = 20

# A text gets full weight for a term that occurs at least once per this many words. Rarer terms are
# downweighted, since a long text contains nearly every word somewhere.
_WORDS_PER_MENTION = 1000

# Thousands of candidate terms are tested, so require p < 0.001 to limit false positives.
_MIN_SIGNIFICANCE = math.log(1000)

# Prior weights for the intercept, total evidence, evidence density, strongest hit and text length.
# They dominate when labels are scarce.
_PRIOR_WEIGHTS = (-3.5, 2.0, 2.0, 3.0, 0.0)
_PENALTY = 0.3


class _Hits(NamedTuple):
    """Lexicon matches in a chunk of texts, ordered by word position."""

    words: Words
    word: np.ndarray
    term: np.ndarray
    is_misspelled: np.ndarray
    context: np.ndarray

    def cells(self) -> np.ndarray:
        """Pack each hit's text index, term ID and misspelling flag into an integer key."""
        return self.words.text[self.word] << 32 | self.term << 1 | self.is_misspelled


@dataclass(frozen=True)
class TermStatistics:
    """A lexicon and its per-term label counts."""

    lexicon: Lexicon
    counts: (
        np.ndarray
    )  # weighted counts of matching texts by term, spelling (exact or fuzzy) and label
    toxic_share: float

    def strengths(self, hits: _Hits, counts: np.ndarray) -> np.ndarray:
        """Return the strength of each hit, from 0 to about 1, given its term's counts.

        A fuzzy match is weighted almost like an exact match, unless the labels show that fuzzy
        matches of that term are mostly non-toxic.
        """
        (clean, toxic), (fuzzy_clean, fuzzy_toxic) = counts.transpose(1, 2, 0)
        min_precision = _min_precision(self.toxic_share)
        exact_strength = np.maximum(
            _wilson_lower_bound(toxic, clean) - min_precision, 0
        ) / (1 - min_precision)
        fuzzy_precision = (fuzzy_toxic + 1.9) / (fuzzy_toxic + fuzzy_clean + 2)
        fuzzy_weight = np.maximum(fuzzy_precision - min_precision, 0) / (
            1 - min_precision
        )
        return (
            exact_strength
            * np.where(hits.is_misspelled, fuzzy_weight, 1)
            * hits.context
        )


@dataclass(frozen=True)
class ToxicityModel:
    statistics: TermStatistics
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seed_terms: Sequence[str] = (),
        max_labelled: int = MAX_LABELLED,
        max_terms: int = MAX_TERMS,
        max_edits: int = MAX_EDITS,
    ) -> "ToxicityModel":
        """Train on at most `max_labelled` rows of `doc_id` and `label`, where 1 means toxic.

        The lexicon contains `seed_terms` plus at most `max_terms` learned terms. Null and
        conflicting labels are dropped, and texts are deduplicated. Without toxic examples, only
        the seed terms are matched.
        """
        sampled_labels = F.broadcast(
            sample_by_hash(get_consistent_labels(labels), max_labelled)
        )
        texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        sample = texts.join(sampled_labels, "doc_id").select("text", "label").distinct()
        sample = measure(
            materialize(sample, "toxicity-sample"),
            toxic=F.count_if(F.col("label") == 1),
        )
        toxic_share = (sample.totals["toxic"] + 1) / (sample.count + 10)
        seeds = {
            term.lower().encode().translate(_LEETSPEAK_TABLE).decode()
            for term in seed_terms
        }
        lexicon = Lexicon.of(
            sorted(seeds | _mine_terms(sample.rows, toxic_share, max_terms)), max_edits
        )

        spark = docs.sparkSession
        count_hits = partial(_count_hits, broadcast(spark, lexicon))
        hit_counts = sample.rows.mapInArrow(count_hits, "at long, n double")
        counts = np.zeros((len(lexicon.terms), 2, 2))
        for flat_idx, texts in hit_counts.groupBy("at").sum("n").collect():
            counts.flat[flat_idx] = texts
        counts[[term in seeds for term in lexicon.terms], 0, 1] += _SEED_SUPPORT

        statistics = TermStatistics(lexicon, counts, toxic_share)
        prior = np.array(_PRIOR_WEIGHTS)
        extract_features = partial(_held_out_features, broadcast(spark, statistics))
        features = apply_text_udf(extract_features, "array<double>", "text", "label")
        table = sample.rows.select(
            "label", features.alias("x"), F.xxhash64("text").alias("key")
        )
        table = table.toArrow().sort_by("key")
        matrix = (
            table["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(prior))
        )
        weights = fit_logistic(matrix, table["label"].to_numpy(), _PENALTY, prior)
        return cls(statistics, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        saved = read_model(spark, path, "toxicity")
        lexicon = Lexicon.of(saved["terms"], saved["max_edits"])
        return cls(
            TermStatistics(lexicon, saved["counts"], saved["toxic_share"]),
            saved["weights"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        statistics = self.statistics
        write_model(
            spark,
            path,
            "toxicity",
            terms=statistics.lexicon.terms,
            max_edits=statistics.lexicon.max_edits,
            counts=statistics.counts,
            toxic_share=statistics.toxic_share,
            weights=self.weights,
        )

    def score(self, docs: DataFrame, flag_score: float = FLAG_SCORE) -> DataFrame:
        """Add the `score`, `predicted` and `toxic_terms` columns.

        `score` is the probability that the whole text is toxic, `predicted` is 1 when it is at least
        `flag_score`, and `toxic_terms` lists the terms that raised it. Null and empty texts score 0.
        Scores depend only on the text, regardless of IDs or duplicates. Empty input returns an
        empty DataFrame.
        """
        statistics = broadcast(docs.sparkSession, self.statistics)
        predict = partial(_predict_toxicity, statistics, self.weights, flag_score)
        schema = "score double, predicted int, toxic_terms array<string>"
        return with_struct_fields(
            docs, apply_text_udf(predict, schema, F.make_valid_utf8(text_or_empty()))
        )


def _min_precision(toxic_share: float) -> float:
    """Return the precision a term must exceed to count as evidence of toxicity."""
    return toxic_share + (1 - toxic_share) / 4


def _wilson_lower_bound(toxic, clean):
    """Return the Wilson lower bound (z = 2) on the toxic proportion, for arrays or Columns."""
    total = toxic + clean
    return (toxic + 2 - 2 * (toxic * clean / (total + 1e-9) + 1) ** 0.5) / (total + 4)


def _term_significance(counts: Row, toxic_share: float) -> float:
    """Return the negative log Chernoff bound on a neutral term occurring in this many toxic texts."""
    expected = {"toxic": toxic_share, "clean": 1 - toxic_share}
    total = counts.toxic + counts.clean
    return sum(
        counts[label] * math.log(counts[label] / total / expected[label])
        for label in expected
        if counts[label]
    )


def _normalize_words(texts: pa.Array) -> Words:
    """Tokenize the texts into lowercase words and decode leetspeak."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _QUOTATION_MARKS, '"')
    words = Words.of(pc.replace_substring_regex(texts, _OTHER_MARKS, " "), _WORD_BYTES)
    return replace(words, data=words.data.translate(_LEETSPEAK_TABLE))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the weighted toxic and clean document frequencies of each word and stem, per chunk."""
    for docs in (
        batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
    ):
        words = _normalize_words(docs["text"])
        labels = docs["label"].to_numpy()
        encoded = words.strings().cast(pa.string()).dictionary_encode()
        vocab = encoded.dictionary
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        candidate_groups = [(vocab, lengths <= MAX_TERM_LENGTH)]
        for length in _STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(vocab, 0, length)
            stems = pc.binary_join_element_wise(prefixes, STEM_WILDCARD, "")
            candidate_groups.append((stems, lengths >= length))
        vocab_ids = encoded.indices.to_numpy()
        for terms, is_eligible in candidate_groups:
            terms = terms.dictionary_encode()
            mask = is_eligible[vocab_ids]
            keys = words.text[mask] << 32 | terms.indices.to_numpy()[vocab_ids[mask]]
            text_idx, term_ids, weights = _weighted_mentions(words, keys)
            counts = np.bincount(
                2 * term_ids + labels[text_idx], weights, 2 * len(terms.dictionary)
            )
            clean, toxic = counts.astype(float).reshape(-1, 2).T
            counts_batch = pa.record_batch(
                {"term": terms.dictionary, "clean": clean, "toxic": toxic}
            )
            yield counts_batch.filter(clean + toxic > 0)


def _count_hits(
    lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's contributions to `TermStatistics.counts`, keyed by flat array index."""
    for docs in (
        batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
    ):
        hits = _find_hits(lexicon.value, docs["text"])
        text_idx, term_keys, weights = _weighted_mentions(hits.words, hits.cells())
        yield pa.record_batch(
            {"at": 2 * term_keys + docs["label"].to_numpy()[text_idx], "n": weights}
        )


def _weighted_mentions(
    words: Words, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index (high 32 bits), term key (low 32 bits) and weight of each distinct key.

    Weights are multiples of 1/256, so their sums do not depend on row order.
    """
    keys, mentions = np.unique(keys, return_counts=True)
    weights = np.minimum(mentions * _WORDS_PER_MENTION / words.counts()[keys >> 32], 1)
    return keys >> 32, keys & 0xFFFFFFFF, np.ceil(256 * weights) / 256


def _mine_terms(sample: DataFrame, toxic_share: float, max_terms: int) -> set[str]:
    """Select the words and stems that predict toxicity.

    A stem must match substantially more texts than any longer term that starts with it. A term that
    co-occurs with one other term in at least 80% of its texts must meet the precision threshold on
    the remaining texts alone. This filters out rare words from a heavily duplicated toxic text.
    """
    counts = sample.mapInArrow(_count_terms, "term string, clean double, toxic double")
    counts = counts.groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    precision = _wilson_lower_bound(counts.toxic, counts.clean)
    min_precision = _min_precision(toxic_share)
    top_terms = (
        counts.filter(precision > min_precision)
        .orderBy(-precision, "term")
        .limit(10 * max_terms)
    )
    candidates = {
        record.term: record
        for record in top_terms.collect()
        if _term_significance(record, toxic_share) > _MIN_SIGNIFICANCE
    }
    redundant_stems = {
        stem
        for term, row in candidates.items()
        for stem in (term[:end] + STEM_WILDCARD for end in _STEM_LENGTHS)
        if stem != term
        and stem in candidates
        and candidates[stem].toxic < 1.25 * row.toxic
    }
    terms = [term for term in candidates if term not in redundant_stems]
    selected_terms = [
        term
        for term, share in _min_shares_without_cooccurrence(
            sample.filter("label = 1"), terms
        ).items()
        if share > 1 / 5
        or _wilson_lower_bound(share * candidates[term].toxic, candidates[term].clean)
        > min_precision
    ]
    return set(selected_terms[:max_terms])


def _min_shares_without_cooccurrence(
    sample: DataFrame, terms: list[str]
) -> dict[str, float]:
    """Return 1 minus each term's highest co-occurrence rate with an unrelated, more frequent term."""
    lexicon = broadcast(sample.sparkSession, Lexicon.of(terms, max_edits=0))
    matches = sample.select(
        apply_text_udf(partial(_matched_term_ids, lexicon), "array<long>", "text")
    ).toArrow()[0]
    text_idx = pc.list_parent_indices(matches).to_numpy()
    term_ids = pc.list_flatten(matches).to_numpy()
    support = np.bincount(term_ids, minlength=len(terms))
    terms_per_text = np.bincount(text_idx)
    postings = np.split(text_idx[np.argsort(term_ids)], np.cumsum(support))
    rank = np.argsort(np.argsort(-support, kind="stable"))
    offsets = counts_to_offsets(terms_per_text)
    prefixes = np.array([term[: min(_STEM_LENGTHS)] for term in terms])
    shares = {}
    for term_id, term in enumerate(terms):
        posting_idx, positions = expand_counts(terms_per_text[postings[term_id]])
        cooccurrences = np.bincount(
            term_ids[offsets[postings[term_id]][posting_idx] + positions],
            minlength=len(terms),
        )
        is_confounder = (rank < rank[term_id]) & (prefixes != prefixes[term_id])
        shares[term] = (
            1 - cooccurrences[is_confounder].max(initial=0) / support[term_id]
        )
    return shares


def _find_hits(lexicon: Lexicon, texts: pa.Array) -> _Hits:
    words = _normalize_words(texts)
    encoded = words.strings().dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    matched_vocab_ids, term_ids, edits = lexicon.matches(encoded.dictionary)
    match_counts = np.bincount(matched_vocab_ids, minlength=len(encoded.dictionary))
    word_idx, positions = expand_counts(match_counts[vocab_ids])
    match_idx = (np.cumsum(match_counts) - match_counts)[
        vocab_ids[word_idx]
    ] + positions
    return _Hits(
        words,
        word_idx,
        term_ids[match_idx],
        edits[match_idx] > 0,
        _context_factors(words, encoded, word_idx),
    )


def _context_factors(
    words: Words, encoded: pa.DictionaryArray, word_idx: np.ndarray
) -> np.ndarray:
    """Return a multiplier for each given word, based on the `CONTEXT_WORDS` words on either side."""
    text_idx = words.text[word_idx]
    window_start = np.maximum(word_idx - CONTEXT_WORDS, words.first[text_idx])
    window_end = np.minimum(word_idx + CONTEXT_WORDS + 1, words.first[text_idx + 1])

    def count_in_range(
        positions: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(positions, end) - np.searchsorted(positions, start)

    def find_cue_positions(cues: list[str]) -> np.ndarray:
        is_cue = pc.is_in(encoded.dictionary, pa.array(cues, encoded.dictionary.type))
        return np.flatnonzero(
            is_cue.to_numpy(zero_copy_only=False)[encoded.indices.to_numpy()]
        )

    quote_offsets = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord('"'))
    start = words.offsets[text_idx]
    word_start = words.starts[word_idx]
    end = words.offsets[text_idx + 1]
    inside_quotes = (count_in_range(quote_offsets, start, word_start) % 2 == 1) & (
        count_in_range(quote_offsets, word_start, end) > 0
    )
    byte_window = np.maximum(words.starts[window_start] - 1, start), np.minimum(
        words.ends[window_end - 1] + 2, end
    )
    is_quoted = inside_quotes & (count_in_range(quote_offsets, *byte_window) > 0)
    is_reported = (
        count_in_range(find_cue_positions(REPORTING_WORDS), window_start, word_idx) > 0
    )
    is_addressed = (
        count_in_range(find_cue_positions(ADDRESSING_WORDS), window_start, window_end)
        > 0
    )
    factor = np.select(
        [is_quoted, is_addressed], [QUOTED_FACTOR, ADDRESSED_FACTOR], 1.0
    )
    return factor * np.where(is_reported, REPORTED_FACTOR, 1.0)


def _matched_term_ids(lexicon: Broadcast, texts: pa.Array) -> pa.Array:
    """Return the distinct term IDs matched in each text."""
    hits = _find_hits(lexicon.value, texts)
    text_idx, term_keys, _ = _weighted_mentions(hits.words, hits.cells() & ~1)
    return to_list_array(term_keys >> 1, np.bincount(text_idx, minlength=len(texts)))


def _build_features(hits: _Hits, strengths: np.ndarray) -> np.ndarray:
    """Build one feature row per text in `_PRIOR_WEIGHTS` order, using each word's strongest match."""
    lengths = hits.words.counts()
    word_idx, first_hit_idx = np.unique(hits.word, return_index=True)
    word_strengths = np.maximum.reduceat(strengths, first_hit_idx)
    text_idx = hits.words.text[word_idx]
    evidence = np.bincount(text_idx, word_strengths, len(lengths))
    max_strength = np.zeros(len(lengths))
    np.maximum.at(max_strength, text_idx, word_strengths)
    density = np.minimum(np.sqrt(200 * evidence / (lengths + 100)), 2 * max_strength)
    columns = [
        np.log1p(evidence),
        density,
        np.minimum(max_strength, 1),
        np.log1p(lengths / 100),
    ]
    return np.column_stack([np.ones(len(lengths)), *columns])


def _held_out_features(
    shared: Broadcast, texts: pa.Array, labels: pa.Array
) -> pa.Array:
    """Compute leave-one-out features by excluding each training text from the term counts."""
    statistics = shared.value
    hits = _find_hits(statistics.lexicon, texts)
    counts = statistics.counts[hits.term]
    keys = hits.cells()
    hit_labels = labels.to_numpy()[hits.words.text[hits.word]]
    text_idx, term_keys, weights = _weighted_mentions(hits.words, keys)
    mention_keys = np.append(text_idx << 32 | term_keys, -1)
    mention_weights = np.append(weights, 0)
    for is_misspelled in (0, 1):
        lookup_keys = keys & ~1 | is_misspelled
        positions = np.searchsorted(mention_keys[:-1], lookup_keys)
        contribution = mention_weights[positions] * (
            mention_keys[positions] == lookup_keys
        )
        counts[np.arange(len(keys)), is_misspelled, hit_labels] -= contribution
    features = _build_features(hits, statistics.strengths(hits, counts))
    return to_list_array(features.ravel(), np.full(len(texts), features.shape[1]))


def _predict_toxicity(
    shared: Broadcast, weights: np.ndarray, flag_score: float, texts: pa.Array
) -> pa.Array:
    statistics = shared.value
    hits = _find_hits(statistics.lexicon, texts)
    strengths = statistics.strengths(hits, statistics.counts[hits.term])
    logits = (_build_features(hits, strengths) * weights).sum(axis=1)
    scores = np.where(hits.words.counts() > 0, sigmoid(logits), 0)
    text_idx, term_keys, _ = _weighted_mentions(
        hits.words, hits.cells()[strengths > 0] & ~1
    )
    terms = pa.array(statistics.lexicon.terms, pa.string()).take(term_keys >> 1)
    return to_struct_array(
        score=scores,
        predicted=(scores >= flag_score).astype(np.int32),
        toxic_terms=to_list_array(terms, np.bincount(text_idx, minlength=len(texts))),
    )
