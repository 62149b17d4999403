"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's raw score (`merit`) is a linear function of its full-text statistics. The probability
that one document is preferred to another is the sigmoid of the difference in their raw scores, so
the weights minimise the logistic loss on the feature differences of preference pairs. Raw scores
are only defined up to an additive constant, so the threshold is an exact quantile over the corpus.
"""

import string
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.learning import (
    SEED,
    fit_logistic,
    get_consistent_labels,
    sample_by_hash,
)
from riskframe.llm.model_files import read_model, write_model
from riskframe.llm.words import Words, to_list_array, mix64, apply_text_udf
from riskframe.operators.quantiles import exact_quantiles
from riskframe.sources.scratch import stage

MAX_LABELLED = 50_000
PAIRS_PER_DOCUMENT = 4
MAX_PAIRS = MAX_LABELLED * PAIRS_PER_DOCUMENT
PENALTY = 1.0
PASS_SCORE = 0.3

# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:!?",
    "markup": "#*$%&<>{}~^",
    "table_marks": "|\t",
    "line_breaks": "\n",
}

FEATURES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
    "word_length",
    "length",
    "shortness",
    "is_blank",
)

_NON_NEWLINE_BYTES = bytes(byte != ord("\n") for byte in range(256))


def quality_features(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id` and `features` for each row. Null text is treated as empty."""
    features = apply_text_udf(_text_statistics, "array<double>", "text").alias(
        "features"
    )
    return stage(
        docs.select(F.col("doc_id").cast("long"), features), "quality-features"
    )


def pairs_from_labels(
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    pairs_per_doc: int = PAIRS_PER_DOCUMENT,
    seed: int = SEED,
) -> DataFrame:
    """Build `winner`/`loser` id pairs from at most `max_labelled` sampled `doc_id`, `label` rows.

    Each sampled document is paired with `pairs_per_doc` random documents of the opposite class.
    Null and conflicting labels are dropped. Returns no pairs if only one class is present.
    """
    sample = sample_by_hash(get_consistent_labels(labels), max_labelled, seed).toArrow()
    ids = sample["doc_id"].to_numpy()
    is_positive = sample["label"].to_numpy() == 1
    positives = np.repeat(ids[is_positive], pairs_per_doc)
    negatives = np.repeat(ids[~is_positive], pairs_per_doc)
    pairs = {"winner": ids[:0], "loser": ids[:0]}
    if len(positives) and len(negatives):
        rng = np.random.default_rng(seed)
        pairs["winner"] = np.concatenate(
            [positives, rng.choice(positives, len(negatives))]
        )
        pairs["loser"] = np.concatenate(
            [rng.choice(negatives, len(positives)), negatives]
        )
    # A single row of two arrays keeps the query plan much smaller than one row per pair.
    pair_arrays = labels.sparkSession.createDataFrame(
        pa.table({k: [v] for k, v in pairs.items()})
    )
    return pair_arrays.select(F.inline(F.arrays_zip("winner", "loser")))


@dataclass(frozen=True)
class QualityRanker:
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        pairs: DataFrame,
        max_pairs: int = MAX_PAIRS,
        penalty: float = PENALTY,
    ) -> "QualityRanker":
        """Fit on a sample of at most `max_pairs` pairs of `winner` and `loser` ids.

        Pairs with a null or unknown id are dropped; if none remain, all weights are 0.
        Rows with the same id are deduplicated by keeping the smallest feature vector.
        """
        pairs = stage(
            sample_by_hash(pairs.select("winner", "loser").dropna(), max_pairs), "pairs"
        )
        training_ids = pairs.select(
            F.explode(F.array("winner", "loser")).alias("doc_id")
        ).distinct()
        training = features.join(F.broadcast(training_ids), "doc_id", "semi").groupBy(
            "doc_id"
        )
        training = (
            training.agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        ids = training["doc_id"].to_numpy()
        values = (
            training["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        id_pairs = np.column_stack(
            [column.to_numpy() for column in pairs.toArrow().columns]
        )
        winners, losers = np.searchsorted(
            ids, id_pairs[np.isin(id_pairs, ids).all(axis=1)]
        ).T
        feature_std = np.maximum(values.std(axis=0), 0.01) if len(ids) else 1
        differences = (values[winners] - values[losers]) / feature_std
        weights = fit_logistic(
            differences, np.ones(len(winners)), penalty, np.zeros(len(FEATURES))
        )
        return cls(dict(zip(FEATURES, (weights / feature_std).tolist(), strict=True)))

    def merit(self) -> Column:
        return sum(
            F.col("features")[i] * self.weights[name] for i, name in enumerate(FEATURES)
        )

    def classify(
        self, features: DataFrame, reject_share: float, pass_score: float = PASS_SCORE
    ) -> DataFrame:
        """Return `doc_id`, `merit`, `score` and `predicted` for each row of `quality_features`.

        The lowest `reject_share` of rows by `merit` are rejected; ties at the threshold pass.
        `score` is the sigmoid of `merit`, shifted so that the threshold maps to `pass_score`, and
        `predicted` is 1 at or above that score. Null and blank texts score 0. Duplicate rows are
        counted separately. Empty input gives empty output.
        """
        fraction = Fraction(reject_share).limit_denominator(100_000)
        quantiles = exact_quantiles(features, {"merit": self.merit()}, [fraction])[
            "merit"
        ]
        threshold = quantiles.interpolated(fraction)
        inverse_odds = F.exp(F.lit(threshold or 0.0) - F.col("merit"))
        probability = pass_score / (pass_score + (1 - pass_score) * inverse_odds)
        is_blank = F.col("features")[FEATURES.index("is_blank")] == 1
        scored = features.withColumn("merit", self.merit())
        score = F.when(is_blank, 0.0).otherwise(probability)
        scored = scored.select("doc_id", "merit", score.alias("score"))
        return scored.withColumn(
            "predicted", (F.col("score") >= pass_score).cast("int")
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted ranker and the rejection rate to apply to any corpus."""

    ranker: QualityRanker
    reject_share: float

    @classmethod
    def fit(
        cls, features: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
    ) -> "QualityModel":
        """Fit the weights on at most `max_labelled` labels and the rejection rate on all labels."""
        pairs = pairs_from_labels(labels, max_labelled)
        ranker = QualityRanker.fit(features, pairs, max_labelled * PAIRS_PER_DOCUMENT)
        reject_share = (
            get_consistent_labels(labels).select(F.avg(1 - F.col("label"))).first()[0]
        )
        return cls(ranker, reject_share or 0.0)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        fields = read_model(spark, path, "quality")
        return cls(QualityRanker(fields["weights"]), fields["reject_share"])

    def save(self, spark: SparkSession, path: str) -> None:
        weights = self.ranker.weights
        write_model(
            spark, path, "quality", weights=weights, reject_share=self.reject_share
        )

    def classify(self, features: DataFrame) -> DataFrame:
        """Run `QualityRanker.classify`, computing the threshold from the input's own raw scores."""
        return self.ranker.classify(features, self.reject_share)


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Train on `doc_id` and `label` (1 is good), then classify at the labels' rejection rate.

    The weights are fitted on at most `max_labelled` documents. The rejection rate uses all labels,
    and its quantile uses all documents. Unless both classes are present, all non-blank texts pass.
    """
    features = quality_features(docs)
    return QualityModel.fit(features, labels, max_labelled).classify(features)


def _repeated_share(tokens: Words, hashes: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's words or lines whose hash appears earlier in that text."""
    index_bits = np.uint64(len(tokens.first).bit_length())
    keys = np.sort(mix64(hashes) << index_bits | tokens.text.astype(np.uint64))
    duplicate_doc_idx = keys[1:][keys[1:] == keys[:-1]] & (
        (np.uint64(1) << index_bits) - np.uint64(1)
    )
    counts = tokens.counts()
    return np.bincount(
        duplicate_doc_idx.astype(np.intp), minlength=len(counts)
    ) / np.maximum(counts, 1)


def _text_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    lines = Words.of(texts, _NON_NEWLINE_BYTES)
    hashes = words.hashes()
    word_counts = words.counts()
    byte_lengths = np.maximum(np.diff(words.offsets), 1)
    features = {}
    for name, chars in _BYTE_CLASSES.items():
        in_class = words.data.translate(
            bytes(chr(byte) in chars for byte in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(in_class, bool))
        features[name] = np.sqrt(
            np.diff(np.searchsorted(positions, words.offsets)) / byte_lengths
        )
    features["repeated_words"] = _repeated_share(words, hashes)
    features["repeated_phrases"] = _repeated_share(words, words.grams(hashes, 3))
    features["repeated_lines"] = _repeated_share(lines, lines.hashes())
    features["word_length"] = np.log(
        np.minimum(byte_lengths / np.maximum(word_counts, 1), 30)
    )
    features["length"] = np.log1p(word_counts)
    features["shortness"] = 1 / np.sqrt(word_counts + 1)
    features["is_blank"] = word_counts == 0
    values = np.column_stack([features[name] for name in FEATURES]).ravel()
    return to_list_array(values, np.full(len(texts), len(FEATURES)))
