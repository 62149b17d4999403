"""Test batch tokenization and hashing against a word-by-word reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import words as batches
from riskframe.llm.words import Words
from tests.llm.corpus import split_words

TEXTS = st.lists(st.none() | st.text("aaaaab\0é𝒳 \n", max_size=60), max_size=6)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 4))
def test_word_and_ngram_hashes_match_only_for_equal_values(texts, ngram_size):
    tokens = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert tokens.counts().tolist() == [*map(len, expected)]
    assert tokens.strings().to_pylist() == [
        word for words in expected for word in words
    ]
    ngrams = [
        tuple(words[i : i + ngram_size])
        for words in expected
        for i in range(len(words))
    ]
    hashes = tokens.grams(tokens.hashes(), ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_span_of_all_words_covers_trimmed_text(texts):
    tokens = Words.of(pa.array(texts, pa.string()))
    for text, spans in zip(
        texts, tokens.spans(np.ones(len(tokens), bool)).to_pylist(), strict=True
    ):
        matches = re.finditer(rb"(?s)\S(.*\S)?", (text or "").encode())
        assert [(span["start"], span["end"]) for span in spans] == [
            match.span() for match in matches
        ]


def test_chunks_cover_all_texts_without_splitting_them(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 4)
    texts = ["ab", None, "cd", "a long one", "", "e"]
    chunks = [texts[row_slice] for row_slice in batches.iter_chunks(pa.array(texts))]
    assert chunks == [["ab", None, "cd"], ["a long one"], ["", "e"]]
