"""Fuzzy matching of words against a lexicon within a bounded edit distance.

The terms are stored in a trie. Each word has a bit-parallel Levenshtein automaton (Wu and Manber,
1992): bit i at level e is set if the current trie prefix is within e edits of the word's first i
characters. A batch of automata traverses the trie together, and each prunes a branch as soon as it
has no active states, so the cost is nearly independent of the lexicon size.

An edit is an insertion, deletion, substitution or adjacent transposition (Schulz and Mihov, 2002).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.words import expand_counts

STEM_WILDCARD = "*"
MAX_TERM_LENGTH = 24
MAX_EDIT_DISTANCE = 3

# Allow one edit per this many letters, since fuzzy matches on short terms cause false positives.
_LETTERS_PER_EDIT = 4
_WORDS_PER_TRAVERSAL = 2048


@dataclass(frozen=True)
class Lexicon:
    """A trie stored in breadth-first order, so that each node's children are contiguous."""

    terms: list[str]
    max_edits: int
    alphabet: np.ndarray
    letter: np.ndarray
    first_child: np.ndarray
    children: np.ndarray
    word_at: np.ndarray  # per node: index of the whole-word term that ends there, or -1
    stem_at: np.ndarray

    @classmethod
    def of(cls, terms: Sequence[str], max_edits: int = 1) -> "Lexicon":
        """Build a lexicon. A term ending in `*` is a stem and matches words by exact prefix."""
        literals = [term.removesuffix(STEM_WILDCARD) for term in terms]
        if not all(0 < len(literal) <= MAX_TERM_LENGTH for literal in literals):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} letters")
        if not 0 <= max_edits <= MAX_EDIT_DISTANCE:
            raise ValueError(f"max_edits must be from 0 to {MAX_EDIT_DISTANCE}")
        prefixes = {
            literal[:end] for literal in literals for end in range(len(literal) + 1)
        }
        prefixes = sorted(prefixes | {""}, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.intp)
        children = np.bincount(parents, minlength=len(prefixes))
        last_letters = [0, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        alphabet, letter = np.unique(last_letters, return_inverse=True)
        word_at, stem_at = np.full((2, len(prefixes)), -1)
        for term_idx, (term, literal) in enumerate(zip(terms, literals, strict=True)):
            (word_at if term == literal else stem_at)[node_ids[literal]] = term_idx
        first_child = 1 + np.cumsum(children) - children
        return cls(
            [*terms],
            max_edits,
            alphabet,
            letter,
            first_child,
            children,
            word_at,
            stem_at,
        )

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return a 3 x n array of word index, term index and edit distance, sorted by word index."""
        results = [np.zeros((3, 0), np.intp)]
        for offset in range(0, len(words), _WORDS_PER_TRAVERSAL):
            for word_idx, term_idx, edits in self._walk(
                words[offset : offset + _WORDS_PER_TRAVERSAL]
            ):
                results.append(np.stack([word_idx + offset, term_idx, edits]))
        results = np.hstack(results)
        return results[:, np.argsort(results[0], kind="stable")]

    def _places(self, words: pa.Array, width: int) -> np.ndarray:
        """Return a bitmask of each alphabet letter's positions in each word, starting at bit 1."""
        padded_words = words.to_numpy(zero_copy_only=False).astype(f"U{width}")
        code_points = padded_words.view(np.uint32).reshape(len(words), width)
        letter_lookup = np.zeros(self.alphabet[-1] + 2, np.intp)
        letter_lookup[self.alphabet] = np.arange(len(self.alphabet))
        position_masks = np.zeros((len(words), len(self.alphabet)), np.int32)
        for position, letters in enumerate(
            letter_lookup.take(code_points.T, mode="clip")
        ):
            position_masks[np.arange(len(words)), letters] |= 2 << position
        return position_masks

    def _walk(self, words: pa.Array):
        # One character beyond the longest possible match is enough to reject a longer word.
        lengths = np.minimum(
            pc.utf8_length(words).to_numpy(), MAX_TERM_LENGTH + MAX_EDIT_DISTANCE + 1
        )
        position_masks = self._places(words, max(int(lengths.max()), 1))
        accept_bits = (1 << lengths).astype(np.int32)
        word_idx, node = np.arange(len(words)), np.zeros(len(words), np.intp)
        states = [
            ((2 << edits) - 1) & (2 * accept_bits - 1)
            for edits in range(self.max_edits + 1)
        ]
        transpositions = [np.zeros_like(accept_bits)] * self.max_edits
        depth = 0
        while len(word_idx):
            depth += 1
            parent_idx, child_offset = expand_counts(self.children[node])
            word_idx, node = (
                word_idx[parent_idx],
                self.first_child[node][parent_idx] + child_offset,
            )
            match_mask = position_masks[word_idx, self.letter[node]]
            prev_states, states = [state[parent_idx] for state in states], []
            for edits, state in enumerate(prev_states):
                state = (state << 1) & match_mask
                if edits:
                    # Insertion, substitution or deletion in the trie prefix, relative to the word.
                    state |= (
                        prev_states[edits - 1]
                        | (prev_states[edits - 1] | states[-1]) << 1
                    )
                    state |= transpositions[edits - 1][parent_idx] & match_mask << 1
                states.append(state)
            active = np.flatnonzero(states[-1])
            word_idx, node = word_idx[active], node[active]
            # A transposition starts when the trie letter matches the word one position ahead.
            transpositions = [
                state[active] << 2 & match_mask[active] for state in prev_states[:-1]
            ]
            states = [
                state[active] & (2 * accept_bits[word_idx] - 1) for state in states
            ]
            edits = sum((state & accept_bits[word_idx]) == 0 for state in states)
            allowed_edits = min(self.max_edits, depth // _LETTERS_PER_EDIT)
            is_word = (self.word_at[node] >= 0) & (edits <= allowed_edits)
            yield word_idx[is_word], self.word_at[node[is_word]], edits[is_word]
            is_stem = (self.stem_at[node] >= 0) & (states[0] != 0)
            yield word_idx[is_stem], self.stem_at[node[is_stem]], np.zeros(
                is_stem.sum(), np.intp
            )
