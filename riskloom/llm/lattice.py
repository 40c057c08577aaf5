"""Segmentation lattice for a batch of pre-tokens, built on a trie of their common prefixes.

Each trie node represents a prefix, and each lattice edge a piece that ends at that node. Dynamic programming traverses
the trie level by level, so a prefix is scored once regardless of how many pre-tokens share it. Pre-tokens longer than
the maximum trie depth do not benefit from prefix sharing and are processed individually with the same recurrences.
"""

from array import array
from collections.abc import Iterator
from math import exp, inf, log1p
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from riskloom.llm.batches import lengths_to_offsets, flatten_code_points, concat_ranges
from riskloom.llm.vocabulary import Vocabulary

# Each level costs a round of array operations, however few pre-tokens reach it. Neither setting affects results.
TRIE_DEPTH = 256
CHARACTERS_AT_ONCE = 2**14
_SYMBOL_BITS = 21


class PieceMatcher:
    """An Aho-Corasick automaton whose state identifies the pieces that end at the last character read."""

    def __init__(self, vocabulary: Vocabulary):
        piece_ids = vocabulary.ids
        prefixes = sorted(
            {piece[:length] for piece in piece_ids for length in range(len(piece) + 1)}
        )
        state_ids = {prefix: state_id for state_id, prefix in enumerate(prefixes)}
        suffix_lists = [
            [prefix[start:] for start in range(len(prefix))] for prefix in prefixes
        ]
        self.moves = pd.Index(
            [
                state_ids[prefix[:-1]] << _SYMBOL_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self.fallback = np.array(
            [
                next((state_ids[s] for s in suffixes[1:] if s in state_ids), 0)
                for suffixes in suffix_lists
            ]
        )
        # A single character always forms an edge, falling back to the unknown piece if it is out of vocabulary.
        state_matches = [
            [(piece_ids.get(prefix[-1:], vocabulary.unknown_id), 1)]
            + [
                (piece_ids[suffix], len(suffix))
                for suffix in suffixes[:-1]
                if suffix in piece_ids
            ]
            for prefix, suffixes in zip(prefixes, suffix_lists)
        ]
        self.n_endings = np.array([len(matches) for matches in state_matches])
        self.first_ending = lengths_to_offsets(self.n_endings)
        self.piece, self.length = np.array(
            [match for matches in state_matches for match in matches], np.int32
        ).T.copy()
        self.unknown_id = vocabulary.unknown_id

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            targets = self.moves.get_indexer(states << _SYMBOL_BITS | symbols) + 1
            next_states[pending] = targets
            retry = (targets == 0) & (states != 0)
            pending = pending[retry]
            states = self.fallback[states[retry]]
            symbols = symbols[retry]
        return next_states

    def endings(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index into `states`, length, id and token count of each piece that ends in one of the states."""
        counts = self.n_endings[states]
        match_idx = concat_ranges(self.first_ending[states], counts)
        state_idx = np.repeat(np.arange(len(states), dtype=np.int32), counts)
        piece = self.piece[match_idx]
        # The largest code points that take one, two and three bytes in UTF-8.
        n_bytes = 1 + np.searchsorted([0x7F, 0x7FF, 0xFFFF], symbols).astype(np.int8)
        return (
            state_idx,
            self.length[match_idx],
            piece,
            np.where(piece == self.unknown_id, n_bytes[state_idx], 1),
        )


class _TrieLevel(NamedTuple):
    """The nodes at one depth, and their incoming edges grouped by node."""

    nodes: slice
    first_edge: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    tokens: np.ndarray


class Lattice:
    """The trie of `words` with an edge for every piece that occurs in them. Node 0 is the root."""

    def __init__(self, words: pa.Array, matcher: PieceMatcher):
        symbols, offsets = flatten_code_points(words)
        lengths = np.diff(offsets)
        self.size = 1
        self.depths = []
        self.terminal = np.zeros(len(words), np.int64)
        long_words = np.flatnonzero(lengths > TRIE_DEPTH)
        self.runs = {
            i: _ChunkedLattice(symbols[offsets[i] : offsets[i + 1]], matcher)
            for i in long_words
        }
        active = np.flatnonzero((lengths > 0) & (lengths <= TRIE_DEPTH))
        node_idx = np.zeros(len(active), np.int64)
        states = np.zeros(1, np.int64)
        # Row i holds node i of the current level followed by its ancestors, up to the maximum piece length.
        ancestors = np.zeros((1, matcher.length.max()), np.int32)
        while len(active):
            node_idx, transitions = pd.factorize(
                node_idx << _SYMBOL_BITS | symbols[offsets[active] + len(self.depths)]
            )
            parents, node_symbols = np.divmod(transitions, 1 << _SYMBOL_BITS)
            states = matcher.advance(states[parents], node_symbols)
            ancestors = ancestors[parents]
            self.depths.append(self._edges(matcher, states, node_symbols, ancestors))
            ancestors = np.column_stack(
                [
                    np.arange(len(transitions), dtype=np.int32) + self.size,
                    ancestors[:, :-1],
                ]
            )
            self.terminal[active] = self.size + node_idx
            self.size += len(transitions)
            has_next = lengths[active] > len(self.depths)
            active = active[has_next]
            node_idx = node_idx[has_next]

    def _edges(
        self,
        matcher: PieceMatcher,
        states: np.ndarray,
        symbols: np.ndarray,
        ancestors: np.ndarray,
    ) -> _TrieLevel:
        node_idx, length, piece, n_tokens = matcher.endings(states, symbols)
        return _TrieLevel(
            nodes=slice(self.size, self.size + len(states)),
            first_edge=lengths_to_offsets(matcher.n_endings[states])[:-1],
            source=ancestors[node_idx, length - 1],
            target=self.size + node_idx,
            piece=piece,
            tokens=n_tokens,
        )

    def token_counts(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Count the tokens in each word's most likely (Viterbi) segmentation, breaking ties by fewest tokens."""
        best_scores = np.zeros(self.size)
        counts = np.zeros(self.size, np.int64)
        for level in self.depths:
            scores = best_scores[level.source] + log_probabilities[level.piece]
            best_scores[level.nodes] = np.maximum.reduceat(scores, level.first_edge)
            candidates = np.where(
                scores == best_scores[level.target],
                counts[level.source] + level.tokens,
                2**62,
            )
            counts[level.nodes] = np.minimum.reduceat(candidates, level.first_edge)
        return self._by_word(
            counts,
            [lattice.token_count(log_probabilities) for lattice in self.runs.values()],
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        long_word_scores = [
            lattice.forward(log_probabilities)[-1] for lattice in self.runs.values()
        ]
        return self._by_word(self._forward(log_probabilities), long_word_scores)

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each word's segmentations by their probability."""
        forward = self._forward(log_probabilities)
        node_counts = np.bincount(self.terminal, word_counts, self.size)
        piece_counts = np.zeros(len(log_probabilities))
        for level in reversed(self.depths):
            edge_probabilities = np.exp(
                forward[level.source]
                + log_probabilities[level.piece]
                - forward[level.target]
            )
            edge_counts = node_counts[level.target] * edge_probabilities
            np.add.at(node_counts, level.source, edge_counts)
            np.add.at(piece_counts, level.piece, edge_counts)
        return piece_counts + sum(
            word_counts[i] * lattice.expected_uses(log_probabilities)
            for i, lattice in self.runs.items()
        )

    def _by_word(self, node_values: np.ndarray, long_word_values: list) -> np.ndarray:
        values = node_values[self.terminal]
        values[list(self.runs)] = long_word_values
        return values

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self.size)
        for level in self.depths:
            scores = forward[level.source] + log_probabilities[level.piece]
            forward[level.nodes] = np.logaddexp.reduceat(scores, level.first_edge)
        return forward


class _ChunkedLattice:
    """The lattice of one long pre-token. Node i represents its first i characters; edges are generated in chunks."""

    def __init__(self, symbols: np.ndarray, matcher: PieceMatcher):
        self.symbols, self.finder = symbols, matcher

    def token_count(self, log_probabilities: np.ndarray) -> int:
        best_scores = self._unreached()
        counts = array("q", [0]) * (len(self.symbols) + 1)
        for source, target, _, score, n_tokens in self._edges(log_probabilities):
            score = best_scores[source] + score
            n_tokens = counts[source] + n_tokens
            if score > best_scores[target] or (
                score == best_scores[target] and n_tokens < counts[target]
            ):
                best_scores[target], counts[target] = score, n_tokens
        return counts[-1]

    def forward(self, log_probabilities: np.ndarray) -> array:
        forward = self._unreached()
        for source, target, _, score, _ in self._edges(log_probabilities):
            score = forward[source] + score
            acc = forward[target]
            forward[target] = max(score, acc) + log1p(exp(-abs(score - acc)))
        return forward

    def expected_uses(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = self.forward(log_probabilities)
        piece_counts = array("d", [0]) * len(log_probabilities)
        node_counts = array("d", [0]) * len(self.symbols) + array("d", [1])
        for source, target, piece, score, _ in self._edges(log_probabilities, step=-1):
            edge_count = node_counts[target] * exp(
                forward[source] + score - forward[target]
            )
            node_counts[source] += edge_count
            piece_counts[piece] += edge_count
        return np.asarray(piece_counts)

    def _unreached(self) -> array:
        return array("d", [0]) + array("d", [-inf]) * len(self.symbols)

    def _edges(self, log_probabilities: np.ndarray, step: int = 1) -> Iterator[tuple]:
        """Yield (source, target, piece, score, token count) by ascending target, or descending if `step` is -1."""
        for start in range(0, len(self.symbols), CHARACTERS_AT_ONCE)[::step]:
            positions = np.arange(
                start, min(start + CHARACTERS_AT_ONCE, len(self.symbols))
            )
            # The state depends on at most one maximum piece length of input, so all positions can advance in parallel.
            states = np.zeros(len(positions), np.int64)
            for lag in reversed(range(self.finder.length.max())):
                in_bounds = positions >= lag
                states[in_bounds] = self.finder.advance(
                    states[in_bounds], self.symbols[positions[in_bounds] - lag]
                )
            state_idx, length, piece, n_tokens = self.finder.endings(
                states, self.symbols[positions]
            )
            edges = (
                positions[state_idx] + 1 - length,
                positions[state_idx] + 1,
                piece,
                log_probabilities[piece],
                n_tokens,
            )
            yield from zip(*(values[::step].tolist() for values in edges))
