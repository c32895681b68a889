"""String probabilities under a unigram subword model, marginalized over all segmentations.

A lattice has a node at each byte boundary and an edge for each matching piece. The lattices of many
strings are packed into flat arrays, and the forward and backward passes are vectorized across them,
advancing one byte at a time.

A *junction* is a node that no edge spans, so every segmentation passes through it. The segments
between junctions are therefore independent and are processed together, even within one long string.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from habitlens.llm.ragged import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    find_run_offsets,
    unpack_sequences,
)

# Flattens the head of the Zipf distribution used to convert ranks to probabilities.
_RANK_SHIFT = 10
_END_SENTINEL = 256


def read_piece_scores(model_file: str) -> dict[bytes, float]:
    """Load the pieces and log weights of a SentencePiece model; a space marks the start of a word.

    Unigram model scores are already log probabilities. BPE models store each piece's negated rank
    instead, which is converted to a weight using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = list(range(model.get_piece_size()))
    ids = np.flatnonzero(
        ~np.any([check(ids) for check in reserved_checks], axis=0)
    ).tolist()
    scores = np.array(model.get_score(ids))
    if (scores == np.round(scores)).all():
        scores = -np.log(np.clip(-scores, 0, len(ids)) + _RANK_SHIFT)
    encoded_pieces = [
        piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)
    ]
    return dict(zip(encoded_pieces, scores.tolist()))


def add_byte_fallback(scores: Mapping[bytes, float]) -> tuple[list[bytes], np.ndarray]:
    """Add missing bytes at the minimum score; return pieces and normalized log probabilities."""
    min_score = min(scores.values(), default=0.0)
    vocab = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
    log_weights = np.array(list(vocab.values()))
    return list(vocab), log_weights - np.logaddexp.reduce(log_weights)


class PieceTrie:
    """Byte trie that finds all piece occurrences, vectorized over start positions."""

    def __init__(self, pieces: Sequence[bytes]):
        states = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                states.setdefault(piece[:length], len(states))
        transitions = [
            states[prefix[:-1]] << 9 | prefix[-1] for prefix in states if prefix
        ]
        self.steps = pd.Index(transitions)
        self.piece_at = np.full(len(states), -1, np.int32)
        self.piece_at[[states[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Return the start offsets, end offsets and piece IDs of all matches.

        ``symbols`` holds byte values, with each string terminated by a non-byte sentinel.
        """
        starts = ends = np.arange(len(symbols))
        states = np.zeros(len(symbols), np.int64)
        results = []
        while len(starts):
            states = self.steps.get_indexer(states << 9 | symbols[ends]) + 1
            active = np.flatnonzero(states)
            starts = starts[active]
            ends = ends[active] + 1
            states = states[active]
            terminal = np.flatnonzero(self.piece_at[states] >= 0)
            results.append(
                (starts[terminal], ends[terminal], self.piece_at[states[terminal]])
            )
        return [np.concatenate(arrays) for arrays in zip(*results)]


class Lattice:
    """Segmentation lattice for one or more strings. The trie must contain all single bytes."""

    def __init__(self, strings: pa.Array, trie: PieceTrie):
        byte_values, lengths = unpack_sequences(strings, np.uint8)
        offsets = lengths_to_offsets(lengths + 1)
        self.node_count = n_nodes = offsets[-1]
        symbols = np.full(n_nodes, _END_SENTINEL, np.int16)
        symbols[concat_ranges(offsets[:-1], lengths)] = byte_values
        starts, ends, piece_ids = trie.matches(symbols)

        n_opened, n_closed = (
            np.bincount(positions, minlength=n_nodes)
            for positions in (starts + 1, ends)
        )
        is_junction = np.cumsum(n_opened - n_closed) == 0
        self.junctions = np.flatnonzero(is_junction)
        self.owners = lengths_to_sequence_ids(lengths + 1)[self.junctions]
        depth = ends - np.maximum.accumulate(np.arange(n_nodes) * is_junction)[starts]
        # Use node 0, which has no incoming edges, as the source node of every segment.
        starts = np.where(is_junction[starts], 0, starts)

        # Sort edges by the depth of their end node within its segment, then by end node.
        order = np.argsort(depth * n_nodes + ends)
        self.starts = starts[order]
        self.ends = ends[order]
        self.pieces = piece_ids[order]
        self.arrivals = find_run_offsets(self.ends)
        self.levels = find_run_offsets(depth[order[self.arrivals[:-1]]])

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each string's probability, summed over its segmentations."""
        log_alpha = self._forward(log_probs[self.pieces])
        return np.bincount(self.owners, log_alpha[self.junctions])

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the strings by ``frequencies``."""
        edge_log_probs = log_probs[self.pieces]
        log_alpha = self._forward(edge_log_probs)
        edge_counts = np.exp(
            log_alpha[self.starts] + edge_log_probs - log_alpha[self.ends]
        )
        node_counts = np.zeros(self.node_count)
        node_counts[self.junctions] = frequencies[self.owners]
        for high, low in pairwise(self.arrivals[self.levels[::-1]]):
            edge_counts[low:high] *= node_counts[self.ends[low:high]]
            node_counts[self.starts[low:high]] += edge_counts[low:high]
        return np.bincount(self.pieces, edge_counts, len(log_probs))

    def _forward(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability, measured from the preceding junction."""
        log_alpha = np.zeros(self.node_count)
        for level_start, level_end in pairwise(self.levels):
            edge_offsets = self.arrivals[level_start:level_end]
            edges = slice(edge_offsets[0], self.arrivals[level_end])
            path_log_probs = log_alpha[self.starts[edges]] + edge_log_probs[edges]
            log_alpha[self.ends[edge_offsets]] = np.logaddexp.reduceat(
                path_log_probs, edge_offsets - edges.start
            )
        return log_alpha
