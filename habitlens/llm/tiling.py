"""Greedy string tiling of two token sequences using running Karp-Rabin matching."""

from typing import NamedTuple

import numpy as np

from habitlens.llm.ragged import GOLDEN_RATIO_64, lengths_to_offsets

_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start offset in each sequence."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """Tokens with a mask of tiled positions, and prefix sums for hashing any window in O(1)."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), GOLDEN_RATIO_64)),
            out=self.sums[1:],
        )
        self.shifts = np.cumprod(np.full(len(tokens), _HASH_BASE_INVERSE))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and start offsets of the windows that contain no marked token."""
        cumulative_marked = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        return (self.sums[starts + length] - self.sums[starts]) * self.shifts[
            starts
        ], starts

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        Existing tiles are at least as long as the window, so checking its endpoints is enough.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def find_greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked tokens, down to ``min_match`` tokens.

    Tokens are 64-bit hashes. Ties are broken by the earliest start in the item, then by the
    earliest start in the document. Tiles never overlap.
    """
    item_seq = _TokenSequence(item)
    doc_seq = _TokenSequence(doc)
    tiles, length = [], min(len(item), len(doc))
    while (
        length := _find_longest_match_length(item_seq, doc_seq, min_match, length)
    ) >= min_match:
        tiles += _mark_tiles(item_seq, doc_seq, length)
        length -= 1
    return tiles


def _find_longest_match_length(
    item: _TokenSequence, doc: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the longest match length; return ``min_length - 1`` if nothing matches."""
    low = min_length - 1
    high = min(max_length, int((~item.marked).sum()))
    while low < high:
        mid = (low + high + 1) // 2
        if np.isin(item.free_windows(mid)[0], doc.free_windows(mid)[0]).any():
            low = mid
        else:
            high = mid - 1
    return low


def _mark_tiles(item: _TokenSequence, doc: _TokenSequence, length: int) -> list[Tile]:
    item_hashes, item_starts = item.free_windows(length)
    doc_hashes, doc_starts = doc.free_windows(length)
    doc_starts_by_hash: dict[int, list[int]] = {}
    for i in np.flatnonzero(np.isin(doc_hashes, item_hashes))[::-1]:
        doc_starts_by_hash.setdefault(int(doc_hashes[i]), []).append(int(doc_starts[i]))

    tiles = []
    for window_hash, item_start in zip(item_hashes.tolist(), item_starts.tolist()):
        candidates = doc_starts_by_hash.get(window_hash, [])
        while candidates and item.is_free(item_start, length):
            doc_start = candidates.pop()
            item_span = slice(item_start, item_start + length)
            doc_span = slice(doc_start, doc_start + length)
            if (
                doc.is_free(doc_start, length)
                and (item.tokens[item_span] == doc.tokens[doc_span]).all()
            ):
                item.marked[item_span] = doc.marked[doc_span] = True
                tiles.append(Tile(item_start, doc_start, length))
    return tiles
