"""Per-text token counts for a byte-pair encoding (BPE) tokenizer with an end-of-word suffix.

All pre-tokens in a block are stored in one ragged array. Each iteration merges the lowest-ranked
pair of every pre-token, so a block takes as many array passes as its longest sequence needs merges.
Pre-tokens are first split between bytes that no merge can join, which preserves the counts and
keeps sequences short in scripts without spaces. No shuffle is needed and token ids are not stored.
"""

import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from habitlens.errors import InvalidInput
from habitlens.llm.blocks import Words, map_texts
from habitlens.llm.ragged import lengths_to_offsets, unpack_sequences

_NO_MERGE = np.iinfo(np.int32).max

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Printable Latin and Cyrillic. These characters are already NFC-normalized, and their case and
# category are the same in all Unicode versions.
_PLAIN_WORD_PATTERN = r"^[\x21-\x7E\x{A1}-\x{24F}\x{400}-\x{45F}]*$"


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library without added tokens or truncation.

    A special token that appears in the text counts as one token. Null, empty and blank texts have
    zero tokens; long texts are counted in full. Rows are processed independently, so ids and
    duplicates have no effect and empty input gives empty output. An existing ``n_tokens`` column
    is overwritten.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    return docs.withColumn("n_tokens", map_texts(counter.count, pa.int64(), text))


class MergeTable:
    """The ranked merge rules of a byte-level BPE vocabulary."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ):
        alphabet = _build_byte_alphabet()
        self.inner = np.array([vocabulary[char] for char in alphabet], np.int32)
        self.final = np.array(
            [vocabulary[char + end_of_word_suffix] for char in alphabet], np.int32
        )
        self.width = np.int64(max(vocabulary.values()) + 1)
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, self.merged = np.array(ids, np.int32).reshape(-1, 3).T.copy()
        self.pairs = pd.Index(left * self.width + right)
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self.joinable = np.zeros((256, 256), bool)
        for a, b in merges:
            self.joinable[char_to_byte[a[-1]], char_to_byte[b[0]]] = True

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of symbols in each non-empty pre-token after applying all merges."""
        byte_values, lengths = unpack_sequences(pre_tokens, np.uint8)
        last_indices = np.cumsum(lengths) - 1
        symbols = self.inner[byte_values]
        symbols[last_indices] = self.final[byte_values[last_indices]]
        is_last = ~self.joinable[byte_values, np.roll(byte_values, -1)]
        is_last[last_indices] = True
        pre_token_indices = np.searchsorted(last_indices, np.flatnonzero(is_last))
        return np.bincount(
            pre_token_indices, self._survivors(symbols, is_last), len(lengths)
        )

    def _survivors(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Merge all sequences in lockstep, dropping finished ones, and return their final lengths."""
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        changed = ~is_last
        counts = np.diff(np.flatnonzero(is_last), prepend=-1)
        active = np.arange(len(counts))
        while len(active):
            stale = np.flatnonzero(changed & ~is_last)
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
            lengths = counts[active]
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[positions] = self.merged[ranks[positions]]
            is_last[positions], ranks[positions], keep_mask[positions + 1] = (
                is_last[positions + 1],
                _NO_MERGE,
                False,
            )
            changed = np.zeros(len(symbols), bool)
            changed[positions] = changed[positions - 1] = True

            active = active[can_merge]
            counts[active] = np.add.reduceat(keep_mask, starts)[can_merge]
            keep_indices = np.flatnonzero(keep_mask)
            symbols, ranks, is_last, changed = (
                a[keep_indices] for a in (symbols, ranks, is_last, changed)
            )
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.get_indexer(left * self.width + right)
        return np.where(indices < 0, _NO_MERGE, indices)


class TokenCounter:
    """Token counter built from the JSON config of a lowercasing, whitespace-dropping tokenizer."""

    def __init__(self, description: str):
        config = json.loads(description)
        model = config["model"]
        normalizers = (config["normalizer"] or {}).get("normalizers")
        if normalizers != _NORMALIZERS or not model.get("end_of_word_suffix"):
            raise InvalidInput(
                "the tokenizer must be a lower-casing byte-pair one with word ends"
            )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(model["vocab"], merges, model["end_of_word_suffix"])
        tokenizer = Tokenizer.from_str(description)
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer[0]
        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.piece_or_line_end = regex.compile(f"\n|{pattern}")
        self.specials = [token["content"] for token in config["added_tokens"]]
        self.special = regex.compile(
            "|".join(map(regex.escape, self.specials)) or "(?!)"
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text. Tokens never span whitespace, so words are counted independently."""
        words = Words.of(texts)
        is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
        for special_token in self.specials:
            is_plain = pc.and_not(
                is_plain, pc.match_substring(words.distinct, special_token)
            )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        tokens_per_word = np.zeros(len(is_plain))
        tokens_per_word[is_plain] = self._count_plain(words.distinct.filter(is_plain))
        tokens_per_word[~is_plain] = self._count_any(words.distinct.filter(~is_plain))
        return words.total(tokens_per_word).astype(np.int64)

    def _count_plain(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word, pre-tokenizing the newline-joined words in a single regex pass."""
        lines = "\n".join(words.to_numpy(zero_copy_only=False)).lower()
        pre_tokens = pa.array(self.piece_or_line_end.findall(lines), pa.string())
        is_newline = pc.equal(pre_tokens, "\n").to_numpy(zero_copy_only=False)
        return self._merge(
            pre_tokens.filter(~is_newline),
            np.cumsum(is_newline)[~is_newline],
            len(words),
        )

    def _count_any(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word, pre-tokenizing each with the Unicode tables of ``tokenizers``."""
        pre_tokens = []
        word_indices = []
        special_counts = np.zeros(len(words))
        for i, word in enumerate(words.to_pylist()):
            parts = self.special.split(word)
            special_counts[i] = len(parts) - 1
            for part in parts:
                for pre_token, _ in self.splitter.pre_tokenize_str(
                    self.normalizer.normalize_str(part)
                ):
                    pre_tokens.append(pre_token)
                    word_indices.append(i)
        bpe_counts = self._merge(
            pa.array(pre_tokens, pa.string()), np.array(word_indices, int), len(words)
        )
        return special_counts + bpe_counts

    def _merge(
        self, pre_tokens: pa.Array, word_indices: np.ndarray, word_count: int
    ) -> np.ndarray:
        encoded = pre_tokens.dictionary_encode()
        symbol_counts = self.merges.count(encoded.dictionary)
        return np.bincount(
            word_indices, symbol_counts[encoded.indices.to_numpy()], word_count
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as 'aaaa'."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) & 1 == 0]


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: printable ones to themselves, the rest to U+0100 and up."""
    non_printable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + non_printable.index(byte)) if byte in non_printable else chr(byte)
        for byte in range(256)
    ]
