"""Helpers for running NumPy code over text columns in size-bounded blocks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from habitlens.llm.columns import sanitize_text
from habitlens.llm.ragged import lengths_to_offsets, find_run_offsets

BLOCK_BYTES = 4 * 2**20


class Words(NamedTuple):
    """Dictionary-encoded words of a block of texts, so each distinct word is processed once.

    For each word occurrence, ``ids`` holds its index into the ``distinct`` vocabulary and
    ``owners`` holds the index of its source text.
    """

    distinct: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace and dictionary-encode the words."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        words = tokens.filter(is_non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_non_empty]
        return cls(words.dictionary, words.indices.to_numpy(), text_indices, len(texts))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.owners, minlength=self.text_count)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per distinct word, over each text's words."""
        return np.bincount(self.owners, word_values[self.ids], self.text_count).astype(
            float
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts. A block may exceed ``block_bytes`` only by its last text."""
    offsets = find_run_offsets(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // block_bytes
    )
    return map(slice, offsets[:-1].tolist(), offsets[1:].tolist())


def map_texts(
    func: Callable[[pa.Array], object], result_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a block of texts and returns one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_block_slices(texts):
                yield pa.array(func(texts[block]), result_type)

    return arrow_udf(process_batches, from_arrow_type(result_type))(sanitize_text(text))
