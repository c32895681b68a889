"""Detect documents that contain a benchmark item, even if its parts are reordered.

Tokens are lowercased runs of letters and digits. Documents are matched to items on seeds, which are
n-grams of the minimum match length. Pairs whose shared seeds could reach the threshold are verified
with greedy string tiling. Coverage is the fraction of the item's tokens covered by tiles.

The benchmark is the query set. It is indexed in blocks of bounded size and the documents are
scanned against each block, so frequent seeds do not become hot keys. The first block is searched in
the same scan that returns the documents, so a single-block benchmark needs no document shuffle,
regardless of how many documents are contaminated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    floor,
    inline,
    least,
    octet_length,
    size,
    struct,
    transform,
    zeroifnull,
)

from habitlens.errors import InvalidInput
from habitlens.llm.blocks import Words, map_texts, hash_strings
from habitlens.llm.columns import (
    SIDE_TABLE_BYTES,
    unique_column_name,
    text_digest,
    sanitize_text,
)
from habitlens.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    compute_rolling_hashes,
)
from habitlens.llm.tiling import Tile, find_greedy_tiles
from habitlens.operators.ranking import assign_range_slices, add_running_total
from habitlens.plans.staging import materialize_lookup, materialize

_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_ITEM_OVERHEAD_BYTES = 32
_TILE_LIST_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))


@dataclass(frozen=True)
class TilingConfig:
    """Settings for matching documents against benchmark items.

    A document matches an item if tiles of at least ``min_match`` tokens cover at least
    ``threshold`` of the item. Each benchmark block is limited to ``block_bytes`` plus one item;
    the block size does not affect results.
    """

    min_match: int = 4
    threshold: float = 0.5
    block_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.threshold <= 1:
            raise InvalidInput(
                "min_match must be positive, and threshold above 0 and at most 1"
            )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key, ``item_id``, ``coverage`` and ``tiles`` of each document row and item match.

    ``benchmark`` must have ``item_id`` and ``text`` columns and is deduplicated on them. Tile
    positions are 0-based token offsets. On either side, texts that are null, empty or shorter than
    ``min_match`` tokens never match; long texts are not truncated. Null and duplicate IDs are
    passed through, other columns are ignored, and empty input returns no rows.
    """
    overlap_cols = _iter_overlap_columns(benchmark, tiling, text)
    overlap_dfs = [
        materialize(docs.select(key, inline(overlaps))) for overlaps in overlap_cols
    ]
    return reduce(DataFrame.union, overlap_dfs)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    text: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` matched, and the best match's ``item_id`` and ``coverage``.

    The best match has the highest coverage, with ties broken by smallest ID. Clean rows have
    coverage 0 and a null ``item_id``. Existing columns with these names are overwritten. See
    ``find_overlaps`` for the matching rules.
    """
    summary_df, summary_name = _with_overlap_summary(docs, benchmark, tiling, text)
    summary = col(summary_name)
    flag_cols = {
        "contaminated": summary["n_items"] > 0,
        "n_items": summary["n_items"],
        "item_id": summary["best"]["item_id"],
        "coverage": zeroifnull(summary["best"]["coverage"]),
    }
    return summary_df.withColumns(flag_cols).drop(summary_name)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop rows whose text matches a benchmark item, as defined by ``find_overlaps``."""
    summary_df, summary_name = _with_overlap_summary(docs, benchmark, tiling, text)
    return summary_df.where(col(summary_name)["n_items"] == 0).drop(summary_name)


def _with_overlap_summary(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig, text: str
) -> tuple[DataFrame, str]:
    """Add a column summarizing each row's matches; return the DataFrame and the column name.

    Blocks after the first are searched eagerly, so no task holds two blocks in memory. Their
    matches are joined back on the text digest.
    """
    digest_name = unique_column_name(docs, "digest")
    summary_name = unique_column_name(docs, "held")
    summary = col(summary_name)
    keyed_df = docs.withColumn(digest_name, text_digest(text))
    block_summaries = map(
        _summarize_overlaps, _iter_overlap_columns(benchmark, tiling, text)
    )
    first_summary = next(block_summaries)
    remaining_dfs = [
        materialize(
            keyed_df.select(digest_name, block_summary.alias(summary_name))
            .where(summary["n_items"] > 0)
            .distinct()
        )
        for block_summary in block_summaries
    ]
    if not remaining_dfs:
        return docs.withColumn(summary_name, first_summary), summary_name
    merged_summary = _summary_struct(F.sum(summary["n_items"]), F.min(summary["best"]))
    lookup_df = (
        reduce(DataFrame.union, remaining_dfs)
        .groupBy(digest_name)
        .agg(merged_summary.alias(summary_name))
    )
    n_items = first_summary["n_items"] + zeroifnull(summary["n_items"])
    joined_df = keyed_df.join(
        materialize_lookup(lookup_df, SIDE_TABLE_BYTES), digest_name, "left"
    ).drop(digest_name)
    return (
        joined_df.withColumn(
            summary_name,
            _summary_struct(n_items, least(first_summary["best"], summary["best"])),
        ),
        summary_name,
    )


def _summarize_overlaps(overlaps: Column) -> Column:
    def to_sort_key(overlap: Column) -> Column:
        fields = (overlap[field].alias(field) for field in ("item_id", "coverage"))
        return struct((-overlap["coverage"]).alias("order"), *fields)

    return _summary_struct(
        size(overlaps).cast("long"), array_min(transform(overlaps, to_sort_key))
    )


def _summary_struct(n_items: Column, best_match: Column) -> Column:
    return struct(n_items.alias("n_items"), best_match.alias("best"))


def _iter_overlap_columns(
    benchmark: DataFrame, tiling: TilingConfig, text: str
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing each document's overlaps with that block."""
    for items in _iter_benchmark_blocks(benchmark, tiling.block_bytes):
        index = _SeedIndex(items, tiling)
        yield map_texts(index.search, index.result_type, text)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect and yield distinct items one block at a time; empty input yields one empty block."""
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    order_by = ["item_id", "text"]
    item_bytes = octet_length("text") + _ITEM_OVERHEAD_BYTES
    running_total_df = add_running_total(
        assign_range_slices(items, [], order_by), [], order_by, item_bytes
    )
    block_col = floor(col("preceding") / block_bytes).alias("block")
    blocks_df = materialize(running_total_df.select("item_id", "text", block_col))
    for (block_id,) in blocks_df.select("block").distinct().collect() or [(0,)]:
        yield blocks_df.where(col("block") == block_id).toArrow()


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return each token's hash and the index of its source text."""
    words = Words.of(texts)
    tokens = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), _SEPARATOR_PATTERN, " "
        )
    )
    # Case-fold sharp s and final sigma, which are indistinguishable from ss and sigma in uppercase.
    casefolded = pc.replace_substring(
        pc.replace_substring(tokens.distinct, "ß", "ss"), "ς", "σ"
    )
    hashes = hash_strings(casefolded)[tokens.ids]
    tokens_per_word = tokens.counts()
    lengths = tokens_per_word[words.ids]
    token_indices = concat_ranges(
        lengths_to_offsets(tokens_per_word)[words.ids], lengths
    )
    return hashes[token_indices], np.repeat(words.owners, lengths)


class _SeedIndex:
    """Inverted index from seed hashes to token positions in one block of benchmark items."""

    def __init__(self, items: pa.Table, tiling: TilingConfig):
        self.tiling = tiling
        self.item_ids = items["item_id"].to_pylist()
        fields = {
            "item_id": items["item_id"].type,
            "coverage": pa.float64(),
            "tiles": _TILE_LIST_TYPE,
        }
        self.result_type = pa.list_(pa.struct(fields))
        self.tokens, self.owners = _hash_tokens(items["text"].combine_chunks())
        self.lengths = np.bincount(self.owners, minlength=len(items))
        self.offsets = lengths_to_offsets(self.lengths)
        seed_hashes, starts = compute_rolling_hashes(
            self.tokens, self.owners, tiling.min_match
        )
        order = np.argsort(seed_hashes)
        self.places = starts[order]
        self.runs = find_run_offsets(seed_hashes[order])
        self.seeds = pd.Index(seed_hashes[order][self.runs[:-1]])

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the ``(item_id, coverage, tiles)`` matches for each text."""
        tokens, doc_indices = _hash_tokens(texts)
        ngram_hashes, starts = compute_rolling_hashes(
            tokens, doc_indices, self.tiling.min_match
        )
        seed_ids = self.seeds.get_indexer(ngram_hashes)
        seed_ids, starts = seed_ids[seed_ids >= 0], starts[seed_ids >= 0]
        matches = [[] for _ in range(len(texts))]
        for run_start, run_end in pairwise(find_run_offsets(doc_indices[starts])):
            doc_idx = doc_indices[starts[run_start]]
            doc_tokens = tokens[
                slice(*np.searchsorted(doc_indices, [doc_idx, doc_idx + 1]))
            ]
            matches[doc_idx] = list(
                self._held(doc_tokens, np.unique(seed_ids[run_start:run_end]))
            )
        return matches

    def _held(self, doc_tokens: np.ndarray, seed_ids: np.ndarray) -> Iterator[tuple]:
        """Yield ``(item_id, coverage, tiles)`` for each item that matches the document.

        Tiles consist of seeds, so seed coverage is an upper bound on tile coverage. Items whose
        bound is below the threshold are skipped without tiling.
        """
        seed_starts = self.places[
            concat_ranges(
                self.runs[seed_ids], self.runs[seed_ids + 1] - self.runs[seed_ids]
            )
        ]
        covered_positions = np.unique(
            seed_starts[:, None] + np.arange(self.tiling.min_match)
        )
        candidates, max_covered = np.unique(
            self.owners[covered_positions], return_counts=True
        )
        for item_idx in candidates[
            max_covered / self.lengths[candidates] >= self.tiling.threshold
        ]:
            item_tokens = self.tokens[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ]
            tiles = find_greedy_tiles(item_tokens, doc_tokens, self.tiling.min_match)
            coverage = sum(tile.length for tile in tiles) / len(item_tokens)
            if coverage >= self.tiling.threshold:
                yield self.item_ids[item_idx], coverage, tiles
