"""TF-IDF weights for word shingles, using exact corpus-wide document frequencies.

Most shingles occur only once, so one row per shingle would be several times the size of the corpus.
Instead, text blocks and hash buckets exchange count requests and responses as packed arrays:

1. Each block pre-aggregates its shingle counts and sends each distinct shingle to its hash bucket.
   A bucket receives at most one entry per shingle per block, however frequent the shingle is.
2. Each bucket sums the counts and responds only for shingles that occur in more than one text.
3. The responses are combined with the block's postings to compute the weights for each text.
"""

import io
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from habitlens.llm.blocks import Words, iter_block_slices, hash_strings
from habitlens.llm.ragged import (
    lengths_to_offsets,
    pack_sequences,
    find_run_offsets,
    mix64,
    unpack_sequences,
    compute_rolling_hashes,
)

VECTOR_COLUMNS = "digest binary, shingles binary, weights binary, total double"

_DIGEST = np.dtype("V16")
_BLOCKS_PER_BUCKET = _BUCKETS_PER_TASK = 4
# Stride between block IDs within a partition: a prime larger than any partition ID.
_BLOCK_STRIDE = 2**31 - 1
_PAYLOAD_COLUMNS = "block long, shingles binary, counts binary, postings binary"
_REQUEST_SCHEMA = f"bucket long, start long, {_PAYLOAD_COLUMNS}"
_RESPONSE_SCHEMA = f"places binary, {_PAYLOAD_COLUMNS}"


class _Postings(NamedTuple):
    """Inverted index of one block, ordered by distinct shingle.

    ``holders`` is the number of texts that contain each shingle. ``texts`` and ``repeats`` are the
    text index and term frequency of each posting.
    """

    digests: np.ndarray
    holders: np.ndarray
    texts: np.ndarray
    repeats: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return zstandard.compress(buffer.getvalue(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> "_Postings":
        return cls(**np.load(io.BytesIO(zstandard.decompress(data))))


def group_shingle_counts_by_block(
    texts_df: DataFrame, total_bytes: int, shingle_words: int, block_bytes: int
) -> GroupedData:
    """Count shingles across the corpus and group the responses by block for ``build_block_vectors``.

    ``texts_df`` must have distinct rows of ``digest`` and ``text``. A shingle is ``shingle_words``
    consecutive lowercased words, or all the words of a shorter text.
    """
    min_buckets = total_bytes // (_BLOCKS_PER_BUCKET * block_bytes) + 1
    shuffle_partitions = int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, math.ceil(min_buckets / _BUCKETS_PER_TASK))
    num_buckets = num_partitions * math.ceil(min_buckets / num_partitions)

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_ids = itertools.count(TaskContext.get().partitionId(), _BLOCK_STRIDE)
        for batch in batches:
            for block_slice in iter_block_slices(batch["text"], block_bytes):
                yield from _build_count_requests(
                    batch[block_slice], next(block_ids), shingle_words, num_buckets
                ).to_batches()

    def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
        """Assign groups to partitions round-robin; hashing a few large groups would cause skew."""
        assigned_df = df.withColumn(
            "task", (col(group_col) % num_partitions).cast("int")
        )
        return assigned_df.repartitionById(num_partitions, "task").groupBy(
            "task", group_col
        )

    # Sort so that a task retried after executor loss produces the same blocks.
    requests_df = texts_df.sortWithinPartitions("digest").mapInArrow(
        generate_requests, _REQUEST_SCHEMA
    )
    responses_df = group_round_robin(requests_df, "bucket").applyInArrow(
        _build_count_responses, _RESPONSE_SCHEMA
    )
    return group_round_robin(responses_df, "block")


def build_block_vectors(
    responses: pa.Table, text_count: int, min_shared_fraction: float
) -> pa.Table:
    """Build the TF-IDF vectors (``VECTOR_COLUMNS``) for one block of texts.

    Only texts with at least ``min_shared_fraction`` of their weight in shared shingles are returned.
    A shingle's weight is its term frequency times its ``inverse_document_frequency``. Shingles
    unique to one text can never match, so they are omitted and count only towards ``total``.
    """
    postings = _Postings.from_bytes(responses["postings"].drop_null()[0].as_py())
    positions = unpack_sequences(responses["places"], np.uint32)[0]
    shingles = np.zeros(len(postings.holders), np.uint64)
    doc_freqs = np.ones(len(postings.holders))
    shingles[positions] = unpack_sequences(responses["shingles"], np.uint64)[0]
    doc_freqs[positions] = unpack_sequences(responses["counts"], np.float64)[0]
    shingles = np.repeat(shingles, postings.holders)
    doc_freqs = np.repeat(doc_freqs, postings.holders)

    weights = postings.repeats * inverse_document_frequency(doc_freqs, text_count)
    totals = np.bincount(postings.texts, weights)
    shared_weights = np.bincount(postings.texts, weights * (doc_freqs > 1))
    shared_indices = np.flatnonzero(
        (doc_freqs > 1)
        & (shared_weights >= min_shared_fraction * totals)[postings.texts]
    )
    shared_indices = shared_indices[
        np.argsort(postings.texts[shared_indices], kind="stable")
    ]
    offsets = find_run_offsets(postings.texts[shared_indices])
    candidate_ids = postings.texts[shared_indices[offsets[:-1]]]
    return pa.table(
        {
            "digest": pack_sequences(
                postings.digests[candidate_ids], np.arange(len(offsets))
            ),
            "shingles": pack_sequences(shingles[shared_indices], offsets),
            "weights": pack_sequences(weights[shared_indices], offsets),
            "total": totals[candidate_ids],
        }
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle, sorted by hash and then by text index."""
    words = Words.of(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.ids]
    word_counts = words.counts()
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    padding_positions = np.repeat(lengths_to_offsets(word_counts)[1:], padding)
    text_ids = np.repeat(_downcast(np.arange(len(texts))), word_counts + padding)
    shingle_hashes, starts = compute_rolling_hashes(
        np.insert(word_hashes, padding_positions, 0), text_ids, shingle_words
    )
    shingle_hashes = mix64(shingle_hashes)
    order = np.argsort(shingle_hashes, kind="stable")
    return shingle_hashes[order], text_ids[starts][order]


def _build_count_requests(
    block: pa.RecordBatch, block_id: int, shingle_words: int, num_buckets: int
) -> pa.Table:
    """Build one request row per non-empty bucket, attaching the block's postings to one of them."""
    shingles, text_ids = _hash_shingles(block["text"], shingle_words)
    posting_offsets = find_run_offsets(shingles, text_ids)
    shingles = shingles[posting_offsets[:-1]]
    text_ids = text_ids[posting_offsets[:-1]]
    shingle_offsets = find_run_offsets(shingles)
    distinct_shingles = shingles[shingle_offsets[:-1]]
    doc_freqs = np.diff(shingle_offsets)
    bucket_ids = ((distinct_shingles >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.int64
    )
    bucket_offsets = find_run_offsets(bucket_ids)

    digests = unpack_sequences(block["digest"], _DIGEST)[0]
    payloads = [None] * (len(bucket_offsets) - 1)
    if payloads:
        postings = _Postings(
            digests, _downcast(doc_freqs), text_ids, _downcast(np.diff(posting_offsets))
        )
        payloads[block_id % len(payloads)] = postings.to_bytes()
    return pa.table(
        {
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "start": bucket_offsets[:-1],
            "block": pa.repeat(block_id, len(payloads)),
            "shingles": pack_sequences(distinct_shingles, bucket_offsets),
            "counts": pack_sequences(doc_freqs.astype(np.uint32), bucket_offsets),
            "postings": pa.array(payloads, pa.binary()),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Return each request's shared shingles with their block positions and document frequencies."""
    shingles, lengths = unpack_sequences(questions["shingles"], np.uint64)
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    doc_freqs = np.bincount(
        shingle_ids, unpack_sequences(questions["counts"], np.uint32)[0]
    )[shingle_ids]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    request_offsets = lengths_to_offsets(lengths)
    response_offsets = np.searchsorted(shared_indices, request_offsets)
    positions = shared_indices + np.repeat(
        questions["start"].to_numpy() - request_offsets[:-1], np.diff(response_offsets)
    )
    responses = pa.table(
        {
            "places": pack_sequences(positions.astype(np.uint32), response_offsets),
            "block": questions["block"],
            "shingles": pack_sequences(shingles[shared_indices], response_offsets),
            "counts": pack_sequences(doc_freqs[shared_indices], response_offsets),
            "postings": questions["postings"],
        }
    )
    return responses.filter(
        pc.or_(
            pc.is_valid(responses["postings"]), pa.array(np.diff(response_offsets) > 0)
        )
    )


def inverse_document_frequency(doc_freqs: np.ndarray, text_count: int) -> np.ndarray:
    """Return the smoothed IDF, 1 + log((text_count + 1) / (doc_freqs + 1)).

    The logarithm has base text_count + 1, which bounds the result between 1 and 2. With the natural
    logarithm, a text's weight would shrink as its number of variants grows, until a single changed
    word outweighed the rest and the largest near-duplicate clusters went undetected.
    """
    return 2 - np.log(doc_freqs + 1) / math.log(text_count + 1)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
