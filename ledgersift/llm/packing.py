"""Packing tokenised documents into training sequences by best-fit decreasing (Ding et al., ICML 2024)."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgersift.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    to_binary,
    slice_by_weight,
)
from ledgersift.llm.tasks import Batches, select_id_and_text, map_partitions
from ledgersift.llm.tokens import (
    TOKEN_DTYPE,
    EncodedDocuments,
    encode_in_pools,
    broadcast_tokenizer,
)

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# A sequence id holds a per-partition counter in this many low bits, and the partition id in the high bits.
_SEQUENCE_BITS = 32
_TOKENS_PER_BATCH = 1 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    window: int = 2048,
    pool_tokens: int = 1 << 24
) -> DataFrame:
    """Tokenise the texts, append `end_id` to each, and pack them into sequences of at most `window` tokens.

    Returns one row per piece: `doc_id`, the piece's `start` and `length` within the document's
    `doc_tokens`, its `sequence_id` and `offset` in that sequence, and its token `ids` as little-endian
    32-bit integers. Sequence ids are unique but not consecutive, and the rows of a sequence are contiguous
    and ordered.

    Only documents longer than the window are split, into full windows and a remainder. Pieces are placed
    longest first, with ties in input order, each into the open sequence with the tightest fit.

    Each task packs its own documents, in pools of about `pool_tokens`. With thousands of sequences per pool,
    padding is about as low as with a single global pool, and no tokens are shuffled. A sequence never spans
    tasks, so a retried task replaces whole sequences.

    A null or empty text produces only the end id. Duplicate rows are each packed, as an upsampled mix
    requires. Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Batches) -> Batches:
        next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for pool in encode_in_pools(batches, tokenizer.value, end_id, pool_tokens):
            for batch in _pack_pool(pool, window, next_sequence_id):
                next_sequence_id = batch["sequence_id"][-1].as_py() + 1
                yield batch

    return map_partitions(select_id_and_text(docs), pack_partition, _PIECE_SCHEMA)


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack pieces of 1 to `window` tokens, returning each piece's zero-based sequence number and offset."""
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = _CapacitySegmentTree(window)
    num_sequences = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        sequence, capacity = open_sequences.take_tightest(length) or (
            num_sequences,
            window,
        )
        num_sequences += capacity == window
        sequences[piece], offsets[piece] = sequence, window - capacity
        if capacity > length:
            open_sequences.add(sequence, capacity - length)
    return sequences, offsets


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity. A node holds the largest capacity in use in its subtree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences = [[] for _ in range(window)]

    def add(self, sequence: int, capacity: int) -> None:
        self._sequences[capacity].append(sequence)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return it with its remaining capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        sequence = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set(capacity, 0)
        return sequence, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node = node // 2


def _pack_pool(pool: EncodedDocuments, window: int, first_sequence_id: int) -> Batches:
    piece_counts = -(-pool.lengths // window)
    doc_indices = lengths_to_row_indices(piece_counts)
    starts = concat_ranges(0, piece_counts) * window
    lengths = np.minimum(pool.lengths[doc_indices] - starts, window)
    sequences, offsets = best_fit_decreasing(lengths, window)
    order = np.lexsort((offsets, sequences))
    pool_offsets = lengths_to_offsets(lengths)
    for rows in slice_by_weight(lengths[order], _TOKENS_PER_BATCH):
        pieces = order[rows]
        ids = np.concatenate(
            [pool.tokens[pool_offsets[i] : pool_offsets[i + 1]] for i in pieces],
            dtype=TOKEN_DTYPE,
        )
        yield pa.record_batch(
            {
                "doc_id": pool.doc_ids[doc_indices[pieces]],
                "start": starts[pieces],
                "length": lengths[pieces],
                "doc_tokens": pool.lengths[doc_indices[pieces]],
                "sequence_id": first_sequence_id + sequences[pieces],
                "offset": offsets[pieces],
                "ids": to_binary(ids, lengths_to_offsets(lengths[pieces])),
            }
        )
