"""Vectorized line splitting, word tokenization and hashing for batches of UTF-8 text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """A tokenized batch: word hashes, word lengths in bytes, and each text's offset into those arrays."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)


def is_visible(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (content != ord(" ")) & (
        content - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )


def is_alphanumeric(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits, or part of a non-ASCII character."""
    return (
        ((content | 0x20) - np.uint8(ord("a")) < 26)
        | (content - np.uint8(ord("0")) < 10)
        | (content >= 0x80)
    )


def split_words(texts: pa.Array, is_word_byte=is_visible) -> TokenizedTexts:
    """Tokenize each text into maximal runs of bytes that satisfy `is_word_byte`."""
    content, text_offsets = from_binary(texts)
    word_mask = is_word_byte(content)
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(word_mask & is_boundary[:-1])
    lengths = np.flatnonzero(word_mask & is_boundary[1:]) + 1 - starts
    return TokenizedTexts(
        hash_spans(content, starts, lengths),
        lengths,
        np.searchsorted(starts, text_offsets),
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on line feeds and return the flattened lines and each text's line count (at least 1)."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.value_lengths().to_numpy().astype(np.int64)


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte chunks."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(content), "<u8", padded, strides=(1,))

    def hash_chunk(start, remaining):
        unused_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return mix64(
            (uint64_windows[start] << unused_bits)
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunk(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    hashes[long_spans] += row_sums(
        hash_chunk(starts[span_ids] + offsets, lengths[span_ids] - offsets),
        lengths_to_offsets(extra_chunks),
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values
