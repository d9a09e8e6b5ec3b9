"""Shingle sets, b-bit MinHash signatures, and join keys for a multi-index Hamming join.

The signatures of two sets with Jaccard similarity s differ in a fraction of about 1 - s of their symbols (Li and
König, WWW 2010). By the pigeonhole principle, two signatures within `radius` must have a chunk with at
most `chunk_errors` differences (Norouzi et al., CVPR 2012). Masking every combination of that many symbols
in every chunk therefore guarantees that they share at least one key.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import bit_count

from ledgersift.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from ledgersift.llm.words import GOLDEN_RATIO_64, mix64, split_words

_COMPARISONS_PER_BLOCK = 1 << 19


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words has one shingle, and a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    rolling_hashes, positions = words.hashes, concat_ranges(0, words.counts)
    for lag in range(1, width):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + np.roll(
            words.hashes, lag
        ) * (positions >= lag)
    bounds = pairwise(words.offsets.tolist())
    sorted_hashes = (
        np.sort(rolling_hashes[max(start, min(start + width, end) - 1) : end])
        for start, end in bounds
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]


@dataclass(frozen=True)
class SignatureScheme:
    """Signature layout: `chunks` chunks of `chunk_symbols` symbols, each `bits` bits wide (at most 16).

    Signatures are stored as one bit-plane per bit, so that Spark can compare them with a few integer operations.
    """

    chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 16

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        """The number of join keys: one per chunk and combination of masked symbols."""
        return self.chunks * comb(self.chunk_symbols, self.chunk_errors)

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity fall outside the radius."""
        n = self.symbols
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(self.radius + 1, n + 1)
        )

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each set as a row of symbols. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = np.zeros((self.symbols, len(shingle_sets)), np.uint64)
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(
            min_hashes,
            mix64(np.arange(1, self.symbols + 1)).astype(np.uint32) | 1,
            strict=True,
        ):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
        return (mix64(min_hashes).T >> (64 - self.bits)).astype(np.uint16)

    def to_planes(self, symbols: np.ndarray) -> np.ndarray:
        """Pack each row of symbols into bit-planes stored as 64-bit integers."""
        bits = np.zeros((len(symbols), self.bits, 64 * self._plane_words), np.uint8)
        bits[:, :, : self.symbols] = (
            symbols[:, None] >> np.arange(self.bits, dtype=np.uint16)[:, None] & 1
        )
        return np.packbits(bits, axis=2).view(np.int64).reshape(len(symbols), -1)

    def from_planes(self, planes: np.ndarray) -> np.ndarray:
        """Unpack bit-planes into rows of symbols; the inverse of `to_planes`."""
        bits = np.unpackbits(
            planes.reshape(len(planes), self.bits, -1).view(np.uint8),
            axis=2,
            count=self.symbols,
        )
        return (bits << np.arange(self.bits, dtype=np.uint16)[:, None]).sum(
            axis=1, dtype=np.uint16
        )

    def within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the pairs of `left` and `right` symbol rows that are within the radius."""
        left, right = (
            np.ascontiguousarray(left.T)[:, :, None],
            np.ascontiguousarray(right.T)[:, None],
        )
        step = max(1, _COMPARISONS_PER_BLOCK // right.size)
        count_dtype = np.min_scalar_type(self.symbols)
        differences = (
            left[:, start : start + step] != right
            for start in range(0, left.shape[1], step)
        )
        return np.vstack(
            [
                block.view(np.uint8).sum(axis=0, dtype=count_dtype) <= self.radius
                for block in differences
            ]
        )

    def keys(self, planes: np.ndarray) -> np.ndarray:
        """Return one row of join keys per signature."""
        indexed_symbols = self.from_planes(planes) + (
            np.arange(1, self.symbols + 1) << 16
        )
        hashes = mix64(indexed_symbols).reshape(len(planes), self.chunks, -1)
        unmasked = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        return np.hstack(
            [sum(hashes[:, :, index] for index in indices) for indices in unmasked]
        ).view(np.int64)

    def distance(self, left: Column, right: Column) -> Column:
        """Return the Hamming distance, in symbols, between two signature columns."""
        num_words = self._plane_words
        differences = [
            left[index].bitwiseXOR(right[index])
            for index in range(self.bits * num_words)
        ]
        return sum(
            bit_count(reduce(lambda a, b: a.bitwiseOR(b), differences[i::num_words]))
            for i in range(num_words)
        )

    @property
    def _plane_words(self) -> int:
        return -(-self.symbols // 64)
