"""Wavelet matrix (Claude et al., 2015) over a shard of token ids, and its file format.

The file is a single checksummed Zstandard frame. It contains, all little-endian: the magic bytes `WAVELET1`;
the 64-bit counts of documents and distinct tokens; each document's 64-bit id; each document's 64-bit
length; the alphabet of 32-bit token ids, most frequent first; and the bit planes, most significant first, each
padded by at least one bit to a multiple of 512 bits. The planes encode each token's index in the alphabet, so the
high-order planes are sparse and compress well. The rank directories are rebuilt after loading.
"""

import struct
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import zstandard

from ledgersift.llm.arrays import lengths_to_offsets
from ledgersift.llm.tokens import TOKEN_DTYPE, EncodedDocuments

_HEADER = struct.Struct("<8sQQ")
_MAGIC = b"WAVELET1"
# Process full planes in blocks that fit in the CPU cache.
_BLOCK = 1 << 16


class BitPlane:
    """Packed bit vector with vectorised O(1) rank and O(log n) select queries."""

    _WORDS_PER_COUNT = 8

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def pack(cls, bits: np.ndarray) -> Self:
        """Pack a boolean array into a bit plane."""
        packed = np.zeros(8 * cls.words_for(len(bits)), np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"))

    @classmethod
    def words_for(cls, num_bits: int) -> int:
        """Return the number of 64-bit words for `num_bits` bits, padded to cover the one-past-the-end position."""
        return (num_bits // (64 * cls._WORDS_PER_COUNT) + 1) * cls._WORDS_PER_COUNT

    def unpack(self, num_bits: int) -> np.ndarray:
        """Return the first `num_bits` bits as a boolean array."""
        return np.unpackbits(
            self.words.view(np.uint8), count=num_bits, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        group, bit_offsets = np.divmod(positions, 64 * self._WORDS_PER_COUNT)
        mask_widths = (
            (bit_offsets[:, None] - 64 * np.arange(self._WORDS_PER_COUNT))
            .clip(0, 64)
            .astype(np.uint64)
        )
        masked = self._groups[group] & ~(~np.uint64(0) << mask_widths)
        return self._ones_before[group] + np.bitwise_count(masked).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        bits_per_group = 64 * self._WORDS_PER_COUNT
        group_ranks = (
            self._ones_before
            if bit
            else bits_per_group * np.arange(len(self._ones_before)) - self._ones_before
        )
        group = np.searchsorted(group_ranks, ranks, side="right") - 1
        words = self._groups[group] if bit else ~self._groups[group]
        word_ranks = np.cumulative_sum(
            np.bitwise_count(words), axis=1, dtype=np.int16, include_initial=True
        )
        remaining = ranks - group_ranks[group]
        rows = np.arange(len(ranks))
        word_index = (word_ranks[:, 1:] <= remaining[:, None]).sum(axis=1)
        bits = np.unpackbits(
            words[rows, word_index].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        before_target = (
            bits.cumsum(axis=1, dtype=np.uint8)
            <= (remaining - word_ranks[rows, word_index])[:, None]
        )
        return group * bits_per_group + word_index * 64 + before_target.sum(axis=1)

    @property
    def _groups(self) -> np.ndarray:
        return self.words.reshape(-1, self._WORDS_PER_COUNT)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._groups).sum(axis=1))


@dataclass(frozen=True)
class Shard:
    """Tokens of consecutive documents, supporting access, rank and select queries without unpacking."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, documents: EncodedDocuments) -> Self:
        """Build the wavelet matrix: each level stores one bit per token, then stably partitions by it, zeros first."""
        tokens = documents.tokens
        vocab_size = int(documents.tokens.max()) + 1
        counts = sum(
            np.bincount(tokens[block], minlength=vocab_size)
            for block in _block_slices(len(tokens))
        )
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(vocab_size, np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[tokens], []
        for level in reversed(range(_count_levels(len(alphabet)))):
            bits = codes & (1 << level) != 0
            planes.append(BitPlane.pack(bits))
            codes = np.concatenate(
                [
                    codes[b].compress(mask[b])
                    for mask in (~bits, bits)
                    for b in _block_slices(len(bits))
                ]
            )
        return cls(
            documents.doc_ids, documents.lengths, alphabet.astype(TOKEN_DTYPE), planes
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise a shard file, raising an error if it is corrupt."""
        content = zstandard.decompress(data)
        magic, num_docs, alphabet_size = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("This is not a token shard.")
        doc_ids, lengths = np.frombuffer(
            content, "<i8", 2 * num_docs, _HEADER.size
        ).reshape(2, -1)
        alphabet = np.frombuffer(
            content, TOKEN_DTYPE, alphabet_size, _HEADER.size + 16 * num_docs
        )
        words = np.frombuffer(
            content, "<u8", offset=_HEADER.size + 16 * num_docs + alphabet.nbytes
        )
        return cls(
            doc_ids,
            lengths,
            alphabet,
            [BitPlane(row) for row in words.reshape(_count_levels(alphabet_size), -1)],
        )

    def to_bytes(self) -> bytes:
        """Serialise the shard to its compressed file format."""
        header = _HEADER.pack(_MAGIC, len(self.doc_ids), len(self.alphabet))
        sections = self.doc_ids.astype("<i8"), self.lengths.astype("<i8"), self.alphabet
        content = b"".join([header, *sections, *(plane.words for plane in self.planes)])
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(content)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each document, followed by the total token count."""
        return lengths_to_offsets(self.lengths)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = codes << 1 | bits
            positions = self._descend(plane, bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token` before each position."""
        leaf_positions = self._follow(token, np.append(positions, 0))
        return leaf_positions[:-1] - leaf_positions[-1]

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `token` for each zero-based k in `ranks`."""
        positions = self._follow(token, np.zeros(1, np.int64)) + ranks
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens. Inverting the levels bottom-up is much faster than calling `access` on every position."""
        num_tokens = self.offsets[-1]
        codes = np.zeros(num_tokens, np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack(num_tokens)
            parent_codes = np.empty_like(codes)
            offset = 0
            codes[num_tokens - np.count_nonzero(bits) :] |= 1 << level
            for mask in (~bits, bits):
                for block in _block_slices(num_tokens):
                    indices = np.flatnonzero(mask[block])
                    parent_codes[block][indices] = codes[offset : offset + len(indices)]
                    offset += len(indices)
            codes = parent_codes
        return self.alphabet[codes]

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        """Return the token's (plane, bit) pair for each level, or an empty list if it is not in the alphabet."""
        codes = np.flatnonzero(self.alphabet == token)
        top_bit = len(self.planes) - 1
        return [
            (plane, bool(code >> (top_bit - level) & 1))
            for code in codes
            for level, plane in enumerate(self.planes)
        ]

    def _follow(self, token: int, positions: np.ndarray) -> np.ndarray:
        path = self._path(token)
        for plane, bit in path:
            positions = self._descend(plane, bit, positions)
        return positions if path else np.zeros_like(positions)

    def _descend(
        self, plane: BitPlane, bits: np.ndarray | bool, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ones_before, positions - ones_before)

    def _zeros(self, plane: BitPlane) -> int:
        return self.offsets[-1] - plane.rank(self.offsets[-1:])[0]


def _count_levels(alphabet_size: int) -> int:
    return max(1, (alphabet_size - 1).bit_length())


def _block_slices(size: int) -> list[slice]:
    return [slice(start, start + _BLOCK) for start in range(0, size, _BLOCK)]
