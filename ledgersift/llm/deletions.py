"""Generate hash keys for the word-level deletion neighbourhoods of lines (Bocek et al., 2007).

Lines within k word edits of each other become equal once at most k words are deleted from each. With a
polynomial hash, each variant's key is computed from prefix sums in constant time, regardless of line length.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgersift.llm.arrays import (
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    run_start_mask,
    slice_by_weight,
)
from ledgersift.llm.words import GOLDEN_RATIO_64, mix64, split_words

_VARIANTS_PER_BLOCK = 1 << 19


class DeletionVariants(NamedTuple):
    """A block of line variants, each with `deleted` words removed.

    Deleting any word in a run of identical words gives the same variant, which is emitted once. Its deletion
    positions can range from `low` to `high`, and variants with equal `gaps` have the same possible positions.
    """

    row: np.ndarray
    key: np.ndarray
    deleted: int
    low: np.ndarray
    high: np.ndarray
    gaps: np.ndarray


class HashedLines:
    """Lines represented as sequences of word hashes."""

    def __init__(self, lines: pa.Array):
        words = split_words(lines)
        self.counts = words.counts
        self._words = words.hashes
        self._offsets = words.offsets
        self._place = concat_ranges(0, words.counts)
        num_powers = self.counts.max(initial=0) + 1
        self._inverse_powers = _powers(
            pow(int(GOLDEN_RATIO_64), -1, 1 << 64), num_powers
        )
        self._sums = np.cumulative_sum(
            words.hashes * _powers(GOLDEN_RATIO_64, num_powers)[self._place],
            include_initial=True,
        )

    def digests(self) -> np.ndarray:
        """Return two independent 64-bit hashes of each line's word sequence."""
        positional_hashes = row_sums(
            mix64(self._words + self._place.view(np.uint64) * GOLDEN_RATIO_64),
            self._offsets,
        )
        return np.column_stack([np.diff(self._sums[self._offsets]), positional_hashes])

    def anchors(self, max_edits: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a few (row, blocking key) pairs per line, such that matching lines always share a key.

        Given k + 1 equal-length segments of a line, k edits leave some segment j intact and shifted by at
        most j positions (Li et al., VLDB 2011). Lines shorter than `min_words` get a single full-line key.
        """
        short_rows = np.flatnonzero((self.counts > 0) & (self.counts < min_words))
        rows = np.flatnonzero(self.counts >= min_words)
        counts, keys = self.counts[rows], []
        for shorter_counts in (counts, np.maximum(counts - max_edits, min_words)):
            segment_length = 1 << np.log2(shorter_counts // (max_edits + 1)).astype(
                np.int64
            )
            for segment in range(max_edits + 1):
                for shift in range(-segment, segment + 1):
                    position = (segment * segment_length + shift).clip(
                        0, counts - segment_length
                    )
                    start = self._offsets[rows] + position
                    segment_sums = (
                        self._sums[start + segment_length] - self._sums[start]
                    )
                    keys.append(segment_sums * self._inverse_powers[position] + segment)
        keys = np.sort(np.column_stack(keys), axis=1)
        distinct = np.diff(keys, axis=1, prepend=~keys[:, :1]) != 0
        line_keys = (
            self._sums[self._offsets[short_rows + 1]]
            - self._sums[self._offsets[short_rows]]
        )
        return np.append(short_rows, rows[np.nonzero(distinct)[0]]), mix64(
            np.append(line_keys, keys[distinct])
        ).view(np.int64)

    def variants(self, max_edits: int) -> Iterator[DeletionVariants]:
        """Generate all variants of each line with up to `max_edits` words deleted, in blocks of bounded size."""
        is_run_start = run_start_mask(self._words) | (self._place == 0)
        run_offsets = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        run_ids = np.cumsum(is_run_start) - 1

        def expand(
            current: DeletionVariants, suffix_start: np.ndarray
        ) -> Iterator[DeletionVariants]:
            """Yield the `current` variants, then recurse with one more deletion.

            `current.key` hashes the words before `suffix_start`, the position after the last deletion.
            """
            deleted = current.deleted
            end = self._offsets[current.row + 1]
            shift_factor = self._inverse_powers[deleted]
            key = (
                current.key
                + (self._sums[end] - self._sums[suffix_start]) * shift_factor
            )
            yield current._replace(
                key=mix64(key).view(np.int64),
                gaps=(current.gaps >> 33).astype(np.int32),
            )
            for block in (
                slice_by_weight(end - suffix_start, _VARIANTS_PER_BLOCK)
                if deleted < max_edits
                else ()
            ):
                lengths = (end - suffix_start)[block]
                parent, word_idx = block.start + lengths_to_row_indices(
                    lengths
                ), concat_ranges(suffix_start[block], lengths)
                is_canonical = is_run_start[word_idx] | (
                    word_idx == suffix_start[parent]
                )
                parent, word_idx = parent[is_canonical], word_idx[is_canonical]
                row = current.row[parent]
                run_start, run_end = (
                    run_offsets[run_ids[word_idx] + side] - self._offsets[row]
                    for side in (0, 1)
                )
                prefix_key = (
                    current.key[parent]
                    + (self._sums[word_idx] - self._sums[suffix_start[parent]])
                    * shift_factor
                )
                gaps = mix64(
                    current.gaps[parent] + (run_start << 32 | run_end).view(np.uint64)
                )
                low = current.low[parent] if deleted else run_start
                yield from expand(
                    DeletionVariants(
                        row, prefix_key, deleted + 1, low, run_end - deleted - 1, gaps
                    ),
                    word_idx + 1,
                )

        zeros = np.zeros(len(self.counts), np.uint64)
        return expand(
            DeletionVariants(np.arange(len(zeros)), zeros, 0, zeros, zeros, zeros),
            self._offsets[:-1],
        )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    if left == right:
        return True
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumulative_prod(np.full(count, base, np.uint64), include_initial=True)
