"""Text tokenisation with a word-level cache that avoids re-encoding repeated words."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgersift.llm.arrays import (
    find_in_sorted,
    from_binary,
    lengths_to_offsets,
    to_binary,
    to_lists,
)
from ledgersift.llm.tasks import Batches, slice_text_batches
from ledgersift.llm.words import hash_spans

# Storage format of token ids in binary columns.
TOKEN_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_MEMORY_BYTES = 96 << 20
_WORDS_PER_CALL = 256
# Lookup table for the second-to-last UTF-8 byte of non-ASCII whitespace characters.
_MAY_END_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
# Word-level and whole-text encoding must agree on these texts; otherwise the encoder falls back to whole texts.
_PROBE_TEXTS = [
    "It's  a \n test , of 12 345 New York's\t words, e.g. café. ",
    " é\u00a0 x \u2003 y !? ΑΣ \u0301z\r\n  end",
]


class EncodedDocuments(NamedTuple):
    """A batch of encoded documents: document ids, concatenated token ids and per-document token counts."""

    doc_ids: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a `tokenizers` JSON file (a few megabytes) to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode_in_pools(
    batches: Batches, definition: str, end_id: int, pool_tokens: int
) -> Iterator[EncodedDocuments]:
    """Encode `doc_id` and `text` rows in order, flushing each pool of whole documents once it reaches `pool_tokens`."""
    encoder = load_encoder(definition)
    buffer = []
    remaining_tokens = pool_tokens
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        tokens, offsets = encoder.encode(batch["text"])
        tokens = np.insert(
            tokens.astype(np.result_type(tokens, np.min_scalar_type(end_id))),
            offsets[1:],
            end_id,
        )
        doc_ids = batch["doc_id"].to_numpy().copy()
        lengths = np.diff(offsets) + 1
        while len(doc_ids):
            num_docs = np.searchsorted(np.cumsum(lengths), remaining_tokens) + 1
            num_tokens = lengths[:num_docs].sum()
            buffer.append((doc_ids[:num_docs], tokens[:num_tokens], lengths[:num_docs]))
            doc_ids = doc_ids[num_docs:]
            tokens = tokens[num_tokens:]
            lengths = lengths[num_docs:]
            remaining_tokens = remaining_tokens - num_tokens
            if remaining_tokens <= 0:
                pool = _concat_encoded(buffer)
                buffer = []
                remaining_tokens = pool_tokens
                yield pool
    pa.default_memory_pool().release_unused()
    if buffer:
        pool, buffer = _concat_encoded(buffer), []
        yield pool


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> "Encoder":
    """Load the encoder, cached per worker process for reuse across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """A tokenizer wrapper with a size-bounded cache of token ids per word.

    In common tokenizers, a token never spans a visible character and the following space, or a letter and
    the following punctuation. Texts are split at those boundaries into segments, called words here, whose
    token ids are looked up and concatenated.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = _MEMORY_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._dtype = np.min_scalar_type(tokenizer.get_vocab_size())
        # Seed the cache with the empty word, which has no token ids.
        self._words, self._ids = pa.array([b""]), to_lists(
            np.empty(0, self._dtype), np.zeros(2, int)
        )
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)
        word_encoding = self._encode_by_word(pa.array(_PROBE_TEXTS))
        text_encoding = self._encode_whole(pa.array(_PROBE_TEXTS))
        self.cuts_at_spaces = np.array_equal(word_encoding[0], text_encoding[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        return (
            self._encode_by_word(texts)
            if self.cuts_at_spaces
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), self._dtype), lengths_to_offsets(
            [len(row) for row in ids]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = from_binary(texts)
        word_offsets = _find_word_boundaries(content, text_offsets)
        words = to_binary(content, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding cache misses. Hash matches are verified by comparing bytes."""
        if (
            self._words.nbytes
            + self._ids.nbytes
            + self._hashes.nbytes
            + self._rows.nbytes
            > self._memory_bytes
        ):
            self._forget()
        content, offsets = from_binary(words)
        hashes = hash_spans(content, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        cache_rows = np.empty(len(words), np.int32)
        cache_rows[order] = self._rows[find_in_sorted(self._hashes, hashes[order])]
        misses = order[
            pc.not_equal(self._words.take(cache_rows), words).to_numpy(
                zero_copy_only=False
            )[order]
        ]
        if len(misses):
            cache_rows[misses] = len(self._words) + np.arange(len(misses))
            insert_positions = np.searchsorted(self._hashes, hashes[misses])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
            self._rows = np.insert(self._rows, insert_positions, cache_rows[misses])
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, *self._tokenize(words.take(misses))]
            )
        return self._ids.take(cache_rows)

    def _tokenize(self, words: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words.slice(start, _WORDS_PER_CALL).cast(pa.string()).to_pylist()
            )
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(word_batch)
            )
            yield to_lists(
                np.array(encoding.ids, self._dtype), lengths_to_offsets(lengths)
            )

    def _forget(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        num_retained = len(self._words) // 2 + 1
        self._words, self._ids, keep_mask = (
            self._words[:num_retained],
            self._ids[:num_retained],
            self._rows < num_retained,
        )
        self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, spaces after visible characters, and periods or commas after Latin letters."""
    candidates = np.flatnonzero(
        (content == ord(" ")) | (content == ord(".")) | (content == ord(","))
    )
    prev_byte, second_prev_byte = (
        content.take(candidates - lag, mode="clip") for lag in (1, 2)
    )
    # 0xC3 is the lead byte of Latin-1 letters, but also of the multiplication (0xC3 0x97) and division (0xC3 0xB7) signs.
    is_accented = (second_prev_byte == 0xC3) & (prev_byte | 0x20 != 0xB7)
    is_letter = ((prev_byte | 0x20) - np.uint8(ord("a")) < 26) | is_accented
    is_visible = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_MAY_END_WIDE_SPACE[second_prev_byte]
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[candidates] = is_letter | (
        is_visible & (content[candidates] == ord(" "))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _concat_encoded(parts: list[tuple]) -> EncodedDocuments:
    return EncodedDocuments(*map(np.concatenate, zip(*parts, strict=True)))
