import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from ledgersift.llm import queries
from ledgersift.llm.packing import best_fit_decreasing, pack_documents
from ledgersift.llm.token_store import TokenStore
from ledgersift.llm.tokens import TOKEN_DTYPE, EncodedDocuments, Encoder
from ledgersift.llm.wavelet import Shard
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import tuples

SPACES = "       \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000"
FRAGMENTS = [*SPACES, *"..,!7×÷éÀΣİ漢🙂\u0301", "'s", "word", "<|endoftext|>"]


def encode(tokenizer, text, *end_ids):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end_ids]


def assert_matches_reference_tokenizer(encoder, tokenizer):
    rng = random.Random(0)
    for _ in range(30):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(60)
        ]
        ids, offsets = encoder.encode(pa.array(texts)[1:])
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == [
            encode(tokenizer, text) for text in texts[1:]
        ]


def test_per_word_encoding_is_exact_when_cache_overflows(
    byte_tokenizer, word_tokenizer
):
    for tokenizer in map(Tokenizer.from_file, (byte_tokenizer, word_tokenizer)):
        encoder = Encoder(tokenizer, memory_bytes=20_000)
        assert encoder.cuts_at_spaces
        assert_matches_reference_tokenizer(encoder, tokenizer)


def test_context_dependent_tokenizer_disables_word_splitting(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.normalizer = normalizers.Strip()
    encoder = Encoder(tokenizer)
    assert not encoder.cuts_at_spaces
    assert_matches_reference_tokenizer(encoder, tokenizer)


@given(
    st.sampled_from([1, 7, 16]).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=60))
    )
)
@settings(deadline=None, database=None)
def test_segment_tree_finds_best_fit_sequence(case):
    window, lengths = case
    sequences, offsets = best_fit_decreasing(np.array(lengths, int), window)
    used_tokens = defaultdict(int)
    for chunk in sorted(range(len(lengths)), key=lambda chunk: -lengths[chunk]):
        candidates = [
            used for used in used_tokens.values() if used + lengths[chunk] <= window
        ]
        assert (
            offsets[chunk]
            == used_tokens[sequences[chunk]]
            == max(candidates, default=0)
        )
        used_tokens[sequences[chunk]] += lengths[chunk]


def test_packed_chunks_contain_every_token_exactly_once(spark, byte_tokenizer):
    rows = edge_case_rows() + [(n, random_text(n, n % 90)) for n in range(200)]
    window = 128
    chunks = tuples(
        pack_documents(
            documents(spark, rows),
            byte_tokenizer,
            end_id=1,
            window=window,
            pool_tokens=5000,
        )
    )
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    encoded = [
        (doc_id, encode(tokenizer, text, 1))
        for doc_id, text in rows
        if doc_id is not None
    ]
    expected = [
        (doc, i, len(ids), ids[i : i + window])
        for doc, ids in encoded
        for i in range(0, len(ids), window)
    ]
    assert [
        (c[0], c[1], c[3], np.frombuffer(c[6], TOKEN_DTYPE).tolist()) for c in chunks
    ] == sorted(expected)
    used_tokens = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (chunk[4], chunk[5], chunk[2]) for chunk in chunks
    ):
        assert offset == used_tokens[sequence_id] <= window - length
        used_tokens[sequence_id] += length


def test_sample_corpus_is_packed_with_little_padding(spark, small):
    chunks = tuples(queries.packed_sequences(spark, small), "sequence_id", "length")
    assert sum(length for _, length in chunks) > 0.98 * 2048 * len(dict(chunks))


@pytest.mark.parametrize(
    "size, symbols", [(1, 1), (512, 2), (700, 256), (1024, 257), (150_000, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy_reference(size, symbols):
    rng = np.random.default_rng(size)
    tokens = (
        rng.permutation(
            np.append(np.arange(symbols), rng.zipf(1.5, size - symbols) % symbols)
        )
        * 3
    )
    serialized = Shard.of(
        EncodedDocuments(np.array([7]), tokens.astype(np.uint32), np.array([size]))
    ).to_bytes()
    shard = Shard.from_bytes(serialized)
    positions = np.append(rng.integers(size, size=300), size - 1)
    assert np.array_equal(shard.tokens(), tokens) and np.array_equal(
        shard.access(positions), tokens[positions]
    )
    for token in {1, 3, *tokens[positions[:10]]}:
        occurrences = np.flatnonzero(tokens == token)
        assert np.array_equal(
            shard.rank(token, positions + 1),
            np.searchsorted(occurrences, positions + 1),
        )
        assert np.array_equal(
            shard.select(token, np.arange(len(occurrences))), occurrences
        )
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(serialized[:-1] + bytes([serialized[-1] ^ 1]))


def test_store_round_trip_and_lookups(spark, word_tokenizer, tmp_path):
    rows = [(7 * n % 100, random_text(n, n)) for n in range(100)] + edge_case_rows()
    store_dir = str(tmp_path / "a store")
    tokenizer = Tokenizer.from_file(word_tokenizer)
    TokenStore.write(
        documents(spark, rows), store_dir, word_tokenizer, end_id=2, shard_tokens=3000
    )
    store = TokenStore(spark, store_dir)
    encoded = sorted(
        (doc_id, encode(tokenizer, text, 2))
        for doc_id, text in rows
        if doc_id is not None
    )
    indexed = list(
        zip(
            accumulate((len(ids) for _, ids in encoded), initial=0),
            encoded,
            strict=False,
        )
    )
    expected = [
        (doc, pos, len(ids), np.array(ids, TOKEN_DTYPE).tobytes())
        for pos, (doc, ids) in indexed
    ]
    assert tuples(store.documents()) == expected

    stream = [token for _, ids in encoded for token in ids]
    assert store.manifest().count() > 5
    assert (
        tuples(store.tokens_between(2500, 7000)) == list(enumerate(stream))[2500:7000]
    )
    assert tuples(store.counts([2, stream[9], 60_000])) == [
        (t, stream.count(t)) for t in (2, stream[9], 60_000)
    ]
    assert tuples(store.occurrences(2)) == [
        (doc, len(ids) - 1, pos + len(ids) - 1) for pos, (doc, ids) in indexed
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, rows), store_dir, word_tokenizer, end_id=2)


def test_empty_table(spark, word_tokenizer, tmp_path):
    empty = documents(spark, [])
    assert pack_documents(empty, word_tokenizer, end_id=1).count() == 0
    assert (
        TokenStore.write(empty, str(tmp_path / "store"), word_tokenizer, end_id=2)
        .documents()
        .count()
        == 0
    )
