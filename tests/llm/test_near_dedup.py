import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgersift import statements
from ledgersift.llm import near_dedup, queries
from ledgersift.llm.minhash import SignatureScheme, compute_shingle_sets
from ledgersift.llm.near_dedup import find_near_duplicates
from ledgersift.operators.frames import literal_frame
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    brute_force_components,
    texts_by_id,
)
from tests.support import assert_matches_sql, tuples, values


def brute_force_dedup(rows):
    words = {
        doc_id: text.encode().lower().split()
        for doc_id, text in texts_by_id(rows).items()
    }
    shingles = {
        doc: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for doc, w in words.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, size in overlaps
        if size and 4 * size >= 3 * (len(shingles[a]) + len(shingles[b]) - size)
    ]
    return sorted(
        (doc, len(shingles[doc]), root, doc == root)
        for doc, root in brute_force_components(shingles, edges).items()
    )


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "scheme",
    [SignatureScheme(), SignatureScheme(8, 6, 2, 8), SignatureScheme(16, 4, 0, 4)],
)
def test_signatures_within_hamming_radius_share_a_key(spark, scheme):
    rng = np.random.default_rng(0)
    left = rng.integers(2**scheme.bits, size=(50, scheme.symbols), dtype=np.uint16)
    # Worst case: every chunk except the first has one more mismatch than allowed.
    errors = rng.permuted(
        np.tile(np.arange(scheme.chunk_symbols), (50, scheme.chunks, 1)), axis=2
    )
    errors[:, 0] += 1
    right = left ^ (errors <= scheme.chunk_errors).reshape(50, -1) << np.uint16(
        scheme.bits - 1
    )
    planes = [scheme.to_planes(side) for side in (left, right)]
    assert ((scheme.keys(planes[0]) == scheme.keys(planes[1])).sum(axis=1) == 1).all()
    pairs = literal_frame(
        spark,
        zip(*(side.tolist() for side in planes), strict=True),
        "a array<long>, b array<long>",
    )
    assert set(
        values(pairs.select(scheme.distance(col("a"), col("b")).alias("d")), "d")
    ) == {scheme.radius}


def test_pairs_at_jaccard_threshold_are_within_hamming_radius():
    scheme = SignatureScheme()
    texts = [random_text(seed, 104) for seed in range(2000)]
    sides = texts, [text.rsplit(" ", 25)[0] for text in texts]
    distances = np.not_equal(
        *(scheme.sign(compute_shingle_sets(pa.array(side), 5)) for side in sides)
    ).sum(axis=1)
    assert (
        distances.mean() == pytest.approx(30, abs=0.5)
        and (distances > scheme.radius).sum() <= 2
    )
    assert scheme.miss_rate(0.75) < 2.5e-4 and scheme.miss_rate(0.8) < 1e-6


def test_components_match_brute_force(spark, without_broadcast, monkeypatch):
    monkeypatch.setattr(near_dedup, "_MEMBERS_PER_SLICE", 8)
    base = random_text("base", 150)
    chain = random_text("chain", 400).split()
    boundary = random_text("border", 104).split()
    texts = [apply_random_edits(base, seed, 1 + seed % 7) for seed in range(90)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text('passage', 60)} {random_text(seed, seed)}" for seed in range(40)
    ]
    texts += [
        " ".join(boundary),
        " ".join(boundary[:79]),
        " ".join(boundary[26:]),
        "Two  Words",
        "two\nwords",
        "Àb",
        "àb",
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (9100, apply_random_edits(random_text("long", 60_000), 1, 500)),
    ]
    assert tuples(find_near_duplicates(documents(spark, rows))) == brute_force_dedup(
        rows
    )


def test_sample_corpus_matches_sql(spark, small):
    sql = statements.statement("near_duplicate_documents")
    assert (
        assert_matches_sql(queries.near_duplicate_documents(spark, small), sql, small)
        > 0
    )


def test_near_duplicate_cluster_has_linear_edge_count(spark, monkeypatch):
    counts = []
    original_fn = near_dedup.connected_components
    monkeypatch.setattr(
        near_dedup,
        "connected_components",
        lambda df: counts.append(df.count()) or original_fn(df),
    )
    rows = [
        (n, apply_random_edits(random_text("base", 150), n, 1)) for n in range(1000)
    ]
    assert set(
        values(find_near_duplicates(documents(spark, rows)), "component_id")
    ) == {0}
    assert counts == [999, 999]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
