import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from ledgersift.llm import embedding_dedup, vamana
from ledgersift.llm.embedding_dedup import SearchParams, find_embedding_duplicates
from ledgersift.operators.frames import literal_frame
from tests.llm.corpus import brute_force_components, table
from tests.support import tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(rng, centroids, cluster_size, noise):
    return np.repeat(centroids, cluster_size, axis=0) + noise * rng.normal(
        size=(len(centroids) * cluster_size, 32)
    )


def brute_force_dedup(vectors, labels):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = brute_force_components(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return adjacency.sum(axis=1), np.array(list(components.values()))


def search(spark, vectors, labels, **options):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    result = find_embedding_duplicates(
        table(spark, rows, VECTOR_SCHEMA), threshold=0.93, **options
    )
    return np.array(tuples(result, "vec_id", "n_links", "component_id", "recall")).T[1:]


def test_robust_prune_drops_occluded_candidate():
    angles = np.radians([0, 10, 20, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    candidates = np.tile([3, 2, 1, 1, 0, -1], (4, 1))
    assert vamana.robust_prune(vectors, candidates, 3, alpha=1.2)[0].tolist() == [
        1,
        3,
        -1,
    ]
    assert vamana.robust_prune(vectors, candidates, 3, alpha=3.0)[0].tolist() == [
        1,
        2,
        3,
    ]


def test_high_recall_and_no_false_positives_with_dense_cluster(
    spark, without_broadcast
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(401, 32))
    vectors = np.vstack(
        [
            make_clustered_vectors(rng, centroids[:1], 600, 0.1),
            make_clustered_vectors(rng, centroids[1:], 3, 0.26),
        ]
    )
    vectors = vectors.astype(np.float32)
    labels = np.append(np.zeros(600, int), np.arange(1200) // 6 % 2)
    link_counts, components, _ = search(spark, vectors, labels, shard_rows=400)
    expected_counts, expected_components = brute_force_dedup(vectors, labels)
    assert (link_counts <= expected_counts).all() and (link_counts[:600] == 599).all()
    assert link_counts[600:].sum() >= 0.95 * expected_counts[600:].sum()
    assert (expected_components[components.astype(int)] == expected_components).all()
    assert (components == expected_components).mean() > 0.97


def test_audit_measures_recall_and_increases_search_effort(spark):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(rng, rng.normal(size=(300, 32)), 2, 0.22).astype(
        np.float32
    )
    labels = np.zeros(600, int)
    link_counts, _, recall = search(
        spark, vectors, labels, effort=SearchParams(2, 4, 4), shard_rows=200
    )
    assert (
        0.95
        <= recall[0]
        == pytest.approx(
            link_counts.sum() / brute_force_dedup(vectors, labels)[0].sum()
        )
    )


def test_audit_expands_sample_until_it_finds_rare_missed_link(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(300, 32)).astype(np.float32)
    duplicate_id, original_id = (
        row.id for row in spark.range(300).orderBy(xxhash64("id").desc()).take(2)
    )
    vectors[duplicate_id] = vectors[original_id] + 0.01
    empty_result = literal_frame(spark, [], "vec_id long, links long, leader long")
    monkeypatch.setattr(embedding_dedup, "_search", lambda *_: empty_result)
    with pytest.raises(RuntimeError, match="recall is only 0.000"):
        search(spark, vectors, np.zeros(300, int), audit_rows=100, attempts=1)


def test_recall_is_null_when_no_duplicates_exist(spark):
    result = find_embedding_duplicates(
        table(spark, [(1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)], VECTOR_SCHEMA),
        threshold=0.93,
    )
    assert tuples(result, "n_links", "recall") == [(0, None)] * 2


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [3e38, 1e37], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (8, [1.0], 1),
    ]
    result = find_embedding_duplicates(
        table(spark, rows, VECTOR_SCHEMA), threshold=0.93
    ).drop("recall")
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(4, 9), *range(100, 112)]
    ]
    assert tuples(result) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def test_empty_table(spark):
    assert (
        find_embedding_duplicates(
            table(spark, [], VECTOR_SCHEMA), threshold=0.93
        ).count()
        == 0
    )
