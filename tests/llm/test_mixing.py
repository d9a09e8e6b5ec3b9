from collections import Counter

import pytest

from ledgersift.llm import queries
from ledgersift.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    compute_source_targets,
)
from ledgersift.operators.frames import literal_frame
from ledgersift.session import settings
from tests.llm.corpus import edge_case_rows, random_text, table
from tests.support import collect_as_map, tuples

DOCUMENTS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def allocate_iteratively(sizes, weights, budget, epochs):
    """Allocate the budget by weight, repeatedly capping sources at the epoch limit and redistributing the excess."""
    targets, active = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while active:
        shares = {
            source: budget * weights[source] / sum(weights[other] for other in active)
            for source in active
        }
        if not (
            capped := {
                src: epochs * sizes[src]
                for src in active
                if shares[src] > epochs * sizes[src]
            }
        ):
            return targets | shares
        targets, budget, active = (
            targets | capped,
            budget - sum(capped.values()),
            active - capped.keys(),
        )
    return targets


@pytest.mark.parametrize("volume", [0.01, 1.5, 5.0])
def test_source_targets_match_iterative_allocation(spark, volume):
    sizes = {
        "a": 1000,
        "b": 10,
        "c": 300,
        "d": 0,
        None: 120,
        "e": 600,
        "unweighted": 50,
        "zero": 5,
    }
    weights = {
        "a": 1.0,
        "b": 5.0,
        "c": 2.0,
        "d": 3.0,
        None: 2.0,
        "e": 4.0,
        "zero": 0.0,
        "absent": 9.0,
    }
    sizes_df = literal_frame(spark, sizes.items(), "source string, size long")
    input_dfs = sizes_df, literal_frame(spark, weights.items(), WEIGHTS)
    actual = collect_as_map(
        compute_source_targets(*input_dfs, volume, 2), "source", "target"
    )
    assert actual == pytest.approx(
        allocate_iteratively(sizes, weights, volume * sum(sizes.values()), 2)
    )


def test_every_schedule_prefix_matches_source_weights(spark, without_broadcast):
    rows = [(n, random_text(n, 1 + n % 60), "abca"[n % 4]) for n in range(800)]
    weights = literal_frame(spark, [("a", 5.0), ("b", 2.0), ("c", 1.0)], WEIGHTS)

    def collect_spans(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            sizes = compute_document_sizes(
                table(spark, rows, DOCUMENTS, num_partitions)
            )
            return tuples(
                mix_sources(sizes, weights, max_epochs=2, block_words=50).spans
            )

    spans = collect_spans(2)
    words_by_slot = Counter()
    source_by_slot = {}
    assert spans == collect_spans(5)
    for slot, doc_id, size, _, start, length in spans:
        assert (
            source_by_slot.setdefault(slot, rows[doc_id][2]) == rows[doc_id][2]
            and 0 <= start < start + length <= size
        )
        words_by_slot[slot] += length
    assert (
        max(words_by_slot.values()) == 50
        and sum(count != 50 for count in words_by_slot.values()) <= 3
    )
    schedule = list(source_by_slot.values())
    for source, share in (("a", 5 / 8), ("b", 2 / 8), ("c", 1 / 8)):
        assert all(
            abs(schedule[:end].count(source) - share * end) < 5
            for end in range(len(schedule))
        )


def test_mix_meets_source_targets_with_edge_case_rows(spark):
    sources = ["é", "Z", None, "a", ""]
    rows = [(n, random_text(n, 400), sources[n % 5]) for n in range(200)] + [
        (*row, "a") for row in edge_case_rows()
    ]
    usage = tuples(queries.training_mix(table(spark, rows, DOCUMENTS)).usage())
    sizes, sampled_words = Counter(), Counter()
    assert [(row[0], row[2]) for row in usage] == sorted(
        {
            (doc_id, len((text or "").encode().split()))
            for doc_id, text, _ in rows
            if doc_id is not None
        }
    )
    for _, source, size, _, _, word_count in usage:
        assert 0 <= word_count <= 2 * size
        sizes[source] += size
        sampled_words[source] += word_count
    targets = allocate_iteratively(
        sizes, {"": 5, "Z": 2, "a": 1, "é": 5, None: 2}, 1.5 * sizes.total(), 2
    )
    for _, source, _, source_size, target, _ in usage:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(sampled_words[source] - target) <= 0.5


def test_mix_handles_corpus_without_words(spark):
    for rows in ([], [(1, None, None)]):
        usage = queries.training_mix(table(spark, rows, DOCUMENTS)).usage()
        assert tuples(usage) == [(1, None, 0, 0, 0.0, 0)] * len(rows)
