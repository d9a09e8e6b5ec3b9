import hashlib
import re
from collections import defaultdict

import pytest

from ledgersift import statements
from ledgersift.llm import queries
from ledgersift.llm.exact_dedup import find_exact_duplicates, tree_merge_fingerprints
from ledgersift.operators.frames import literal_frame
from tests.llm.corpus import documents, edge_case_rows, texts_by_id
from tests.support import assert_matches_sql, tuples


def test_sample_corpus_matches_sql(spark, small):
    sql = statements.statement("exact_duplicate_documents")
    assert (
        assert_matches_sql(queries.exact_duplicate_documents(spark, small), sql, small)
        > 0
    )


def test_edge_cases_and_hot_key_match_brute_force(spark, without_broadcast):
    variants = ["a b", "a\tb", "a \r\n b", " a b", "a b ", "A b", "a\u00a0b"]
    rows = (
        edge_case_rows()
        + list(enumerate(variants))
        + [(100 + n, "hot" if n % 3 else f"t{n % 40}") for n in range(600)]
    )
    ids_by_digest = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        ids_by_digest[
            hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text).encode()).hexdigest()
        ].append(doc_id)
    expected = [
        (doc_id, min(ids), len(ids), doc_id == min(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]
    assert tuples(find_exact_duplicates(documents(spark, rows))) == sorted(expected)


@pytest.mark.parametrize("fan_in", [2, 3])
def test_multi_round_tree_merge_requires_full_fingerprint_match(spark, fan_in):
    def make_fingerprint(n):
        # Texts 0 and 1 simulate a hash collision: same digest, different verification bytes.
        return hashlib.sha256(bytes([max(n, 1)])).digest() + bytes([n]) + bytes(11)

    rows = [(doc_id, make_fingerprint(doc_id % 50)) for doc_id in range(400)] + [
        (400, make_fingerprint(200))
    ]
    fingerprints = literal_frame(
        spark, rows, "doc_id long, fingerprint binary"
    ).repartition(7)
    assert tuples(tree_merge_fingerprints(fingerprints, fan_in)) == sorted(
        (make_fingerprint(n), n, 8) for n in range(50)
    )


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
