import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from ledgersift.llm.deletions import HashedLines, is_within_edit_distance
from ledgersift.llm.line_dedup import deduplicate_lines
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import tuples


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def similar_lines(count):
    """Generate near-duplicate lines over a small vocabulary by applying a few random edits to earlier lines."""
    rng = random.Random(0)
    lines = [rng.choices("aabc", k=length) for length in (2, 4, 8, 12, 16)]
    while len(lines) < count:
        words = list(rng.choice(lines))
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choices(
                "abcd", k=rng.randrange(2)
            )
        lines.append(words)
    return rng.sample(lines, count)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_lines_within_edit_distance_share_anchor_and_variant(max_edits):
    lines = [line for line in similar_lines(150) if len(line) >= 4]
    hashed = HashedLines(pa.array(map(" ".join, lines)))
    anchors = defaultdict(set)
    variants = defaultdict(set)
    for keys_by_row, blocks in (
        (anchors, [hashed.anchors(max_edits, 4)]),
        (variants, hashed.variants(max_edits)),
    ):
        for row, key in (
            pair for block in blocks for pair in zip(*block[:2], strict=True)
        ):
            keys_by_row[row].add(key)
    for a, b in combinations(range(len(lines)), 2):
        is_match = distance(lines[a], lines[b]) <= max_edits
        assert is_within_edit_distance(lines[a], lines[b], max_edits) == is_match
        assert not is_match or (anchors[a] & anchors[b] and variants[a] & variants[b])


@pytest.mark.parametrize("max_edits", [1, 2])
def test_removed_lines_match_brute_force(spark, without_broadcast, max_edits):
    lines = similar_lines(240)

    def is_duplicate(line, earlier):
        return line == earlier or (
            min(len(line), len(earlier)) >= 4 and distance(line, earlier) <= max_edits
        )

    is_removed = [
        bool(line) and any(is_duplicate(line, earlier) for earlier in lines[:i])
        for i, line in enumerate(lines)
    ]
    rows, expected = [], []
    for start in range(0, 240, 6):
        doc_lines = [" ".join(line) for line in lines[start : start + 6]]
        removed = [i for i in range(6) if is_removed[start + i]]
        rows.insert(0, (start, "\n".join(doc_lines)))
        expected.append(
            (
                start,
                6,
                len(removed),
                removed,
                "\n".join(line for i, line in enumerate(doc_lines) if i not in removed),
            )
        )
    assert (
        tuples(
            deduplicate_lines(documents(spark, rows), max_edits=max_edits, min_words=4)
        )
        == expected
    )


def test_handles_edge_cases_and_frequent_boilerplate(spark):
    near_duplicates = [
        (9100, random_text("long", 60_000) + " more"),
        (9101, "again " * 29_999),
    ]
    near_duplicates.append((9102, "\n the  smallest\tid\r\n\nnew"))
    boilerplate_rows = [
        (n, f"this page was last changed by user {n} on a Monday\nbody {n}")
        for n in range(2000)
    ]
    rows = edge_case_rows() + near_duplicates + boilerplate_rows
    changed_texts = {9008: "x\n", 9100: "", 9101: "", 9102: "\n\nnew"} | {
        n: f"body {n}" for n in range(1, 2000)
    }
    expected = sorted(
        (doc_id, changed_texts.get(doc_id, text or ""))
        for doc_id, text in rows
        if doc_id is not None
    )
    assert (
        tuples(deduplicate_lines(documents(spark, rows)), "doc_id", "text") == expected
    )


def test_empty_table(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0
