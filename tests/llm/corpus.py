"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

from ledgersift.operators.frames import literal_frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key size score kept row lines removed_lines component_id col slot start ids n_lines sha256 content".split()


def random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def table(spark, rows, schema, partitions=3):
    """Build a DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = literal_frame(spark, rows, schema).coalesce(partitions)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, rows, partitions=3):
    return table(spark, rows, "doc_id long, text string", partitions)


def edge_case_rows():
    """Return rows covering null and blank texts, a null ID, a duplicate row, extreme IDs and very long texts."""
    return [
        (-(2**63), "the smallest id"),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (None, "a row without an id"),
        (9004, "a row that is there twice"),
        (9004, "a row that is there twice"),
        (9005, "ÀÉ ß 漢字 🙂 no\u00a0break \x00 <|endoftext|>"),
        (9006, random_text("long", 60_000)),
        (9007, "again " * 30_000),
        (9008, "x\n" * 20_000),
        (2**63 - 1, "the largest id"),
    ]


def texts_by_id(rows):
    return {doc_id: text or "" for doc_id, text in rows if doc_id is not None}


def brute_force_components(ids, edges):
    """Each id with the smallest id of its connected component."""
    labels = {node_id: node_id for node_id in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
