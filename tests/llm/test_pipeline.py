from collections import Counter

from pyspark.sql.functions import col

import corpus_pipeline
from ledgersift.llm import queries
from ledgersift.sources.scratch import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows, random_text, table
from tests.support import tuples, values

DOCUMENT_SCHEMA = "text string, doc_id long, lang string, source string, n_chars long"


def edge_case_documents(spark, extra=()):
    rows = [
        (text, doc_id, None, "web" if doc_id == 1 else None, None)
        for doc_id, text in [*edge_case_rows(), *extra]
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def apply_stage(stage, spark, docs, data_dir):
    result = materialize(stage(spark, docs, data_dir))
    assert result.dtypes == docs.dtypes
    assert set(tuples(result, *CONFLICTING_COLUMNS)) <= {tuple(CONFLICTING_COLUMNS)}
    return result


def test_run_packs_high_quality_documents_at_most_twice(spark, small):
    chunks = corpus_pipeline.run(spark, small)
    doc_counts = Counter(values(chunks.filter("start = 0"), "doc_id"))
    quality_labels = dict(
        tuples(queries.read_table(spark, small, "labels"), "doc_id", "quality")
    )
    duplicates = queries.exact_duplicate_documents(spark, small).filter(~col("kept"))
    assert set(doc_counts.values()) == {1, 2} and len(doc_counts) > 600
    assert sum(quality_labels.get(doc_id) == 0 for doc_id in doc_counts) <= 2
    assert not doc_counts.keys() & set(values(duplicates, "doc_id"))


def test_quality_stage_handles_edge_case_rows(spark, tiny):
    doc_ids = values(
        apply_stage(
            corpus_pipeline.filter_quality, spark, edge_case_documents(spark), tiny
        ),
        "doc_id",
    )
    assert not {None, 9007} & set(doc_ids) and doc_ids.count(9004) in (0, 2)


def test_line_dedup_stage_rewrites_text_and_drops_emptied_documents(spark, tiny):
    docs = edge_case_documents(
        spark, [(1, "menu\nfirst"), (2, "menu\nsecond"), (3, "menu\n \nfirst")]
    )
    rows = tuples(
        apply_stage(corpus_pipeline.remove_repeated_lines, spark, docs, tiny),
        "doc_id",
        "text",
        "n_chars",
    )
    assert (
        rows[1:5]
        == [(1, "menu\nfirst", 10), (2, "second", 6), (9001, "", 0), (9002, "", 0)]
        and len(rows) == 13
    )


def test_near_dedup_stage_keeps_one_row_per_cluster(spark, tiny):
    docs = edge_case_documents(
        spark, [(1, random_text(1, 100)), (2, random_text(1, 101))]
    )
    doc_ids = values(
        apply_stage(corpus_pipeline.remove_near_duplicates, spark, docs, tiny), "doc_id"
    )
    assert doc_ids == [-(2**63), 1, *range(9001, 9009), 2**63 - 1]


def test_mixing_stage_upsamples_small_source_and_packing_preserves_copies(spark, tiny):
    mixed = apply_stage(
        corpus_pipeline.mix_sources,
        spark,
        edge_case_documents(spark, [(1, random_text(1, 100))]),
        tiny,
    )
    doc_counts = Counter(values(mixed, "doc_id"))
    assert doc_counts[1] == max(doc_counts.values()) == 2 and not doc_counts.keys() & {
        None,
        9001,
        9002,
        9003,
    }
    assert (
        Counter(
            values(
                corpus_pipeline.pack_sequences(spark, mixed, tiny).filter("start = 0"),
                "doc_id",
            )
        )
        == doc_counts
    )


def test_all_stages_handle_empty_table(spark, tiny):
    docs = table(spark, [], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tiny))
    assert docs.count() == 0
