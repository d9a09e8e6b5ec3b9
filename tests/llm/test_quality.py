from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import max_by

from ledgersift.llm import queries
from ledgersift.llm.crf import forward_backward
from ledgersift.llm.quality import drop_low_quality, fit_quality_model, score_quality
from ledgersift.operators.frames import literal_frame
from tests.llm.corpus import documents, edge_case_rows
from tests.support import tuples, values


@pytest.fixture(scope="module")
def model(spark, small):
    return queries.quality_model(queries.read_table(spark, small, "documents"), small)


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 2, 7, 4])
    transitions = rng.normal(size=(2, 2))
    scores = 3 * rng.normal(size=lengths.sum())
    expected_unary = []
    expected_pairwise = np.zeros((2, 2))
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            [
                row @ emissions + sum(transitions[step] for step in pairwise(row))
                for row in labellings
            ]
        )
        expected_unary.extend(weights @ labellings / weights.sum())
        for labels, weight in zip(labellings, weights / weights.sum(), strict=True):
            np.add.at(expected_pairwise, (labels[:-1], labels[1:]), weight)
    actual_unary, actual_pairwise = forward_backward(scores, transitions, lengths)
    assert np.allclose(actual_unary, expected_unary) and np.allclose(
        actual_pairwise, expected_pairwise
    )


def test_classifies_held_out_documents_accurately(spark, small):
    scored = queries.document_quality(spark, small).join(
        queries.read_table(spark, small, "labels"), "doc_id"
    )
    positive_rates = dict(
        tuples(scored.filter("held_out").groupBy("quality").avg("predicted"))
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.1


def test_document_score_is_length_weighted_mean_of_line_scores(spark, small, model):
    labelled = queries.read_table(spark, small, "documents").join(
        queries.read_table(spark, small, "labels"), "doc_id"
    )
    bad_text, good_text = (
        text
        for _, text in tuples(
            labelled.groupBy("quality").agg(max_by("text", "n_chars"))
        )
    )
    mixed_text = f"{good_text}\n{bad_text}"
    [(_, score, line_scores)] = tuples(
        score_quality(documents(spark, [(1, mixed_text)]), model)
    )
    weights = [len(line) + 1 for line in mixed_text.split("\n")]
    boundary = good_text.count("\n") + 1
    assert score == pytest.approx(np.average(line_scores, weights=weights), abs=1e-6)
    assert max(line_scores[boundary:]) < 0.2
    assert (
        np.average(line_scores[:boundary], weights=weights[:boundary]) > 0.5
        and line_scores[boundary - 1] > 0.5
    )


def test_scoring_and_filtering_agree_on_edge_case_rows(spark, model):
    docs = documents(spark, edge_case_rows())
    scores = tuples(score_quality(docs, model), "doc_id", "score")
    assert [doc_id for doc_id, _ in scores] == sorted(
        doc_id for doc_id, _ in edge_case_rows() if doc_id is not None
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == pytest.approx(dict(scores)[9002])
    filtered_df = drop_low_quality(docs, model, 0.5)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id, score in scores if score >= 0.5
    ]


def test_handles_invalid_or_conflicting_labels_and_empty_tables(spark):
    docs = documents(spark, edge_case_rows())
    schema = "doc_id long, label int"
    invalid_labels = literal_frame(spark, [(9004, None), (None, 1), (5, 1)], schema)
    assert values(
        score_quality(docs, fit_quality_model(docs, invalid_labels)), "score"
    ) == pytest.approx([0.5] * 11)
    conflict_model = fit_quality_model(
        docs, literal_frame(spark, [(9004, 1), (9004, 0), (9001, 0)], schema)
    )
    assert (
        values(score_quality(docs.filter("doc_id = 9001"), conflict_model), "score")[0]
        < 0.5
    )
    empty = documents(spark, [])
    assert (
        score_quality(empty, conflict_model).count()
        == drop_low_quality(empty, conflict_model, 0.5).count()
        == 0
    )
