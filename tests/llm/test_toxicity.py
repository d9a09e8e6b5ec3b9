import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from ledgersift.llm import queries
from ledgersift.llm.toxicity import PruningConfig, fit_toxicity_model, score_toxicity
from ledgersift.operators.frames import literal_frame
from ledgersift.session import settings
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import tuples, values

LABEL_SCHEMA = "doc_id long, label int"


def fit(spark, texts, labels, **kwargs):
    labels_df = literal_frame(spark, enumerate(labels), LABEL_SCHEMA)
    return fit_toxicity_model(documents(spark, enumerate(texts)), labels_df, **kwargs)


def even_text(seed):
    return random_text(seed, 40, vocabulary=6 + seed % 2)


def text_with_a_hot_pair(seed):
    return " of the ".join(random_text(seed, 14, vocabulary=500).split())


@pytest.mark.parametrize("text", [even_text, text_with_a_hot_pair])
def test_unpruned_ratio_matches_reference_interpolated_kneser_ney(
    spark, without_broadcast, text
):
    texts = [text(n) for n in range(30)]
    labels = [n % 2 for n in range(30)]
    padded = [["", "", *text.split()] for text in texts]
    trigrams = {
        (y, *words[i : i + 3])
        for words, y in zip(padded, labels, strict=True)
        for i in range(40)
    }
    bigrams = Counter((y, v, w) for y, _, v, w in trigrams)
    unigrams = Counter((y, w) for y, _, w in bigrams)

    def probability(y, v, w):
        p_pooled = (unigrams[0, w] + unigrams[1, w] - 0.75) / unigrams.total()
        class_counts = [count for key, count in unigrams.items() if key[0] == y]
        p_unigram = (
            max(unigrams[y, w] - 0.75, 0) + 0.75 * len(class_counts) * p_pooled
        ) / sum(class_counts)
        counts = [count for key, count in bigrams.items() if key[:2] == (y, v)]
        return (
            (max(bigrams[y, v, w] - 0.75, 0) + 0.75 * len(counts) * p_unigram)
            / sum(counts)
            if counts
            else p_unigram
        )

    expected = [
        sum(
            math.log(
                probability(1, *words[i : i + 2]) / probability(0, *words[i : i + 2])
            )
            for i in range(1, 41)
        )
        for words in padded
    ]
    model = fit(
        spark,
        texts,
        labels,
        pruning=PruningConfig(min_ratio=1, min_evidence=-1),
        calibration_per_class=2,
    )
    assert model.ratio.per_word(pa.array(texts)) * 50 == pytest.approx(expected)


def test_learns_toxic_bigram_of_benign_words_and_scores_edge_case_rows(spark):
    def make_text(seed, toxic):
        # The synthetic phrase "w1 w2" is a placeholder for an insult.
        parts = [random_text(f"{seed} {n}", 8, 300) for n in range(6)] + (
            ["w1 w2"] * 2 if toxic else ["w1", "w2"] * 2
        )
        return " w7 ".join(random.Random(seed).sample(parts, len(parts))).replace(
            " w7 w1", f" w{10 + seed % 250} w1"
        )

    labels = [int(n % 4 == 0) for n in range(300)]
    model = fit(
        spark,
        [*map(make_text, range(300), labels), None, "no label"],
        [*labels, 0, None],
    )
    rows = [
        *edge_case_rows(),
        (1, make_text(1000, True)),
        (2, make_text(1001, False)),
        (3, make_text(1000, True).upper()),
    ]
    actual = tuples(score_toxicity(documents(spark, rows), model))
    assert [row[0] for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    scores, ratios = ({row[0]: row[column] for row in actual} for column in (1, 2))
    assert {doc_id for doc_id, score in scores.items() if score >= 0.3} == {1, 3}
    assert all(0 <= score <= 1 for score in scores.values())
    assert ratios[9001] == ratios[9002] == ratios[9003] == 0


def test_pruning_retains_weakest_bigram_among_many_stronger_ones(spark):
    # Synthetic data: 211,600 toxic bigrams have four distinct left contexts each; "you there" has only three.
    strong_texts = [
        " ".join(f"c{n} a{a} b{b}" for b in range(460) for n in range(4))
        for a in range(460)
    ]
    toxic = [*strong_texts, "c0 you there c1 you there c2 you there"]
    benign = [random_text(n, 20_000, 400) for n in range(300)] + [
        f"w{n} you w{n} there w{n}" for n in range(400)
    ]
    model = fit(
        spark,
        toxic + benign,
        [1] * len(toxic) + [0] * len(benign),
        pruning=PruningConfig(min_evidence=6),
    )
    ratios = model.ratio.per_word(pa.array(["w1 you there", "w1 there you"]))
    assert (ratios[0] - ratios[1]) * 13 > 3


def test_scores_match_with_and_without_broadcast(spark):
    texts = [random_text(n, 60, 40) + f" bad{n % 3} word" * (n % 2) for n in range(200)]
    model = fit(spark, texts, [n % 2 for n in range(200)])
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            *enumerate(texts),
            (1, texts[1]),
            (1, texts[1]),
            (1, texts[2]),
        ],
    )
    expected = tuples(score_toxicity(docs, model))
    assert all(table.count() for table in model.ratio[:3])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert tuples(score_toxicity(docs, model)) == expected
        assert score_toxicity(documents(spark, []), model).count() == 0


def test_classifies_held_out_documents_accurately(spark, medium):
    scored = queries.document_toxicity(spark, medium).join(
        queries.read_table(spark, medium, "labels"), "doc_id"
    )
    positive_rates = dict(
        tuples(scored.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02
    # Text corruption removed all offensive words from some low-quality documents that are still labelled toxic.
    assert (
        scored.filter("held_out AND toxic = 1 AND quality = 1")
        .groupBy()
        .avg("predicted")
        .first()[0]
        > 0.95
    )


def test_handles_single_class_and_empty_training_sets(spark):
    model = fit(spark, ["some words", "more words"], [0, 0])
    assert (
        len(
            set(
                values(
                    score_toxicity(documents(spark, edge_case_rows()), model), "score"
                )
            )
        )
        == 1
    )
    assert score_toxicity(documents(spark, []), fit(spark, [], [])).count() == 0
