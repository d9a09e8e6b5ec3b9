"""Toxicity scoring using the likelihood ratio of two Kneser-Ney language models, one per class.

Each class has an interpolated bigram model that backs off to the class's unigram model, which in turn backs
off to a unigram model shared by both classes. All counts are continuation counts (the number of distinct
words preceding an n-gram), so duplicated passages count only once.

The models are pruned to the n-grams that discriminate between the classes. All other n-grams, including
all rare ones, get their probability from the shared counts, renormalised so that each model still sums
to 1. The shared probability cancels in the ratio, so only the retained n-grams are stored. These tables
can be any size: small ones are broadcast, and larger ones are joined to the texts' bigrams.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    rint,
    shiftright,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgersift.llm.arrays import (
    find_in_sorted,
    concat_ranges,
    lengths_to_row_indices,
    run_start_mask,
)
from ledgersift.llm.tasks import (
    Batches,
    hint_shuffle_hash,
    select_id_and_text,
    map_partitions,
    map_texts,
)
from ledgersift.llm.words import is_alphanumeric, split_words
from ledgersift.operators.frames import literal_frame, union_by_name
from ledgersift.operators.joins import (
    SkewProfile,
    add_salt,
    fits_broadcast_threshold,
    semi_join,
    lookup,
    shuffle_partitions,
    salt_count_per_key,
)
from ledgersift.sources.scratch import Workspace, materialize_counted

_CLASSES = ("ordinary", "toxic")
# A word id is 31 bits of the word's hash, and a bigram id packs two word ids. Id 0 marks the start of a text.
_WORD_BITS = 31
_WORD_MASK = (1 << _WORD_BITS) - 1
# Pseudo-count of neutral words added to each text's length, so one word can't dominate a very short text.
_PRIOR_WORDS = 10
# Trigrams are larger than their source texts, so bigrams are counted in passes that each shuffle a subset.
_PASSES = 2
# Terms are quantised to multiples of this step, so their sum is exact and independent of order.
_QUANTISATION_STEP = 2.0**-32


class PruningConfig(NamedTuple):
    """Thresholds that decide which unigrams and bigrams keep class-specific counts.

    An n-gram must be `min_ratio` times as frequent in one class as in the other, which filters out function
    words and differences in language mix. Its Dunning log-likelihood statistic must also reach `min_evidence`,
    by default the 0.1 percent significance level. Every n-gram that passes both tests is retained.
    """

    min_ratio: float = 5.0
    min_evidence: float = 10.83

    def keeps(self, totals: np.ndarray) -> Column:
        """Return a predicate for rows whose counts pass both thresholds, given the per-class totals."""
        shares = (totals / totals.sum()).ravel().tolist()
        combined_count = col("ordinary") + col("toxic")
        lifts = {
            name: try_divide(name, combined_count * share)
            for name, share in zip(_CLASSES, shares, strict=True)
        }
        evidence = 2 * sum(
            coalesce(col(name) * log(lift), lit(0.0)) for name, lift in lifts.items()
        )
        meets_min_ratio = greatest(*lifts.values()) >= self.min_ratio * least(
            *lifts.values()
        )
        return meets_min_ratio & (evidence >= self.min_evidence)


class TermTable(NamedTuple):
    """Lookup table from sorted keys to their log-likelihood ratio terms."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, lookup_keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        """Return the value for each key, or `default` where the key is missing."""
        positions = find_in_sorted(self.keys, lookup_keys)
        return np.where(positions >= 0, np.append(self.values, 0.0)[positions], default)


class _InMemoryLikelihoodRatio(NamedTuple):
    """In-memory form of a `LikelihoodRatio` that is small enough to broadcast."""

    pairs: TermTable
    backoffs: TermTable
    words: TermTable
    shared_backoff: float

    def per_word(self, texts: pa.Array) -> np.ndarray:
        """Return the length-normalised log-likelihood ratio of each text."""
        word_ids, prev_ids, _, word_counts = _extract_trigrams(texts)
        backoff_ratios = self.backoffs.get(prev_ids, 0.0) + self.words.get(
            word_ids, self.shared_backoff
        )
        ratios = self.pairs.get(prev_ids << _WORD_BITS | word_ids, backoff_ratios)
        return np.bincount(
            lengths_to_row_indices(word_counts), ratios, len(word_counts)
        ) / (word_counts + _PRIOR_WORDS)


class LikelihoodRatio(NamedTuple):
    """Log P(word | previous word) under the toxic model minus that under the ordinary model, in back-off form.

    Each table has `key` and `value` columns. `rows` is the total row count of the three tables.
    """

    pairs: DataFrame
    backoffs: DataFrame
    words: DataFrame
    shared_backoff: float
    rows: int

    def rate(self, texts: DataFrame) -> DataFrame:
        """Return `doc_id` and the length-normalised `log_ratio` for each row of `doc_id` and `text`."""
        return (
            self._rate_in_tasks(texts)
            if fits_broadcast_threshold(self.pairs, self.rows)
            else self._rate_by_join(texts)
        )

    def per_word(self, texts: pa.Array) -> np.ndarray:
        """Apply `rate` to in-memory texts and return the ratios in input order."""
        texts_df = self.pairs.sparkSession.createDataFrame(
            pa.table({"doc_id": np.arange(len(texts)), "text": texts})
        )
        return (
            self.rate(select_id_and_text(texts_df))
            .toArrow()
            .sort_by("doc_id")["log_ratio"]
            .to_numpy()
        )

    def _rate_in_tasks(self, texts: DataFrame) -> DataFrame:
        tables = (
            table.toArrow().sort_by("key")
            for table in (self.pairs, self.backoffs, self.words)
        )
        term_tables = (
            TermTable(table["key"].to_numpy(), table["value"].to_numpy())
            for table in tables
        )
        broadcast_model = texts.sparkSession.sparkContext.broadcast(
            _InMemoryLikelihoodRatio(*term_tables, self.shared_backoff)
        )

        def score_batch(batch: pa.RecordBatch) -> dict:
            return {
                "doc_id": batch["doc_id"],
                "log_ratio": broadcast_model.value.per_word(batch["text"]),
            }

        return map_texts(texts, score_batch, "doc_id long, log_ratio double")

    def _rate_by_join(self, texts: DataFrame) -> DataFrame:
        bigrams = _add_word_columns(_count_bigrams_per_text(texts))
        skew_profile = SkewProfile(bigrams, "before", "word", "pair")
        for key, table in (
            ("before", self.backoffs),
            ("word", self.words),
            ("pair", self.pairs),
        ):
            bigrams = lookup(
                bigrams,
                table.toDF(key, f"of_{key}"),
                key,
                "left",
                spread_by="digest",
                profile=skew_profile,
            )
        backoff_ratio = zeroifnull("of_before") + coalesce(
            "of_word", lit(self.shared_backoff)
        )
        doc_totals = bigrams.groupBy("doc_id", "digest").agg(
            F.sum(col("times") * coalesce("of_pair", backoff_ratio)).alias("total"),
            F.sum("times").alias("length"),
            count_if(col("times") == 0).cast("int").alias("copies"),
        )
        ratio = (
            col("total")
            / col("copies")
            / (col("length") / col("copies") + _PRIOR_WORDS)
        )
        return doc_totals.select(
            "doc_id", explode(array_repeat(ratio, "copies")).alias("log_ratio")
        )


class ToxicityModel(NamedTuple):
    """The language models' likelihood ratio and a monotonic calibration curve from ratio to toxicity probability."""

    ratio: LikelihoodRatio
    knots: np.ndarray
    probabilities: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    calibration_per_class: int = 15_000,
    pruning: PruningConfig = PruningConfig(),
    discount: float = 0.75,
) -> ToxicityModel:
    """Fit both language models using `labels`, which has `doc_id` and `label` (1 for toxic, 0 for ordinary).

    N-grams are counted over the full text of every labelled document. Only the calibration curve is fitted
    on a deterministic pseudo-random sample, of at most `calibration_per_class` documents per class.

    Other labels, such as null, are ignored. A document with both labels is treated as toxic, and duplicate
    rows count once. If either class has no documents, all texts get the same score.
    """
    doc_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    with Workspace(docs.sparkSession) as workspace:
        doc_labels = workspace.store(doc_labels)
        class_counts = dict(doc_labels.groupBy("label").count().collect())
        texts = workspace.store(
            select_id_and_text(docs).join(hint_shuffle_hash(doc_labels), "doc_id")
        )
        bigrams = _count_bigram_contexts(texts, workspace)
        words = workspace.store(_count_word_contexts(bigrams))
        ratio = _estimate_likelihood_ratio(bigrams, words, pruning, discount, workspace)
        scored = _score_calibration_sample(
            texts, doc_labels, ratio, calibration_per_class
        )
    return ToxicityModel(
        ratio,
        *_calibrate(
            scored["ratio"].to_numpy(), scored["label"].to_numpy(), class_counts
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and the per-word `log_ratio` for each row of `docs`.

    A model within the session's broadcast threshold needs one pass and no shuffle. A larger one is joined to
    each text's bigrams, with identical results. Null, empty or wordless texts have a ratio of 0, and long
    texts are not truncated. Duplicate rows each get the same score, rows with a null id are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    ratio, knots, probabilities = model

    def add_scores(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.add_column(
                1,
                "score",
                pa.array(
                    np.interp(batch["log_ratio"].to_numpy(), knots, probabilities)
                ),
            )

    return map_partitions(
        ratio.rate(select_id_and_text(docs)),
        add_scores,
        "doc_id long, score double, log_ratio double",
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the id of each lower-cased word, the ids of the two preceding words, and each text's word count."""
    words = split_words(pc.utf8_lower(texts), is_alphanumeric)
    word_ids = words.hashes.view(np.int64) & _WORD_MASK
    positions = concat_ranges(0, words.counts)
    return (
        word_ids,
        np.roll(word_ids, 1) * (positions > 0),
        np.roll(word_ids, 2) * (positions > 1),
        words.counts,
    )


def _count_bigrams_per_text(texts: DataFrame) -> DataFrame:
    """Count the occurrences (`times`) of each bigram (`pair`) per input row, keyed by `doc_id` and `digest`.

    Each row also emits a sentinel null bigram with count 0, so wordless rows are kept and duplicates can be counted.
    """

    def count_bigrams(batch: pa.RecordBatch) -> dict:
        word_ids, prev_ids, _, word_counts = _extract_trigrams(batch["text"])
        bigram_ids = prev_ids << _WORD_BITS | word_ids
        row_indices = lengths_to_row_indices(word_counts)
        bigram_ids = bigram_ids[np.lexsort((bigram_ids, row_indices))]
        run_starts = np.flatnonzero(
            run_start_mask(row_indices) | run_start_mask(bigram_ids)
        )
        bigram_counts = np.pad(
            np.diff(run_starts, append=len(bigram_ids)), (0, len(word_counts))
        )
        bigrams = pa.array(
            np.pad(bigram_ids[run_starts], (0, len(word_counts))),
            mask=bigram_counts == 0,
        )
        doc_keys = batch.select(["doc_id", "digest"]).take(
            np.append(row_indices[run_starts], np.arange(len(word_counts)))
        )
        return {
            "doc_id": doc_keys["doc_id"],
            "digest": doc_keys["digest"],
            "pair": bigrams,
            "times": bigram_counts,
        }

    hashed_texts = texts.withColumn("digest", xxhash64("doc_id", "text"))
    return map_texts(
        hashed_texts, count_bigrams, "doc_id long, digest long, pair long, times long"
    )


def _count_bigram_contexts(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Count the distinct words preceding each bigram (`pair`), per class.

    Deduplication and counting share one shuffle. Skewed bigrams are salted by the preceding word to spread
    them across tasks, and only those need a second aggregation to merge their partial counts.
    """

    def extract_distinct_trigrams(batch: pa.RecordBatch) -> dict:
        word_ids, prev_ids, prev2_ids, word_counts = _extract_trigrams(batch["text"])
        bigram_ids = prev_ids << _WORD_BITS | word_ids
        contexts = prev2_ids << 1 | np.repeat(batch["label"], word_counts)
        order = np.lexsort((contexts, bigram_ids))
        unique_indices = order[
            run_start_mask(bigram_ids[order]) | run_start_mask(contexts[order])
        ]
        return {"pair": bigram_ids[unique_indices], "context": contexts[unique_indices]}

    trigrams = map_texts(texts, extract_distinct_trigrams, "pair long, context long")
    salt_count = salt_count_per_key(trigrams, "pair")
    salted = add_salt(trigrams, "pair", "context", salt_count)
    count_exprs = [
        count_if(col("context") % 2 == label).alias(name)
        for label, name in enumerate(_CLASSES)
    ]

    def count_contexts(subset: DataFrame) -> DataFrame:
        deduplicated = subset.repartition(
            shuffle_partitions(texts.sparkSession), "pair", "_slice"
        ).distinct()
        return workspace.store(
            deduplicated.groupBy("pair", "_slice").agg(*count_exprs).drop("_slice")
        )

    partial_counts = union_by_name(
        count_contexts(salted.filter(col("pair") % _PASSES == i))
        for i in range(_PASSES)
    )
    return partial_counts.filter(salt_count == 1).union(
        partial_counts.filter(salt_count > 1).groupBy("pair").sum(*_CLASSES)
    )


def _count_word_contexts(bigrams: DataFrame) -> DataFrame:
    """Per `word` and class, count distinct predecessors and successors, and sum the counts of bigrams it starts."""
    exploded = bigrams.select(
        posexplode(_unpack_bigram()).alias("second", "word"), *_CLASSES
    )
    is_second, count_exprs = col("second") == 1, []
    for name in _CLASSES:
        count_exprs += [
            count_if(is_second & (col(name) > 0)).alias(name),
            count_if(~is_second & (col(name) > 0)).alias(f"{name}_followers"),
            F.sum(when(~is_second, col(name)).otherwise(0)).alias(f"{name}_followed"),
        ]
    return exploded.groupBy("word").agg(*count_exprs)


def _unpack_bigram() -> Column:
    return array(shiftright("pair", _WORD_BITS), col("pair").bitwiseAND(_WORD_MASK))


def _add_word_columns(bigrams: DataFrame) -> DataFrame:
    return bigrams.withColumns(
        {"before": _unpack_bigram()[0], "word": _unpack_bigram()[1]}
    )


def _estimate_likelihood_ratio(
    bigrams: DataFrame,
    words: DataFrame,
    pruning: PruningConfig,
    discount: float,
    workspace: Workspace,
) -> LikelihoodRatio:
    """Estimate probabilities for the n-grams retained by pruning, and materialize their log ratios."""
    totals = words.agg(
        *(
            F.sum(name + suffix).alias(name + suffix)
            for name in _CLASSES
            for suffix in ("", "_followed")
        ),
        *(count_if(col(name) > 0).alias(f"{name}_types") for name in _CLASSES),
    ).first()
    if not _get_class_totals(totals, "_types").all():
        return LikelihoodRatio(
            *[literal_frame(words.sparkSession, [], "key long, value double")] * 3,
            0.0,
            0,
        )
    words, shared_backoff = _add_unigram_probabilities(
        words.withColumn("own", pruning.keeps(_get_class_totals(totals))),
        totals,
        discount,
    )
    retained = _add_word_columns(
        workspace.store(
            bigrams.filter(pruning.keeps(_get_class_totals(totals, "_followed")))
        )
    )
    bigram_words = workspace.store(
        semi_join(words, "word", retained.select(explode(_unpack_bigram())).distinct())
    )
    retained = workspace.store(
        _add_bigram_probabilities(retained, bigram_words, discount)
    )
    backoff_weights = [
        (1 - F.sum(f"{name}_bigram")) / (1 - F.sum(f"{name}_unigram"))
        for name in _CLASSES
    ]
    terms = [
        retained.select(
            "pair", _log_ratio(col("ordinary_bigram"), col("toxic_bigram"))
        ),
        retained.groupBy("before").agg(_log_ratio(*backoff_weights)),
        words.filter("own").select(
            "word", _log_ratio(col("ordinary_unigram"), col("toxic_unigram"))
        ),
    ]
    tables, row_counts = zip(
        *(materialize_counted(table.toDF("key", "value")) for table in terms),
        strict=True,
    )
    return LikelihoodRatio(*tables, shared_backoff, sum(row_counts))


def _add_unigram_probabilities(
    words: DataFrame, totals: Row, discount: float
) -> tuple[DataFrame, float]:
    """Add per-class unigram probabilities. Also return the log ratio for pruned words (where `own` is false)."""
    # The probability mass discounted from the shared counts is reserved for out-of-vocabulary words.
    shared_prob = _apply_discount(col("ordinary") + col("toxic"), discount) / (
        totals["ordinary"] + totals["toxic"]
    )
    interpolated = [
        (
            _apply_discount(col(name), discount)
            + discount * totals[f"{name}_types"] * shared_prob
        )
        / totals[name]
        for name in _CLASSES
    ]
    backoff_exprs = [
        (1 - zeroifnull(F.sum(prob))) / (1 - zeroifnull(F.sum(shared_prob)))
        for prob in interpolated
    ]
    *backoff_weights, shared_backoff = (
        words.filter("own").agg(*backoff_exprs, _log_ratio(*backoff_exprs)).first()
    )
    unigram_probs = {
        f"{name}_unigram": when(col("own"), prob).otherwise(weight * shared_prob)
        for name, prob, weight in zip(
            _CLASSES, interpolated, backoff_weights, strict=True
        )
    }
    return words.withColumns(unigram_probs), shared_backoff


def _add_bigram_probabilities(
    bigrams: DataFrame, words: DataFrame, discount: float
) -> DataFrame:
    """Add the per-class probabilities P(`word`) and P(`word` | `before`) to each bigram."""
    contexts = words.selectExpr(
        "word AS before",
        *(f"{x}_{y}" for x in _CLASSES for y in ("followed", "followers")),
    )
    unigrams = words.select("word", *(f"{name}_unigram" for name in _CLASSES))
    skew_profile = SkewProfile(bigrams, "before", "word")
    bigrams = lookup(
        bigrams, contexts, "before", spread_by="word", profile=skew_profile
    )
    bigrams = lookup(
        bigrams, unigrams, "word", spread_by="before", profile=skew_profile
    )
    for name in _CLASSES:
        unigram_prob = col(f"{name}_unigram")
        reserved_mass = discount * col(f"{name}_followers")
        bigram_prob = try_divide(
            _apply_discount(col(name), discount) + reserved_mass * unigram_prob,
            f"{name}_followed",
        )
        bigrams = bigrams.withColumn(
            f"{name}_bigram", coalesce(bigram_prob, unigram_prob)
        )
    return bigrams


def _apply_discount(count: Column, discount: float) -> Column:
    return greatest(count - discount, lit(0.0))


def _get_class_totals(totals: Row, suffix: str = "") -> np.ndarray:
    return np.array([totals[name + suffix] for name in _CLASSES], float)


def _log_ratio(ordinary: Column, toxic: Column) -> Column:
    return rint(log(toxic / ordinary) / _QUANTISATION_STEP) * _QUANTISATION_STEP


def _score_calibration_sample(
    docs: DataFrame, doc_labels: DataFrame, ratio: LikelihoodRatio, max_per_class: int
) -> pa.Table:
    """Return the `label` and `ratio` of at most `max_per_class` sampled documents per class."""
    hash_ordered = (
        doc_labels.filter(col("label") == label).orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    )
    sample = broadcast(
        union_by_name(class_docs.limit(max_per_class) for class_docs in hash_ordered)
    )
    scored = ratio.rate(select_id_and_text(docs).join(sample, "doc_id", "left_semi"))
    return (
        scored.groupBy("doc_id")
        .agg(F.max("log_ratio").alias("ratio"))
        .join(sample, "doc_id")
        .toArrow()
    )


def _calibrate(
    ratios: np.ndarray, labels: np.ndarray, class_counts: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the labels on the ratios, reweighting each class to its true proportion."""
    if not len(labels):
        return np.zeros(1), np.zeros(1)
    sample_counts = np.bincount(labels, minlength=2).clip(min=1)
    weights = (
        np.array([class_counts.get(0, 0), class_counts.get(1, 0)]) / sample_counts
    )[labels]
    values, inverse = np.unique(ratios, return_inverse=True)
    pools = []
    for high, weight, toxic_weight in zip(
        values,
        np.bincount(inverse, weights),
        np.bincount(inverse, weights * labels),
        strict=True,
    ):
        low = high
        while pools and pools[-1][3] * weight >= toxic_weight * pools[-1][2]:
            low, _, prev_weight, prev_toxic_weight = pools.pop()
            weight = weight + prev_weight
            toxic_weight = toxic_weight + prev_toxic_weight
        pools.append((low, high, weight, toxic_weight))
    pools = np.array(pools)
    knots = pools[:, :2].ravel()
    probabilities = np.repeat(pools[:, 3] / pools[:, 2], 2)
    # Add a small slope to preserve the ranking of ratios within a pool.
    return knots, 0.99 * probabilities + 0.01 * np.linspace(0, 1, len(probabilities))
