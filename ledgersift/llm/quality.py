"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ledgersift.llm.arrays import (
    from_binary,
    matrix_from_lists,
    matrix_to_lists,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    run_start_mask,
    to_lists,
)
from ledgersift.llm.crf import LinearChainCRF, ChainBatch
from ledgersift.llm.tasks import select_id_and_text, map_texts, make_text_udf
from ledgersift.llm.words import GOLDEN_RATIO_64, mix64, split_lines, split_words

# Byte classes whose fraction of a line is used as a feature. All remaining bytes form one extra class.
_BYTE_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b".,;:'\"()-",
    b"!?",
)
_KIND_OF_BYTE = np.uint8(
    [
        [*(byte in members for members in _BYTE_KINDS), True].index(True)
        for byte in range(256)
    ]
)
_SHORT_WORD_LENGTH = 3
# Labels are per document, so a line's neighbours predict its label as well as the line itself does. Without a
# narrower prior on the neighbour features, a good line next to a bad one would be misclassified.
_NEIGHBOUR_PRIOR_SCALE = 0.25


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 8_000,
    sample_lines: int = 100_000,
) -> LinearChainCRF:
    """Fit a line-level CRF from `labels`, which has `doc_id` and `label` (1 for a good document, 0 for a bad one).

    Training uses a deterministic pseudo-random sample of at most `sample_documents` labelled documents
    and `sample_lines` lines. Other label values, including null, are ignored, and a document with conflicting
    labels is treated as bad. If there are no labelled documents, the model scores everything 0.5.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(sample_documents)
    sampled_docs = (
        select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id").distinct()
    )
    schema = "doc_id long, line long, label int, weight double, features array<double>"
    lines = map_texts(sampled_docs, _build_training_lines, schema)
    table = lines.orderBy(xxhash64("doc_id"), "line").limit(sample_lines).toArrow()
    if not table.num_rows:
        return LinearChainCRF.untrained(
            build_line_chains(pa.array([""])).features.shape[1]
        )
    doc_starts = np.flatnonzero(run_start_mask(table["doc_id"].to_numpy()))
    features = matrix_from_lists(table["features"])
    chains = _add_neighbour_features(
        ChainBatch(
            features,
            table["weight"].to_numpy(),
            np.diff(doc_starts, append=table.num_rows),
        )
    )
    return LinearChainCRF.fit(
        chains, table["label"].to_numpy()[doc_starts], _prior_scales(features.shape[1])
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return `doc_id`, `score` and `line_scores` (each line's probability of being good) for each row of `docs`.

    `score` is the mean of the line scores, weighted by line length. Runs in a single pass with no shuffle.

    Null or empty text is scored as one empty line, and long texts are not truncated. Duplicate rows get the
    same score, rows with a null `doc_id` are dropped, extra columns are ignored, and empty input returns
    no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        chains = build_line_chains(batch["text"])
        good_probs = model.marginals(chains)
        line_scores = to_lists(
            good_probs.astype(np.float32), lengths_to_offsets(chains.lengths)
        )
        return {
            "doc_id": batch["doc_id"],
            "score": chains.weighted_means(good_probs),
            "line_scores": line_scores,
        }

    return map_texts(
        select_id_and_text(docs),
        score_batch,
        "doc_id long, score double, line_scores array<float>",
    )


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float
) -> DataFrame:
    """Filter `docs` to rows whose `score_quality` score is at least `threshold`, preserving all columns."""
    score_udf = make_text_udf(
        docs.sparkSession, partial(_score_documents, model=model), "double"
    )
    return docs.filter(col("doc_id").isNotNull()).filter(score_udf("text") >= threshold)


def build_line_chains(texts: pa.Array) -> ChainBatch:
    """Convert each text to a CRF chain of lines, with features for each line and its neighbours."""
    return _add_neighbour_features(_extract_line_features(texts))


def _score_documents(texts: pa.Array, model: LinearChainCRF) -> np.ndarray:
    chains = build_line_chains(texts)
    return chains.weighted_means(model.marginals(chains))


def _build_training_lines(batch: pa.RecordBatch) -> dict:
    features, weights, line_counts = _extract_line_features(batch["text"])
    doc_indices = lengths_to_row_indices(line_counts)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "line": concat_ranges(0, line_counts),
        "label": batch["label"].take(doc_indices),
        "weight": weights,
        "features": matrix_to_lists(features),
    }


def _extract_line_features(texts: pa.Array) -> ChainBatch:
    """Extract vocabulary-free line features, which work for any language with space-delimited words."""
    lines, line_counts = split_lines(texts)
    content, offsets = from_binary(lines)
    byte_lengths = np.diff(offsets)
    num_classes = len(_BYTE_KINDS) + 1
    bin_indices = (
        np.repeat(np.arange(len(lines)) * num_classes, byte_lengths)
        + _KIND_OF_BYTE[content]
    )
    byte_fractions = (
        np.bincount(bin_indices, minlength=len(lines) * num_classes).reshape(
            -1, num_classes
        )
        / byte_lengths.clip(min=1)[:, None]
    )

    words = split_words(lines)
    line_indices = lengths_to_row_indices(words.counts)
    prev_hashes = np.roll(words.hashes, 1)
    word_positions = concat_ranges(0, words.counts)
    trigram_hashes = (
        (np.roll(prev_hashes, 1) * GOLDEN_RATIO_64 + prev_hashes) * GOLDEN_RATIO_64
        + words.hashes
        + mix64(lengths_to_row_indices(line_counts)[line_indices])
    )
    is_duplicate_trigram = np.zeros(len(line_indices), bool)
    is_duplicate_trigram[word_positions >= 2] = _duplicate_mask(
        trigram_hashes[word_positions >= 2]
    )

    def mean_per_line(values):
        return row_sums(values, words.offsets) / words.counts.clip(min=1)

    def matches(pattern):
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    features = [
        np.sqrt(byte_fractions),
        np.log1p(words.counts),
        np.log1p(mean_per_line(words.lengths)),
        mean_per_line(words.lengths == 1),
        mean_per_line(words.lengths <= _SHORT_WORD_LENGTH),
        mean_per_line((words.hashes == prev_hashes) & (word_positions > 0)),
        mean_per_line(_duplicate_mask(words.hashes + mix64(line_indices))),
        mean_per_line(is_duplicate_trigram),
        matches(r"^\p{Lu}"),
        matches(r"[.?]\s*$"),
    ]
    return ChainBatch(
        np.column_stack(features), pc.utf8_length(lines).to_numpy() + 1.0, line_counts
    )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[
        np.minimum.reduceat(order, np.flatnonzero(run_start_mask(keys[order])))
    ] = False
    return is_duplicate


def _add_neighbour_features(chains: ChainBatch) -> ChainBatch:
    """Append previous- and next-line features and presence flags. A missing neighbour defaults to the line itself."""
    line_features = chains.features
    positions = concat_ranges(0, chains.lengths)
    has_prev = positions > 0
    has_next = positions < np.repeat(chains.lengths, chains.lengths) - 1
    indices = np.arange(len(line_features))
    features = np.column_stack(
        [
            line_features,
            line_features[indices - has_prev],
            line_features[indices + has_next],
            has_prev,
            has_next,
        ]
    )
    return chains._replace(features=features)


def _prior_scales(num_line_features: int) -> np.ndarray:
    """Return the prior scale for each feature column produced by `_add_neighbour_features`."""
    return np.repeat(
        [1.0, _NEIGHBOUR_PRIOR_SCALE, 1.0],
        [num_line_features, 2 * num_line_features, 2],
    )
