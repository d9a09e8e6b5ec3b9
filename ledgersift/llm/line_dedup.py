"""Exact and near-duplicate line removal using a deletion-neighbourhood join."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgersift.llm.arrays import (
    from_lists,
    matrix_to_binary,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from ledgersift.llm.collisions import find_key_collisions
from ledgersift.llm.deletions import HashedLines, is_within_edit_distance
from ledgersift.llm.tasks import (
    hint_shuffle_hash,
    select_id_and_text,
    map_texts,
    null_to_empty,
    slice_text_batches,
)
from ledgersift.llm.words import split_lines
from ledgersift.operators.cleaning import top_n_per_key
from ledgersift.operators.joins import lookup, salted_join
from ledgersift.sources.scratch import Workspace

_LINE_KEY_COLUMNS = ["doc_id", "line"]
_ANCHOR = np.dtype([("key", np.int64), ("doc_id", np.int64), ("line", np.int32)])
_DELETION_COLUMNS = ["deleted", "low", "high", "gaps"]
_VARIANT = np.dtype(_ANCHOR.descr + [(name, np.int32) for name in _DELETION_COLUMNS])


def find_repeated_lines(
    docs: DataFrame, *, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Return each `doc_id` that has repeated lines, with their sorted, zero-based numbers in `removed_lines`.

    Lines are compared as word sequences, ordered by id and line number. A line is repeated if any earlier
    line has the same words or, when both have at least `min_words`, is within `max_edits` word insertions,
    deletions or substitutions. The earlier line may itself be a repeat. Blank lines never count as repeats.

    Most lines match nothing, so a lossless prefilter on a few anchors per line discards them. The rest are
    deduplicated by word sequence, and each distinct line emits all its deletion variants as hashed join
    keys. A line is joined only to the earliest line per key and deletion pattern, so a million instances
    of a template produce a million pairs. Candidate pairs are then verified by word-level edit distance.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession) as workspace:
        matches = find_key_collisions(
            texts,
            partial(_emit_anchors, max_edits=max_edits, min_words=min_words),
            _ANCHOR,
        )
        candidates = workspace.store(
            matches.groupBy("doc_id").agg(collect_set("line").alias("wanted"))
        )
        with_text = texts.join(hint_shuffle_hash(candidates), "doc_id")
        lines = workspace.store(
            map_texts(
                with_text,
                _extract_lines,
                "doc_id long, line int, digest binary, words long, text string",
            )
        )
        variants_per_line = F.pow("words", lit(max_edits))
        distinct_lines, expected_variants = workspace.store_counted(
            top_n_per_key(lines, ["digest"], _LINE_KEY_COLUMNS).drop("digest"),
            variants_per_line,
        )
        near_duplicates = _find_near_duplicate_lines(
            distinct_lines.filter(col("words") >= min_words),
            max_edits,
            expected_variants,
            workspace,
        )
        removed = (
            lines.select(_LINE_KEY_COLUMNS)
            .join(distinct_lines, _LINE_KEY_COLUMNS, "left_anti")
            .union(near_duplicates)
        )
        return workspace.keep(
            removed.groupBy("doc_id").agg(
                sort_array(collect_set("line")).alias("removed_lines")
            )
        )


def deduplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed`, `removed_lines` and the remaining `text` for each row of `docs`.

    See `find_repeated_lines` for which lines are removed. The rest are unchanged and joined with newlines.
    A null text is one empty line, and long texts and lines are compared in full. Duplicate rows are not
    matched against each other and get the same result. Rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    cleaned = _remove_lines(
        select_id_and_text(docs), find_repeated_lines(docs, **options)
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Like `deduplicate_lines`, but keep the columns of `docs` and drop documents that lose all their words."""
    aliases = {
        name: f"other_{index}"
        for index, name in enumerate(docs.columns)
        if name not in ("doc_id", "text")
    }
    renamed = docs.toDF(*(aliases.get(name, name) for name in docs.columns)).filter(
        col("doc_id").isNotNull()
    )
    cleaned = _remove_lines(
        renamed.withColumn("text", null_to_empty("text")),
        find_repeated_lines(docs, **options),
    )
    # Filter with explode so that Spark doesn't evaluate the text expression twice.
    retained_text = when(
        (size("removed_lines") == 0) | col("text").rlike(r"\S"), array("text")
    )
    return (
        cleaned.withColumn("text", explode(retained_text))
        .select(renamed.columns)
        .toDF(*docs.columns)
    )


def _remove_lines(docs: DataFrame, removed_lines: DataFrame) -> DataFrame:
    with_lines = docs.join(
        hint_shuffle_hash(removed_lines), "doc_id", "left"
    ).withColumns(
        {
            "lines": split("text", "\n"),
            "removed_lines": coalesce("removed_lines", array()),
        }
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    return with_lines.withColumns({"n_lines": size("lines"), "text": text})


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, expected_variants: float, workspace: Workspace
) -> DataFrame:
    """Return the `doc_id` and `line` of each distinct line within `max_edits` of an earlier one."""
    line_key = struct(*_LINE_KEY_COLUMNS).alias("place")
    collisions = find_key_collisions(
        lines, partial(_emit_variants, max_edits=max_edits), _VARIANT, expected_variants
    )
    variants = workspace.store(collisions).select(
        "key", struct(*_DELETION_COLUMNS).alias("own"), line_key
    )
    earliest = variants.groupBy("key", col("own").alias("other")).agg(
        F.min("place").alias("earlier")
    )
    # Deletions on both sides count as one substitution only if they can be at the same position.
    ranges_overlap = greatest("own.low", "other.low") <= least("own.high", "other.high")
    may_match = ranges_overlap | (
        col("own.deleted") + col("other.deleted") <= max_edits
    )
    joined = salted_join(variants, earliest, "key", spread_by="place")
    candidates = joined.filter((col("earlier") < col("place")) & may_match)
    pairs = workspace.store(candidates.select("place", "earlier").distinct())
    texts = lines.select(line_key, "text")
    with_text = pairs.join(texts, "place")
    with_both_texts = lookup(
        with_text,
        texts.toDF("earlier", "other"),
        "earlier",
        spread_by="place",
        profile=pairs,
    )
    verify = partial(_verify_candidate_pairs, max_edits=max_edits)
    return map_texts(
        with_both_texts.select("place.*", "text", "other"),
        verify,
        "doc_id long, line int",
    )


def _emit_anchors(
    batch: pa.RecordBatch, max_edits: int, min_words: int
) -> Iterator[np.ndarray]:
    def compute_anchors(docs: pa.RecordBatch) -> np.ndarray:
        lines, line_counts = split_lines(docs["text"])
        rows, keys = HashedLines(lines).anchors(max_edits, min_words)
        doc_indices = lengths_to_row_indices(line_counts)[rows]
        fields = (
            keys,
            docs["doc_id"].to_numpy()[doc_indices],
            rows - lengths_to_offsets(line_counts)[doc_indices],
        )
        return np.rec.fromarrays(fields, dtype=_ANCHOR)

    for chunk in slice_text_batches([batch], 16 << 20):
        yield np.concatenate(
            [compute_anchors(docs) for docs in slice_text_batches([chunk])]
        )


def _extract_lines(docs: pa.RecordBatch) -> dict:
    """Extract the lines listed in each document's `wanted` column, with their digests and word counts."""
    (lines, line_counts), (line_numbers, requested_counts) = split_lines(
        docs["text"]
    ), from_lists(docs["wanted"])
    in_bounds = line_numbers < np.repeat(line_counts, requested_counts)
    doc_indices = lengths_to_row_indices(requested_counts)[in_bounds]
    line_numbers = line_numbers[in_bounds]
    selected_lines = lines.take(
        lengths_to_offsets(line_counts)[doc_indices] + line_numbers
    )
    hashed = HashedLines(selected_lines)
    line_keys = {"doc_id": docs["doc_id"].take(doc_indices), "line": line_numbers}
    return line_keys | {
        "digest": matrix_to_binary(hashed.digests()),
        "words": hashed.counts,
        "text": selected_lines,
    }


def _emit_variants(batch: pa.RecordBatch, max_edits: int) -> Iterator[np.ndarray]:
    for lines in slice_text_batches([batch], 2 << 20):
        for variants in HashedLines(lines["text"]).variants(max_edits):
            records = np.empty(len(variants.row), _VARIANT)
            for name in _LINE_KEY_COLUMNS:
                records[name] = lines[name].to_numpy()[variants.row]
            for name in ("key", *_DELETION_COLUMNS):
                records[name] = getattr(variants, name)
            yield records


def _verify_candidate_pairs(pairs: pa.RecordBatch, max_edits: int) -> dict:
    texts = zip(
        *(pairs[column].cast(pa.binary()).to_pylist() for column in ("text", "other")),
        strict=True,
    )
    verified = pairs.filter(
        [
            is_within_edit_distance(line.split(), other.split(), max_edits)
            for line, other in texts
        ]
    )
    return {name: verified[name] for name in _LINE_KEY_COLUMNS}
