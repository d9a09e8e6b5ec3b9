"""Near-duplicate document clustering using a multi-index Hamming join on MinHash signatures."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgersift.graph.components import connected_components, assign_group_ids
from ledgersift.llm.arrays import (
    matrix_from_lists,
    matrix_to_lists,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from ledgersift.llm.collisions import find_key_collisions
from ledgersift.llm.minhash import SignatureScheme, compute_shingle_sets
from ledgersift.llm.tasks import (
    hint_shuffle_hash,
    select_id_and_text,
    map_small_groups,
    map_texts,
)
from ledgersift.operators.joins import lookup
from ledgersift.sources.scratch import Workspace

_SKETCH = "doc_id long, size long, digest binary, planes array<long>"
_MEMBER = np.dtype([("key", np.int64), ("doc_id", np.int64)])
_MEMBERS_PER_SLICE = 2048
_SHINGLES_PER_SLICE = 400_000
_SIGNATURES_PER_BLOCK = 4096


def find_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    shingle_words: int = 5,
    scheme: SignatureScheme = SignatureScheme(),
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and a `kept` flag per document.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`. Each connected
    component is identified by its smallest document ID, and that document is kept. Every match is verified on
    the full sets, and the components are exactly those formed by all matching pairs within the scheme's Hamming
    radius. The default radius misses 2 in 10,000 pairs at similarity 0.75, and under one in a million at 0.8 or above.

    The pairs in a cluster are never fully enumerated. First, identical shingle sets are deduplicated. Next, each
    document is compared with the bucket representative it shares the most keys with, which connects a cluster of
    near-identical documents in linear time. Finally, bucket members still in different components are compared in
    bounded-size tiles, first by signature and then by shingle set. Each tile emits only edges that merge two components.

    Null, empty or blank texts have no shingles and never match. Long texts are shingled without truncation.
    Duplicate rows count as one document, rows with a null ID are dropped, other columns are ignored, and
    an empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    rule = _MatchRule(Fraction(str(threshold)), shingle_words, scheme)
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(map_texts(texts, rule.sketch, _SKETCH))
        grouped_sketches = sketches.filter(col("size") > 0).groupBy(
            "digest", "size", "planes"
        )
        unique_sketches, num_unique = workspace.store_counted(
            grouped_sketches.agg(F.min("doc_id").alias("doc_id"))
        )
        signatures = unique_sketches.select(
            "doc_id", struct("size", "planes").alias("sketch")
        )
        emit_keys = partial(_emit_bucket_keys, scheme=scheme)
        num_keys = num_unique * scheme.keys_per_signature
        members = workspace.store(
            find_key_collisions(
                unique_sketches.select("doc_id", "planes"), emit_keys, _MEMBER, num_keys
            )
        )
        colliding_ids = workspace.store(members.select("doc_id").distinct())
        texts = workspace.store(
            texts.join(hint_shuffle_hash(colliding_ids), "doc_id", "left_semi")
        )

        edges = workspace.store(
            rule.confirmed(
                workspace.store(_find_representative_pairs(members, signatures, rule)),
                texts,
            )
        )
        unresolved = workspace.store(
            _find_multi_component_buckets(members, connected_components(edges)).join(
                signatures, "doc_id"
            )
        )
        candidates = _compare_in_tiles(
            unresolved, lit(0), rule.with_candidates, "main long, doc_id long"
        )
        candidates = workspace.store(
            unresolved.join(candidates, ["main", "doc_id"], "left_semi").join(
                texts, "doc_id"
            )
        )
        tile_edges = _compare_in_tiles(
            candidates,
            col("sketch.size") / _SHINGLES_PER_SLICE,
            rule.joining,
            "src long, dst long",
        )
        labels = connected_components(edges.union(tile_edges))

        groups = assign_group_ids(labels, "vertex", "component_id", "members")
        digest_components = unique_sketches.join(
            groups, col("doc_id") == col("vertex"), "left"
        )
        digest_components = digest_components.select(
            "digest", coalesce("component_id", "doc_id").alias("component_id")
        )
        labelled_docs = lookup(
            sketches.drop("planes"),
            digest_components,
            "digest",
            "left",
            spread_by="doc_id",
        )
        doc_components = labelled_docs.groupBy("doc_id").agg(
            F.max("size").alias("n_shingles"),
            F.min(coalesce("component_id", "doc_id")).alias("component_id"),
        )
        return workspace.keep(
            doc_components.withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each document that `find_near_duplicates` keeps."""
    kept_ids = find_near_duplicates(docs, **options).filter("kept").select("doc_id")
    return docs.join(
        hint_shuffle_hash(kept_ids), docs["doc_id"] == kept_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


@dataclass(frozen=True)
class _MatchRule:
    """Criteria for selecting candidate document pairs and verifying them as matches."""

    threshold: Fraction
    shingle_words: int
    scheme: SignatureScheme

    def sketch(self, batch: pa.RecordBatch) -> dict:
        shingle_sets = compute_shingle_sets(batch["text"], self.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "planes": matrix_to_lists(
                self.scheme.to_planes(self.scheme.sign(shingle_sets))
            ),
        }

    def may_link(self, left: Column, right: Column) -> Column:
        """Check whether two sketches have compatible set sizes and are within the Hamming radius."""
        sizes = left["size"], right["size"]
        within_radius = (
            self.scheme.distance(left["planes"], right["planes"]) <= self.scheme.radius
        )
        return self._reached(least(*sizes), greatest(*sizes)) & within_radius

    def confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the (`src`, `dst`) pairs whose exact Jaccard similarity meets the threshold."""
        with_dst_text = lookup(pairs, texts.toDF("dst", "text"), "dst", spread_by="src")
        with_both_texts = lookup(
            with_dst_text,
            texts.toDF("src", "other"),
            "src",
            spread_by="dst",
            profile=pairs,
        )
        return map_texts(with_both_texts, self._confirm, "src long, dst long")

    def with_candidates(self, tile: pa.Table) -> dict:
        """Return the documents that belong to at least one candidate pair in the tile."""
        left_rows, right_rows, candidate_mask = self._candidates(tile)
        rows = np.union1d(
            left_rows[candidate_mask.any(axis=1)],
            right_rows[candidate_mask.any(axis=0)],
        )
        return {name: tile[name].to_numpy()[rows] for name in ("main", "doc_id")}

    def joining(self, tile: pa.Table) -> dict:
        """Verify a tile's candidate pairs on their full shingle sets, skipping pairs that are already connected."""
        left_rows, right_rows, candidate_mask = self._candidates(tile)
        shingle_sets = compute_shingle_sets(tile["text"], self.shingle_words)
        component = tile["component"].to_numpy().copy()
        sizes = np.array([len(s) for s in shingle_sets])
        shingle_ids = np.unique_inverse(np.concatenate(shingle_sets)).inverse_indices
        offsets = lengths_to_offsets(sizes)
        last_seen_row = np.full(len(shingle_ids), -1)
        edges = []
        for left_row, is_candidate in zip(left_rows, candidate_mask, strict=True):
            candidate_rows = right_rows[
                is_candidate & (component[right_rows] != component[left_row])
            ]
            last_seen_row[shingle_ids[offsets[left_row] : offsets[left_row + 1]]] = (
                left_row
            )
            is_shared = (
                last_seen_row[
                    shingle_ids[
                        concat_ranges(offsets[candidate_rows], sizes[candidate_rows])
                    ]
                ]
                == left_row
            )
            overlap = row_sums(is_shared, lengths_to_offsets(sizes[candidate_rows]))
            matched_rows = candidate_rows[
                self._reached(
                    overlap, sizes[left_row] + sizes[candidate_rows] - overlap
                )
            ]
            matched_components, first_indices = np.unique(
                component[matched_rows], return_index=True
            )
            component[np.isin(component, matched_components)] = component[left_row]
            edges += [
                (left_row, right_row) for right_row in matched_rows[first_indices]
            ]
        src, dst = tile["doc_id"].to_numpy()[np.array(edges, int).reshape(-1, 2).T]
        return {"src": src, "dst": dst}

    def _candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices of a tile's two slices and a mask of the cross-component pairs that satisfy `may_link`."""
        slice_ids = tile["piece"].to_numpy()
        component = tile["component"].to_numpy()
        left_rows, right_rows = (
            np.flatnonzero(slice_ids == tile[side][0].as_py())
            for side in ("guest", "host")
        )
        candidate_mask = component[left_rows, None] != component[right_rows]
        if candidate_mask.any():
            sizes, planes = tile["sketch"].flatten()
            sizes = sizes.to_numpy()
            symbols = self.scheme.from_planes(matrix_from_lists(planes))
            left_sizes = sizes[left_rows, None]
            right_sizes = sizes[right_rows]
            candidate_mask &= self._reached(left_sizes, right_sizes) & self._reached(
                right_sizes, left_sizes
            )
            candidate_mask &= self.scheme.within_radius(
                symbols[left_rows], symbols[right_rows]
            )
        return left_rows, right_rows, candidate_mask

    def _confirm(self, batch: pa.RecordBatch) -> dict:
        set_pairs = zip(
            *(
                compute_shingle_sets(batch[side], self.shingle_words)
                for side in ("text", "other")
            ),
            strict=True,
        )
        overlap, total_size = np.array(
            [
                (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                for a, b in set_pairs
            ]
        ).T
        matches = batch.filter(self._reached(overlap, total_size - overlap))
        return {"src": matches["src"], "dst": matches["dst"]}

    def _reached(self, part, whole):
        return part * self.threshold.denominator >= whole * self.threshold.numerator


def _emit_bucket_keys(batch: pa.RecordBatch, scheme: SignatureScheme):
    for start in range(0, batch.num_rows, _SIGNATURES_PER_BLOCK):
        block = batch.slice(start, _SIGNATURES_PER_BLOCK)
        members = np.empty((block.num_rows, scheme.keys_per_signature), _MEMBER)
        members["key"] = scheme.keys(matrix_from_lists(block["planes"]))
        members["doc_id"] = block["doc_id"].to_numpy()[:, None]
        yield members.ravel()


def _find_representative_pairs(
    members: DataFrame, signatures: DataFrame, rule: _MatchRule
) -> DataFrame:
    """At most one candidate per document: the smallest id that leads most of its buckets."""
    representatives = members.groupBy("key").agg(F.min("doc_id").alias("src"))
    pairs = lookup(
        members.toDF("key", "dst"), representatives, "key", spread_by="dst"
    ).filter(col("src") < col("dst"))
    pair_counts = pairs.groupBy("dst", "src").count()
    best_pairs = pair_counts.groupBy("dst").agg(
        max_by("src", struct("count", "src")).alias("src")
    )
    with_signatures = best_pairs.join(signatures.toDF("dst", "right"), "dst")
    with_signatures = lookup(
        with_signatures,
        signatures.toDF("src", "left"),
        "src",
        spread_by="dst",
        profile=best_pairs,
    )
    return with_signatures.filter(rule.may_link(col("left"), col("right"))).select(
        "src", "dst"
    )


def _find_multi_component_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `doc_id` and `component` of each member of a bucket that spans multiple components.

    `main` is the bucket's largest component. Similar documents share many buckets, so buckets with the
    same main component are merged.
    """
    labelled = members.join(labels.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    buckets = (
        labelled.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            max_by("component", struct("count", "component")).alias("main"),
            count("*").alias("components"),
        )
        .filter(col("components") > 1)
    )
    unresolved = lookup(labelled, buckets, "key", spread_by="doc_id", profile=members)
    return unresolved.select("main", "doc_id", "component").distinct()


def _compare_in_tiles(
    members: DataFrame, weight: Column, compare: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Hash-partition each bucket into slices and apply `compare` to each pair of slices (a tile).

    Pairs where both slices belong to the main component are skipped. `weight` is the fraction of a
    slice's capacity that a member uses, subject to a minimum of `1 / _MEMBERS_PER_SLICE`.
    """
    row_weight = greatest(weight, lit(1 / _MEMBERS_PER_SLICE))
    is_main = col("component") == col("main")
    count_exprs = (
        ceil(F.sum(when(condition, row_weight).otherwise(0)))
        for condition in (~is_main, is_main)
    )
    slice_counts = (
        members.groupBy("main").agg(*count_exprs).toDF("main", "outside", "inside")
    )
    num_other = col("outside")
    num_main = col("inside")
    doc_hash = xxhash64("doc_id")
    slice_id = when(is_main, num_other + pmod(doc_hash, num_main)).otherwise(
        pmod(doc_hash, num_other)
    )
    paired_slice_id = explode(
        sequence(lit(0), when(is_main, num_other).otherwise(num_other + num_main) - 1)
    )
    replicated = lookup(members, slice_counts, "main", spread_by="doc_id").select(
        *members.columns, slice_id.alias("piece"), paired_slice_id
    )
    tiles = replicated.withColumns(
        {"host": least("piece", "col"), "guest": greatest("piece", "col")}
    )
    return map_small_groups(tiles, ["main", "host", "guest"], compare, schema)
