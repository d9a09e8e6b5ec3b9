"""Find near-duplicate embeddings by range search over Vamana graphs built on overlapping clusters."""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from ledgersift.graph.components import connected_components, assign_group_ids
from ledgersift.llm import vamana
from ledgersift.llm.arrays import (
    find_in_sorted,
    from_binary,
    from_lists,
    matrix_from_lists,
    matrix_to_binary,
    matrix_to_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    to_lists,
)
from ledgersift.llm.tasks import Batches, map_groups, map_partitions
from ledgersift.operators.joins import lookup
from ledgersift.sources.scratch import Workspace

_BLOCK_ROWS = 512
# The search also expands vertices up to this far below the threshold, since they may lead to a match.
_SLACK = 0.03
# Codebook sizes are rounded up to a power of this, so a few codebooks cover any number of labels.
_CODEBOOK_STEP = 1.25
# The recall audit samples at least this fraction of the vectors, and continues until this many have a true link.
_AUDIT_SHARE = 0.01
_AUDIT_LINKED = 200


class SearchParams(NamedTuple):
    """The number of clusters per vector, the graph degree within each cluster, and the search beam width."""

    overlap: int = 4
    degree: int = 16
    beam: int = 20


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float,
    effort: SearchParams = SearchParams(),
    shard_rows: int = 2048,
    sample_rows: int = 20_000,
    audit_rows: int = 2_000,
    min_recall: float = 0.95,
    attempts: int = 4,
) -> DataFrame:
    """Return one row per vector with `vec_id`, `n_links`, `component_id`, a `kept` flag and the estimated `recall`.

    Input rows have `vec_id`, `embedding` and `label`. Two rows are linked if they have the same label and
    the search finds a cosine similarity of at least `threshold`. Each connected component is identified
    by its smallest ID, and that vector is kept.

    1. Deduplicate identical vectors. Assign each to its nearest clusters within its label, using centroids
       fitted on at most `sample_rows` vectors. Split clusters larger than `shard_rows` into several shards.
    2. Build a robust-pruned graph per shard from int8-quantised vectors, then merge each vector's edges
       across its shards.
    3. For every vector, search the merged graph within each of its clusters, starting from the shard's
       medoids. Matches are verified in double precision and counted in the task, not emitted as pairs.
    4. Estimate recall by brute-force search on about `audit_rows` vectors at a time, until at least 1% are
       sampled and 200 of those have a true link, or none remain. If recall is below `min_recall`, double
       `effort` and retry, raising an error after `attempts` tries. Recall is null if no two distinct
       vectors in the whole table are linked, since there is then nothing to find.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows count as one vector,
    rows with a null ID are dropped, other columns are ignored, and empty input produces an empty result.
    """
    with Workspace(embeddings.sparkSession) as workspace:
        members, vectors = _deduplicate_exact_vectors(embeddings, workspace)
        for _ in range(attempts):
            assigned = workspace.store(
                _assign_cells(vectors, effort.overlap, shard_rows, sample_rows)
            )
            clusters = _explode_cells(assigned).groupBy("cluster")
            shard_counts = workspace.store(
                clusters.agg(ceil(count("*") / shard_rows).alias("pieces"))
            )
            graph = workspace.store(
                _build_merged_graph(_assign_shards(assigned, shard_counts), effort)
            )
            shards = _assign_shards(
                assigned.drop("coarse").join(graph.hint("shuffle_hash"), "vec_id"),
                shard_counts,
            )
            matches = workspace.store(_search(shards, threshold, effort.beam))
            links = workspace.store(
                matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
            )
            recall = _estimate_recall(vectors, links, threshold, audit_rows)
            if recall is None or recall >= min_recall:
                break
            effort = SearchParams(*(2 * value for value in effort))
        else:
            raise RuntimeError(
                f"The recall is only {recall:.3f} after {attempts} attempts."
            )

        components = connected_components(
            matches.selectExpr("vec_id AS src", "leader AS dst")
        )
        groups = assign_group_ids(
            components.toDF("first", "component"), "first", "component_id", "members"
        )
        link_summary = links.toDF("first", "links").join(groups, "first", "left")
        component_id = coalesce("component_id", "first")
        result = lookup(
            members, link_summary, "first", "left", spread_by="vec_id"
        ).select(
            "vec_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            component_id.alias("component_id"),
            (col("vec_id") == component_id).alias("kept"),
            lit(recall).cast("double").alias("recall"),
        )
        return workspace.keep(result)


def _deduplicate_exact_vectors(
    embeddings: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each `vec_id` with its canonical ID (`first`) and number of `copies`, and the distinct valid vectors."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    content = when(is_valid, struct("label", "embedding")).alias("content")
    rows = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"), content
    )
    with Workspace(embeddings.sparkSession) as scratch:
        rows = scratch.store(
            rows.groupBy("vec_id").agg(F.max("content").alias("content"))
        )
        deduped = (
            rows.dropna()
            .groupBy("content")
            .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        )
        deduped = scratch.store(deduped)
        duplicates = scratch.store(deduped.filter(col("copies") > 1))
        members = lookup(rows, duplicates, "content", "left", spread_by="vec_id")
        members = members.selectExpr(
            "vec_id",
            "coalesce(first, vec_id) AS first",
            "coalesce(copies, 1) AS copies",
        )
        return workspace.store(members), workspace.store(
            _assign_groups(deduped, scratch)
        )


def _assign_groups(equal: DataFrame, workspace: Workspace) -> DataFrame:
    """Group vectors by label and dimension, adding the group's smallest ID (`group`) and size (`group_rows`)."""
    group_key = struct("content.label", F.size("content.embedding")).alias("kind")
    vectors = equal.select(
        col("first").alias("vec_id"), "content.embedding", "copies", group_key
    )
    groups = vectors.groupBy("kind").agg(
        F.min("vec_id").alias("group"), count("*").alias("group_rows")
    )
    return lookup(vectors, workspace.store(groups), "kind", spread_by="vec_id").drop(
        "kind"
    )


def _assign_cells(
    vectors: DataFrame, overlap: int, shard_rows: int, sample_rows: int
) -> DataFrame:
    """Add each vector's nearest `cells` and its int8-quantised copy, `coarse`.

    Cells form an inverted multi-index (Babenko and Lempitsky, CVPR 2012), with one centroid for each half of
    the dimensions, so a few thousand centroids define millions of cells. The target cell size is a quarter shard.
    """
    target_size = sqrt(greatest(col("group_rows") * 4 / shard_rows, lit(1)) * overlap)
    sized = vectors.withColumn(
        "centres", ceil(F.pow(_CODEBOOK_STEP, ceil(log(_CODEBOOK_STEP, target_size))))
    )
    codebook_sizes, dim = sized.agg(
        collect_set("centres"), F.max(F.size("embedding"))
    ).first()
    sample = (
        _sample_vectors(vectors, sample_rows).select("embedding").toArrow()["embedding"]
    )
    halves = np.array_split(
        _normalise_vectors(sample, dim or 1).astype(np.float32), 2, axis=1
    )
    codebooks = {
        size: [vamana.k_means(half, size) for half in halves] for size in codebook_sizes
    }
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def assign_and_quantise(batches: Batches) -> Batches:
        for block in _split_batches(batches):
            for size in block["centres"].unique().to_pylist():
                subset = block.filter(block["centres"].to_numpy() == size)
                normalised = _normalise_vectors(subset["embedding"], dim)
                cells = matrix_to_lists(
                    _find_nearest_cells(
                        normalised, broadcast_codebooks.value[size], overlap
                    )
                )
                quantised = np.rint(
                    normalised * (127 / np.abs(normalised).max(axis=1, keepdims=True))
                ).astype(np.int8)
                yield subset.append_column("cells", cells).append_column(
                    "coarse", matrix_to_binary(quantised)
                )

    assigned = map_partitions(
        sized,
        assign_and_quantise,
        f"{sized.schema.toDDL()}, cells array<long>, coarse binary",
    )
    return assigned.drop("centres", "group_rows")


def _explode_cells(assigned: DataFrame) -> DataFrame:
    return assigned.withColumn("cell", explode("cells")).withColumn(
        "cluster", struct("group", "cell")
    )


def _assign_shards(assigned: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Return one row per vector and `cell`, with its shard index (`piece`) and the cluster's shard count (`pieces`)."""
    exploded = lookup(
        _explode_cells(assigned), shard_counts, "cluster", spread_by="vec_id"
    ).drop("cluster")
    return exploded.withColumn("piece", pmod(xxhash64("vec_id", "cell"), col("pieces")))


def _find_nearest_cells(
    vectors: np.ndarray, codebook: list[np.ndarray], overlap: int
) -> np.ndarray:
    scores = [
        vamana.score_centroids(*pair)
        for pair in zip(np.array_split(vectors, 2, axis=1), codebook, strict=True)
    ]
    nearest = [np.argsort(-half, axis=1)[:, :overlap] for half in scores]
    first_scores, second_scores = (
        np.take_along_axis(*pair, axis=1) for pair in zip(scores, nearest, strict=True)
    )
    cell_scores = (first_scores[:, :, None] + second_scores[:, None, :]).reshape(
        len(vectors), -1
    )
    cells = (
        nearest[0][:, :, None] * len(codebook[1]) + nearest[1][:, None, :]
    ).reshape(len(vectors), -1)
    return np.take_along_axis(
        cells, np.argsort(-cell_scores, axis=1)[:, :overlap], axis=1
    )


def _build_merged_graph(shards: DataFrame, effort: SearchParams) -> DataFrame:
    """Build a graph per shard and return each `vec_id` with the union of its `neighbours` across shards."""

    def build_shard_graph(shard: pa.Table) -> dict:
        shard = shard.sort_by("vec_id")
        quantised = (
            from_binary(shard["coarse"], np.int8)[0]
            .reshape(shard.num_rows, -1)
            .astype(np.float32)
        )
        graph = vamana.build_graph(
            quantised / np.linalg.norm(quantised, axis=1, keepdims=True),
            effort.degree,
            effort.beam,
        )
        ids = shard["vec_id"].to_numpy()
        return {
            "vec_id": ids,
            "edges": to_lists(
                ids[graph[graph >= 0]], lengths_to_offsets((graph >= 0).sum(axis=1))
            ),
        }

    members = shards.select("group", "cell", "piece", "vec_id", "coarse")
    edges = map_groups(
        members,
        ["group", "cell", "piece"],
        build_shard_graph,
        "vec_id long, edges array<long>",
    )
    merged_edges = sort_array(array_distinct(flatten(array_agg("edges"))))
    return edges.groupBy("vec_id").agg(merged_edges.alias("neighbours"))


def _search(shards: DataFrame, threshold: float, beam: int) -> DataFrame:
    """For each shard pair, return every linked `vec_id` with its `links` count and local component root (`leader`).

    Vectors in the `guest` shard query the graph of the `host` shard. Each pair of shards in a cluster is
    processed once, so dense clusters are fully searched while no group holds more than two shards.
    """
    other_shard = explode(sequence(lit(0), col("pieces") - 1))
    shard_pairs = shards.withColumn("other", other_shard)
    shard_pairs = shard_pairs.withColumns(
        {"host": least("piece", "other"), "guest": greatest("piece", "other")}
    )
    search = partial(_search_shard, threshold=threshold, beam=beam)
    return map_groups(
        shard_pairs,
        ["group", "cell", "host", "guest"],
        search,
        "vec_id long, links long, leader long",
    )


def _search_shard(rows: pa.Table, threshold: float, beam: int) -> dict:
    rows = rows.sort_by([("piece", "ascending"), ("vec_id", "ascending")])
    ids, copies, shard_ids = (
        rows[name].to_numpy() for name in ("vec_id", "copies", "piece")
    )
    num_indexed = np.count_nonzero(shard_ids == rows["host"][0].as_py())
    query_rows = np.flatnonzero(shard_ids == rows["guest"][0].as_py())
    vectors_f64 = _normalise_vectors(rows["embedding"])
    vectors, (neighbours, degrees) = vectors_f64.astype(np.float32), from_lists(
        rows["neighbours"][:num_indexed]
    )
    graph = vamana.build_adjacency(
        lengths_to_row_indices(degrees),
        find_in_sorted(ids[:num_indexed], neighbours),
        num_indexed,
    )
    cells = matrix_from_lists(rows["cells"])
    # Count each pair only in its lowest shared cell. Mask this cell and higher ones with sentinels unique to each row.
    lower_cells = np.where(
        cells < rows["cell"][0].as_py(), cells, -1 - np.arange(len(ids))[:, None]
    )

    links = np.zeros(len(ids), np.int64)
    leader = np.arange(len(ids))
    for start in range(0, len(query_rows) if num_indexed else 0, _BLOCK_ROWS):
        block = query_rows[start : start + _BLOCK_ROWS]
        medoids = vamana.find_medoids(vectors[:num_indexed])
        entry_points = np.column_stack(
            [
                np.tile(medoids, (len(block), 1)),
                np.where(block < num_indexed, block, -1),
            ]
        )
        in_range = vamana.range_search(
            vectors[:num_indexed],
            graph,
            vectors[block],
            entry_points,
            beam,
            threshold - _SLACK,
        )
        query, match = np.nonzero(in_range & (np.arange(num_indexed) < block[:, None]))
        query = block[query]
        is_lowest_cell = ~(
            lower_cells[query][:, :, None] == lower_cells[match][:, None, :]
        ).any(axis=(1, 2))
        query = query[is_lowest_cell]
        match = match[is_lowest_cell]
        is_verified = (
            vamana.paired_dot_products(vectors_f64, query, vectors_f64, match)
            >= threshold
        )
        query = query[is_verified]
        match = match[is_verified]
        np.add.at(links, np.append(query, match), copies[np.append(match, query)])
        leader = _union_components(leader, query, match)
    return {
        "vec_id": ids[links > 0],
        "links": links[links > 0],
        "leader": ids[leader[links > 0]],
    }


def _union_components(
    leader: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_unmerged := leader[left] != leader[right]).any():
        left = leader[left[is_unmerged]]
        right = leader[right[is_unmerged]]
        np.minimum.at(leader, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(leader, grandparent := leader[leader]):
            leader = grandparent
    return leader


def _estimate_recall(
    vectors: DataFrame, links: DataFrame, threshold: float, audit_rows: int
) -> float | None:
    """Estimate recall on a growing sample, as the lower of the micro (per-link) and macro (per-vector) averages."""
    num_buckets = math.ceil(vectors.count() / audit_rows)
    num_linked = total_found = total_true = recall_sum = 0
    for bucket in range(num_buckets):
        in_bucket = pmod(xxhash64("vec_id"), lit(num_buckets)) == bucket
        sample = (
            vectors.filter(in_bucket)
            .join(links.filter(in_bucket), "vec_id", "left")
            .fillna({"links": 0})
        )
        found_counts, true_counts = _count_sample_links(
            vectors, sample.toArrow(), threshold
        )
        num_linked = num_linked + len(true_counts)
        recall_sum = recall_sum + (found_counts / true_counts).sum()
        total_found = total_found + found_counts.sum()
        total_true = total_true + true_counts.sum()
        if num_linked >= _AUDIT_LINKED and bucket + 1 >= _AUDIT_SHARE * num_buckets:
            break
    return (
        float(min(total_found / total_true, recall_sum / num_linked))
        if num_linked
        else None
    )


def _count_sample_links(
    vectors: DataFrame, sample: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the found and ground-truth link counts for each vector in `sample` that has a true link."""
    if not sample.num_rows:
        return np.empty(0), np.empty(0)
    probes = (
        sample["vec_id"].to_numpy(),
        sample["group"].to_numpy(),
        _normalise_vectors(sample["embedding"]),
    )
    broadcast_probes = vectors.sparkSession.sparkContext.broadcast(probes)

    def count_true_links(batches: Batches) -> Batches:
        ids, groups, queries = broadcast_probes.value
        true_counts = np.zeros(len(ids), np.int64)
        for block in _split_batches(batches):
            query, row = np.nonzero(
                queries @ _normalise_vectors(block["embedding"], queries.shape[1]).T
                >= threshold
            )
            is_link = (groups[query] == block["group"].to_numpy()[row]) & (
                ids[query] != block["vec_id"].to_numpy()[row]
            )
            np.add.at(true_counts, query, is_link * block["copies"].to_numpy()[row])
        yield pa.record_batch(
            {
                "probe": np.flatnonzero(true_counts),
                "links": true_counts[true_counts > 0],
            }
        )

    ground_truth = (
        map_partitions(vectors, count_true_links, "probe long, links long")
        .groupBy("probe")
        .sum("links")
        .toArrow()
    )
    return (
        sample["links"].to_numpy()[ground_truth["probe"].to_numpy()],
        ground_truth["sum(links)"].to_numpy(),
    )


def _sample_vectors(vectors: DataFrame, rows: int) -> DataFrame:
    return vectors.orderBy(xxhash64("vec_id")).limit(rows)


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _BLOCK_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, _BLOCK_ROWS)
    )


def _normalise_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """L2-normalise vectors into a float64 matrix, then zero-pad or truncate it to `dim` columns."""
    values, lengths = from_lists(embeddings)
    matrix = np.zeros((len(lengths), lengths.max(initial=dim or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix[:, :dim]
