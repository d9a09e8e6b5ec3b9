"""Connected components, and the account and customer clusters derived from them."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from ledgersift.graph.model import add_reverse_edges, drop_self_loops
from ledgersift.graph.network import Network, breadth_first_search, relabel_edges
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import add_salt, lookup, salt_count_per_key
from ledgersift.sources.scratch import Workspace, materialize


def connected_components(
    edges: DataFrame, chunk_edges: int = 500_000, max_steps: int = 200
) -> DataFrame:
    """Assign a `component` label to each vertex that has a neighbour, ignoring edge direction.

    The graph is contracted until its edges fit in one chunk. In each iteration, every task finds local
    components, `chunk_edges` edges at a time, and each vertex maps to the lowest-hashed vertex in its local
    components. This shrinks the graph by a constant factor regardless of diameter (Boegeholz et al.,
    ICDE 2020), so the total work is linear. A hub's edges may be split across any number of tasks.
    """
    with Workspace(edges.sparkSession) as workspace:
        remaining, edge_count = workspace.store_counted(
            drop_self_loops(edges.select("src", "dst"))
        )
        mappings = []
        while edge_count > chunk_edges:
            if len(mappings) == max_steps:
                raise RuntimeError(
                    f"{edge_count} edges are left after {max_steps} contractions"
                )
            undirected = add_reverse_edges(remaining)
            salted = add_salt(
                undirected, "src", "dst", salt_count_per_key(undirected, "src")
            )
            local_labels = _find_local_components(
                salted.hint("rebalance", "src", "_slice"), len(mappings), chunk_edges
            )
            root = min_by("component", xxhash64("component", lit(len(mappings)))).alias(
                "component"
            )
            mappings.append(workspace.store(local_labels.groupBy("vertex").agg(root)))
            contracted = drop_self_loops(relabel_edges(remaining, mappings[-1]))
            endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
                "dst"
            )
            remaining, edge_count = workspace.store_counted(
                contracted.select(*endpoints).distinct()
            )
        final_labels = _find_local_components(
            remaining.coalesce(1), len(mappings), chunk_edges
        )
        return workspace.keep(
            compose_labels([*mappings, workspace.store(final_labels)])
            if mappings
            else final_labels
        )


def compose_labels(mappings: list[DataFrame]) -> DataFrame:
    """Compose (vertex, component) mappings in order. Labels missing from the next mapping are unchanged."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup(
            mapping,
            labels.toDF("component", "_later"),
            "component",
            "left",
            spread_by="vertex",
        )
        labels = joined.select(
            "vertex", coalesce("_later", "component").alias("component")
        )
    return labels


def assign_group_ids(
    members: DataFrame, member_col: str, group_id_col: str, size_col: str
) -> DataFrame:
    """Replace each `component` label with the group's minimum `member_col` value, and add the group size."""
    members = materialize(members.select(member_col, "component"))
    groups = members.groupBy("component").agg(
        F.min(member_col).alias(group_id_col), count("*").alias(size_col)
    )
    return lookup(members, groups, "component", spread_by=member_col).select(
        member_col, group_id_col, size_col
    )


def find_account_components(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Find the connected components of the transfer graph. Each isolated account is its own component."""
    labels = connected_components(transfers).withColumnRenamed("vertex", "account_id")
    members = accounts.select("account_id").join(labels, "account_id", "left")
    members = members.withColumn("component", coalesce("component", "account_id"))
    return assign_group_ids(members, "account_id", "component_id", "component_size")


def cluster_by_shared_attributes(links: DataFrame) -> DataFrame:
    """Cluster customers that are connected, directly or transitively, by `shared_attribute_edges`."""
    labels = connected_components(
        links.selectExpr("customer_a AS src", "customer_b AS dst")
    )
    return assign_group_ids(
        labels.withColumnRenamed("vertex", "customer_id"),
        "customer_id",
        "cluster_id",
        "cluster_size",
    )


def flagged_clusters(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return account, customer and edge counts and the total amount per connected component of flagged edges."""
    flagged = materialize(
        transfers.filter(col("has_flagged_txn") == 1).select(
            "src", "dst", "total_amount"
        )
    )
    # Attribute each edge to its source account, so the joins below have one row per account.
    endpoints = flagged.select(
        posexplode(array("src", "dst")).alias("end", "vertex"), "total_amount"
    )
    outgoing_amount = when(col("end") == 0, col("total_amount").cast("decimal(26,2)"))
    members = (
        endpoints.groupBy("vertex")
        .agg(
            count(outgoing_amount).alias("edges"),
            F.sum(outgoing_amount).alias("amount"),
        )
        .join(connected_components(flagged), "vertex", "left")
        .join(
            accounts.selectExpr("account_id AS vertex", "customer_id"), "vertex", "left"
        )
    )
    clusters = members.groupBy(coalesce("component", "vertex").alias("component")).agg(
        F.min("vertex").alias("cluster_id"),
        count("*").alias("account_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("edges").alias("edge_count"),
        F.sum("amount").cast("double").alias("total_amount"),
    )
    return clusters.drop("component")


def compute_flagged_exposure(graph: Network) -> DataFrame:
    """Return each account reachable from a flagged edge, with the nearest flagged endpoint and its hop count.

    The graph's edges must have the `has_flagged_txn` property.
    """
    flagged = graph.edges.filter(col("has_flagged_txn") == 1)
    origins = flagged.select(explode(array("src", "dst")).alias("vertex")).distinct()
    seeds = origins.selectExpr("0 AS search", "vertex", "vertex AS origin")
    levels = [
        level.frame
        for level in breadth_first_search(
            graph.edges, seeds, F.min("origin").alias("origin")
        )
    ]
    reached = union_by_name(
        level.withColumn("hops", lit(hops))
        for hops, level in enumerate(levels or [seeds])
    )
    with_origins = lookup(
        reached,
        graph.accounts.toDF("nearest_origin", "origin"),
        "origin",
        spread_by="vertex",
    )
    return graph.named(with_origins, "inner").select(
        "account_id", "hops", "nearest_origin"
    )


def _find_local_components(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Map each vertex to the lowest-hashed vertex of its component, separately for each chunk of `edges`."""
    vertex_type = edges.schema["src"].dataType.simpleString()
    hashed = edges.select(
        "src", "dst", xxhash64("src", lit(seed)), xxhash64("dst", lit(seed))
    )
    return hashed.mapInArrow(
        _make_local_components_task(chunk_edges),
        f"vertex {vertex_type}, component {vertex_type}",
    )


def _make_local_components_task(
    chunk_edges: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that maps (src, dst, src hash, dst hash) rows to (vertex, component) rows.

    It is a closure so that it is serialized by value and executors don't need this package installed.
    """

    def label_chunk(chunk):
        columns = pa.Table.from_batches(chunk).columns
        endpoints = pa.concat_arrays(
            columns[0].chunks + columns[1].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([columns[2].to_numpy(), columns[3].to_numpy()])
        hash_order = np.argsort(hashes)
        left, right = np.argsort(hash_order)[codes].reshape(2, -1)
        parent = np.arange(len(hash_order))
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            left, right = parent[left], parent[right]
        vertices = endpoints.dictionary.take(hash_order)
        return pa.record_batch({"vertex": vertices, "component": vertices.take(parent)})

    def label_partition(batches):
        chunk, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_edges):
                chunk.append(batch.slice(start, chunk_edges))
                buffered_rows += chunk[-1].num_rows
                if buffered_rows >= chunk_edges:
                    yield label_chunk(chunk)
                    chunk, buffered_rows = [], 0
        if buffered_rows:
            yield label_chunk(chunk)

    return label_partition
