"""Community detection: find groups of accounts that transfer mostly among themselves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from ledgersift.graph.components import (
    compose_labels,
    connected_components,
    assign_group_ids,
)
from ledgersift.graph.model import to_undirected, drop_self_loops
from ledgersift.graph.network import Network, relabel_edges
from ledgersift.operators.joins import lookup
from ledgersift.sources.scratch import materialize, materialize_counted


def detect_communities(graph: Network, min_gain: float = 0.02) -> DataFrame:
    """Cluster accounts into communities by greedy modularity optimisation.

    Edge direction and weights are ignored. At each level, every community selects the neighbour with the
    highest modularity gain, and all selected pairs are merged at once. This at least halves the number of
    participating communities. Merging stops once a level gains no more than `min_gain`, and a level that
    reduces modularity is discarded. Every community is connected, and ties are broken by a deterministic hash.
    """
    edges, total_weight = materialize_counted(
        to_undirected(graph.edges).withColumn("weight", lit(1).cast("long"))
    )
    levels = [graph.accounts.select("vertex", col("vertex").alias("component"))]
    modularity = _modularity(edges, total_weight)
    while total_weight:
        labels = _merge_communities(edges, total_weight)
        contracted = materialize(
            relabel_edges(edges, labels)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )
        gain = _modularity(contracted, total_weight) - modularity
        if gain > 0:
            levels.append(labels)
        if gain <= min_gain:
            break
        edges, modularity = contracted, modularity + gain
    return assign_group_ids(
        graph.named(compose_labels(levels)),
        "account_id",
        "community_id",
        "community_size",
    )


def _merge_communities(edges: DataFrame, total_weight: int) -> DataFrame:
    """Map each community to the smallest id in its connected component of the best-neighbour graph."""
    degrees = edges.groupBy("src").agg(F.sum("weight").cast("double"))
    candidates = drop_self_loops(edges)
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        candidates = lookup(
            candidates,
            degrees.toDF(endpoint, f"{endpoint}_degree"),
            endpoint,
            spread_by=opposite,
            profile=edges,
        )
    gain = col("weight") - col("src_degree") * col("dst_degree") / total_weight
    rank_key = struct(
        gain, xxhash64(least("src", "dst"), greatest("src", "dst")), "dst"
    )
    components = connected_components(
        candidates.filter(gain > 0)
        .groupBy("src")
        .agg(max_by("dst", rank_key).alias("dst"))
    )
    min_vertices = components.groupBy("component").agg(
        F.min("vertex").alias("smallest")
    )
    merged = lookup(components, min_vertices, "component", spread_by="vertex")
    all_vertices = degrees.selectExpr("src AS vertex").join(merged, "vertex", "left")
    return materialize(
        all_vertices.select("vertex", coalesce("smallest", "vertex").alias("component"))
    )


def _modularity(edges: DataFrame, total_weight: int) -> float:
    """Compute modularity, treating each vertex of the symmetric edge list `edges` as one community."""
    if not total_weight:
        return 0.0
    internal_weight = when(col("src") == col("dst"), col("weight")).otherwise(0)
    totals = edges.groupBy("src").agg(
        F.sum(internal_weight).alias("inside"),
        F.sum("weight").cast("decimal(18)").alias("all"),
    )
    internal_weight_sum, squared_degree_sum = totals.agg(
        F.sum("inside"), F.sum(col("all") * col("all"))
    ).first()
    return (
        internal_weight_sum / total_weight - int(squared_degree_sum) / total_weight**2
    )
