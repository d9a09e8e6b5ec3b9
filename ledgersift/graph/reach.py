"""Exact and approximate (HyperLogLog) three-hop neighbourhood sizes per account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ledgersift.graph.model import add_reverse_edges, to_undirected, drop_self_loops
from ledgersift.graph.network import Network, mark_hubs
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import (
    SkewProfile,
    blocked_join,
    lookup,
    salted_join,
    shuffle_partitions,
)
from ledgersift.sources.scratch import materialize

# Target number of walks per task, small enough to deduplicate their endpoint pairs in memory.
_WALKS_PER_TASK = 1_000_000


def compute_neighbourhood_stats(graph: Network, hub_degree: int = 1000) -> DataFrame:
    """Compute the minimum, maximum and mean neighbourhood size, and the number of accounts."""
    return compute_neighbourhood_sizes(graph, hub_degree).agg(
        F.min("size").alias("min_cluster"),
        F.max("size").alias("max_cluster"),
        avg("size").alias("avg_cluster"),
        count("*").alias("total_accounts"),
    )


def compute_neighbourhood_sizes(graph: Network, hub_degree: int = 1000) -> DataFrame:
    """Count the accounts reachable from each vertex in one to three hops, ignoring edge direction.

    Paths cannot reuse an edge, so an account counts itself only if it has a self-loop, has reciprocal
    edges with a neighbour, or is part of a triangle.

    A hub is an account with at least `hub_degree` edges. All of its neighbours can reach each other, so
    enumerating those pairs would be quadratic. Pairs connected through any number of hubs are counted by
    equivalence class instead, and only the rest are enumerated. The result is exact for any `hub_degree`.
    """
    hubs = graph.hubs(hub_degree)
    # Self-loops and reciprocal edges produce the same ordered pair twice.
    pairs = materialize(
        add_reverse_edges(graph.edges)
        .groupBy("src", "dst")
        .agg((count("*") > 1).alias("returns"))
    )
    edges = mark_hubs(drop_self_loops(pairs), hubs)
    reachable = _find_pairs_avoiding_hubs(edges, has_hubs=hubs is not None)
    self_reachable = pairs.filter("returns").select("src", "returns")
    hub_counts = []
    if hubs is not None:
        nearby_hubs = materialize(_find_nearby_hubs(edges))
        reachable = _exclude_pairs_via_hubs(
            reachable, nearby_hubs, SkewProfile(edges, "src", "dst")
        )
        hub_counts = [_count_reachable_via_hubs(nearby_hubs)]
    defaults = graph.accounts.selectExpr(
        "vertex AS src", "0 AS others", "false AS returns"
    )
    size = F.sum("others") + bool_or("returns").cast("int")
    return (
        union_by_name([defaults, reachable, self_reachable, *hub_counts])
        .groupBy(col("src").alias("vertex"))
        .agg(size.alias("size"))
    )


def estimate_neighbourhood_sizes(
    graph: Network, hops: int = 3, precision: int = 10
) -> DataFrame:
    """Return each account's exact neighbour count and estimated number of other accounts within `hops` edges.

    Each account has a HyperLogLog sketch with 2^`precision` registers, merged with its neighbours' sketches
    on every hop (Boldi et al., WWW 2011). The cost is linear in the number of edges, regardless of hubs.
    """
    edges = materialize(to_undirected(graph.edges))
    degrees = edges.groupBy("src").agg(count("*").alias("neighbour_count"))
    with_self_loops = union_by_name([edges, degrees.selectExpr("src", "src AS dst")])
    sketches = with_self_loops.groupBy("src").agg(
        hll_sketch_agg("dst", precision).alias("ball")
    )
    for _ in range(hops - 1):
        messages = salted_join(
            with_self_loops,
            sketches.toDF("dst", "ball"),
            "dst",
            spread_by="src",
            profile=edges,
        )
        sketches = messages.groupBy("src").agg(hll_union_agg("ball").alias("ball"))
    approx_reach = greatest(hll_sketch_estimate("ball") - 1, "neighbour_count").alias(
        "approx_reach"
    )
    sizes = sketches.join(degrees, "src").select(
        col("src").alias("vertex"), "neighbour_count", approx_reach
    )
    return graph.named(sizes).fillna(0)


def _find_pairs_avoiding_hubs(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Find pairs of distinct accounts connected within three hops with no intermediate hub.

    `returns` flags direct neighbours that also have a two-hop path, and are therefore part of a triangle.

    Adjacency lists are shuffled as arrays and only exploded into pairs in the task that deduplicates them.
    Accounts with the same highest-degree neighbour (`anchor`) have largely overlapping neighbourhoods.
    Partitioning by anchor sends them to one task, which receives each array only once for all of them.
    """
    non_hub_edges = edges.filter(~col("src_hub")).select("src", "dst")
    adjacency = materialize(
        non_hub_edges.groupBy(col("src").alias("via")).agg(
            collect_list("dst").alias("second")
        )
    )
    # Edges are symmetric, so an adjacency list also identifies the vertices that need a copy of it.
    two_hop = adjacency.select(explode("second").alias("src"), "via", "second")
    if has_hubs:
        two_hop = lookup(
            two_hop,
            adjacency.selectExpr("via AS src"),
            "src",
            "left_semi",
            spread_by="via",
            profile=edges,
        )
    degree = F.size("second")
    anchors = two_hop.groupBy("src").agg(
        max_by("via", struct(degree, "via")).alias("anchor"),
        (count("*") * F.sum(degree + 1)).alias("walks"),
    )
    anchors = materialize(anchors)
    (num_walks,) = anchors.agg(zeroifnull(F.sum("walks"))).first()
    num_tasks = max(
        shuffle_partitions(edges.sparkSession), num_walks // _WALKS_PER_TASK
    )

    third_hop_agg = array_distinct(flatten(collect_list("second"))).alias("third")
    third_hop = (
        two_hop.selectExpr("src AS via", "second")
        .repartition(num_tasks, "via")
        .groupBy("via")
        .agg(third_hop_agg)
    )
    hop_lists = adjacency.join(third_hop, "via", "left")
    targets_by_hop = posexplode(array(array("via"), "second", "third")).alias(
        "ring", "ends"
    )
    in_triangle = ((F.min("ring") == 0) & bool_or(col("ring") == 1)).alias("returns")

    def explode_to_pairs(df: DataFrame, *keys: str) -> DataFrame:
        exploded = (
            df.select(*keys, "src", targets_by_hop)
            .withColumn("dst", explode("ends"))
            .filter("src != dst")
        )
        return (
            exploded.groupBy(*keys, "src", "dst")
            .agg(in_triangle)
            .selectExpr("src", "dst", "returns", "1 AS others")
        )

    first_hop = non_hub_edges.join(anchors, "src", "left").selectExpr(
        "src", "dst AS via", "coalesce(anchor, src) AS anchor"
    )
    sources = first_hop.groupBy("anchor", "via").agg(
        collect_list("src").alias("sources")
    )
    if has_hubs:
        # Hubs have no adjacency list here, so edges into them bypass the join to avoid skew.
        hubs = (
            edges.filter("src_hub")
            .selectExpr("src AS via", "true AS is_hub")
            .distinct()
        )
        sources = materialize(
            lookup(sources, hubs, "via", "left", spread_by="anchor", profile=first_hop)
        )
        to_hubs = sources.filter("is_hub")
        sources = sources.filter("is_hub IS NULL")
    joined = hop_lists.join(sources.hint("shuffle_hash"), "via")
    partitioned = (
        union_by_name([joined, to_hubs]) if has_hubs else joined
    ).repartition(num_tasks, "anchor")
    pairs = explode_to_pairs(
        partitioned.withColumn("src", explode("sources")), "anchor"
    )
    if not has_hubs:
        return pairs
    # A hub's neighbourhood is too large for one task, so pairs starting at a hub are shuffled.
    from_hubs = edges.filter("src_hub").selectExpr("src", "dst AS via")
    return union_by_name(
        [
            pairs,
            explode_to_pairs(from_hubs.join(hop_lists.hint("merge"), "via", "left")),
        ]
    )


def _find_nearby_hubs(edges: DataFrame) -> DataFrame:
    """Collect each vertex's `hubs` within one hop (`near`) and within two hops (`far`)."""
    one_hop = edges.filter("dst_hub").selectExpr("src", "dst AS hub")
    two_hop = salted_join(
        edges.select("src", "dst"), one_hop.toDF("dst", "hub"), "dst", spread_by="src"
    )
    paths = union_by_name(
        [
            one_hop.withColumn("edges", lit(1)),
            two_hop.selectExpr("src", "hub", "2 AS edges"),
        ]
    )
    paths = paths.groupBy("src", "hub").agg(
        (F.min("edges") == 1).alias("near"), (F.max("edges") == 2).alias("second")
    )
    hub_cols = {"near": when(col("near"), col("hub")), "far": col("hub")}
    hubs = struct(
        *(sort_array(collect_list(hub)).alias(name) for name, hub in hub_cols.items())
    ).alias("hubs")
    in_triangle = bool_or(col("near") & col("second")).alias("returns")
    return paths.groupBy(col("src").alias("vertex")).agg(hubs, in_triangle)


def _exclude_pairs_via_hubs(
    pairs: DataFrame, nearby_hubs: DataFrame, profile: SkewProfile
) -> DataFrame:
    """Set `others` to zero for pairs that are also connected through a hub, to avoid double counting."""
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        hub_sets = nearby_hubs.selectExpr(
            f"vertex AS {endpoint}", f"hubs AS {endpoint}_hubs"
        )
        pairs = lookup(
            pairs, hub_sets, endpoint, "left", spread_by=other_endpoint, profile=profile
        )
    via_hub = arrays_overlap("src_hubs.near", "dst_hubs.far") | arrays_overlap(
        "src_hubs.far", "dst_hubs.near"
    )
    return pairs.select("src", "returns", when(via_hub, 0).otherwise(1).alias("others"))


def _count_reachable_via_hubs(nearby_hubs: DataFrame) -> DataFrame:
    """Count the other vertices each vertex reaches through a hub, once per class with identical hub sets."""
    classes = materialize(
        nearby_hubs.groupBy("hubs").agg(
            F.min("vertex").alias("class"), count("*").alias("members")
        )
    )
    near, far = (
        classes.select(
            explode(f"hubs.{distance}").alias("hub"),
            struct("class", "members").alias(endpoint),
        )
        for distance, endpoint in (("near", "src"), ("far", "dst"))
    )
    class_pairs = add_reverse_edges(
        blocked_join(near, far, "hub", spread_by=("src", "dst"))
    ).distinct()
    class_reach = classes.join(
        class_pairs.groupBy("src.class").agg(F.sum("dst.members").alias("reached")),
        "class",
    )
    other_count = coalesce("reached", lit(0)) - (F.size("hubs.near") > 0).cast("int")
    vertex_reach = lookup(
        nearby_hubs,
        class_reach.select("hubs", "reached"),
        "hubs",
        "left",
        spread_by="vertex",
    )
    return vertex_reach.select(
        col("vertex").alias("src"), "returns", other_count.alias("others")
    )
