"""Money rings: directed cycles in the transfer graph. Edges are read several times, so materialize them first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    get,
    log2,
    monotonically_increasing_id,
    posexplode,
    reverse,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgersift.graph.model import compute_degrees, drop_self_loops
from ledgersift.graph.network import relabel_edges
from ledgersift.operators.frames import union_by_name, top
from ledgersift.operators.joins import lookup, salted_join
from ledgersift.sources.scratch import materialize

# Edge properties that are summed over each ring.
PROPERTIES = ("total_amount", "txn_count")
# Number of low bits in an account's rank that hold its unique id. The high bits hold its traffic class.
_ID_BITS = 56


def find_rings(
    transfers: DataFrame, min_length: int = 3, max_length: int = 5
) -> DataFrame:
    """Every ring once, as its accounts in the direction of flow from the smallest id, joined by '>'."""
    return find_cycles(transfers, range(min_length, max_length + 1)).select(
        array_join("accounts", ">").alias("ring"),
        size("accounts").alias("ring_length"),
        "ring_total_amount",
        "ring_txn_count",
    )


def find_ascending_rings(
    transfers: DataFrame, length: int, limit: int | None = 20
) -> DataFrame:
    """Return the top rings by total amount that have the given length and ascending account ids in flow order."""
    return rank_ascending(
        find_cycles(transfers, [length], ascending=True), length, limit
    )


def rank_ascending(rings: DataFrame, length: int, limit: int | None = 20) -> DataFrame:
    """Filter and rank precomputed `find_cycles` output in the same way as `find_ascending_rings`."""
    node_names = [f"node_{i + 1}" for i in range(length)]
    accounts = col("accounts")
    ascending = rings.filter(
        (size(accounts) == length) & (accounts == sort_array(accounts))
    )
    node_cols = [get(accounts, i).alias(name) for i, name in enumerate(node_names)]
    matches = ascending.select(*node_cols, "ring_total_amount", "ring_txn_count")
    return top(matches, [desc("ring_total_amount"), *node_names], limit)


def find_three_hop_rotations(transfers: DataFrame) -> DataFrame:
    """Return every closed three-hop path, once per starting account.

    This includes a round trip to another account followed by a self-loop.
    """
    edges = transfers.select("src", "dst")
    doubled = concat("accounts", "accounts")
    rotations = find_cycles(transfers, [3]).select(
        explode(array(*(F.slice(doubled, i, 3) for i in (1, 2, 3))))
    )
    self_loop_accounts = edges.filter(col("src") == col("dst")).select("src")
    outgoing = lookup(
        drop_self_loops(edges), self_loop_accounts, "src", "left_semi", spread_by="dst"
    )
    reciprocal = outgoing.join(
        edges.selectExpr("dst AS src", "src AS dst"), ["src", "dst"], "left_semi"
    )
    paths = union_by_name(
        [
            rotations.toDF("path"),
            reciprocal.select(array("src", "dst", "src").alias("path")),
        ]
    )
    return paths.select(*(get("path", i).alias(f"account_{i + 1}") for i in range(3)))


def find_cycles(
    transfers: DataFrame, lengths: Sequence[int], ascending: bool = False
) -> DataFrame:
    """Find all directed cycles of the given `lengths`, with their `accounts`, total amount and transaction count.

    Each cycle is searched only from its highest-traffic account, through lower-ranked accounts (Chiba and
    Nishizeki 1985), so a hub's senders are never cross-joined with its recipients. The search is
    bidirectional, covering half of the cycle in each direction. Paths store only their last hop, so those
    converging on a second hub are deduplicated. Earlier accounts are reconstructed only for halves that meet.

    With `ascending`, return only cycles whose ids increase in flow order.
    """
    if min(lengths) < 3:
        raise ValueError("A ring has at least three accounts")
    amount = col("total_amount").cast("decimal(26,2)").alias("amount")
    edges = transfers.select(
        "src", "dst", col("src").alias("account_id"), amount, "txn_count"
    )
    ranked_edges = relabel_by_traffic_rank(edges, keep_id_order=ascending)
    depths = {
        "ahead": {(length + 1) // 2 for length in lengths},
        "behind": {length // 2 for length in lengths},
    }
    paths = {
        "ahead": descending_steps(
            ranked_edges.select("src", "dst"), max(depths["ahead"])
        ),
        "behind": descending_steps(
            ranked_edges.selectExpr("dst AS src", "src AS dst"), max(depths["behind"])
        ),
    }
    forward_paths, backward_paths = (
        union_by_name(
            paths[side][n].selectExpr(
                "start", "end", f"via AS {side}", f"{n} AS {side}_depth"
            )
            for n in hops
        )
        for side, hops in depths.items()
    )
    forward_depth = col("ahead_depth")
    backward_depth = col("behind_depth")
    ring = concat(array("start"), "ahead", array("end"), reverse("behind"))
    is_simple = size(array_distinct(ring)) == size(ring)
    has_valid_depths = (forward_depth - backward_depth).isin(0, 1) & (
        forward_depth + backward_depth
    ).isin(*lengths)
    candidates = forward_paths.join(backward_paths, ["start", "end"]).filter(
        has_valid_depths & is_simple
    )
    for side, paths_by_depth in paths.items():
        for depth in range(max(paths_by_depth) - 1, 1, -1):
            candidates = _expand_half_paths(
                candidates, side, depth, paths_by_depth[depth]
            ).filter(is_simple)
    rings = candidates.select(ring.alias("ring"))
    return _add_ring_details(
        rings.filter(_has_ascending_ids(col("ring"))) if ascending else rings,
        ranked_edges,
    )


def relabel_by_traffic_rank(edges: DataFrame, keep_id_order: bool = False) -> DataFrame:
    """Relabel both endpoints with unique ranks that increase with the number of paths through the account.

    Self-loops and accounts that only send or only receive cannot be part of a ring, so they are dropped.
    With `keep_id_order`, the low bits of each rank preserve account id order.
    """
    simple_edges = drop_self_loops(edges)
    eligible = compute_degrees(simple_edges).filter(
        (col("in_degree") > 0) & (col("out_degree") > 0)
    )
    traffic_class = floor(log2("in_degree") + log2("out_degree"))
    rank = shiftleft(traffic_class, _ID_BITS) + monotonically_increasing_id()
    ranks = (eligible.orderBy("account_id") if keep_id_order else eligible).select(
        "account_id", rank.alias("rank")
    )
    return materialize(relabel_edges(simple_edges, materialize(ranks)))


def descending_steps(
    edges: DataFrame, max_depth: int, seeds: DataFrame | None = None
) -> dict[int, DataFrame]:
    """Return the `start` and `end` of walks whose later vertices all rank below `start`, keyed by hop count.

    `seeds`, if given, restricts the start vertices. `via` holds the predecessor of `end`, unless that is `start`.
    """
    one_hop = edges.filter("src > dst").selectExpr(
        "src AS start", "CAST(array() AS array<long>) AS via", "dst AS end"
    )
    paths = {
        1: (
            one_hop
            if seeds is None
            else lookup(one_hop, seeds.toDF("start"), "start", spread_by="end")
        )
    }
    for length in range(2, max_depth + 1):
        frontier = paths[length - 1].select("start", "end")
        frontier = frontier.distinct() if length > 2 else frontier
        extended = salted_join(
            edges.toDF("end", "next"), frontier, "end", spread_by="next"
        )
        extended = extended.filter("next < start").selectExpr(
            "start", "array(end) AS via", "next AS end"
        )
        paths[length] = materialize(extended) if length < max_depth else extended
    return paths


def _expand_half_paths(
    candidates: DataFrame, side: str, depth: int, paths: DataFrame
) -> DataFrame:
    """Prepend each possible predecessor of the account at `depth` to longer half-paths, one row per predecessor."""
    keyed = candidates.withColumn(
        "known", when(col(f"{side}_depth") > depth, get(side, 0))
    )
    with_predecessors = keyed.join(
        paths.withColumnRenamed("end", "known"), ["start", "known"], "left"
    )
    return with_predecessors.withColumn(
        side, concat(coalesce("via", array()), side)
    ).drop("known", "via")


def _has_ascending_ids(ring: Column) -> Column:
    ids = transform(ring, lambda rank: rank.bitwiseAND((1 << _ID_BITS) - 1))
    return _rotate_to_min_id(ids) == sort_array(ids)


def _rotate_to_min_id(ids: Column) -> Column:
    return F.slice(concat(ids, ids), array_position(ids, array_min(ids)), size(ids))


def _add_ring_details(rings: DataFrame, ranked_edges: DataFrame) -> DataFrame:
    """Look up each ring's account ids and totals, which the search omits to keep its rows narrow."""
    hops = rings.select("ring", posexplode("ring").alias("place", "src"))
    hops = hops.withColumn("dst", get("ring", (col("place") + 1) % size("ring"))).join(
        ranked_edges, ["src", "dst"]
    )
    totals = hops.groupBy("ring").agg(
        sort_array(collect_list(struct("place", "account_id")))
        .getField("account_id")
        .alias("ids"),
        F.sum("amount").cast("double").alias("ring_total_amount"),
        F.sum("txn_count").alias("ring_txn_count"),
    )
    return totals.select(
        _rotate_to_min_id(col("ids")).alias("accounts"),
        "ring_total_amount",
        "ring_txn_count",
    )
