"""Temporal cycle detection: sequences of transfers that move similar amounts around a ring of accounts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    element_at,
    explode_outer,
    floor,
    sequence,
    size,
    sort_array,
    timestamp_micros,
    when,
)

from ledgersift.functions.numbers import floor_div
from ledgersift.functions.times import to_micros
from ledgersift.graph.cycles import descending_steps, relabel_by_traffic_rank
from ledgersift.layers.gold import has_recipient
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import (
    replicate_per_salt,
    add_salt,
    salted_join,
    salt_count_per_key,
)
from ledgersift.sources.scratch import materialize


def timed_rings(
    txns: DataFrame,
    min_length: int = 3,
    max_length: int = 5,
    max_gap: timedelta = timedelta(hours=2),
    amount_tolerance: int = 200,
) -> DataFrame:
    """Find chains of transfers that return to their first sender through distinct accounts.

    Each transfer follows the previous one within `max_gap`, and amounts differ by at most `amount_tolerance`.

    Traversal starts at a chain's highest-traffic account (the anchor) rather than its first transfer, so a
    hub's incoming transfers are never joined to its outgoing ones. The search therefore wraps around in time
    at most once, from the chain's last transfer to its first. A chain is pruned as soon as its current account
    (the holder) has no path back to the anchor, which avoids needless fan-out at a second hub.
    """
    transfers = txns.filter(has_recipient()).selectExpr(
        "from_account_id AS src",
        "to_account_id AS dst",
        "struct(unix_micros(txn_timestamp) AS at, txn_id, from_account_id AS sender, amount) AS hop",
    )
    hops = relabel_by_traffic_rank(materialize(transfers))
    chains = hops.filter("src > dst").selectExpr(
        "src AS anchor", "dst AS holder", "array(hop) AS hops"
    )
    salt_count = salt_count_per_key(hops, "src")

    def extend_chains(partial_chains: DataFrame) -> DataFrame:
        return _extend(
            partial_chains,
            hops,
            salt_count,
            to_micros(max_gap),
            max_length,
            amount_tolerance,
        )

    chains = materialize(extend_chains(chains))
    closable_pairs, near_anchor_pairs = _find_closable_pairs(
        hops, chains, max_length - 2
    )
    chains = chains.join(closable_pairs, ["anchor", "holder"], "left_semi")
    for _ in range(max_length - 2):
        chains = extend_chains(chains).join(
            near_anchor_pairs, ["anchor", "holder"], "left_semi"
        )
    rings = chains.filter(
        (col("holder") == col("anchor")) & (size("hops") >= min_length)
    )
    first_hop = element_at("hops", 1)
    last_hop = element_at("hops", -1)
    return rings.select(sort_array("hops").alias("hops")).select(
        array_join("hops.txn_id", ">").alias("txn_path"),
        size("hops").alias("ring_length"),
        first_hop["sender"].alias("start_account"),
        timestamp_micros(first_hop["at"]).alias("started_at"),
        timestamp_micros(last_hop["at"]).alias("ended_at"),
        first_hop["amount"].alias("start_amount"),
    )


def _find_closable_pairs(
    hops: DataFrame, chains: DataFrame, max_steps: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of (anchor, holder) pairs in which the holder can reach the anchor.

    The first has the pairs in `chains` that need at most `max_steps` edges; the second has all that need fewer.
    """
    edges = materialize(hops.select("src", "dst").distinct())
    anchors = chains.select("anchor").distinct()
    upstream = descending_steps(
        edges.selectExpr("dst AS src", "src AS dst"), max_steps - 1, anchors
    ).values()
    self_pairs = anchors.selectExpr("anchor AS start", "anchor AS end")
    near_anchor_pairs = materialize(
        union_by_name([self_pairs, *upstream])
        .selectExpr("start AS anchor", "end AS holder")
        .distinct()
    )
    frontier = chains.select("anchor", "holder").distinct()
    next_hops = salted_join(
        edges.toDF("holder", "next"), frontier, "holder", spread_by="next"
    )
    return (
        next_hops.join(
            near_anchor_pairs.toDF("anchor", "next"), ["anchor", "next"], "left_semi"
        ),
        near_anchor_pairs,
    )


def _extend(
    chains: DataFrame,
    hops: DataFrame,
    salt_count: Column,
    max_gap_micros: int,
    max_length: int,
    amount_tolerance: int,
) -> DataFrame:
    """Extend each open chain by one hop, emitting a row per valid next transfer. Closed chains pass through."""
    is_open = col("holder") != col("anchor")
    anchor_ts = element_at("hops.at", 1)
    last_ts = element_at("hops.at", -1)
    next_ts = col("hop.at")
    has_wrapped = last_ts < anchor_ts
    min_ts = when(has_wrapped, last_ts).otherwise(
        last_ts - (max_length - 1) * max_gap_micros
    )
    max_ts = last_ts + max_gap_micros

    # The next transfer falls in one of two adjacent buckets for both time and amount, which allows an equi-join.
    time_width = max_length * max_gap_micros
    amount_width = 2 * amount_tolerance + 1
    amount_bounds = (
        array_max("hops.amount") - amount_tolerance,
        array_min("hops.amount") + amount_tolerance,
    )
    amount_buckets = when(
        is_open,
        sequence(
            *(
                floor_div(floor(bound).cast("long"), amount_width)
                for bound in amount_bounds
            )
        ),
    )
    time_buckets = when(
        is_open, sequence(floor_div(min_ts, time_width), floor_div(max_ts, time_width))
    )
    is_after_last = next_ts > last_ts
    is_before_anchor = next_ts < anchor_ts
    in_order = when(has_wrapped, is_after_last & is_before_anchor).otherwise(
        is_after_last | is_before_anchor
    )
    closes_ring = (col("dst") == col("anchor")) & (
        anchor_ts - next_ts <= max_gap_micros
    )
    amounts = array_append("hops.amount", col("hop.amount"))
    join_conditions = [
        col("src") == col("holder"),
        floor_div(next_ts, time_width) == col("block"),
        floor_div(floor("hop.amount").cast("long"), amount_width) == col("band"),
        col("_slice") == col("copy"),
        next_ts.between(min_ts, max_ts) & in_order,
        closes_ring | (col("dst") < col("anchor")),
        ~array_contains("hops.sender", col("hop.sender")),
        array_max(amounts) - array_min(amounts) <= amount_tolerance,
    ]
    replicated = replicate_per_salt(
        chains.withColumn("src", when(is_open, col("holder"))), salt_count
    ).drop("src")
    replicated = replicated.withColumn("block", explode_outer(time_buckets)).withColumn(
        "band", explode_outer(amount_buckets)
    )
    salted_hops = add_salt(hops, "src", "hop", salt_count)
    joined = replicated.withColumnRenamed("_slice", "copy").join(
        salted_hops, join_conditions, "left"
    )
    return joined.filter(~is_open | col("dst").isNotNull()).select(
        "anchor",
        coalesce("dst", "holder").alias("holder"),
        when(is_open, array_append("hops", col("hop")))
        .otherwise(col("hops"))
        .alias("hops"),
    )
