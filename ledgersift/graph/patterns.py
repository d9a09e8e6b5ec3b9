"""Ranked queries for suspicious graph patterns. See the `cycles` module for ring detection.

Ties are broken by ascending id, and `limit=None` returns all matches. `owners` comes from `model.account_owners`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, desc, sort_array

from ledgersift.graph.model import (
    NODE_TABLES,
    RELATIONSHIP_TABLES,
    compute_degrees,
    with_both_ends,
)
from ledgersift.operators.frames import row_counts, top
from ledgersift.operators.joins import semi_join
from ledgersift.sources.scratch import materialize


def high_velocity_pairs(
    transfers: DataFrame, min_count: int = 5, limit: int | None = 25
) -> DataFrame:
    """Return the (sender, recipient) account pairs with the most transfers."""
    top_pairs = top(
        transfers.filter(col("txn_count") >= min_count),
        [desc("txn_count"), "src", "dst"],
        limit,
    )
    return _rename_transfer_columns(top_pairs).select(
        "from_account",
        "to_account",
        "txn_count",
        "total_amount",
        "avg_amount",
        "has_flag",
    )


def flagged_network(
    transfers: DataFrame, owners: DataFrame, limit: int | None = 30
) -> DataFrame:
    """Return the top flagged edges by amount, with both owners. Amounts include the edge's unflagged transfers."""
    top_edges = top(
        transfers.filter(col("has_flagged_txn") == 1),
        [desc("total_amount"), "src", "dst"],
        limit,
    )
    senders = owners.selectExpr(
        "account_id AS from_account",
        "name AS sender_customer",
        "risk_score AS sender_risk",
    )
    receivers = senders.toDF("to_account", "receiver_customer", "receiver_risk")
    edges = (
        _rename_transfer_columns(top_edges)
        .join(senders, "from_account", "left")
        .join(receivers, "to_account", "left")
    )
    edges = edges.withColumnsRenamed(
        {"total_amount": "flagged_edge_amount", "txn_count": "edge_txn_count"}
    )
    columns = ["sender_customer", "sender_risk", "from_account", *receivers.columns]
    matches = edges.select(*columns, "flagged_edge_amount", "edge_txn_count")
    return top(
        matches, [desc("flagged_edge_amount"), "from_account", "to_account"], limit
    )


def cross_border_flows(
    transfers: DataFrame, owners: DataFrame, limit: int | None = 25
) -> DataFrame:
    """Return the top edges by amount between owners in different countries."""
    senders = owners.selectExpr(
        "account_id", "name AS sender", "country AS sender_country"
    )
    edges = _rename_transfer_columns(
        with_both_ends(
            transfers,
            senders,
            senders.toDF("account_id", "receiver", "receiver_country"),
        )
    )
    party_cols = [
        "sender",
        "sender_country",
        "from_account",
        "receiver",
        "receiver_country",
        "to_account",
    ]
    flows = edges.select(*party_cols, "total_amount", "txn_count", "has_flag")
    cross_border = flows.filter(col("sender_country") != col("receiver_country"))
    return top(
        cross_border, [desc("total_amount"), "from_account", "to_account"], limit
    )


def multi_account_customers(
    owns: DataFrame, customers: DataFrame, min_accounts: int = 3, limit: int | None = 20
) -> DataFrame:
    """Return the customers with the most sending accounts, which could be used to split funds.

    Customers are ranked by account count first, so account ids are collected only for the top customers.
    """
    ownership = owns.selectExpr("src AS customer_id", "dst AS account_id")
    counts = ownership.groupBy("customer_id").agg(count("*").alias("acct_count"))
    owners = customers.selectExpr(
        "customer_id", "name AS customer_name", "risk_score", "pct_flagged"
    )
    order = [desc("acct_count"), desc("pct_flagged"), "customer_id"]
    top_owners = top(
        owners.join(counts.filter(col("acct_count") >= min_accounts), "customer_id"),
        order,
        limit,
    )
    account_ids = sort_array(collect_list("account_id")).alias("account_ids")
    return top(
        top_owners.join(ownership, "customer_id")
        .groupBy(top_owners.columns)
        .agg(account_ids),
        order,
        limit,
    )


def find_intermediary_hubs(
    transfers: DataFrame, min_in: int = 3, min_out: int = 3, limit: int | None = 20
) -> DataFrame:
    """Return the accounts that move money between the most distinct sources and destinations.

    With at least two of each, every source reaches a destination other than itself and vice versa.
    The distinct counts over those paths then equal the degrees, so no paths need to be enumerated.
    """
    if min(min_in, min_out) < 2:
        raise ValueError(
            "An intermediary has at least two sources and two destinations"
        )
    hubs = compute_degrees(transfers).filter(
        (col("in_degree") >= min_in) & (col("out_degree") >= min_out)
    )
    return top(
        hubs, [(col("in_degree") + col("out_degree")).desc(), "account_id"], limit
    )


def money_mules(
    transfers: DataFrame,
    accounts: DataFrame,
    owners: DataFrame,
    min_in: int = 3,
    min_out: int = 3,
    limit: int | None = 20,
) -> DataFrame:
    """Enrich the results of `find_intermediary_hubs` with each account's owner, throughput and velocity."""
    hubs = materialize(find_intermediary_hubs(transfers, min_in, min_out, limit))
    # Spark pushes this semi-join down to the scan, so features are only derived for the hubs.
    hub_accounts = semi_join(accounts, "account_id", hubs.select("account_id"))
    flow_metrics = hub_accounts.selectExpr(
        "account_id", "total_amount AS throughput", "balance_velocity AS velocity"
    )
    owner_details = owners.selectExpr(
        "account_id", "name AS owner_name", "risk_score AS owner_risk"
    )
    mules = (
        hubs.withColumn("total_degree", col("in_degree") + col("out_degree"))
        .join(flow_metrics, "account_id")
        .join(owner_details, "account_id", "left")
        .select(
            *owner_details.columns,
            "in_degree",
            "out_degree",
            "total_degree",
            "throughput",
            "velocity"
        )
        .withColumnRenamed("account_id", "mule_account")
    )
    return top(mules, [desc("total_degree"), "mule_account"], limit)


def merchant_hotspots(
    merchants: DataFrame, min_rate: float = 10.0, limit: int | None = 20
) -> DataFrame:
    """Return the merchants with the highest flag rates above `min_rate` percent."""
    top_merchants = top(
        merchants.filter(col("flag_rate") > min_rate),
        [desc("flag_rate"), "merchant_id"],
        limit,
    )
    return top_merchants.drop("avg_txn_amount").withColumnsRenamed(
        {"name": "merchant_name", "flag_rate": "flag_rate_pct"}
    )


def count_nodes_by_label(graph: Mapping[str, DataFrame]) -> DataFrame:
    """Count nodes per label, given the graph's tables keyed by name."""
    return row_counts(
        {label: graph[table] for label, table in NODE_TABLES.items()},
        "label",
        "node_count",
    )


def count_edges_by_type(graph: Mapping[str, DataFrame]) -> DataFrame:
    """Count edges per relationship type, given the graph's tables keyed by name."""
    return row_counts(
        {kind: graph[table] for kind, table in RELATIONSHIP_TABLES.items()},
        "relationship",
        "edge_count",
    )


def _rename_transfer_columns(transfers: DataFrame) -> DataFrame:
    return transfers.withColumnsRenamed(
        {"src": "from_account", "dst": "to_account", "has_flagged_txn": "has_flag"}
    )
