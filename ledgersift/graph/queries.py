"""Named queries for the graph tables, pattern searches and graph analytics."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.graph import (
    communities,
    components,
    cycles,
    links,
    model,
    patterns,
    rank,
    reach,
)
from ledgersift.layers.gold import has_merchant
from ledgersift.ledger import Ledger


def graph_customer_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer nodes with their risk features."""
    return Ledger.open(spark, folder).graph_customer_nodes


def graph_account_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return account nodes with their activity features."""
    return Ledger.open(spark, folder).graph_account_nodes


def graph_merchant_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return merchant nodes with their risk metrics."""
    return Ledger.open(spark, folder).graph_merchant_nodes


def graph_owns_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return ownership edges from customers to their sending accounts."""
    return Ledger.open(spark, folder).graph_owns_edges


def graph_transfer_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return one aggregated transfer edge per ordered pair of account nodes."""
    return Ledger.open(spark, folder).graph_transfer_edges


def graph_node_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nodes by label."""
    return patterns.count_nodes_by_label(
        Ledger.open(spark, folder).tables(model.NODE_TABLES.values())
    )


def graph_edge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count edges by relationship type."""
    return patterns.count_edges_by_type(
        Ledger.open(spark, folder).tables(model.RELATIONSHIP_TABLES.values())
    )


def rings_3_ascending(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return the `limit` largest three-account rings whose IDs ascend in transfer order."""
    return cycles.find_ascending_rings(
        Ledger.open(spark, folder).reusable_edges(*cycles.PROPERTIES), 3, limit
    )


def rings_4_ascending(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return the `limit` largest four-account rings whose IDs ascend in transfer order."""
    return cycles.find_ascending_rings(
        Ledger.open(spark, folder).reusable_edges(*cycles.PROPERTIES), 4, limit
    )


def rings_3_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Return every three-hop transfer cycle, once per starting account."""
    return cycles.find_three_hop_rotations(
        Ledger.open(spark, folder).reusable_edges(*cycles.PROPERTIES)
    )


def find_rings(
    spark: SparkSession, folder: str, min_length: int = 3, max_length: int = 5
) -> DataFrame:
    """Find all distinct rings of `min_length` to `max_length` accounts."""
    return cycles.find_rings(
        Ledger.open(spark, folder).reusable_edges(*cycles.PROPERTIES),
        min_length,
        max_length,
    )


def high_velocity_pairs(
    spark: SparkSession, folder: str, min_count: int = 5, limit: int = 25
) -> DataFrame:
    """Return the top `limit` account pairs by transfer count."""
    return patterns.high_velocity_pairs(
        Ledger.open(spark, folder).graph_transfer_edges, min_count, limit
    )


def flagged_network(spark: SparkSession, folder: str, limit: int = 30) -> DataFrame:
    """Return the `limit` largest edges containing a flagged transfer, with both account owners."""
    ledger = Ledger.open(spark, folder)
    return patterns.flagged_network(
        ledger.graph_transfer_edges, ledger.account_owners, limit
    )


def cross_border_flows(spark: SparkSession, folder: str, limit: int = 25) -> DataFrame:
    """Return the `limit` largest edges whose account owners are in different countries."""
    ledger = Ledger.open(spark, folder)
    edges = ledger.reusable_edges("total_amount", "txn_count", "has_flagged_txn")
    return patterns.cross_border_flows(edges, ledger.account_owners, limit)


def multi_account_customers(
    spark: SparkSession, folder: str, min_accounts: int = 3, limit: int = 20
) -> DataFrame:
    """Return the top `limit` customers by number of sending accounts."""
    ledger = Ledger.open(spark, folder)
    return patterns.multi_account_customers(
        ledger.graph_owns_edges, ledger.graph_customer_nodes, min_accounts, limit
    )


def intermediary_hubs(
    spark: SparkSession, folder: str, min_in: int = 3, min_out: int = 3, limit: int = 20
) -> DataFrame:
    """Return the top `limit` intermediary accounts by number of distinct sources and destinations."""
    return patterns.find_intermediary_hubs(
        Ledger.open(spark, folder).graph_transfer_edges, min_in, min_out, limit
    )


def money_mules(
    spark: SparkSession, folder: str, min_in: int = 3, min_out: int = 3, limit: int = 20
) -> DataFrame:
    """Return the top `limit` accounts by sender and recipient count, with their owner and throughput."""
    ledger = Ledger.open(spark, folder)
    graph_tables = (
        ledger.graph_transfer_edges,
        ledger.graph_account_nodes,
        ledger.account_owners,
    )
    return patterns.money_mules(*graph_tables, min_in, min_out, limit)


def merchant_hotspots(
    spark: SparkSession, folder: str, min_rate: float = 10.0, limit: int = 20
) -> DataFrame:
    """Return the top `limit` merchants by flag rate, among those above `min_rate` percent."""
    return patterns.merchant_hotspots(
        Ledger.open(spark, folder).graph_merchant_nodes, min_rate, limit
    )


def neighbourhood_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum, maximum and mean three-hop neighbourhood size across accounts."""
    return reach.compute_neighbourhood_stats(Ledger.open(spark, folder).network())


def approx_neighbourhood_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's neighbour count and estimated three-hop neighbourhood size."""
    return reach.estimate_neighbourhood_sizes(Ledger.open(spark, folder).network())


def account_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's PageRank, weighted by transfer amount."""
    return rank.compute_weighted_pagerank(
        Ledger.open(spark, folder).network("total_amount")
    )


def account_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each account to its connected component."""
    ledger = Ledger.open(spark, folder)
    return components.find_account_components(
        ledger.sending_accounts, ledger.graph_transfer_edges
    )


def flagged_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return one case per connected component of flagged transfer edges."""
    ledger = Ledger.open(spark, folder)
    return components.flagged_clusters(
        ledger.silver_account, ledger.graph_transfer_edges
    )


def flagged_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's downstream distance from a flagged transfer."""
    return components.compute_flagged_exposure(
        Ledger.open(spark, folder).network("has_flagged_txn")
    )


def transfer_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of accounts that transfer mostly among themselves."""
    return communities.detect_communities(Ledger.open(spark, folder).network())


def shared_attribute_edges(
    spark: SparkSession, folder: str, max_group: int = 10
) -> DataFrame:
    """Return pairs of customers who share a phone number or an uncommon email domain."""
    return links.shared_attribute_edges(
        Ledger.open(spark, folder).silver_customer, max_group
    )


def shared_attribute_clusters(
    spark: SparkSession, folder: str, max_group: int = 10
) -> DataFrame:
    """Cluster customers that are transitively linked by shared phone numbers or email domains."""
    return components.cluster_by_shared_attributes(
        shared_attribute_edges(spark, folder, max_group)
    )


def merchant_overlap(
    spark: SparkSession, folder: str, min_shared: int = 3
) -> DataFrame:
    """Return merchant pairs sharing at least `min_shared` paying accounts, as a collusion indicator."""
    ledger = Ledger.open(spark, folder)
    return links.merchant_overlap(
        ledger.sent(has_merchant()), ledger.silver_merchant, min_shared
    )
