"""Load the graph into the warehouse and report suspicious patterns in it."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from ledgersift.graph import cycles, links, model, patterns
from ledgersift.ledger import Ledger
from ledgersift.operators.cleaning import dedup_by_key
from ledgersift.operators.frames import literal_frame, union_by_name, union_with_source
from ledgersift.operators.ids import with_packed_ids
from ledgersift.operators.parallel import run_in_parallel
from ledgersift.sources.scratch import materialize
from ledgersift.sources.tables import Table
from ledgersift.sources.warehouse import KEYS, Warehouse

logger = logging.getLogger(__name__)


def upsert_nodes(table: Table, nodes: DataFrame, label: str = "") -> None:
    """Insert new nodes and overwrite all properties of matching ones. Other nodes are unchanged and keys stay unique."""
    table.merge(with_packed_ids(partial(dedup_by_key, keys=table.keys), nodes), label)


def upsert_edges(
    table: Table, edges: DataFrame, src_nodes: Table, dst_nodes: Table, label: str = ""
) -> None:
    """Upsert edges keyed by source and destination, skipping those with an endpoint missing from its node table."""
    endpoint_keys = (
        nodes.read().select(nodes.keys) for nodes in (src_nodes, dst_nodes)
    )
    table.merge(
        with_packed_ids(
            partial(model.with_both_ends, once=True), edges, *endpoint_keys
        ),
        label,
    )


def load_graph(
    gold_tables: Mapping[str, DataFrame], warehouse: Warehouse, label: str = ""
) -> None:
    """Upsert the three node tables and then the two relationship tables."""
    customers, accounts, merchants = map(warehouse.table, model.NODE_TABLES.values())
    owns, transfers = map(warehouse.table, model.RELATIONSHIP_TABLES.values())
    node_upserts = [
        (customers, model.graph_customer_nodes(gold_tables["gold_customer_features"])),
        (accounts, model.graph_account_nodes(gold_tables["gold_account_features"])),
        (merchants, model.graph_merchant_nodes(gold_tables["gold_merchant_risk"])),
    ]
    run_in_parallel(
        warehouse.spark, lambda args: upsert_nodes(*args, label), node_upserts
    )
    edge_upserts = [
        (
            owns,
            model.graph_owns_edges(gold_tables["gold_account_features"]),
            customers,
            accounts,
        ),
        (
            transfers,
            model.graph_transfer_edges(gold_tables["gold_transaction_pairs"]),
            accounts,
            accounts,
        ),
    ]
    run_in_parallel(
        warehouse.spark, lambda args: upsert_edges(*args, label), edge_upserts
    )


def check_node_keys(graph: Warehouse, findings: Warehouse) -> DataFrame:
    """Count nodes, distinct keys and duplicate keys per label, since file storage does not enforce uniqueness.

    Each duplicate key is written to `repeated_node_keys` in `findings`, with its label and node count.
    """
    keys_by_label = {
        label: graph.read(name).select(*KEYS[name]).toDF("node_key")
        for label, name in model.NODE_TABLES.items()
    }
    key_counts = materialize(
        union_with_source(keys_by_label, "label")
        .groupBy("label", "node_key")
        .agg(count("*").alias("nodes"))
    )
    findings.store("repeated_node_keys", key_counts.filter(col("nodes") > 1))
    all_labels = literal_frame(
        graph.spark, [(label,) for label in keys_by_label], "label string"
    )
    return (
        union_by_name([key_counts, all_labels])
        .groupBy("label")
        .agg(
            zeroifnull(F.sum("nodes")).alias("node_count"),
            count("nodes").alias("distinct_keys"),
            count_if(col("nodes") > 1).alias("repeated_keys"),
        )
    )


def pattern_report(graph: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store each pattern's ranked matches under its name, and return the total and reported match counts."""
    customers, accounts, merchants = (
        graph[name] for name in model.NODE_TABLES.values()
    )
    owns, transfers = (graph[name] for name in model.RELATIONSHIP_TABLES.values())
    owners = model.account_owners(accounts, customers)
    ascending_cycles = materialize(
        cycles.find_cycles(transfers, [3, 4], ascending=True)
    )
    searches = {
        "rings_3_ascending": (cycles.rank_ascending, ascending_cycles, 3),
        "rings_4_ascending": (cycles.rank_ascending, ascending_cycles, 4),
        "high_velocity_pairs": (patterns.high_velocity_pairs, transfers),
        "flagged_network": (patterns.flagged_network, transfers, owners),
        "multi_account_customers": (patterns.multi_account_customers, owns, customers),
        "money_mules": (patterns.money_mules, transfers, accounts, owners),
        "merchant_hotspots": (patterns.merchant_hotspots, merchants),
        "cross_border_flows": (patterns.cross_border_flows, transfers, owners),
    }

    def run_and_store_search(name: str) -> tuple[str, int, int]:
        search, *args = searches[name]
        return (
            name,
            search(*args, limit=None).count(),
            warehouse.store(name, search(*args)).count(),
        )

    graph_counts = patterns.count_nodes_by_label(graph).union(
        patterns.count_edges_by_type(graph)
    )
    logger.info("Searching a graph of %s", dict(graph_counts.collect()))
    rows = run_in_parallel(warehouse.spark, run_and_store_search, searches)
    return literal_frame(
        warehouse.spark,
        rows,
        "query_name string, match_count bigint, reported_rows bigint",
    )


def store_transaction_graph(ledger: Ledger, warehouse: Warehouse) -> DataFrame:
    """Store the detailed graph, which has a node for every transaction, and return its edges."""
    party_columns = [
        "from_account_id",
        "to_account_id",
        "to_country",
        "merchant_id",
        "merchant_country",
    ]
    txns = ledger.reusable_transactions(
        *links.DETAILED_PROPERTIES["transaction"], *party_columns
    )
    entities = {
        "customer": ledger.silver_customer,
        "account": ledger.silver_account,
        "merchant": ledger.silver_merchant,
        "transaction": txns,
    }
    tables = {
        f"detailed_{label}_nodes": nodes
        for label, nodes in links.build_transaction_graph_nodes(entities).items()
    }
    tables["detailed_edges"] = links.build_transaction_graph_edges(
        txns, ledger.silver_account
    )
    return warehouse.store_all(tables)["detailed_edges"]
