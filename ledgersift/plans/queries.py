"""Named queries for the jobs that write to a warehouse.

Each writes to the warehouse at `output`, or to a new one in the cluster's shared folder, and returns
the written data or a summary of it. A job that starts from a stored layer runs in place if `folder` is a
warehouse, and builds upstream layers only if they are missing or stale. Daily changes are read from the
extracts folder `updates`, which defaults to `folder`.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgersift.functions.times import instant
from ledgersift.graph import model
from ledgersift.layers import gold
from ledgersift.ledger import DEFAULT_AS_OF, Ledger
from ledgersift.plans import graph_store, history, medallion, refresh
from ledgersift.sources.extracts import read_core_extracts, read_extract
from ledgersift.sources.schemas import CUSTOMER
from ledgersift.sources.scratch import materialize
from ledgersift.sources.warehouse import LAYERS, Warehouse, parse_label_timestamp

SECOND_LOAD_FROM = datetime(2024, 3, 1, tzinfo=UTC)
LAST_MONTH_END = datetime(2024, 2, 29, 12, tzinfo=UTC)
LAST_AUDIT = datetime(2024, 3, 26, 12, tzinfo=UTC)


def bronze_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the four source tables into bronze as one batch, with lineage columns."""
    warehouse = Warehouse.at(spark, output)
    return medallion.describe_bronze(warehouse, _ingest(folder, warehouse))


def silver_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build silver from stored bronze, and report the rows kept and dropped."""
    warehouse = _ensure_bronze(spark, folder, output)
    return medallion.describe_silver(warehouse, medallion.silver_build(warehouse))


def gold_build(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build gold from stored silver, and report each table's row count."""
    warehouse, as_of = _ensure_layers_through(
        "silver", _ensure_bronze(spark, folder, output), as_of
    )
    return medallion.describe_gold(medallion.gold_build(warehouse, as_of))


def graph_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load stored gold into the graph tables, and count the nodes and relationships."""
    warehouse, _ = _ensure_layers_through(
        "gold", _ensure_bronze(spark, folder, output), as_of
    )
    return medallion.describe_graph(warehouse, medallion.graph_export(warehouse))


def medallion_daily_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    updates: str | None = None,
) -> DataFrame:
    """Apply each new day's customer and transaction updates to all layers, and report the changes."""
    warehouse = _ensure_bronze(spark, folder, output)
    if None in warehouse.labels("graph"):
        _ensure_layers_through("graph", warehouse, None)
    changes = (
        read_extract(spark, updates or folder, table)
        for table in ("customer_updates", "txn_updates")
    )
    return refresh.daily_refresh(warehouse, *changes)


def medallion_full_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build bronze, silver, gold and graph from the source, and report every table written."""
    warehouse = Warehouse.at(spark, output)
    sources = read_core_extracts(spark, folder, declared=False)
    return medallion.describe_run(
        warehouse, medallion.run_layers(sources, warehouse, as_of)
    )


def graph_pattern_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ranked matches of every graph pattern, and return the total match counts."""
    ledger = Ledger.open(spark, folder)
    warehouse = Warehouse.at(spark, output)
    if ledger.has_stored(*LAYERS["graph"]):
        return graph_store.pattern_report(ledger.tables(LAYERS["graph"]), warehouse)
    graph_store.load_graph(ledger.reusable_gold(), warehouse)
    return graph_store.pattern_report(warehouse.read_layer("graph"), warehouse)


def transaction_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the detailed graph, which has one node per transaction, and return its edges."""
    return graph_store.store_transaction_graph(
        Ledger.open(spark, folder), Warehouse.at(spark, output)
    )


def upsert_nodes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    split: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load account nodes from transactions before `split`, then upsert those from `split` onward."""
    ledger = Ledger.open(spark, folder)
    nodes = Warehouse.at(spark, output).table("upserted_nodes", ["account_id"])
    for load_id, time_filter in _load_filters(split).items():
        features = gold.gold_account_features(
            ledger.posted(time_filter), ledger.silver_account, ledger.as_of
        )
        graph_store.upsert_nodes(
            nodes,
            model.graph_account_nodes(features).withColumn("last_load", lit(load_id)),
        )
    return nodes.read()


def upsert_edges(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    split: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load accounts and transfer edges from transactions before `split`, then upsert those from `split` onward."""
    ledger = Ledger.open(spark, folder)
    warehouse = Warehouse.at(spark, output)
    nodes = warehouse.table("upserted_ends", ["account_id"])
    edges = warehouse.table("upserted_edges", ["src", "dst"])
    for load_id, time_filter in _load_filters(split).items():
        graph_store.upsert_nodes(nodes, ledger.accounts_that_sent(time_filter))
        incoming = materialize(
            model.graph_transfer_edges(
                gold.gold_transaction_pairs(ledger.transfers(time_filter))
            )
        )
        graph_store.upsert_edges(
            edges, incoming.withColumn("last_load", lit(load_id)), nodes, nodes
        )
    return edges.read()


def gold_as_of(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = LAST_MONTH_END,
) -> DataFrame:
    """Write point-in-time snapshots of all gold tables, and return the customer features."""
    tables = history.store_gold_as_of(
        Ledger.open(spark, folder), Warehouse.at(spark, output), as_of
    )
    return tables["gold_customer_features"]


def gold_version_audit(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: datetime = LAST_AUDIT,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write merchant risk snapshots as of two timestamps, and return the changes between them."""
    return history.audit_merchant_risk(
        Ledger.open(spark, folder), Warehouse.at(spark, output), since, as_of
    )


def _ingest(folder: str, warehouse: Warehouse) -> medallion.LayerReport:
    return medallion.bronze_ingest(
        read_core_extracts(warehouse.spark, folder, declared=False), warehouse
    )


def _ensure_bronze(spark: SparkSession, folder: str, output: str | None) -> Warehouse:
    """Return the target warehouse, ingesting the source only if neither the target nor `folder` has a bronze layer."""
    input_warehouse = Warehouse(spark, folder)
    if input_warehouse.has_bronze():
        return Warehouse(
            spark, output or folder, {"bronze": f"{input_warehouse.root}/bronze"}
        )
    warehouse = Warehouse.at(spark, output)
    if not warehouse.has_bronze():
        _ingest(folder, warehouse)
    return warehouse


def _ensure_layers_through(
    layer: str, warehouse: Warehouse, as_of: datetime | None
) -> tuple[Warehouse, datetime]:
    """Build missing or stale layers through `layer`. `as_of` defaults to the timestamp of the stored features."""
    gold_label = warehouse.table("gold_account_features").label()
    as_of = as_of or (
        parse_label_timestamp(gold_label) if gold_label else DEFAULT_AS_OF
    )
    medallion.resume(warehouse, as_of, through=layer)
    return warehouse, as_of


def _load_filters(split: datetime) -> dict[int, Column]:
    is_before_split = col("txn_timestamp") < instant(split)
    return {1: is_before_split, 2: ~is_before_split}
