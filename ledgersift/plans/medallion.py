"""The medallion batch pipeline: source to bronze, silver, gold and graph.

Each layer reads only the stored tables of the previous layer. Every table is labelled with the bronze
batch it derives from, so a restart can distinguish a complete layer from a partial or stale one.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from ledgersift.graph import model
from ledgersift.layers import bronze, gold, silver
from ledgersift.operators.frames import literal_frame, union_with_source
from ledgersift.operators.parallel import run_in_parallel
from ledgersift.plans import graph_store
from ledgersift.reports import rankings, summaries
from ledgersift.sources.schemas import CORE_TABLES
from ledgersift.sources.warehouse import LAYERS, Warehouse, features_label

logger = logging.getLogger(__name__)

# The transaction count column of each gold table.
_TXN_COUNT_COLUMNS = dict(
    zip(
        LAYERS["gold"],
        ("total_txn_count", "total_txn_count", "txn_count", "total_txns"),
        strict=True,
    )
)


@dataclass(frozen=True)
class LayerReport:
    """Summary of a layer build: its label, tables, row counts and preview rows."""

    layer: str
    label: str
    tables: Mapping[str, DataFrame]
    row_counts: dict[str, int]
    previews: dict[str, list[Row]]
    ingested_at: datetime | None = None


def run_layers(
    sources: Mapping[str, DataFrame], warehouse: Warehouse, as_of: datetime
) -> list[LayerReport]:
    """Build all four layers in order, stopping at the first failure."""
    return [bronze_ingest(sources, warehouse), *resume(warehouse, as_of)]


def resume(
    warehouse: Warehouse, as_of: datetime, through: str = "graph"
) -> list[LayerReport]:
    """Build missing or stale layers up to and including `through` from stored bronze, without reading the source."""
    batch_id = warehouse.label("bronze")
    gold_label = features_label(batch_id, as_of)
    jobs = {
        "silver": (batch_id, lambda: silver_build(warehouse)),
        "gold": (gold_label, lambda: gold_build(warehouse, as_of)),
        "graph": (gold_label, lambda: graph_export(warehouse)),
    }
    reports = []
    for layer in list(jobs)[: list(jobs).index(through) + 1]:
        expected_label, job = jobs[layer]
        if warehouse.labels(layer) != {expected_label}:
            reports.append(job())
    return reports


def bronze_ingest(
    sources: Mapping[str, DataFrame], warehouse: Warehouse
) -> LayerReport:
    """Copy the raw core source tables to bronze, adding a new shared batch id and ingestion timestamp."""
    batch_id = str(uuid.uuid4())
    now = datetime.now(UTC)
    bronze_dfs = {
        f"bronze_{table}": bronze.add_lineage(sources[table], table, batch_id, now)
        for table in CORE_TABLES
    }
    tables = warehouse.store_all(bronze_dfs, batch_id)
    previews = {name: summaries.table_preview(df, 3) for name, df in tables.items()}
    return replace(
        _build_layer_report(warehouse, "bronze", batch_id, tables, previews),
        ingested_at=now,
    )


def silver_build(warehouse: Warehouse) -> LayerReport:
    """Clean and enrich the stored bronze tables. Downstream tables join to the silver tables already written."""
    batch_id = warehouse.label("bronze")
    raw_customers, raw_merchants, raw_accounts, raw_txns = warehouse.read_layer(
        "bronze"
    ).values()
    independent_dims = {
        "silver_customer": silver.silver_customer(raw_customers),
        "silver_merchant": silver.silver_merchant(raw_merchants),
    }
    customers, merchants = warehouse.store_all(independent_dims, batch_id).values()
    accounts = warehouse.store(
        "silver_account", silver.silver_account(raw_accounts, customers), batch_id
    )
    txns = warehouse.store(
        "silver_transaction",
        silver.silver_transaction(raw_txns, accounts, merchants),
        batch_id,
    )
    tables = dict(
        zip(LAYERS["silver"], (customers, merchants, accounts, txns), strict=True)
    )
    preview = summaries.table_preview(
        txns, 10, ["txn_id", "amount", *silver.DERIVED_FIELDS]
    )
    return _build_layer_report(
        warehouse, "silver", batch_id, tables, {"silver_transaction": preview}
    )


def gold_build(warehouse: Warehouse, as_of: datetime) -> LayerReport:
    """Compute the four feature tables from the stored silver tables, all as of the same timestamp."""
    label = features_label(warehouse.label("silver"), as_of)
    customers, merchants, accounts, txns = warehouse.read_layer("silver").values()
    tables = warehouse.store_all(
        gold.build_gold_tables(txns, customers, accounts, merchants, as_of), label
    )
    previews = {
        "top_risk_customers": rankings.top_risk_customers(
            tables["gold_customer_features"]
        ),
        "top_risk_merchants": rankings.top_risk_merchants(tables["gold_merchant_risk"]),
    }
    return _build_layer_report(warehouse, "gold", label, tables, previews)


def graph_export(warehouse: Warehouse) -> LayerReport:
    """Upsert the stored gold tables into the graph tables."""
    label = warehouse.label("gold")
    graph_store.load_graph(warehouse.read_layer("gold"), warehouse, label)
    return _build_layer_report(
        warehouse, "graph", label, warehouse.read_layer("graph"), {}
    )


def describe_run(warehouse: Warehouse, reports: Sequence[LayerReport]) -> DataFrame:
    """Return the layer and row count of each table in `reports`."""
    rows = [
        (table, report.layer, count)
        for report in reports
        for table, count in report.row_counts.items()
    ]
    logger.info(
        "The run stored %d rows in %d tables",
        sum(count for *_, count in rows),
        len(rows),
    )
    return literal_frame(
        warehouse.spark, rows, "table_name string, layer string, row_count bigint"
    )


def describe_bronze(warehouse: Warehouse, report: LayerReport) -> DataFrame:
    """Return the row count, column count and lineage of each bronze table."""
    rows = [
        (
            name,
            name.removeprefix("bronze_"),
            report.row_counts[name],
            len(df.columns),
            report.label,
            report.ingested_at,
        )
        for name, df in report.tables.items()
    ]
    base_schema = (
        "table_name string, source_table string, row_count bigint, column_count int"
    )
    return literal_frame(
        warehouse.spark, rows, f"{base_schema}, batch_id string, ingested_at timestamp"
    )


def describe_silver(warehouse: Warehouse, report: LayerReport) -> DataFrame:
    """Return the input, output and dropped row counts of each silver table."""
    raw_counts = dict(
        summaries.layer_row_counts(warehouse.read_layer("bronze")).collect()
    )
    counts = zip(
        report.row_counts.items(), map(raw_counts.get, LAYERS["bronze"]), strict=True
    )
    rows = [
        (name, input_count, output_count, input_count - output_count)
        for (name, output_count), input_count in counts
    ]
    schema = (
        "table_name string, input_rows bigint, row_count bigint, dropped_rows bigint"
    )
    return literal_frame(warehouse.spark, rows, schema)


def describe_gold(report: LayerReport) -> DataFrame:
    """Return the row count and total transaction count of each gold table."""
    totals = {
        name: df.agg(
            F.count("*").alias("row_count"),
            zeroifnull(F.sum(_TXN_COUNT_COLUMNS[name])).alias("txn_count"),
        )
        for name, df in report.tables.items()
    }
    return union_with_source(totals, "table_name")


def describe_graph(warehouse: Warehouse, report: LayerReport) -> DataFrame:
    """Return the row count for each node label and relationship type."""
    kinds = {"node": model.NODE_TABLES, "relationship": model.RELATIONSHIP_TABLES}
    rows = [
        (name, kind, report.row_counts[table])
        for kind, tables in kinds.items()
        for name, table in tables.items()
    ]
    return literal_frame(
        warehouse.spark, rows, "name string, kind string, item_count bigint"
    )


def _build_layer_report(
    warehouse: Warehouse,
    layer: str,
    label: str,
    tables: Mapping[str, DataFrame],
    previews: Mapping[str, DataFrame],
) -> LayerReport:
    summary_dfs = [summaries.layer_row_counts(tables), *previews.values()]
    count_rows, *preview_rows = run_in_parallel(
        warehouse.spark, lambda df: df.collect(), summary_dfs
    )
    counts = dict(count_rows)
    logger.info("Stored the %s layer of %s: %s", layer, label, counts)
    ordered_counts = {name: counts[name] for name in tables}
    return LayerReport(
        layer,
        label,
        tables,
        ordered_counts,
        dict(zip(previews, preview_rows, strict=True)),
    )
