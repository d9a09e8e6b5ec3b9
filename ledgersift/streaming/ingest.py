"""Streaming ingestion of transactions into the bronze, silver and gold layers."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, current_timestamp, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgersift.functions.times import utc_date
from ledgersift.layers import bronze, silver
from ledgersift.plans import refresh
from ledgersift.quality.conform import conform_messages
from ledgersift.sources import schemas
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming.runtime import TransactionLog, get_batch_periods, start

# Plain Parquet directories under the warehouse's `outputs` directory.
LIVE_BRONZE = "live_bronze"
LIVE_SILVER = "live_silver"
LIVE_QUARANTINE = "live_quarantine"

_SILVER_COLUMNS = schemas.TRANSACTION | silver.ADDED_FIELDS


def stream_bronze_ingest(
    stream: DataFrame, source_table: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append raw incoming rows to `LIVE_BRONZE` with lineage columns.

    Spark records each batch's timestamp in the checkpoint, so a replayed batch gets the same lineage.
    The file sink's metadata log ensures that readers see each batch exactly once.
    """
    now = current_timestamp()
    batch_id = concat_ws("-", lit(source_table), unix_millis(now))
    writer = bronze.add_lineage(stream, source_table, batch_id, now).writeStream
    return start(
        writer.format("parquet").option("path", warehouse.path(LIVE_BRONZE)),
        warehouse,
        LIVE_BRONZE,
        every,
    )


def stream_silver_transactions(
    txns: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Clean and enrich transactions, appending each to `LIVE_SILVER` exactly once regardless of lateness."""
    transform = partial(
        silver.silver_transaction, accounts=accounts, merchants=merchants
    )
    schema = StructType.fromDDL(schemas.to_ddl(_SILVER_COLUMNS))

    def write_batch(batch: DataFrame, _: int) -> None:
        log = TransactionLog(
            batch.sparkSession, warehouse.path(LIVE_SILVER), schema, "txn_date"
        )
        log.append_new(
            batch, get_batch_periods(batch, utc_date("txn_timestamp")), transform
        )

    return start(
        txns.writeStream.foreachBatch(write_batch), warehouse, LIVE_SILVER, every
    )


def stream_quarantine(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append feed messages that don't conform to the transaction schema to `LIVE_QUARANTINE`."""
    invalid = (
        conform_messages(feed)
        .filter(col("status") != "ok")
        .select(*feed.columns, "status")
    )
    writer = invalid.writeStream.format("parquet").option(
        "path", warehouse.path(LIVE_QUARANTINE)
    )
    return start(writer, warehouse, LIVE_QUARANTINE, every)


def stream_feed_to_gold(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Apply each feed batch to the warehouse's main bronze, silver and gold tables, regardless of lateness.

    Features keep their current as-of timestamp unless `as_of` is later; see `refresh.apply_messages`.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        refresh.apply_messages(
            warehouse,
            f"feed-{batch_id}",
            conform_messages(batch).filter("status = 'ok'"),
            as_of,
        )

    return start(
        feed.writeStream.foreachBatch(apply_batch), warehouse, "feed_to_gold", every
    )


def read_live_silver(warehouse: Warehouse) -> DataFrame:
    """What `stream_silver_transactions` has stored so far."""
    stored = warehouse.spark.read.schema(schemas.to_ddl(_SILVER_COLUMNS)).parquet(
        warehouse.path(LIVE_SILVER)
    )
    return stored.select(*_SILVER_COLUMNS)
