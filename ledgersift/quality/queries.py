"""Data quality checks exposed as named queries."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ledgersift.ledger import DEFAULT_AS_OF, Ledger
from ledgersift.operators.cleaning import dedup_by_key
from ledgersift.operators.frames import union_with_source
from ledgersift.quality import conform, constraints, rejects
from ledgersift.sources import schemas
from ledgersift.sources.warehouse import LAYERS, Warehouse

EARLIEST_PLAUSIBLE = datetime(2024, 1, 1, tzinfo=UTC)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys and customer emails in the source tables."""
    duplicates = {
        table: constraints.check_unique(
            df, [schemas.PRIMARY_KEYS[table], *schemas.UNIQUE_COLUMNS.get(table, ())]
        )
        for table, df in Ledger.open(spark, folder).sources().items()
    }
    return union_with_source(duplicates, "table_name")


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in the source and in silver, where cleaning may have dropped parent rows."""
    ledger = Ledger.open(spark, folder)
    layers = {"source": ledger.sources(), "silver": ledger.tables(LAYERS["silver"])}
    return union_with_source(
        {
            layer: constraints.orphans(*tables.values())
            for layer, tables in layers.items()
        },
        "layer",
    )


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source rows that violate each not-null, length, allowed-value and sign rule."""
    violation_counts = {
        table: constraints.check_domains(df, constraints.declared_rules(table))
        for table, df in Ledger.open(spark, folder).sources().items()
    }
    return union_with_source(violation_counts, "table_name")


def conform_schema(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the feed's JSON messages into the transaction schema.

    Messages are written in one pass, partitioned by status: "ok" holds the conforming rows, and the other
    partitions hold quarantined messages with their raw payload.
    """
    messages = conform.conform_messages(
        dedup_by_key(Ledger.open(spark, folder).source("txn_feed"), ["message_id"])
    )
    messages = messages.withColumn(
        "payload", when(col("status") != "ok", col("payload"))
    )
    stored_df = Warehouse.at(spark, output).store(
        "conformed_messages", messages, partition_by="status"
    )
    return stored_df.select("message_id", "status", *schemas.TRANSACTION)


def validate_currency_time(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    currencies: Sequence[str] = constraints.KNOWN_CURRENCIES,
    earliest: datetime = EARLIEST_PLAUSIBLE,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Check each silver transaction for a known currency and a plausible timestamp.

    Transactions are written with all their columns in one pass, partitioned into "valid" and "invalid".
    """
    txns = Ledger.open(spark, folder).silver_transaction
    checked_df = constraints.validate_currency_time(txns, earliest, as_of, currencies)
    checked_df = checked_df.withColumn(
        "validity", when(col("is_valid"), "valid").otherwise("invalid")
    )
    stored_df = Warehouse.at(spark, output).store(
        "checked_transactions", checked_df, partition_by="validity"
    )
    return stored_df.select(
        "txn_id", "currency", "txn_timestamp", *constraints.VALIDITY_COLUMNS
    )


def silver_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine every source record dropped by cleaning, with its raw columns, and return the reject reasons."""
    ledger = Ledger.open(spark, folder)
    raw_tables = ledger.sources()
    rejects_by_table = {
        "dim_customer": rejects.rejected_customers(raw_tables["dim_customer"]),
        "dim_merchant": rejects.rejected_merchants(
            raw_tables["dim_merchant"], ledger.silver_merchant
        ),
        "dim_account": rejects.rejected_accounts(
            raw_tables["dim_account"], ledger.silver_account
        ),
        "fact_transaction": rejects.rejected_transactions(
            raw_tables["fact_transaction"], ledger.silver_account
        ),
    }
    stored_tables = Warehouse.at(spark, output).store_all(
        {f"rejected_{table}": df for table, df in rejects_by_table.items()}
    )
    return rejects.build_reject_index(
        dict(zip(rejects_by_table, stored_tables.values(), strict=True))
    )
