"""Point-in-time snapshots of the gold features, versioned for audits."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgersift.functions.times import as_utc
from ledgersift.layers import gold
from ledgersift.ledger import Ledger
from ledgersift.sources.warehouse import Warehouse, version_label

_AUDITED_COLUMNS = ("total_txns", "flagged_txns", "flag_rate", "total_volume")


def store_gold_as_of(
    ledger: Ledger, warehouse: Warehouse, as_of: datetime
) -> dict[str, DataFrame]:
    """Rebuild the gold tables from the transactions up to `as_of`, and write each to `<table>_history`.

    The customer, account and merchant dimensions use their current state.
    """
    txns = ledger.reusable_transactions(
        *gold.INPUT_COLUMNS, where=gold.is_at_or_before(as_of)
    )
    txns = _filter_as_of(txns, as_of)
    tables = gold.build_gold_tables(
        txns,
        ledger.silver_customer,
        ledger.silver_account,
        ledger.silver_merchant,
        as_of,
    )
    snapshots = warehouse.store_all(
        {f"{name}_history": df for name, df in tables.items()}, version_label(as_of)
    )
    return dict(zip(tables, snapshots.values(), strict=True))


def audit_merchant_risk(
    ledger: Ledger, warehouse: Warehouse, old_as_of: datetime, new_as_of: datetime
) -> DataFrame:
    """Write merchant risk snapshots as of two timestamps, and compare the stored versions."""
    history = warehouse.table("gold_merchant_risk_history")
    columns = [
        "merchant_id",
        "from_customer_id",
        "amount",
        "is_flagged",
        "txn_timestamp",
        "txn_date",
    ]
    payments = ledger.reusable_transactions(*columns, where=gold.has_merchant())
    for as_of in (old_as_of, new_as_of):
        risk = gold.gold_merchant_risk(
            _filter_as_of(payments, as_of), ledger.silver_merchant
        )
        history.replace(risk, version_label(as_of))
    return merchant_risk_changes(
        history.read(version_label(old_as_of)), history.read(version_label(new_as_of))
    )


def merchant_risk_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return merchants that were added or whose transaction count changed, with their old and new metrics."""
    joined = new_df.alias("new").join(old_df.alias("old"), "merchant_id", "left")
    change_type = (
        when(col("old.total_txns").isNull(), "added")
        .otherwise("changed")
        .alias("change_type")
    )
    metrics = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in _AUDITED_COLUMNS
        for side in ("old", "new")
    ]
    count_changed = ~col("old.total_txns").eqNullSafe(col("new.total_txns"))
    return joined.filter(count_changed).select("merchant_id", change_type, *metrics)


def _filter_as_of(txns: DataFrame, as_of: datetime) -> DataFrame:
    """Keep transactions at or before `as_of`. The date predicate is redundant but enables partition pruning."""
    return txns.filter(
        gold.is_at_or_before(as_of) & (col("txn_date") <= as_utc(as_of).date())
    )
