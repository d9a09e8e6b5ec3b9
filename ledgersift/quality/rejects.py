"""Source records rejected from the silver layer, each tagged with the first rule it failed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from ledgersift.layers import silver
from ledgersift.operators.cleaning import dedup_by_key, is_valid_email, normalize_code
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import lookup
from ledgersift.sources.schemas import ALLOWED_VALUES, PRIMARY_KEYS
from ledgersift.sources.scratch import materialize


def rejected_customers(raw_df: DataFrame) -> DataFrame:
    """Return customers with an invalid email, a newer row for the same email, or a missing name or country."""
    retained_ids = silver.deduplicate_by_email(raw_df).select(
        "customer_id", lit(True).alias("_kept")
    )
    has_missing_field = greatest(
        *(col(name).isNull() for name in silver.REQUIRED_CUSTOMER_FIELDS)
    )
    return _with_first_reason(
        raw_df.join(retained_ids, "customer_id", "left"),
        bad_email=~is_valid_email("email"),
        superseded=col("_kept").isNull(),
        missing_field=has_missing_field,
    )


def rejected_merchants(raw_df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return enrolments dropped from the silver `merchants` due to an invalid risk tier or a newer enrolment."""
    dropped_df = raw_df.join(merchants, "merchant_id", "left_anti")
    return _with_first_reason(
        dropped_df, bad_risk_tier=_is_invalid_code("risk_tier"), superseded=lit(True)
    )


def rejected_accounts(raw_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts dropped from the silver `accounts` due to an invalid status or a missing owner."""
    dropped_df = raw_df.join(accounts, "account_id", "left_anti")
    return _with_first_reason(
        dropped_df, bad_status=_is_invalid_code("status"), no_owner=lit(True)
    )


def rejected_transactions(raw_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return deduplicated transactions that lack a positive amount or a sender in the silver `accounts`.

    Unknown senders are computed first. There are usually few, in which case only rejected rows are shuffled.
    """
    senders = raw_df.select("from_account_id").distinct()
    unknown_senders = materialize(
        senders.join(accounts, col("from_account_id") == col("account_id"), "left_anti")
    )
    joined_df = lookup(
        raw_df,
        unknown_senders.withColumn("_kept", lit(False)),
        "from_account_id",
        "left",
        spread_by="txn_id",
    )
    has_invalid_amount = ~(col("amount") > 0).eqNullSafe(True)
    rejected_df = _with_first_reason(
        joined_df.select(*raw_df.columns, "_kept"),
        bad_amount=has_invalid_amount,
        no_sender=~col("_kept"),
    )
    return dedup_by_key(rejected_df, ["txn_id"])


def build_reject_index(rejects_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rejected rows of all source tables into one DataFrame of (table_name, record_id, reason)."""
    return union_by_name(
        df.select(
            lit(table).alias("table_name"),
            col(PRIMARY_KEYS[table]).alias("record_id"),
            "reason",
        )
        for table, df in rejects_by_table.items()
    )


def _is_invalid_code(column: str) -> Column:
    return ~normalize_code(column).isin(*ALLOWED_VALUES[column]).eqNullSafe(True)


def _with_first_reason(df: DataFrame, **reasons: Column) -> DataFrame:
    reason = coalesce(*(when(condition, name) for name, condition in reasons.items()))
    return (
        df.withColumn("reason", reason).filter(col("reason").isNotNull()).drop("_kept")
    )
