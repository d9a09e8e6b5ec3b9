"""The riskiest customers, merchants and accounts, read off the gold tables. Ties go to the smallest id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ledgersift.operators.frames import top


def top_risk_customers(
    gold_customers: DataFrame, limit: int = 15, flagged_only: bool = False
) -> DataFrame:
    """Return the top `limit` customers by percentage of flagged transactions."""
    candidates = (
        gold_customers.filter(col("flagged_count") > 0)
        if flagged_only
        else gold_customers
    )
    metric_columns = [
        "total_txn_count",
        "flagged_count",
        "pct_flagged",
        "max_single_txn",
        "avg_amount_30d",
    ]
    customer_metrics = candidates.select(
        "customer_id", "name", "country", *metric_columns
    )
    return top(customer_metrics, [desc("pct_flagged"), "customer_id"], limit)


def top_risk_merchants(
    gold_merchants: DataFrame, limit: int = 15, flagged_only: bool = False
) -> DataFrame:
    """Return the top `limit` merchants by percentage of flagged transactions."""
    candidates = (
        gold_merchants.filter(col("flagged_txns") > 0)
        if flagged_only
        else gold_merchants
    )
    return top(
        _select_merchant_rates(candidates), [desc("flag_rate"), "merchant_id"], limit
    )


def merchants_above_rate(
    gold_merchants: DataFrame, min_rate: float = 15.0
) -> DataFrame:
    """Return merchants with a flag rate above `min_rate` percent."""
    return (
        _select_merchant_rates(gold_merchants)
        .filter(col("flag_rate") > min_rate)
        .drop("country")
    )


def dormant_high_velocity(
    gold_accounts: DataFrame, min_days: int = 30, min_velocity: int = 100
) -> DataFrame:
    """Return accounts dormant for more than `min_days` with a balance velocity of at least `min_velocity`."""
    matches = gold_accounts.filter(
        (col("dormancy_days") > min_days) & (col("balance_velocity") >= min_velocity)
    )
    return matches.select(
        "account_id",
        "customer_id",
        "status",
        "last_txn_at",
        "dormancy_days",
        "balance_velocity",
        "total_amount",
    )


def _select_merchant_rates(gold_merchants: DataFrame) -> DataFrame:
    return gold_merchants.select(
        "merchant_id",
        "name",
        "category",
        "country",
        "risk_tier",
        "total_txns",
        "flagged_txns",
        "flag_rate",
    )
