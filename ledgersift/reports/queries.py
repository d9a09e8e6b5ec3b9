"""Named query entry points for reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.layers import gold
from ledgersift.ledger import Ledger
from ledgersift.reports import rankings, sketches, summaries
from ledgersift.sources.warehouse import LAYERS, Warehouse


def top_risk_customers(
    spark: SparkSession, folder: str, limit: int = 15, flagged_only: bool = False
) -> DataFrame:
    """Return the customers with the highest flag rate (top 15 by default)."""
    return rankings.top_risk_customers(
        Ledger.open(spark, folder).gold_customer_features, limit, flagged_only
    )


def top_risk_merchants(
    spark: SparkSession, folder: str, limit: int = 15, flagged_only: bool = False
) -> DataFrame:
    """Return the merchants with the highest flag rate (top 15 by default)."""
    return rankings.top_risk_merchants(
        Ledger.open(spark, folder).gold_merchant_risk, limit, flagged_only
    )


def merchants_above_rate(
    spark: SparkSession, folder: str, min_rate: float = 15.0
) -> DataFrame:
    """Return merchants with a flag rate above a threshold (15 percent by default)."""
    return rankings.merchants_above_rate(
        Ledger.open(spark, folder).gold_merchant_risk, min_rate
    )


def dormant_high_velocity(
    spark: SparkSession, folder: str, min_days: int = 30, min_velocity: int = 100
) -> DataFrame:
    """Return dormant accounts (inactive for over 30 days by default) with high balance velocity."""
    return rankings.dormant_high_velocity(
        Ledger.open(spark, folder).gold_account_features, min_days, min_velocity
    )


def volume_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transaction volume by sender country."""
    ledger = Ledger.open(spark, folder)
    return summaries.volume_by_country(
        ledger.gold_account_features, ledger.silver_customer
    )


def source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source table row counts as a single row."""
    return summaries.source_summary(Ledger.open(spark, folder).sources())


def flag_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count flagged source transactions by reason."""
    return summaries.flag_reason_breakdown(
        Ledger.open(spark, folder).source("fact_transaction")
    )


def layer_row_counts(
    spark: SparkSession, folder: str, layer: str = "silver"
) -> DataFrame:
    """Return per-table and total row counts for the silver, gold or graph layer."""
    return summaries.layer_row_counts(Ledger.open(spark, folder).tables(LAYERS[layer]))


def approx_merchant_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store a customer sketch per merchant and month, and estimate distinct customers from the sketches."""
    ledger = Ledger.open(spark, folder)
    monthly_sketches = sketches.merchant_customer_sketches(
        ledger.sent(gold.has_merchant()), ledger.silver_merchant
    )
    return sketches.approx_merchant_customers(
        Warehouse.at(spark, output).store(
            "merchant_customer_sketches", monthly_sketches
        )
    )


def approx_threshold_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median and upper quantiles of alert metrics for threshold calibration."""
    ledger = Ledger.open(spark, folder)
    txns = ledger.reusable_transactions(*gold.INPUT_COLUMNS)
    return sketches.quantiles(
        {
            "txn_amount": txns.select("amount"),
            "daily_txn_count": gold.account_daily_volume(txns).select(
                "daily_txn_count"
            ),
            "pair_txn_count": gold.gold_transaction_pairs(txns).select("txn_count"),
            "merchant_flag_rate": gold.gold_merchant_risk(
                txns, ledger.silver_merchant
            ).select("flag_rate"),
        }
    )
