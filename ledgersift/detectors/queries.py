"""Named queries that run the detectors with their default thresholds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgersift.detectors import accounts, alerts, bursts, chains, merchants
from ledgersift.layers.gold import has_merchant, has_recipient
from ledgersift.layers.queries import account_daily_volume
from ledgersift.ledger import Ledger
from ledgersift.sources.warehouse import Warehouse


def velocity_spikes(
    spark: SparkSession, folder: str, more_than: int = 10, minutes: int = 60
) -> DataFrame:
    """Find accounts that sent more than ten transactions within an hour."""
    ledger = Ledger.open(spark, folder)
    spikes = bursts.velocity_spikes(
        ledger.posted(), timedelta(minutes=minutes), more_than, ledger.unchecked()
    )
    return ledger.of_known_accounts(spikes)


def structuring(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that sent three or more transactions just under 10,000 within a week."""
    ledger = Ledger.open(spark, folder)
    return ledger.of_known_accounts(
        bursts.structuring(ledger.posted(bursts.STRUCTURING.applies()))
    )


def structuring_across_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers who spread transactions just under 10,000 across several of their accounts."""
    return bursts.detect_structuring_across_accounts(
        Ledger.open(spark, folder).sent(bursts.STRUCTURING.applies())
    )


def new_account_abuse(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that sent two or more large transactions within 48 hours of being opened."""
    ledger = Ledger.open(spark, folder)
    large_txns = ledger.posted(col("amount") >= accounts.NEW_ACCOUNT_AMOUNT_THRESHOLD)
    return accounts.new_account_abuse(large_txns, ledger.silver_account)


def high_risk_corridor(
    spark: SparkSession,
    folder: str,
    home: Sequence[str] = accounts.HOME_COUNTRIES,
    watched: Sequence[str] = accounts.HIGH_RISK_COUNTRIES,
) -> DataFrame:
    """Find large payments from customers in a home country to merchants in a high-risk country."""
    large_payments = Ledger.open(spark, folder).transactions(
        accounts.is_large_payment()
    )
    return accounts.detect_high_risk_corridor(large_payments, home, watched)


def dormant_reactivation(
    spark: SparkSession, folder: str, silent_days: int = 30
) -> DataFrame:
    """Find the dates on which an account sent money after more than 30 days of dormancy."""
    return accounts.detect_dormant_reactivation(
        account_daily_volume(spark, folder), silent_days
    )


def daily_volume_outliers(
    spark: SparkSession, folder: str, factor: int = 5
) -> DataFrame:
    """Compare each account's daily volume with its trailing 30-day baseline and flag high outliers."""
    return accounts.flag_daily_volume_outliers(
        account_daily_volume(spark, folder), factor=factor
    )


def timed_rings(
    spark: SparkSession, folder: str, min_length: int = 3, max_length: int = 5
) -> DataFrame:
    """Find chains of transfers that move similar amounts around a ring of accounts within hours."""
    return chains.timed_rings(
        Ledger.open(spark, folder).sent(has_recipient()), min_length, max_length
    )


def merchant_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weeks in which a merchant's flag rate at least doubled."""
    ledger = Ledger.open(spark, folder)
    return merchants.detect_merchant_rate_spikes(
        ledger.sent(has_merchant()), ledger.silver_merchant
    )


def account_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the six pattern detectors and store one alert list for investigators."""
    return Warehouse.at(spark, output).store(
        "account_alerts", alerts.account_alerts(Ledger.open(spark, folder))
    )


def detector_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the precision and recall of each detector against the investigators' labels."""
    ledger = Ledger.open(spark, folder)
    return alerts.evaluate_detectors(
        alerts.account_alerts(ledger), ledger.sent(alerts.has_fraud_label())
    )
