"""Named queries for the silver and gold tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersift.layers import gold
from ledgersift.ledger import Ledger


def silver_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return one complete customer record per valid email, with a normalized country and clamped risk score."""
    return Ledger.open(spark, folder).silver_customer


def silver_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest merchant record with a valid risk tier for each name and country."""
    return Ledger.open(spark, folder).silver_merchant


def silver_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned accounts with a corrected status and the owner's name and country."""
    return Ledger.open(spark, folder).silver_account


def silver_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned transactions with party attributes, time parts, international flag and amount bucket."""
    return Ledger.open(spark, folder).transactions()


def gold_customer_features(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return customer features: recent counts, amounts, merchant diversity, flags and international activity."""
    return Ledger.open(spark, folder, as_of).gold_customer_features


def gold_account_features(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Return features per sending account: totals, night-time share, dormancy, velocity and daily volumes."""
    return Ledger.open(spark, folder, as_of).gold_account_features


def gold_transaction_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction aggregates for each ordered account pair."""
    return Ledger.open(spark, folder).gold_transaction_pairs


def gold_merchant_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's flag rate, distinct customer count and transaction volume."""
    return Ledger.open(spark, folder).gold_merchant_risk


def account_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction count and total amount per sending account and date."""
    ledger = Ledger.open(spark, folder)
    return ledger.of_known_accounts(gold.account_daily_volume(ledger.posted()))
