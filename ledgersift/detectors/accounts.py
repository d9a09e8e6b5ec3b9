"""Account anomaly detectors: new-account abuse, high-risk corridors, dormant reactivation and volume outliers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    unix_date,
    unix_micros,
)

from ledgersift.functions.numbers import MONEY_SUM_TYPE, money_sum
from ledgersift.functions.times import to_micros
from ledgersift.operators.joins import lookup

NEW_ACCOUNT_AMOUNT_THRESHOLD = 3_000
CORRIDOR_AMOUNT_THRESHOLD = 500

# Example country lists for `detect_high_risk_corridor`. Banks should supply their own.
HOME_COUNTRIES = ("GBR",)
HIGH_RISK_COUNTRIES = ("NGA", "RUS", "BRA", "VNM", "UKR")


def new_account_abuse(
    txns: DataFrame,
    accounts: DataFrame,
    max_account_age: timedelta = timedelta(hours=48),
    min_amount: int = NEW_ACCOUNT_AMOUNT_THRESHOLD,
    min_count: int = 2,
) -> DataFrame:
    """Find accounts that sent at least `min_count` large transactions within `max_account_age` of being opened."""
    openings = accounts.selectExpr(
        "account_id AS from_account_id", "customer_id", "opened_at"
    )
    account_age = unix_micros("txn_timestamp") - unix_micros("opened_at")
    return (
        lookup(
            txns.filter(col("amount") >= min_amount),
            openings,
            "from_account_id",
            spread_by="txn_id",
        )
        .filter(account_age.between(0, to_micros(max_account_age)))
        .groupBy(col("from_account_id").alias("account_id"), "customer_id", "opened_at")
        .agg(
            count("*").alias("txn_count"),
            money_sum("amount").alias("total_amount"),
            F.min("txn_timestamp").alias("first_txn_at"),
        )
        .filter(col("txn_count") >= min_count)
    )


def detect_high_risk_corridor(
    txns: DataFrame,
    home_countries: Sequence[str] = HOME_COUNTRIES,
    high_risk_countries: Sequence[str] = HIGH_RISK_COUNTRIES,
    min_amount: int = CORRIDOR_AMOUNT_THRESHOLD,
) -> DataFrame:
    """Find large payments from customers in `home_countries` to merchants in `high_risk_countries`."""
    in_corridor = col("from_country").isin(*home_countries) & col(
        "merchant_country"
    ).isin(*high_risk_countries)
    return txns.filter(is_large_payment(min_amount) & in_corridor).select(
        "txn_id",
        "from_account_id",
        "from_customer_id",
        "merchant_id",
        "merchant_country",
        "amount",
        "txn_timestamp",
    )


def is_large_payment(min_amount: int = CORRIDOR_AMOUNT_THRESHOLD) -> Column:
    """Return the part of the `detect_high_risk_corridor` predicate that can be pushed down to the source scan."""
    return (col("txn_type") == "payment") & (col("amount") >= min_amount)


def detect_dormant_reactivation(
    daily_volume: DataFrame, inactive_days: int = 30
) -> DataFrame:
    """Find the dates on which an account sent money more than `inactive_days` days after it last did.

    `daily_volume` is `gold.account_daily_volume`, so each window partition has one row per date
    regardless of the account's transaction count.
    """
    previous_date = lag("txn_date").over(
        Window.partitionBy("account_id").orderBy("txn_date")
    )
    return (
        daily_volume.withColumn("previous_date", previous_date)
        .withColumn("dormant_days", datediff("txn_date", "previous_date"))
        .filter(col("dormant_days") > inactive_days)
        .select(
            "account_id",
            "txn_date",
            "previous_date",
            "dormant_days",
            "daily_txn_count",
            "daily_amount",
        )
    )


def flag_daily_volume_outliers(
    daily_volume: DataFrame, lookback_days: int = 30, min_days: int = 5, factor: int = 5
) -> DataFrame:
    """Each row of `gold.account_daily_volume` with the account's active days in the period before it.

    A day is an outlier if it exceeds `factor` times the mean of at least `min_days` such days.
    """
    lookback_window = (
        Window.partitionBy("account_id")
        .orderBy(unix_date("txn_date"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline = {
        "baseline_days": count("*").over(lookback_window),
        "baseline_amount": coalesce(
            F.sum("daily_amount").over(lookback_window), lit(0)
        ).cast(MONEY_SUM_TYPE),
    }
    baseline_days = col("baseline_days").cast("int")
    exceeds_threshold = (
        col("daily_amount") * baseline_days > col("baseline_amount") * factor
    )
    return daily_volume.withColumns(baseline).withColumn(
        "is_outlier", (baseline_days >= min_days) & exceeds_threshold
    )
