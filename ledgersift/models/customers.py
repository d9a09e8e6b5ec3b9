"""Point-in-time customer features, labeled by whether the customer was flagged in the period after the cutoff."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log10,
    log1p,
    when,
)

from ledgersift.functions.times import DAY, instant

# Silver transaction columns required to compute the features.
INPUT_COLUMNS = (
    "from_customer_id",
    "from_account_id",
    "txn_timestamp",
    "amount",
    "is_flagged",
)
FEATURES = (
    "activity",
    "accounts",
    "largest",
    "was_flagged",
    "risk",
    "has_no_risk_score",
    "country",
)


def build_customer_examples(
    txns: DataFrame,
    customers: DataFrame,
    cutoff: datetime,
    until: datetime,
    lookback: timedelta = 30 * DAY,
) -> DataFrame:
    """Build `FEATURES` and the `flagged_next_month` label for customers who sent a transaction before `cutoff`.

    The label covers `cutoff` to `until`. Activity is counted over the `lookback` window only, so that
    features are comparable across cutoffs with different amounts of history.
    """
    txn_time = col("txn_timestamp")
    is_before_cutoff = txn_time < instant(cutoff)
    account_stats = (
        txns.filter(txn_time < instant(until))
        .groupBy(col("from_customer_id").alias("customer_id"), "from_account_id")
        .agg(
            count_if(is_before_cutoff & (txn_time >= instant(cutoff - lookback))).alias(
                "recent"
            ),
            F.max(when(is_before_cutoff, col("amount"))).alias("largest"),
            bool_or(is_before_cutoff & col("is_flagged")).alias("was_flagged"),
            bool_or(~is_before_cutoff & col("is_flagged")).alias("flagged_next_month"),
        )
    )
    history = account_stats.groupBy("customer_id").agg(
        log1p(F.sum("recent")).alias("activity"),
        log1p(count("largest")).alias("accounts"),
        log10(1 + F.max("largest")).alias("largest"),
        bool_or("was_flagged").alias("was_flagged"),
        bool_or("flagged_next_month").alias("flagged_next_month"),
    )
    profile = customers.select(
        "customer_id",
        "country",
        coalesce(col("risk_score") / 25, lit(0.0)).alias("risk"),
        col("risk_score").isNull().alias("has_no_risk_score"),
    )
    return history.filter(col("largest").isNotNull()).join(profile, "customer_id")
