"""Sliding-window detectors: velocity spikes and structuring (amounts just under the reporting threshold)."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    min_by,
    struct,
    unix_micros,
)

from ledgersift.functions.numbers import MONEY_SUM_TYPE, money_sum
from ledgersift.functions.times import HOUR, WEEK, to_micros, period_index
from ledgersift.operators import windows
from ledgersift.operators.joins import lookup
from ledgersift.sources.scratch import materialize


@dataclass(frozen=True)
class StructuringRule:
    """Structuring criteria: at least `min_count` transactions with amounts in [`low`, `threshold`) within `span`."""

    low: int = 9_500
    threshold: int = 10_000
    min_count: int = 3
    span: timedelta = WEEK

    def applies(self) -> Column:
        """Return a predicate for transactions with an amount in [`low`, `threshold`)."""
        return (col("amount") >= self.low) & (col("amount") < self.threshold)


STRUCTURING = StructuringRule()


def velocity_spikes(
    txns: DataFrame,
    span: timedelta = HOUR,
    count_threshold: int = 10,
    superset: DataFrame | None = None,
) -> DataFrame:
    """Find accounts that sent over `count_threshold` transactions within `span`, with their peak and first alert.

    A window overlaps at most two time buckets of length `span`, so one of them must exceed half the
    threshold during a spike. A count per bucket prunes nearly every account before any window is computed.
    This prefilter can run on a `superset` of the transactions, if one is cheaper to read.
    """
    prefilter_txns = _key_by_sender(txns if superset is None else superset)
    bucket_counts = prefilter_txns.groupBy(
        "account_id", period_index("txn_timestamp", span)
    ).count()
    candidate_ids = materialize(
        bucket_counts.filter(2 * col("count") > count_threshold)
        .select("account_id")
        .distinct()
    )
    candidates = lookup(
        _key_by_sender(txns),
        candidate_ids,
        "account_id",
        "left_semi",
        spread_by="txn_id",
        profile=prefilter_txns,
    )
    counts = windows.trailing_window(
        candidates, ["account_id"], "txn_timestamp", span, sent=windows.row_count()
    )
    return (
        counts.filter(col("sent") > count_threshold)
        .groupBy("account_id")
        .agg(
            F.max("sent").alias("peak_count"),
            _value_at_first_peak("txn_timestamp", "sent").alias("peak_at"),
            F.min("txn_timestamp").alias("first_alert_at"),
        )
    )


def structuring(txns: DataFrame, rule: StructuringRule = STRUCTURING) -> DataFrame:
    """Find accounts that trigger the structuring rule, each with its highest-count window."""
    return (
        find_structuring_windows(txns, rule)
        .groupBy("account_id")
        .agg(
            F.max("window_count").alias("peak_count"),
            _value_at_first_peak("txn_timestamp", "window_count").alias("peak_at"),
            _value_at_first_peak("window_amount", "window_count").alias("peak_amount"),
        )
    )


def find_structuring_windows(
    txns: DataFrame, rule: StructuringRule = STRUCTURING
) -> DataFrame:
    """Return the account, end timestamp, count and total amount of each window that triggers the rule."""
    totals = windows.trailing_window(
        _key_by_sender(txns.filter(rule.applies())),
        ["account_id"],
        "txn_timestamp",
        rule.span,
        window_count=windows.row_count(),
        window_amount=windows.total(col("amount")),
    )
    qualifying = totals.filter(col("window_count") >= rule.min_count)
    return qualifying.withColumn(
        "window_amount", col("window_amount").cast(MONEY_SUM_TYPE)
    )


def detect_structuring_across_accounts(
    txns: DataFrame, rule: StructuringRule = STRUCTURING
) -> DataFrame:
    """Find customers who trigger the structuring rule across two or more accounts, with their first such window.

    A window spans multiple accounts if its minimum and maximum account ids differ, which needs only
    running aggregates. The distinct account count is computed only for the reported window.
    """
    columns = [
        "from_customer_id AS customer_id",
        "from_account_id",
        "txn_timestamp",
        "amount",
    ]
    near_threshold_txns = materialize(txns.filter(rule.applies()).selectExpr(*columns))
    account_id = col("from_account_id")
    window_stats = windows.trailing_window(
        near_threshold_txns,
        ["customer_id"],
        "txn_timestamp",
        rule.span,
        sent=windows.row_count(),
        smallest=windows.min_measure(account_id),
        largest=windows.highest(account_id),
    )
    qualifying = window_stats.filter(
        (col("sent") >= rule.min_count) & (col("smallest") != col("largest"))
    )
    alerts = qualifying.groupBy("customer_id").agg(
        F.min("txn_timestamp").alias("alert_at")
    )
    micros_before_alert = unix_micros("alert_at") - unix_micros("txn_timestamp")
    return (
        lookup(near_threshold_txns, alerts, "customer_id", spread_by="txn_timestamp")
        .filter(micros_before_alert.between(0, to_micros(rule.span)))
        .groupBy("customer_id", "alert_at")
        .agg(
            count("*").alias("txn_count"),
            count_distinct(account_id).alias("account_count"),
            money_sum("amount").alias("total_amount"),
        )
    )


def _key_by_sender(txns: DataFrame) -> DataFrame:
    return txns.withColumnRenamed("from_account_id", "account_id")


def _value_at_first_peak(value_col: str, count_col: str) -> Column:
    return min_by(value_col, struct(-col(count_col), "txn_timestamp"))
