"""Features derived from a transaction's attributes, its parties and its sender's history.

To avoid data leakage, no feature uses a label or a later transaction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    when,
    zeroifnull,
)

from ledgersift.detectors.bursts import STRUCTURING
from ledgersift.functions.times import HOUR, period_index
from ledgersift.layers import gold
from ledgersift.operators.windows import time_per_task

# Silver transaction columns required to compute the features.
INPUT_COLUMNS = (
    "txn_id from_account_id amount txn_timestamp hour_of_day channel txn_type amount_bucket from_country"
    " merchant_country merchant_risk_tier is_flagged flag_reason"
).split()

_SENDER = "from_account_id"
_SIZEABLE = 500
_NEW_FOR_HOURS = 48


def feature_columns() -> dict[str, Column]:
    """Return categorical features over `with_sender_history`. Feature crosses let a linear model learn interactions."""
    amount_bucket = col("amount_bucket")
    is_sizeable = col("amount") >= _SIZEABLE
    magnitude = _log2_bucket(col("amount"))
    type_and_channel = _cross_features("txn_type", "channel")
    is_repeat = col("just_now") > 1
    return {
        "kind_and_size": _cross_features(type_and_channel, amount_bucket),
        "kind_and_magnitude": _cross_features(type_and_channel, magnitude),
        "magnitude": magnitude,
        "just_under_threshold": STRUCTURING.applies(),
        "night_and_size": _cross_features(gold.is_night(), amount_bucket),
        "merchant_tier_and_size": _cross_features("merchant_risk_tier", amount_bucket),
        "destination": when(is_sizeable, col("merchant_country")),
        "corridor": when(
            is_sizeable, _cross_features("from_country", "merchant_risk_tier")
        ),
        "newness_and_size": _cross_features(
            col("account_age_hours") <= _NEW_FOR_HOURS, amount_bucket
        ),
        "pace": _log2_bucket(col("just_now")),
        "pace_against_habit": _cross_features(
            is_repeat, _log2_bucket(col("last_week") / 8)
        ),
        "pace_and_kind": _cross_features(is_repeat, type_and_channel, amount_bucket),
        "transfer_run": _cross_features(
            _log2_bucket(col("sizeable_transfers_last_day")), "txn_type", amount_bucket
        ),
    }


def build_transaction_features(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each transaction's ID, timestamp, labels and `feature_columns`."""
    features = [column.alias(name) for name, column in feature_columns().items()]
    return with_sender_history(txns, accounts).select(
        "txn_id", "txn_timestamp", "is_flagged", "flag_reason", *features
    )


def with_sender_history(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the sender's account age and rolling transaction counts.

    `just_now` covers the current clock hour so far plus the previous hour; `last_week` covers the rest of the
    past week. Lookback windows run over hourly aggregates, so no task holds more than `time_per_task` worth
    of a sender's rows.
    """
    periods = {"hour": HOUR, "part": time_per_task(txns.sparkSession)}
    bucketed_txns = txns.withColumns(
        {
            name: period_index("txn_timestamp", period)
            for name, period in periods.items()
        }
    )
    is_sizeable_transfer = (col("txn_type") == "transfer") & (
        col("amount") >= _SIZEABLE
    )
    count_exprs = count("*").alias("sent"), count_if(is_sizeable_transfer).alias(
        "moved"
    )
    bucket_counts = bucketed_txns.groupBy(_SENDER, *periods).agg(*count_exprs)
    hourly_counts = bucket_counts.groupBy(_SENDER, "hour").agg(
        F.sum("sent").alias("sent"), F.sum("moved").alias("moved")
    )

    def lookback_sum(column: str, max_lag: int, min_lag: int) -> Column:
        return zeroifnull(
            F.sum(column).over(
                Window.partitionBy(_SENDER)
                .orderBy("hour")
                .rangeBetween(-max_lag, -min_lag)
            )
        )

    history = hourly_counts.join(
        accounts.withColumnRenamed("account_id", _SENDER), _SENDER, "left"
    ).select(
        _SENDER,
        "hour",
        (col("hour") - period_index("opened_at", HOUR)).alias("account_age_hours"),
        lookback_sum("sent", 1, 1).alias("hour_before"),
        lookback_sum("sent", 7 * 24, 2).alias("last_week"),
        lookback_sum("moved", 24, 1).alias("sizeable_transfers_last_day"),
    )
    count_before_bucket = F.sum("sent").over(
        Window.partitionBy(_SENDER, "hour").orderBy("part")
    ) - col("sent")
    history = bucket_counts.select(
        _SENDER, *periods, count_before_bucket.alias("before_part")
    ).join(history, [_SENDER, "hour"])
    count_in_bucket = count("*").over(
        Window.partitionBy(_SENDER, *periods).orderBy("txn_timestamp")
    )
    recent_count = count_in_bucket + col("before_part") + col("hour_before")
    return bucketed_txns.join(history, [_SENDER, *periods]).withColumn(
        "just_now", recent_count
    )


def _log2_bucket(value: Column) -> Column:
    """Return floor(log2(value)) as a categorical bucket. All values below 1 share one bucket."""
    return floor(log2(greatest(value.cast("double"), lit(0.5)))).cast("string")


def _cross_features(*features: Column | str) -> Column:
    return concat_ws("/", *features)
