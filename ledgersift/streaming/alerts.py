"""Streaming jobs that update alerts and merchant flag rates as transactions arrive.

Each job upserts the rows changed by a micro-batch into a warehouse table.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    sequence,
    sort_array,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgersift.detectors.bursts import (
    STRUCTURING,
    StructuringRule,
    find_structuring_windows,
)
from ledgersift.functions.numbers import floor_div, money_sum, percentage
from ledgersift.functions.times import HOUR, to_micros, period_index, utc_date
from ledgersift.layers import gold, silver
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import semi_join, salted_semi_join, lookup
from ledgersift.quality.conform import conform_messages
from ledgersift.sources.scratch import Workspace
from ledgersift.sources.tables import Table
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming.runtime import TransactionLog, get_batch_periods, start

# Merge keys for the tables maintained by these jobs.
LIVE_KEYS = {
    "live_velocity_alerts": ("account_id", "window_start"),
    "live_structuring_alerts": ("txn_id",),
    "live_merchant_rates": ("merchant_id",),
}
LIVE_EXCLUDED = "live_set_aside"

MAX_DELAY = 2 * HOUR
_WINDOWS_PER_BLOCK = 4


def live_table(warehouse: Warehouse, name: str) -> Table:
    """Return table `name` with its merge keys from `LIVE_KEYS`."""
    return warehouse.table(name, LIVE_KEYS[name])


def screen_messages(messages: DataFrame, max_delay: timedelta = MAX_DELAY) -> DataFrame:
    """Conform feed messages and add `set_aside`: the reason for exclusion from live alerts, or null if valid.

    A message is on time if it was enqueued within `max_delay` after its transaction. The check depends
    only on the message itself, so the result is independent of micro-batch boundaries.
    """
    delay = unix_micros("enqueued_at") - unix_micros("txn_timestamp")
    reason = (
        when(col("status") != "ok", col("status"))
        .when(col("amount") <= 0, "bad_amount")
        .when(delay < 0, "early")
        .when(delay > to_micros(max_delay), "late")
    )
    return conform_messages(messages).withColumn("set_aside", reason)


def stream_set_aside(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Append invalid and late feed messages to the `LIVE_EXCLUDED` Parquet directory."""
    excluded = screen_messages(feed, max_delay).filter(col("set_aside").isNotNull())
    writer = excluded.select(
        "message_id", "enqueued_at", "payload", "set_aside"
    ).writeStream.format("parquet")
    return start(
        writer.option("path", warehouse.path(LIVE_EXCLUDED)),
        warehouse,
        LIVE_EXCLUDED,
        every,
    )


def stream_velocity_alerts(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    window: timedelta = HOUR,
    slide: timedelta = timedelta(minutes=5),
    more_than: int = 10,
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Alert when an account's count of distinct valid transactions in a sliding window exceeds `more_than`.

    An alert is emitted as soon as the count exceeds the threshold and is updated as it grows. The message
    bus may deliver an on-time message arbitrarily late, so a watermark cannot be used. Instead, valid messages
    are logged by time block, and each batch recomputes the windows it affects from the surrounding blocks.
    """
    alerts, (num_slots, remainder) = live_table(
        warehouse, "live_velocity_alerts"
    ), divmod(window, slide)
    if remainder:
        raise ValueError("The window must be a multiple of the slide")
    slot = col("slot")
    join_keys = ["account_id", "first_slot"]

    def to_block_index(slot_index: Column) -> Column:
        return floor_div(slot_index, _WINDOWS_PER_BLOCK * num_slots)

    def upsert_alerts(batch: DataFrame, _: int) -> None:
        valid = screen_messages(batch, max_delay).filter(col("set_aside").isNull())
        key_cols = col("from_account_id").alias("account_id"), period_index(
            "txn_timestamp", slide
        ).alias("slot")
        with Workspace(batch.sparkSession, drop_shuffles=False) as workspace:
            incoming = workspace.store(
                valid.select("txn_id", *key_cols).withColumn(
                    "block", to_block_index(slot)
                )
            )
            log = TransactionLog(
                batch.sparkSession,
                warehouse.path("live_usable"),
                incoming.schema,
                "block",
            )
            log.append(incoming)
            blocks = get_batch_periods(
                incoming,
                explode(
                    sequence(
                        to_block_index(slot - num_slots + 1),
                        to_block_index(slot + num_slots - 1),
                    )
                ),
            )
            history = salted_semi_join(
                log.read(blocks),
                incoming.select("account_id").distinct(),
                spread_by="txn_id",
            )
            affected = incoming.select("account_id", slot).distinct()
            affected = affected.withColumn(
                "first_slot", explode(sequence(slot - num_slots + 1, slot))
            )
            breaches = (
                _window_counts(history, num_slots)
                .filter(col("txn_count") > more_than)
                .join(affected, join_keys, "left_semi")
            )
            start_ts, end_ts = (
                timestamp_micros((col("first_slot") + offset) * to_micros(slide))
                for offset in (0, num_slots)
            )
            alerts.merge(
                breaches.select(
                    "account_id",
                    start_ts.alias("window_start"),
                    end_ts.alias("window_end"),
                    "txn_count",
                )
            )

    return start(
        feed.writeStream.foreachBatch(upsert_alerts),
        warehouse,
        "live_velocity_alerts",
        every,
    )


def stream_structuring_alerts(
    txns: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rule: StructuringRule = STRUCTURING,
) -> StreamingQuery:
    """Alert on each transaction whose trailing window violates the structuring rule.

    Late-arriving rows always count, so a watermark cannot be used. Instead, the few transactions near
    the threshold are logged in time blocks of length `rule.span`, and each batch recomputes the alerts
    for its accounts in the blocks that its rows can affect.
    """
    alerts = live_table(warehouse, "live_structuring_alerts")

    def upsert_alerts(batch: DataFrame, _: int) -> None:
        incoming = batch.filter(rule.applies())
        block = period_index("txn_timestamp", rule.span).alias("block")
        candidates = _transactions_with_senders(incoming, accounts).select(
            "txn_id", "from_account_id", "txn_timestamp", "amount", block
        )
        log = TransactionLog(
            batch.sparkSession,
            warehouse.path("live_near_threshold"),
            candidates.schema,
            "block",
        )
        blocks = get_batch_periods(incoming, block)
        log.append_new(candidates, blocks)
        affected_blocks = {index + offset for index in blocks for offset in (0, 1)}
        history = log.read(affected_blocks | {index - 1 for index in affected_blocks})
        senders = incoming.select("from_account_id").distinct()
        history = lookup(
            history, senders, "from_account_id", "left_semi", spread_by="txn_id"
        )
        window_ends = history.filter(
            col("block").isin(affected_blocks)
        ).withColumnRenamed("from_account_id", "account_id")
        updates = window_ends.join(
            find_structuring_windows(history, rule), ["account_id", "txn_timestamp"]
        )
        alerts.merge(
            updates.select(
                "txn_id", "account_id", "txn_timestamp", "window_count", "window_amount"
            )
        )

    return start(
        txns.writeStream.foreachBatch(upsert_alerts),
        warehouse,
        "live_structuring_alerts",
        every,
    )


def stream_merchant_flag_rates(
    txns: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    hotspot_rate: float = 10.0,
) -> StreamingQuery:
    """Maintain each merchant's running totals and flag rate, marking rates above `hotspot_rate` percent as hotspots.

    Payments are logged with the ID of the batch they first arrived in, and the totals are labelled with
    the last batch applied. A replayed batch is therefore counted exactly once.
    """
    rates = live_table(warehouse, "live_merchant_rates")

    def upsert_rates(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if rates.label() == label:
            return
        payments = _transactions_with_senders(
            batch.filter(gold.has_merchant()), accounts
        ).select(
            "txn_id",
            "merchant_id",
            col("is_flagged").cast("long").alias("flagged_txns"),
            col("amount").alias("total_volume"),
            lit(batch_id).cast("long").alias("batch_id"),
            utc_date("txn_timestamp").alias("txn_date"),
        )
        log = TransactionLog(
            batch.sparkSession,
            warehouse.path("live_payments"),
            payments.schema,
            "txn_date",
        )
        dates = get_batch_periods(batch, utc_date("txn_timestamp"))
        log.append_new(payments, dates)
        new_payments = log.read(dates).filter(col("batch_id") == batch_id)
        batch_totals = _merchant_totals(new_payments.withColumn("total_txns", lit(1)))
        totals = semi_join(batch_totals, "merchant_id", merchants.select("merchant_id"))
        if rates.exists():
            affected_merchants = batch.select("merchant_id").distinct()
            existing_totals = rates.read(
                only=lambda df: semi_join(df, "merchant_id", affected_merchants)
            )
            totals = _merchant_totals(union_by_name([totals, existing_totals]))
        rates.merge(
            totals.withColumn("is_hotspot", col("flag_rate") > hotspot_rate), label
        )

    return start(
        txns.writeStream.foreachBatch(upsert_rates),
        warehouse,
        "live_merchant_rates",
        every,
    )


def _window_counts(txns: DataFrame, num_slots: int) -> DataFrame:
    """Count distinct transactions per account in the window starting at each `first_slot`.

    Transactions are pre-aggregated by the set of slots they were reported in (almost always just one)
    before the counts are exploded into windows.
    """
    txn_slots = txns.groupBy("account_id", "txn_id").agg(
        sort_array(collect_set("slot")).alias("slots")
    )
    window_starts = array_distinct(
        flatten(transform("slots", lambda slot: sequence(slot - num_slots + 1, slot)))
    )
    partial_counts = (
        txn_slots.groupBy("account_id", "slots")
        .count()
        .withColumn("first_slot", explode(window_starts))
    )
    return partial_counts.groupBy("account_id", "first_slot").agg(
        F.sum("count").alias("txn_count")
    )


def _transactions_with_senders(raw_txns: DataFrame, accounts: DataFrame) -> DataFrame:
    senders = accounts.selectExpr("account_id AS from_account_id")
    return lookup(
        silver.get_valid_transactions(raw_txns),
        senders,
        "from_account_id",
        spread_by="txn_id",
        profile=raw_txns,
    )


def _merchant_totals(partial_totals: DataFrame) -> DataFrame:
    txn_count = F.sum("total_txns")
    flagged_count = F.sum("flagged_txns")
    return partial_totals.groupBy("merchant_id").agg(
        txn_count.alias("total_txns"),
        flagged_count.alias("flagged_txns"),
        percentage(flagged_count, txn_count).alias("flag_rate"),
        money_sum("total_volume").alias("total_volume"),
    )
