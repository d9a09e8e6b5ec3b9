"""Each streaming job is stopped after every input batch, then replays its last micro-batch to simulate a crash."""

import json
import re
from datetime import timedelta
from decimal import Decimal

import pytest

from ledgersift.functions.times import DAY, HOUR, WEEK
from ledgersift.session import settings
from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming import alerts, ingest
from ledgersift.streaming.jobs import JOBS
from ledgersift.streaming.runtime import TransactionLog, read_file_stream
from tests.bank import NOON, frame, make_ledger, txn
from tests.support import collect_as_map, measure_shuffle, tuples, values

MINUTE = timedelta(minutes=1)


def run_job_on_deliveries(spark, root_dir, job_name, *batches):
    job = JOBS[job_name]
    warehouse = Warehouse(spark, str(root_dir))
    landing_dir = str(root_dir / "landing")
    warehouse.store_all(
        make_ledger(spark, [txn("a", shop="m"), txn("b", shop="n")]).tables(
            job.dimensions
        )
    )
    for rows in batches:
        frame(spark, job.table, rows).write.parquet(landing_dir, mode="append")
        job.run(read_file_stream(spark, landing_dir, job.table), warehouse)
    last_commits = [
        path
        for path in root_dir.glob("progress/*/commits/*")
        if str(len(batches) - 1) in path.name
    ]
    assert last_commits
    for path in last_commits:
        path.unlink()
    job.run(read_file_stream(spark, landing_dir, job.table), warehouse)
    return warehouse


def message(message_id, row, delay=MINUTE):
    """Build a synthetic message bus record for a transaction."""
    body = json.dumps({**row, "txn_timestamp": row["txn_timestamp"].isoformat()})
    return {
        "message_id": message_id,
        "enqueued_at": row["txn_timestamp"] + delay,
        "payload": body,
    }


def test_bronze_ingests_each_row_exactly_once_with_batch_metadata(spark, tmp_path):
    duplicate = message(1, txn("a"))
    malformed = {"message_id": 2, "enqueued_at": NOON, "payload": None}
    warehouse = run_job_on_deliveries(
        spark, tmp_path, "bronze", [duplicate, malformed], [duplicate]
    )
    bronze_df = spark.read.parquet(warehouse.path(ingest.LIVE_BRONZE))
    assert tuples(bronze_df, "message_id", "payload") == [
        (1, duplicate["payload"])
    ] * 2 + [(2, None)]
    batch_counts_df = (
        bronze_df.groupBy("_batch_id", "_ingested_at", "_source_table").count().dropna()
    )
    assert tuples(batch_counts_df, "_source_table", "count") == [
        ("txn_feed", 1),
        ("txn_feed", 2),
    ]


def test_silver_deduplicates_across_batches_and_keeps_late_rows(spark, tmp_path):
    current_txn, future_txn, late_txn = (
        txn("a", when=NOON.replace(year=year), txn_id=str(year))
        for year in (2024, 2037, 1970)
    )
    batches = (
        [txn("nobody")],
        [current_txn, current_txn, future_txn],
        [current_txn, late_txn, txn("a", 0)],
    )
    warehouse = run_job_on_deliveries(spark, tmp_path, "silver", *batches)
    assert values(ingest.read_live_silver(warehouse), "txn_id") == [
        "1970",
        "2024",
        "2037",
    ]


def test_velocity_counts_distinct_on_time_transactions_across_batches(spark, tmp_path):
    staggered_txns = [txn("a", when=NOON + 5 * n * MINUTE) for n in range(12)]
    at_threshold_txns = [txn("b") for _ in range(10)]
    first_batch = [
        message(n, row) for n, row in enumerate(staggered_txns[1:] + at_threshold_txns)
    ]
    second_batch = [
        message(100, staggered_txns[0], 2 * HOUR),
        message(101, at_threshold_txns[0], HOUR),
        message(102, txn("b"), 2 * HOUR + MINUTE),
        message(103, txn("b"), -MINUTE),
        message(104, txn("b", 0)),
        {"message_id": 105, "enqueued_at": NOON, "payload": "{"},
    ]
    warehouse = run_job_on_deliveries(
        spark, tmp_path, "velocity", first_batch, second_batch
    )
    assert tuples(alerts.live_table(warehouse, "live_velocity_alerts").read()) == [
        ("a", NOON + offset * MINUTE, NOON + offset * MINUTE + HOUR, count)
        for offset, count in [(-5, 11), (0, 12), (5, 11)]
    ]
    exclusion_reasons = collect_as_map(
        spark.read.parquet(warehouse.path(alerts.LIVE_EXCLUDED)),
        "message_id",
        "set_aside",
    )
    assert exclusion_reasons == {
        102: "late",
        103: "early",
        104: "bad_amount",
        105: "malformed",
    }


@pytest.mark.parametrize("order", ["forwards", "backwards", "at once"])
def test_velocity_alerts_are_independent_of_batch_order(spark, tmp_path, order):
    burst = [message(n, txn("a")) for n in range(12)]
    next_day = message(99, txn("b", when=NOON + DAY))
    split_batches = [burst[:6], [next_day, *burst[6:]]]
    batches = {
        "forwards": split_batches,
        "backwards": split_batches[::-1],
        "at once": [[*burst, next_day]],
    }[order]
    alerts_df = alerts.live_table(
        run_job_on_deliveries(spark, tmp_path, "velocity", *batches),
        "live_velocity_alerts",
    ).read()
    assert tuples(alerts_df, "window_start", "txn_count") == [
        (NOON + 5 * n * MINUTE, 12) for n in range(-11, 1)
    ]


def test_small_batch_does_not_shuffle_the_stored_log(spark, tmp_path, monkeypatch):
    def make_batch(start, end):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "md5(string(id)) AS txn_id", "0L AS block"
        )

    def capture_count_and_plan(df):
        captured.extend(
            [
                len(df.collect()),
                df._jdf.queryExecution().executedPlan().executedPlan().toString(),
            ]
        )

    log = TransactionLog(spark, str(tmp_path), make_batch(0, 0).schema, "block")
    captured = []
    log.append(make_batch(0, 20_000))
    monkeypatch.setattr(log, "append", capture_count_and_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        log.append_new(make_batch(19_995, 20_003), [0])
    assert captured[0] == 3 and re.search("BroadcastHashJoin.*LeftSemi", captured[1])


def test_late_row_creates_and_updates_structuring_alerts(spark, tmp_path):
    late_txn, day5_txn, day6_txn, day7_txn = (
        txn("a", 9600, NOON + days * DAY, txn_id=f"day-{days}") for days in (0, 5, 6, 7)
    )
    unrelated_txns = [txn("a", 9600, NOON + 3 * WEEK), txn("b", 9600), txn("a", 100)]
    warehouse = run_job_on_deliveries(
        spark,
        tmp_path,
        "structuring",
        [day5_txn, day6_txn, day7_txn, *unrelated_txns],
        [late_txn, day6_txn],
    )
    alerts_df = alerts.live_table(warehouse, "live_structuring_alerts").read()
    assert collect_as_map(alerts_df, "txn_id", "window_count") == {
        "day-6": 3,
        "day-7": 4,
    }


def test_merchant_rates_count_each_transaction_once(spark, tmp_path):
    flagged_txn = txn("a", shop="m", is_flagged=True)
    second_batch = [
        flagged_txn,
        txn("a", shop="unknown"),
        *(txn("b", when=NOON - n * DAY, shop="m") for n in range(9)),
    ]
    warehouse = run_job_on_deliveries(
        spark,
        tmp_path,
        "merchant-rates",
        [flagged_txn, txn("a", shop="n", is_flagged=True)],
        second_batch,
    )
    assert tuples(alerts.live_table(warehouse, "live_merchant_rates").read()) == [
        ("m", 10, 1, 10.0, Decimal(100), False),
        ("n", 1, 1, 100.0, Decimal(10), True),
    ]


def test_large_batch_with_few_duplicates_avoids_full_shuffle(
    spark, tmp_path, monkeypatch, without_broadcast
):
    def make_batch(start, end):
        return spark.range(start, end).selectExpr(
            "md5(string(id)) AS txn_id", "0L AS block"
        )

    log = TransactionLog(spark, str(tmp_path), make_batch(0, 0).schema, "block")
    captured = []
    log.append(make_batch(0, 100))
    monkeypatch.setattr(
        log,
        "append",
        lambda df: captured.extend([df.count(), measure_shuffle(df).rows]),
    )
    log.append_new(make_batch(90, 20_100), [0])
    assert captured[0] == 20_000 and captured[1] < 200
