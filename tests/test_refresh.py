"""Test that an incremental refresh matches a full rebuild from the latest record versions."""

import json
import shutil
from pathlib import Path

import pytest

from ledgersift.ledger import DEFAULT_AS_OF, Ledger
from ledgersift.operators.parallel import run_in_parallel
from ledgersift.plans import medallion, refresh
from ledgersift.session import settings
from ledgersift.sources.warehouse import LAYERS, Warehouse
from ledgersift.streaming import ingest
from ledgersift.streaming.jobs import JOBS
from ledgersift.streaming.runtime import read_file_stream
from tests.bank import NOON, account, at, customer, frame, make_ledger, merchant, txn
from tests.support import measure_shuffle, tuples, values

CUSTOMERS = {name: customer(name) for name in "abc"}
DIMENSIONS = {
    "accounts": [account(name, name) for name in "abcd"],
    "merchants": [merchant("m")],
}
TXNS = {
    "ab": txn("a", 10, at("03-30 09:00"), to="b", txn_id="ab"),
    "bc": txn("b", 20, to="c", txn_id="bc"),
    "cm": txn("c", 30, shop="m", txn_id="cm"),
    "da": txn("d", 40, to="a", txn_id="da"),
}


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("original"))
    sources = make_ledger(
        spark, TXNS.values(), customers=CUSTOMERS.values(), **DIMENSIONS
    ).sources()
    medallion.run_layers(sources, Warehouse(spark, root), DEFAULT_AS_OF)
    return root


@pytest.fixture
def warehouse(spark, original, tmp_path):
    return Warehouse(spark, str(shutil.copytree(original, tmp_path / "warehouse")))


def assert_layers_match(warehouse, layers, txns, customers, as_of):
    stored = Ledger.open(warehouse.spark, warehouse.root)
    table_names = [name for layer in layers for name in LAYERS[layer]]
    rebuilt = make_ledger(
        warehouse.spark,
        txns.values(),
        as_of,
        customers=customers.values(),
        **DIMENSIONS,
    )
    assert stored.has_stored(*table_names)
    actual, expected = (
        run_in_parallel(warehouse.spark, tuples, ledger.tables(table_names).values())
        for ledger in (stored, rebuilt)
    )
    assert dict(zip(table_names, actual, strict=True)) == dict(
        zip(table_names, expected, strict=True)
    )


def test_daily_refresh_updates_all_layers_exactly_once_after_failure(
    spark, warehouse, monkeypatch
):
    def make_updates(table, *daily_batches):
        rows = [
            {**row, "extract_date": at(f"04-0{day}").date()}
            for day, batch in enumerate(daily_batches, 1)
            for row in batch
        ]
        return frame(spark, table, rows * 2)

    updated_customer = customer("b", country="FRA", change_id=1)
    invalid_customer = customer("c", email="broken", change_id=2)
    new_customer = customer("d", change_id=3)
    stale_customer = customer("b", country="DEU", change_id=0)
    new_txn = txn("b", 50, to="a", txn_id="ba", change_id=4)
    voided_txn = {**TXNS["bc"], "amount": 0, "change_id": 6}
    customers = [[updated_customer, invalid_customer, new_customer], [stale_customer]]
    txns = [[new_txn, voided_txn], [{**TXNS["bc"], "change_id": 5}]]
    first_day_updates = make_updates("customer_updates", customers[0]), make_updates(
        "txn_updates", txns[0]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh.Revision, "_refresh_gold", lambda *_: 1 / 0)
        refresh.daily_refresh(warehouse, *first_day_updates)

    all_updates = make_updates("customer_updates", *customers), make_updates(
        "txn_updates", *txns
    )
    report = {
        (day.day, name): counts
        for day, name, *counts in tuples(refresh.daily_refresh(warehouse, *all_updates))
    }
    latest_records = TXNS | {"ba": new_txn, "bc": voided_txn}, CUSTOMERS | {
        "b": updated_customer,
        "c": invalid_customer,
        "d": new_customer,
    }
    assert_layers_match(
        warehouse, ["silver", "gold", "graph"], *latest_records, at("04-02 12:00")
    )
    assert len(report) == 26
    assert report[1, "silver_customer"] == [3, 1, 1, 1] and report[
        1, "silver_transaction"
    ] == [3, 2, 1, 2]
    assert report[1, "graph_merchant_nodes"] == [0, 0, 0, 1] and report[
        1, "silver_merchant"
    ] == [1, 0, 0, 0]
    assert report[2, "silver_transaction"] == [3, 0, 0, 0] and report[
        2, "gold_account_features"
    ] == [3, 0, 3, 0]

    paths_before_rerun = set(Path(warehouse.root).rglob("*"))
    assert refresh.daily_refresh(warehouse, *all_updates).count() == 26
    assert set(Path(warehouse.root).rglob("*")) == paths_before_rerun


def test_feed_updates_gold_and_deduplicates_by_lowest_message_id(
    spark, warehouse, tmp_path
):
    def ingest_messages(*messages):
        # The messages are synthetic test data.
        payloads = [
            json.dumps({**row, "txn_timestamp": NOON.isoformat()})
            for _, row in messages
        ]
        rows = [
            {"message_id": n, "enqueued_at": NOON, "payload": payload}
            for (n, _), payload in zip(messages, payloads)
        ]
        frame(spark, "txn_feed", rows).write.parquet(landing_dir, mode="append")
        JOBS["gold"].run(read_file_stream(spark, landing_dir, "txn_feed"), warehouse)

    landing_dir = str(tmp_path / "landing")
    expected_txn = txn("a", 7, shop="m", txn_id="live")
    ingest_messages(
        (5, txn("b", 8, to="a", txn_id="live")),
        (6, {**TXNS["ab"], "amount": 99}),
        (7, {}),
    )
    ingest_messages(
        (4, expected_txn), (4, expected_txn), (9, txn("c", 9, txn_id="live"))
    )
    for commit in Path(warehouse.root).glob("progress/*/commits/*1*"):
        commit.unlink()
    JOBS["gold"].run(read_file_stream(spark, landing_dir, "txn_feed"), warehouse)
    assert_layers_match(
        warehouse,
        ["silver", "gold"],
        TXNS | {"live": expected_txn},
        CUSTOMERS,
        DEFAULT_AS_OF,
    )
    assert values(
        spark.read.parquet(warehouse.path(ingest.LIVE_BRONZE)), "message_id"
    ) == [4, 4, 5, 6, 7, 9]
    assert values(
        spark.read.parquet(warehouse.path(ingest.LIVE_QUARANTINE)), "message_id"
    ) == [7]


def test_large_batch_key_filter_does_not_shuffle_unmatched_rows(
    spark, without_broadcast
):
    stored_df, batch_df = (
        spark.range(*bounds).selectExpr("string(id) AS txn_id")
        for bounds in [(20_000,), (19_900, 20_100)]
    )
    matched_df = refresh._batch_key_filter(batch_df, "txn_id")(stored_df)
    assert measure_shuffle(matched_df).rows < 2000 and matched_df.count() == 100


def test_batch_too_large_to_broadcast_updates_gold(spark, warehouse):
    new_txns = {
        "ca": txn("c", 5, to="a", shop="m", txn_id="ca"),
        "ab2": txn("a", 6, to="b", txn_id="ab2"),
    }
    messages_df = frame(spark, "fact_transaction", new_txns.values()).selectExpr(
        "*", "1L AS message_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        refresh.apply_messages(warehouse, "large", messages_df)
    assert_layers_match(
        warehouse, ["silver", "gold"], TXNS | new_txns, CUSTOMERS, DEFAULT_AS_OF
    )
