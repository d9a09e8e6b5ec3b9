"""Test reports, graph patterns and loads against hand-calculated results for a small banking dataset."""

from decimal import Decimal
from math import sqrt

import pytest

from ledgersift.catalog import discover_queries
from ledgersift.graph.patterns import money_mules
from ledgersift.ledger import DEFAULT_AS_OF
from ledgersift.plans import graph_store, medallion
from ledgersift.quality import rejects
from ledgersift.quality.conform import ingest_delivery
from ledgersift.sources.warehouse import Warehouse
from tests.bank import (
    LONG_AGO,
    NOON,
    account,
    at,
    customer,
    frame,
    make_ledger,
    merchant,
    txn,
)
from tests.support import collect_as_map, tuples, values

FEBRUARY = at("02-10 12:00")
CUSTOMERS = [
    customer("ann"),
    customer("bob", country="FRA"),
    customer("cat"),
    customer("gone", email="broken"),
]
OWNERS = {"a1": "ann", "a2": "ann", "a3": "ann", "b": "bob", "c": "cat", "x": "gone"}
ACCOUNTS = [account(name, owner) for name, owner in OWNERS.items()]
TXNS = [
    txn("a1", 100, FEBRUARY, to="a2"),
    txn("a2", 200, FEBRUARY, to="a3"),
    txn("a1", 1, to="a2"),
    txn("a3", 300, to="b", is_flagged=True, flag_reason="circular_ring"),
    txn("b", 400, to="a1", is_flagged=True),
    txn("c", 100, at("02-29 12:00"), to="nobody"),
    txn("x", 5, shop="tenth"),
    *(
        txn("a1", shop="tenth", is_flagged=n == 0, flag_reason="manual_review")
        for n in range(10)
    ),
    *(
        txn(
            "a1",
            when=at("03-30 12:00"),
            shop="half",
            is_flagged=n == 0,
            flag_reason="manual_review",
        )
        for n in range(2)
    ),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    store = Warehouse(spark, str(tmp_path_factory.mktemp("worked")))
    medallion.run_layers(
        make_ledger(spark, TXNS, customers=CUSTOMERS, accounts=ACCOUNTS).sources(),
        store,
        DEFAULT_AS_OF,
    )
    return store


@pytest.fixture
def ask(spark, warehouse):
    return lambda query_name, **options: discover_queries()[query_name](
        spark, warehouse.root, **options
    )


def test_detects_four_account_ring(ask):
    assert tuples(ask("rings_4_ascending")) == [("a1", "a2", "a3", "b", 1001.0, 5)]


def test_reports_flagged_edges_and_clusters(ask):
    flagged_edges = tuples(
        ask("flagged_network"), "sender_customer", "to_account", "flagged_edge_amount"
    )
    assert flagged_edges == [("Name ann", "b", 300.0), ("Name bob", "a1", 400.0)]
    assert tuples(ask("flagged_clusters")) == [("a1", 3, 2, 2, 700.0)]


def test_cross_border_flows_limit_keeps_largest_flow(ask):
    largest_flow = ("Name bob", "FRA", "b", "Name ann", "GBR", "a1", 400.0, 1, 1)
    assert tuples(ask("cross_border_flows", limit=1)) == [largest_flow]


def test_multi_account_customers_threshold_is_inclusive(ask):
    assert tuples(ask("multi_account_customers"), "customer_id", "account_ids") == [
        ("ann", ["a1", "a2", "a3"])
    ]
    assert ask("multi_account_customers", min_accounts=4).isEmpty()


def test_merchant_hotspots_flag_rate_threshold_is_exclusive(ask):
    assert collect_as_map(ask("merchant_hotspots"), "merchant_id", "flag_rate_pct") == {
        "half": 50.0
    }
    assert values(ask("merchant_hotspots", min_rate=9.99), "merchant_id") == [
        "half",
        "tenth",
    ]


def test_customers_are_ranked_by_flagged_percentage(ask):
    ranked = [
        (row.customer_id, row.pct_flagged)
        for row in ask("top_risk_customers").collect()
    ]
    assert ranked == [("bob", 100.0), ("ann", 18.75), ("cat", 0.0)]
    assert values(ask("top_risk_customers", flagged_only=True), "customer_id") == [
        "ann",
        "bob",
    ]


def test_dormancy_threshold_is_exclusive_and_velocity_threshold_is_inclusive(ask):
    assert collect_as_map(
        ask("dormant_high_velocity"), "account_id", "dormancy_days"
    ) == {"a2": 50, "c": 31}
    assert values(ask("dormant_high_velocity", min_days=31), "account_id") == ["a2"]


def test_volume_by_country_and_flag_reason_breakdown(ask):
    assert collect_as_map(ask("volume_by_country"), "country", "total_amount") == {
        "FRA": Decimal(400),
        "GBR": Decimal(821),
    }
    assert tuples(ask("flag_reason_breakdown")) == [
        (None, 1),
        ("circular_ring", 1),
        ("manual_review", 2),
    ]


def test_unknown_recipient_fails_foreign_key_check_in_source_and_silver(ask):
    expected_orphans = [
        (layer, "to_account_id", "nobody", 1) for layer in ("silver", "source")
    ]
    assert tuples(ask("check_foreign_keys")) == expected_orphans


def test_money_mules_counts_self_loops_in_both_directions_and_breaks_ties_by_id(spark):
    transfers = ["xm", "ym", "mm", "mx", "my", "xn", "yn", "zn", "nx", "ny", "nz"]
    ledger = make_ledger(
        spark, [txn(sender, to=recipient) for sender, recipient in transfers]
    )
    graph = ledger.reusable_edges(), ledger.graph_account_nodes, ledger.account_owners
    mules = tuples(
        money_mules(*graph),
        "mule_account",
        "owner_name",
        "owner_risk",
        "total_degree",
        "throughput",
    )
    assert mules == [
        ("m", "Name owner-m", None, 6, 30.0),
        ("n", "Name owner-n", None, 6, 30.0),
    ]
    assert values(money_mules(*graph, limit=1), "mule_account") == ["m"]


def test_merchant_anomaly_scores_compare_observed_and_expected_flag_counts(ask):
    high_rate_row, low_rate_row = tuples(
        ask("merchant_anomaly_scores"),
        "merchant_id",
        "expected_flagged",
        "anomaly_score",
    )
    assert high_rate_row == pytest.approx(("half", 4 / 12, 8 / sqrt(40)))
    assert low_rate_row == pytest.approx(("tenth", 20 / 12, -8 / sqrt(200)))


def test_transaction_graph_excludes_dangling_edges(ask):
    edges_df = ask("transaction_graph")
    expected_counts = [
        ("AT_MERCHANT", None, 12),
        ("OWNS", LONG_AGO, 5),
        ("RECEIVED_BY", None, 5),
        ("SENT", None, 18),
    ]
    assert tuples(edges_df.groupBy("relationship", "since").count()) == expected_counts
    assert {
        node_id for edge in tuples(edges_df, "src", "dst") for node_id in edge
    }.isdisjoint({None, "nobody", "x", "gone"})


def test_invalid_email_rejection_cascades_to_account_and_transaction(ask):
    [rejected_txn_id] = (row["txn_id"] for row in TXNS if row["from_account_id"] == "x")
    assert tuples(ask("silver_rejects")) == [
        ("dim_account", "x", "no_owner"),
        ("dim_customer", "gone", "bad_email"),
        ("fact_transaction", rejected_txn_id, "no_sender"),
    ]


def test_rejected_record_is_reported_once_with_first_matching_reason(spark):
    duplicate_email_rows = [
        customer("old"),
        customer("new", email=customer("old")["email"], name=None, updated_at=NOON),
    ]
    rejected_customers_df = rejects.rejected_customers(
        frame(spark, "dim_customer", duplicate_email_rows)
    )
    assert collect_as_map(rejected_customers_df, "customer_id", "reason") == {
        "old": "superseded",
        "new": "missing_field",
    }
    txns_df = frame(
        spark, "fact_transaction", [txn("unknown", 0)] * 2 + [txn("a1", 0.01)]
    )
    rejected_txns_df = rejects.rejected_transactions(
        txns_df, frame(spark, "dim_account", ACCOUNTS)
    )
    assert values(rejected_txns_df, "reason") == ["bad_amount"]


def test_point_in_time_features_include_transactions_at_cutoff(ask):
    assert collect_as_map(ask("gold_as_of"), "customer_id", "total_txn_count") == {
        "ann": 2,
        "cat": 1,
    }
    assert tuples(
        ask("gold_version_audit"), "merchant_id", "change_type", "new_total_txns"
    ) == [("half", "added", 2)]


def test_upsert_replaces_matched_rows_keeps_unmatched_rows_and_is_idempotent(
    ask, tmp_path
):
    for _ in range(2):
        last_load_by_account = collect_as_map(
            ask("upsert_nodes", output=str(tmp_path)), "account_id", "last_load"
        )
        assert last_load_by_account == {"a1": 2, "a2": 1, "a3": 2, "b": 2, "c": 1}
    edges = tuples(ask("upsert_edges"), "src", "dst", "total_amount")
    assert edges == [("a1", "a2", 1.0), ("a3", "b", 300.0), ("b", "a1", 400.0)]


def test_duplicate_node_keys_are_counted_and_written(spark, warehouse, tmp_path):
    warehouse_with_duplicates = Warehouse(spark, str(tmp_path))
    graph_tables = warehouse.read_layer("graph")
    accounts_df = graph_tables["graph_account_nodes"]
    graph_tables["graph_account_nodes"] = accounts_df.union(
        accounts_df.filter("account_id = 'b'")
    )
    warehouse_with_duplicates.store_all(
        graph_tables
        | {"graph_merchant_nodes": graph_tables["graph_merchant_nodes"].limit(0)}
    )
    audit_df = graph_store.check_node_keys(
        warehouse_with_duplicates, warehouse_with_duplicates
    )
    assert tuples(audit_df) == [
        ("Account", 6, 5, 1),
        ("Customer", 3, 3, 0),
        ("Merchant", 0, 0, 0),
    ]
    assert tuples(warehouse_with_duplicates.read("repeated_node_keys")) == [
        ("Account", "b", 2)
    ]


def test_defaults_apply_only_to_missing_columns(spark, warehouse):
    delivery_df = frame(
        spark,
        "dim_merchant",
        [merchant("null", risk_tier=None), merchant("long", country="GBRX")],
    )
    with_risk_tier, without_risk_tier = (
        tuples(
            ingest_delivery(df, "dim_merchant", NOON, warehouse, "shops"),
            "outcome",
            "broken_rules",
            "risk_tier",
        )
        for df in (delivery_df, delivery_df.drop("risk_tier"))
    )
    assert with_risk_tier == [
        ("quarantined", ["country.max_length"], "low"),
        ("quarantined", ["risk_tier.not_null"], None),
    ]
    assert without_risk_tier == [
        ("accepted", [], "medium"),
        ("quarantined", ["country.max_length"], "medium"),
    ]
