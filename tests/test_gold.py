from decimal import Decimal

from pyspark.sql.functions import col

from ledgersift.functions.numbers import money_mean
from ledgersift.functions.times import DAY
from ledgersift.layers import gold
from ledgersift.reports import rankings
from ledgersift.session import settings
from ledgersift.sources.scratch import materialize
from tests.bank import NOON, account, at, make_ledger, deterministic_uuid, txn
from tests.support import collect_as_map, measure_shuffle, tuples, values


def test_24h_window_starts_after_start_of_previous_day_unless_exact(spark):
    as_of = at("03-31 23:00")
    ledger = make_ledger(
        spark,
        [txn("a", when=at("03-30 00:00:00")), txn("a", when=at("03-30 00:00:01"))],
        as_of,
    )
    assert values(ledger.gold_customer_features, "txn_count_24h") == [1]
    exact_features = gold.gold_customer_features(
        ledger.transactions(), ledger.silver_customer, as_of, exact=True
    )
    assert values(exact_features, "txn_count_24h") == [0]


def test_single_future_transaction(spark):
    ledger = make_ledger(spark, [txn("a", 10, at("04-01 09:00"))])
    assert tuples(ledger.gold_customer_features, "txn_count_24h", "stddev_amount") == [
        (1, None)
    ]
    activity = tuples(
        ledger.gold_account_features,
        "dormancy_days",
        "active_span_days",
        "balance_velocity",
    )
    assert activity == [(-1, 0, Decimal("10.00"))]


def test_customer_without_recent_rows_has_null_recent_statistics(spark):
    txns = [txn("a", when=at("01-05"), shop="m"), txn("a", when=at("01-06"))]
    features = make_ledger(spark, txns).gold_customer_features
    columns = [
        "avg_amount_30d",
        "stddev_amount_30d",
        "stddev_amount",
        "unique_merchants_7d",
        "unique_merchants_total",
    ]
    assert tuples(features, *columns) == [(None, None, 0.0, 0, 1)]


def test_night_window_is_10pm_to_6am(spark):
    txns = [
        txn("a", when=at(f"03-10 {time}"))
        for time in ("21:59", "22:00", "05:59", "06:00")
    ]
    assert values(make_ledger(spark, txns).gold_account_features, "night_txn_pct") == [
        50.0
    ]


def test_daily_volume_uses_active_days_and_velocity_uses_date_span(spark):
    txns = [
        txn("a", 10, at("03-01 23:59")),
        txn("a", 20, at("03-01 00:00")),
        txn("a", 70, at("03-04 00:00")),
    ]
    features = make_ledger(spark, txns).gold_account_features
    volumes = tuples(
        features, "avg_daily_volume", "max_daily_volume", "balance_velocity"
    )
    assert volumes == [(Decimal("50.00"), Decimal("70.00"), Decimal("33.33"))]


def test_money_rounds_half_up_and_doubles_round_by_decimal_representation(spark):
    txns = [txn("a", 1 + n % 2 / 100, is_flagged=n < 23) for n in range(160)]
    features = make_ledger(spark, txns).gold_customer_features
    assert tuples(features, "avg_amount", "pct_flagged") == [(Decimal("1.01"), 14.37)]


def test_mean_just_under_half_a_cent_rounds_down(spark):
    amounts = spark.range(200_001).select(
        (1 + col("id") % 2 / 100).cast("decimal(15,2)").alias("amount")
    )
    assert amounts.agg(money_mean("amount")).first()[0] == Decimal("1.00")


def test_stddev_of_large_equal_amounts_is_zero(spark):
    txns = [txn("a", 8_678_412_345.58, shop=merchant) for merchant in "mmn"]
    assert values(make_ledger(spark, txns).gold_customer_features, "stddev_amount") == [
        0.0
    ]


def test_receive_only_account_is_in_pairs_but_not_in_graph(spark):
    ledger = make_ledger(
        spark,
        [txn("a", to="b"), txn("a", to="a")],
        accounts=[account("a", "c"), account("b", "c")],
    )
    assert tuples(ledger.gold_transaction_pairs, *gold.PAIR_KEY) == [
        ("a", "a"),
        ("a", "b"),
    ]
    assert tuples(ledger.graph_transfer_edges, "src", "dst") == [("a", "a")]
    assert tuples(ledger.graph_owns_edges, "src", "dst") == [("c", "a")]


def test_rate_thresholds_are_exclusive_and_ties_break_by_smallest_id(spark):
    flag_counts = {"at-limit": 3, "above-2": 4, "above-1": 4, "clean": 0}
    txns = [
        txn("a", shop=merchant, is_flagged=n < count)
        for merchant, count in flag_counts.items()
        for n in range(20)
    ]
    risk = make_ledger(spark, txns).gold_merchant_risk
    assert collect_as_map(
        rankings.merchants_above_rate(risk), "merchant_id", "flag_rate"
    ) == {"above-1": 20, "above-2": 20}
    assert values(rankings.top_risk_merchants(risk, limit=1), "merchant_id") == [
        "above-1"
    ]
    assert "clean" not in values(
        rankings.top_risk_merchants(risk, flagged_only=True), "merchant_id"
    )


def test_materialized_transaction_rollup_shuffles_fewer_bytes_than_partial_aggregation(
    spark,
):
    senders = [deterministic_uuid(max(n % 400, 40)) for n in range(8000)]
    payments = [
        txn(name, 1 + n % 7, NOON - n % 61 * DAY, shop=deterministic_uuid(n % 97))
        for n, name in enumerate(senders)
    ]
    ledger = make_ledger(spark, payments)
    table_names = (
        "silver_transaction",
        "silver_customer",
        "silver_account",
        "silver_merchant",
    )
    txns, customers, accounts, merchants = map(
        materialize, ledger.tables(table_names).values()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for name, dimension in (
            ("gold_customer_features", customers),
            ("gold_account_features", accounts),
        ):
            baseline_df = getattr(gold, name)(txns, dimension, ledger.as_of)
            optimized_df = gold.build_gold_table(
                name, txns, customers, accounts, merchants, ledger.as_of
            )
            assert (
                measure_shuffle(optimized_df).bytes
                < 0.7 * measure_shuffle(baseline_df).bytes
            )
            assert tuples(optimized_df) == tuples(baseline_df)


def test_pair_aggregation_on_packed_ids_reduces_shuffle_bytes(spark):
    ledger = make_ledger(
        spark,
        [
            txn(deterministic_uuid(n % 50), to=deterministic_uuid(n % 37))
            for n in range(2000)
        ],
    )
    txns = materialize(ledger.silver_transaction)
    dimensions = [None] * 3
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_df = gold.gold_transaction_pairs(txns)
        optimized_df = gold.build_gold_table(
            "gold_transaction_pairs", txns, *dimensions, ledger.as_of
        )
        assert (
            measure_shuffle(optimized_df).bytes
            < 0.9 * measure_shuffle(baseline_df).bytes
        )
        assert tuples(optimized_df) == tuples(baseline_df)
