import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgersift.detectors import accounts, alerts, bursts, chains, merchants
from ledgersift.functions.times import DAY, HOUR, WEEK
from ledgersift.layers.gold import account_daily_volume
from tests.bank import (
    NOON,
    account,
    at,
    customer,
    make_ledger,
    merchant,
    make_two_hub_edges,
    txn,
)
from tests.support import collect_as_map, spy, tuples, values

MICROSECOND = timedelta(microseconds=1)


def burst(sender, count, duration, start=NOON + HOUR / 2, amount=10):
    return [
        txn(sender, amount, start + duration * n / (count - 1)) for n in range(count)
    ]


def test_velocity_requires_eleven_txns_within_an_hour_at_microsecond_precision(spark):
    ten_txns = burst("ten", 10, HOUR / 2)
    txns = (
        ten_txns * 2
        + burst("exact", 11, HOUR)
        + burst("longer", 11, HOUR + MICROSECOND)
        + burst("at-once", 12, 0 * HOUR)
    )
    assert tuples(bursts.velocity_spikes(make_ledger(spark, txns).sent())) == [
        ("at-once", 12, at("03-10 12:30"), at("03-10 12:30")),
        ("exact", 11, at("03-10 13:30"), at("03-10 13:30")),
    ]


def test_velocity_reports_first_alert_and_first_peak(spark):
    txns = [
        row
        for day, count in enumerate([11, 13, 13])
        for row in burst("a", count, HOUR / 2, NOON + day * DAY)
    ]
    spikes = bursts.velocity_spikes(make_ledger(spark, txns).sent())
    assert tuples(spikes) == [("a", 13, at("03-11 12:30"), at("03-10 12:30"))]


def test_structuring_counts_amounts_just_below_threshold(spark):
    txns = burst("within", 3, WEEK, NOON, 9500) + burst(
        "slow", 3, WEEK + MICROSECOND, NOON, 9999.99
    )
    txns += [txn("outside", amount) for amount in (9499.99, 9600, 9700, 10000)]
    assert tuples(bursts.structuring(make_ledger(spark, txns).sent())) == [
        ("within", 3, NOON + WEEK, Decimal(28500))
    ]


def test_structuring_across_accounts_reports_first_multi_account_window(spark):
    txns = [
        txn("a2", 9600, NOON - 2 * WEEK),
        *burst("a1", 3, 2 * DAY, NOON, 9600),
        *burst("b1", 4, DAY, NOON, 9600),
    ]
    txns += [txn("a2", 9700, NOON + 3 * DAY), txn("a3", 9800, NOON + 4 * DAY)]
    ledger = make_ledger(
        spark,
        txns,
        accounts=[account(name, name[0]) for name in ("a1", "a2", "a3", "b1")],
    )
    assert tuples(bursts.detect_structuring_across_accounts(ledger.sent())) == [
        ("a", NOON + 3 * DAY, 4, 2, Decimal(38500))
    ]


def test_new_account_window_bounds_are_inclusive(spark):
    timestamps = [
        NOON - MICROSECOND,
        NOON,
        NOON + 2 * DAY,
        NOON + 2 * DAY + MICROSECOND,
    ]
    txns = [txn("new", 3000, ts) for ts in timestamps] + [
        txn("modest", 2999.99),
        txn("modest", 3000),
    ]
    ledger = make_ledger(
        spark,
        txns,
        accounts=[account(name, "c", opened_at=NOON) for name in ("new", "modest")],
    )
    actual = accounts.new_account_abuse(ledger.sent(), ledger.silver_account)
    assert tuples(actual) == [("new", "c", NOON, 2, Decimal(6000), NOON)]


def test_high_risk_corridor_countries_are_configurable(spark):
    txns = [
        txn("a", 500, shop="m", txn_id="hit"),
        txn("a", 499.99, shop="m"),
        txn("a", 500, to="b", shop="m"),
    ]
    ledger = make_ledger(
        spark,
        txns,
        customers=[customer("owner-a", country=" fra")],
        merchants=[merchant("m", country="ita ")],
    )
    assert values(
        accounts.detect_high_risk_corridor(ledger.transactions(), ["FRA"], ["ITA"]),
        "txn_id",
    ) == ["hit"]
    assert (
        values(accounts.detect_high_risk_corridor(ledger.transactions()), "txn_id")
        == []
    )


def test_reactivation_requires_more_than_thirty_dormant_days(spark):
    daily = account_daily_volume(
        make_ledger(
            spark, [txn("a", when=NOON + days * DAY) for days in (0, 30, 61)]
        ).sent()
    )
    assert tuples(
        accounts.detect_dormant_reactivation(daily), "previous_date", "dormant_days"
    ) == [(date(2024, 4, 9), 31)]


def test_outlier_is_strictly_above_five_times_a_five_day_baseline(spark):
    cases = {"above": (5, 50.01), "equal": (5, 50), "short-history": (4, 999)}
    txns = [
        txn(name, 10, NOON - (30 - n) * DAY)
        for name, (days, _) in cases.items()
        for n in range(days)
    ]
    txns += [txn(name, amount) for name, (_, amount) in cases.items()] + [
        txn("short-history", 10, NOON - 31 * DAY)
    ]
    flagged_df = accounts.flag_daily_volume_outliers(
        account_daily_volume(make_ledger(spark, txns).sent())
    )
    assert values(flagged_df.filter("is_outlier"), "account_id") == ["above"]


def test_merchant_rate_is_compared_with_previous_active_week(spark):
    weekly_counts = {0: (1, 3), 3: (2, 3), 4: (3, 3), 5: (0, 2), 6: (0, 1), 7: (1, 9)}
    txns = [
        txn("a", when=at("01-07 23:59") + week * WEEK, shop="m", is_flagged=n < flagged)
        for week, (flagged, total) in weekly_counts.items()
        for n in range(total)
    ]
    ledger = make_ledger(spark, txns)
    spikes = merchants.detect_merchant_rate_spikes(
        ledger.sent(), ledger.silver_merchant
    )
    assert collect_as_map(spikes, "week_start", "previous_week_start") == {
        date(2024, 1, 22): date(2024, 1, 1),
        date(2024, 2, 19): date(2024, 2, 12),
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_timed_rings_match_brute_force(spark, seed):
    rng = random.Random(seed)
    account_ids = "hhhabcdefg"
    txns = [
        txn(
            rng.choice(account_ids),
            100 * rng.randint(1, 4),
            NOON + rng.randrange(30) * HOUR,
            rng.choice(account_ids),
        )
        for _ in range(400)
    ]
    expected, paths = [], [[row] for row in txns]
    for _ in range(4):
        paths = [
            [*path, row]
            for path in paths
            for row in txns
            if row["from_account_id"] == path[-1]["to_account_id"]
            and 0 * HOUR < row["txn_timestamp"] - path[-1]["txn_timestamp"] <= 2 * HOUR
            and all(row["from_account_id"] != hop["from_account_id"] for hop in path)
            and all(abs(row["amount"] - hop["amount"]) <= 200 for hop in path)
        ]
        cycles = [
            path
            for path in paths
            if len(path) > 2 and path[-1]["to_account_id"] == path[0]["from_account_id"]
        ]
        expected += [
            (">".join(hop["txn_id"] for hop in path), len(path)) for path in cycles
        ]
    assert {length for _, length in expected} == {3, 4, 5}
    assert tuples(
        chains.timed_rings(make_ledger(spark, txns).sent()), "txn_path", "ring_length"
    ) == sorted(expected)


def test_detector_evaluation_includes_patterns_without_alerts_or_labels(spark):
    txns = [
        txn("caught", 9600, to="caught", is_flagged=True, flag_reason="structuring")
        for _ in range(5)
    ]
    txns += [
        txn("missed", is_flagged=True, flag_reason="structuring"),
        txn("unflagged", flag_reason="structuring"),
    ]
    ledger = make_ledger(spark, txns)
    alerts_df = alerts.account_alerts(ledger)
    assert collect_as_map(alerts_df, "pattern", "pattern_count") == {
        "high_velocity_pair": 2,
        "structuring": 2,
    }
    metrics = {
        pattern: rest
        for pattern, *rest in tuples(
            alerts.evaluate_detectors(alerts_df, ledger.sent())
        )
    }
    assert metrics.pop("structuring") == [1, 0, 1, 1.0, 0.5]
    assert metrics.pop("high_velocity_pair") == [0, 1, 0, 0.0, None]
    assert list(metrics.values()) == [[0, 0, 0, None, None]] * 4


def test_timed_chains_do_not_fan_out_at_a_second_hub(spark, monkeypatch):
    txns = [
        txn(src, 100, NOON + n % 6 * HOUR, dst)
        for n, (src, dst) in enumerate(make_two_hub_edges(300))
    ]
    path_dfs = spy(monkeypatch, chains, "_extend")
    assert chains.timed_rings(make_ledger(spark, txns).sent()).count() == 0
    assert sum(df.count() for df in path_dfs) <= len(txns)
