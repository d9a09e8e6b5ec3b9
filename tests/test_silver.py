from datetime import date

import pytest

from ledgersift.operators.cleaning import decimals_to_doubles, validate_email
from ledgersift.session import settings
from tests.bank import (
    account,
    at,
    customer,
    frame,
    make_ledger,
    deterministic_uuid,
    merchant,
    txn,
)
from tests.support import collect_as_map, measure_shuffle, tuples, values


def test_email_requires_single_at_sign_and_dot_inside_domain(spark):
    valid_emails = ["a@b.c", "a b@c.d", " @ . ", "a@..c", "a@b..", "a@b.c\n"]
    invalid_emails = [
        "a@b",
        "a@@b.c",
        "@b.c",
        "a@.c",
        "a@b.",
        "a.b@c",
        "a@b.c@d.e",
        "",
        None,
    ]
    customers_df = frame(
        spark,
        "dim_customer",
        [
            customer(str(n), email=email)
            for n, email in enumerate(valid_emails + invalid_emails)
        ],
    )
    assert values(validate_email(customers_df), "email") == sorted(valid_emails)


def test_email_deduplication_selects_latest_row_even_if_invalid(spark):
    customers = [
        customer("older", email="a@x.example"),
        customer(
            "newer-without-name", email="a@x.example", created_at=at("01-01"), name=None
        ),
        customer("tied-2", email="b@x.example"),
        customer("tied-1", email="b@x.example"),
        customer("other-case", email="B@x.example", name="", country=""),
    ]
    assert values(
        make_ledger(spark, customers=customers).silver_customer, "customer_id"
    ) == ["other-case", "tied-1"]


def test_scores_are_clamped_and_only_spaces_are_trimmed(spark):
    cases = [(-1, " gbr "), (50, "\tusa"), (101, "é"), (None, "DEU")]
    customers = [
        customer(str(n), risk_score=score, country=country)
        for n, (score, country) in enumerate(cases)
    ]
    cleaned = tuples(
        make_ledger(spark, customers=customers).silver_customer, "risk_score", "country"
    )
    assert cleaned == [(None, "DEU"), (0.0, "GBR"), (50.0, "\tUSA"), (100.0, "É")]


def test_invalid_merchant_tiers_are_filtered_before_deduplication(spark):
    merchants = [
        merchant("oldest", name="Shop", country="gbr"),
        merchant(
            "older",
            name="Shop",
            risk_tier=" HIGH",
            category=" Travel",
            created_at=at("01-01"),
        ),
        merchant("newer", name="Shop", risk_tier="critical", created_at=at("02-01")),
        merchant("untiered", risk_tier=None),
    ]
    cleaned_df = make_ledger(spark, merchants=merchants).silver_merchant
    assert tuples(cleaned_df, "merchant_id", "risk_tier", "category") == [
        ("older", "high", "travel")
    ]


def test_account_status_is_validated_and_repaired(spark):
    accounts = [
        account("undated", "c", status="Closed "),
        account("dated", "c", status="closed", closed_at=at("01-01")),
        account("active-with-date", "c", closed_at=at("01-01")),
        account("frozen", "c", status="frozen"),
        account("blank", "c", status=None),
        account("orphan", "nobody"),
    ]
    cleaned_df = make_ledger(
        spark, accounts=accounts, customers=[customer("c")]
    ).silver_account
    assert collect_as_map(cleaned_df, "account_id", "status") == {
        "undated": "active",
        "dated": "closed",
        "active-with-date": "active",
    }


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_transactions_keep_unknown_payees_but_not_unknown_senders(spark, threshold):
    duplicate_txn = txn("uk", txn_id="merchant-decides", shop="m", to="us")
    txns = [
        duplicate_txn,
        duplicate_txn,
        txn("uk", txn_id="recipient-decides", shop="unknown", to="us"),
        txn("uk", txn_id="nobody-known", shop="unknown", to="unknown"),
        txn("unknown"),
        *(txn("uk", amount) for amount in (0, -5, None)),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        ledger = make_ledger(
            spark,
            txns,
            customers=[customer("a"), customer("b", country="USA")],
            accounts=[account("uk", "a"), account("us", "b")],
            merchants=[merchant("m")],
        )
        assert tuples(
            ledger.transactions(),
            "txn_id",
            "merchant_id",
            "merchant_name",
            "is_international",
        ) == [
            ("merchant-decides", "m", "Shop m", False),
            ("nobody-known", "unknown", None, False),
            ("recipient-decides", "unknown", None, True),
        ]


def test_amount_buckets_exclude_their_upper_bound(spark):
    txns = [txn("a", amount) for amount in (49.99, 50, 500, 5000, 9999.99, 10000)]
    buckets = list(
        collect_as_map(
            make_ledger(spark, txns).transactions(), "amount", "amount_bucket"
        ).values()
    )
    assert buckets == ["micro", "small", "medium", "large", "large", "xlarge"]


def test_time_parts_use_utc_in_any_session_timezone_and_before_epoch(spark):
    txns = [
        txn("a", when=at("03-10 23:59:59.999999")),
        txn("a", when=at("12-31 23:30").replace(year=1969)),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        time_parts = tuples(
            make_ledger(spark, txns).transactions(),
            "txn_date",
            "hour_of_day",
            "day_of_week",
        )
    assert time_parts == [(date(1969, 12, 31), 23, 4), (date(2024, 3, 10), 23, 1)]


def test_decimals_to_doubles_handles_special_characters_in_column_names(spark):
    df = spark.sql("SELECT 1.50 AS `rel.total`, 2.5 AS `odd``name`, 3 AS count")
    assert decimals_to_doubles(df).dtypes == [
        ("rel.total", "double"),
        ("odd`name", "double"),
        ("count", "int"),
    ]


def test_transaction_with_one_payee_is_shuffled_twice(spark):
    ids = [deterministic_uuid(n) for n in range(60)]
    txns = [
        txn(ids[n % 53], **{"to" if n % 3 else "shop": ids[n % 59]})
        for n in range(10_000)
    ]
    txns += [
        txn(ids[0], to=recipient_id, shop=merchant_id)
        for recipient_id in (ids[1], ids[59], None)
        for merchant_id in (ids[1], ids[59], None)
    ] * 2
    dimensions = {
        "accounts": [account(account_id, account_id) for account_id in ids[:55]],
        "merchants": list(map(merchant, ids[:55])),
    }
    expected = tuples(make_ledger(spark, txns, **dimensions).silver_transaction)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        enriched_df = make_ledger(spark, txns, **dimensions).silver_transaction
        assert measure_shuffle(enriched_df).rows < 2.5 * len(txns)
        assert tuples(enriched_df) == expected and len(expected) == 10_009
