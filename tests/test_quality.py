"""Data quality tests using synthetic payloads, many of them intentionally invalid."""

from decimal import Decimal

from ledgersift.quality import conform, constraints, queries
from ledgersift.session import settings
from ledgersift.sources.warehouse import Warehouse
from tests.bank import NOON, at, customer, frame, txn
from tests.support import collect_as_map, tuples, values

FIELDS = {
    "txn_id": '"t"',
    "from_account_id": '"a"',
    "amount": "1",
    "txn_timestamp": '"2024-04-03T12:00:00Z"',
    "channel": '"pos"',
    "txn_type": '"payment"',
}


def payload(**json_overrides):
    return (
        "{"
        + ",".join(
            f'"{key}":{text}' for key, text in {**FIELDS, **json_overrides}.items()
        )
        + "}"
    )


def conform_payloads(spark, payloads, column):
    feed = frame(
        spark,
        "txn_feed",
        [{"message_id": n, "payload": text} for n, text in enumerate(payloads)],
    )
    return list(
        collect_as_map(conform.conform_messages(feed), "message_id", column).values()
    )


def assert_field(spark, column, cases):
    actual = conform_payloads(
        spark, [payload(**{column: text}) for text in cases], column
    )
    assert dict(zip(cases, actual, strict=True)) == cases


def test_amount_accepts_numbers_and_plain_decimal_strings(spark):
    valid = {
        "1.005": "1.01",
        '"2.344"': "2.34",
        '"-3.005"': "-3.01",
        "7": "7",
        "1e2": "100",
    }
    valid["9999999999999.994"] = "9999999999999.99"
    invalid = [
        "9999999999999.995",
        '"1e2"',
        '" 5"',
        '"1,50"',
        '""',
        '"NaN"',
        '"٣"',
        "true",
        "[1]",
        "null",
        "1e400",
    ]
    assert_field(
        spark,
        "amount",
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_timestamp_requires_valid_datetime_and_time_zone(spark):
    valid = {
        '"2024-04-03T13:00:00.000001+01:00"': at("04-03 12:00:00.000001"),
        '"2024-02-29T23:30Z"': at("02-29 23:30"),
        '"20240403T100000Z"': at("04-03 10:00"),
        '"20240403T1200+02"': at("04-03 10:00"),
        '"2024-04-03T10:00:00,5Z"': at("04-03 10:00:00.5"),
        '"2024-04-03T07:00:00-0500"': at("04-03 12:00"),
    }
    invalid = [
        '"2024-04-03T12:00:00"',
        '"2024-02-30T12:00:00Z"',
        '"2024-04-03T25:00:00Z"',
        '"2024-04-03"',
        '"now"',
        "1",
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_field(spark, "txn_timestamp", valid | dict.fromkeys(invalid))


def test_strings_and_booleans_are_not_coerced(spark):
    assert_field(
        spark,
        "channel",
        {
            '" P\\u00d6S "': " PÖS ",
            '""': "",
            "5": None,
            "true": None,
            '{"a":"b"}': None,
        },
    )
    assert_field(spark, "is_flagged", {"true": True, '"true"': None, "1": None})


def test_defaults_apply_only_to_missing_keys(spark):
    payloads = [
        payload(),
        payload(currency="null"),
        payload(Currency='"USD"'),
        payload(nested='{"currency":"USD"}'),
    ]
    assert conform_payloads(spark, payloads, "currency") == ["GBP", None, "GBP", "GBP"]
    assert conform_payloads(spark, payloads, "status") == [
        "ok",
        "incomplete",
        "ok",
        "ok",
    ]


def test_payload_is_malformed_unless_single_valid_json_object(spark):
    valid = payload()
    malformed = [
        None,
        "",
        "null",
        "5",
        '"text"',
        '""',
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
    ]
    malformed += [
        valid + suffix for suffix in (" x", valid, f",{valid}", "]}", '],"other":[1')
    ] + [payload(amount="NaN")]
    assert conform_payloads(spark, malformed, "status") == ["malformed"] * len(
        malformed
    )
    assert set(conform_payloads(spark, malformed, "currency")) == {None}
    well_formed = [f" {valid}\n", payload(extra='{"k":1,"k":2}'), "{}"]
    assert conform_payloads(spark, well_formed, "status") == ["ok", "ok", "incomplete"]


def test_quarantined_messages_keep_their_payload(spark, small, tmp_path):
    queries.conform_schema(spark, small, str(tmp_path))
    quarantined_df = (
        Warehouse(spark, str(tmp_path))
        .read("conformed_messages")
        .filter("status = 'incomplete'")
    )
    assert all(text.startswith("{") for text in values(quarantined_df, "payload"))
    assert quarantined_df.count() > 0


def test_missing_columns_are_filled_with_defaults(spark):
    raw_df = spark.sql(
        "SELECT 'a' AS account_id, NULL AS currency, 'x' AS closed_at, 1 AS unknown"
    )
    accounts = conform.conform_columns(raw_df, "dim_account", NOON)
    assert tuples(accounts) == [
        ("a", None, None, None, Decimal(0), "active", NOON, None)
    ]


def test_unique_check_flags_duplicate_empty_strings_but_ignores_nulls(spark):
    emails = ["", "", None, None, "a", "A", "a "]
    customers = frame(
        spark,
        "dim_customer",
        [customer(str(n), email=email) for n, email in enumerate(emails)],
    )
    assert tuples(constraints.check_unique(customers, ["customer_id", "email"])) == [
        ("email", "", 2)
    ]


def test_null_violates_only_not_null_and_length_counts_code_points(spark):
    txns = [
        txn("a", None, channel=None, currency="🙂🙂🙂"),
        txn("a", 0, channel="x" * 21),
    ]
    rules = constraints.declared_rules("fact_transaction")
    violation_counts = constraints.check_domains(
        frame(spark, "fact_transaction", txns), rules
    )
    assert tuples(violation_counts.filter("violations > 0")) == [
        ("amount", "not_null", 1),
        ("amount", "positive", 1),
        ("channel", "allowed_values", 1),
        ("channel", "max_length", 1),
        ("channel", "not_null", 1),
    ]


def test_valid_transactions_are_stored_with_all_columns(spark, tiny, tmp_path):
    results_df = queries.validate_currency_time(
        spark, tiny, str(tmp_path), currencies=["USD"]
    )
    valid_df = (
        Warehouse(spark, str(tmp_path))
        .read("checked_transactions")
        .filter("validity = 'valid'")
    )
    assert len(valid_df.drop("validity", *constraints.VALIDITY_COLUMNS).columns) == 25
    assert set(values(valid_df, "currency")) == {"USD"}
    assert values(valid_df, "txn_id") == values(results_df.filter("is_valid"), "txn_id")
