from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from ledgersift import session
from ledgersift.operators import windows
from ledgersift.operators.frames import literal_frame
from ledgersift.operators.joins import blocked_join, is_small, lookup
from ledgersift.operators.merges import get_newer_records, upsert
from tests import support
from tests.support import tuples

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third share one hot key, a third have null keys, and some keys have no lookup match."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1200 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(spark, skewed, without_broadcast, how):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS value")
    assert tuples(lookup(skewed, lookup_df, "key", how, spread_by="id")) == tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_balances_hot_and_null_keys(spark, skewed, without_broadcast):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS value")
    with session.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(skewed, lookup_df, "key", "left", spread_by="id")
        partition_sizes = support.values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_is_small_requires_known_small_inputs(spark):
    assert is_small(spark.range(1000).join(spark.range(1000), "id"))
    assert not is_small(spark.range(10**9).filter("id < 3"))
    assert not is_small(spark.createDataFrame([(1,)], "id long"))


def test_blocked_join_matches_plain_join(spark):
    left, right = (
        spark.range(40).selectExpr(f"id AS {side}", "id % 2 AS key")
        for side in ("a", "b")
    )
    assert tuples(blocked_join(left, right, "key", spread_by=("a", "b"))) == tuples(
        left.join(right, "key")
    )


@pytest.mark.parametrize("seconds_per_task", [10, 3])
@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), st.integers(-25, 25), st.integers(0, 99)),
        max_size=60,
    )
)
def test_trailing_window_matches_brute_force(spark, seconds_per_task, events):
    rows = [
        (key, EPOCH + timedelta(seconds=second), value) for key, second, value in events
    ]
    window_duration = timedelta(seconds=10)
    value = col("value")
    expected = set()
    for key, end, _ in rows:
        window_values = [
            v
            for k, time, v in rows
            if k == key and end - window_duration <= time <= end
        ]
        expected.add(
            (
                key,
                end,
                len(window_values),
                sum(window_values),
                min(window_values),
                max(window_values),
            )
        )
    actual = windows.trailing_window(
        literal_frame(spark, rows, "key string, time timestamp, value long"),
        ["key"],
        "time",
        window_duration,
        timedelta(seconds=seconds_per_task),
        rows=windows.row_count(),
        total=windows.total(value),
        lowest=windows.min_measure(value),
        highest=windows.highest(value),
    )
    assert tuples(actual) == sorted(expected)


def test_upsert_replaces_whole_rows_and_adds_new_columns(spark):
    existing_df = literal_frame(
        spark, [("old", 1), ("old", 2)], "value string, key int"
    )
    incoming_df = literal_frame(
        spark, [(2, None, "x"), (3, "new", "y")], "key int, value string, extra string"
    )
    assert tuples(upsert(existing_df, incoming_df, ["key"])) == [
        (None, 2, "x"),
        ("new", 3, "y"),
        ("old", 1, None),
    ]


def test_get_newer_records_returns_only_strictly_newer_versions(spark):
    schema = "key string, major int, minor int"
    current_df = literal_frame(
        spark, [("same", 1, 1), ("older", 2, None), ("tied", 1, None)], schema
    )
    batch = [
        ("same", 1, 1),
        ("older", 1, 9),
        ("tied", 1, 0),
        ("new", 0, 1),
        ("new", 0, 2),
        ("new", 0, 2),
    ]
    newer_df = get_newer_records(
        current_df, literal_frame(spark, batch, schema), ["key"], ["major", "minor"]
    )
    assert tuples(newer_df) == [("new", 0, 2), ("tied", 1, 0)]
