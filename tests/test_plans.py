"""Check the physical plans generated for large tables."""

import re

import pytest

from ledgersift.catalog import discover_queries
from ledgersift.operators import joins
from tests.support import spy

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, tiny, without_broadcast, capsys):
    def explain(name):
        QUERIES[name](spark, tiny).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "gold_customer_features",
        "find_rings",
        "timed_rings",
        "merchant_overlap",
        "flatten_graph_results",
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(plan_of, name):
    assert not re.findall(
        "Broadcast|CartesianProduct|SinglePartition|EvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    ["silver_transaction", "velocity_spikes", "structuring", "new_account_abuse"],
)
def test_transactions_are_never_partitioned_by_sender_alone(plan_of, name):
    assert not re.findall(
        r"hashpartitioning\(from_account_id#\d+, \d+\)", plan_of(name)
    )


def test_unused_dimensions_are_not_joined(plan_of):
    assert "LeftOuter" not in plan_of("top_risk_customers")


def test_predicate_pushdown_and_column_pruning_apply_to_every_scan(plan_of):
    scans = re.findall(
        r"fact_transaction\.parquet\]\n(.*?)\n\n", plan_of("structuring"), re.DOTALL
    )
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(amount,9500" in scan
        assert (
            "struct<txn_id:string,from_account_id:string,amount:decimal(15,2),txn_timestamp:timestamp>"
            in scan
        )


@pytest.mark.parametrize(
    "name", ["gold_account_features", "gold_transaction_pairs", "gold_merchant_risk"]
)
def test_deduplication_avoids_sort_aggregate(plan_of, name):
    assert "SortAggregate" not in plan_of(name)


def test_high_frequency_values_are_limited_before_shuffle(plan_of):
    assert "row_number(), 11, Partial" in plan_of("shared_attribute_edges")


def test_each_json_string_is_parsed_once(plan_of):
    assert plan_of("build_request_payloads").count("from_json") == 2


def test_silver_transactions_use_one_skew_check_and_three_shuffles(
    plan_of, monkeypatch
):
    hot_key_dfs = spy(monkeypatch, joins, "_overloaded")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput \[\d+\]: .*txn_id", plan_of("silver_transaction")
            )
        )
        == 3
    )
    assert (
        sum(
            any("fact_transaction" in file for file in df.inputFiles())
            for df in hot_key_dfs
        )
        == 1
    )


def test_customer_features_avoid_expand_operator(plan_of):
    assert "Expand" not in plan_of("gold_customer_features")


def test_merchant_overlap_is_not_partitioned_by_payer_alone(plan_of):
    assert not re.findall(
        r"hashpartitioning\(payer#\d+, \d+\)", plan_of("merchant_overlap")
    )


def test_quantiles_avoid_single_partition(plan_of):
    assert not re.findall(
        "Coalesce|SinglePartition", plan_of("approx_threshold_calibration")
    )
