"""Test that exact reachability counts are computed without shuffling the vertex pairs."""

from ledgersift.graph import reach
from ledgersift.graph.network import Network
from tests.support import measure_shuffle, tuples


def test_pairs_connected_via_high_degree_account_are_not_shuffled(spark):
    hub_degree = 600
    edges_df = spark.range(1, hub_degree + 1).selectExpr(
        "'0' AS src", "string(id) AS dst"
    )
    stats_df = reach.compute_neighbourhood_stats(
        Network.of(
            spark.range(hub_degree + 1).selectExpr("string(id) AS account_id"), edges_df
        )
    )
    assert measure_shuffle(stats_df).rows < hub_degree**2 / 20
    assert tuples(stats_df) == [(hub_degree, hub_degree, hub_degree, hub_degree + 1)]
