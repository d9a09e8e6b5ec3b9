"""The property graph: one DataFrame per node label and one per relationship type.

Relationships are directed from `src` to `dst`. All numeric properties are doubles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, posexplode, struct

from ledgersift.operators.cleaning import decimals_to_doubles
from ledgersift.operators.joins import SkewProfile, lookup

# Table name for each node label and relationship type.
NODE_TABLES = {
    "Customer": "graph_customer_nodes",
    "Account": "graph_account_nodes",
    "Merchant": "graph_merchant_nodes",
}
RELATIONSHIP_TABLES = {
    "OWNS": "graph_owns_edges",
    "TRANSACTED_WITH": "graph_transfer_edges",
}

# Gold columns for each node label, key column first.
NODE_PROPERTIES = {
    "Customer": (
        "customer_id name country risk_score total_txn_count avg_amount max_single_txn pct_flagged"
        " unique_merchants_total international_txn_count"
    ).split(),
    "Account": (
        "account_id customer_id account_type currency balance status total_txn_count total_amount dormancy_days"
        " balance_velocity avg_daily_volume night_txn_pct"
    ).split(),
    "Merchant": (
        "merchant_id name category country risk_tier total_txns flagged_txns flag_rate unique_customers"
        " avg_txn_amount total_volume"
    ).split(),
}


def graph_customer_nodes(gold_customers: DataFrame) -> DataFrame:
    """Build one node per customer with at least one outgoing transaction."""
    return decimals_to_doubles(gold_customers.select(NODE_PROPERTIES["Customer"]))


def graph_account_nodes(gold_accounts: DataFrame) -> DataFrame:
    """Build one node per account with at least one outgoing transaction."""
    return decimals_to_doubles(gold_accounts.select(NODE_PROPERTIES["Account"]))


def graph_merchant_nodes(gold_merchants: DataFrame) -> DataFrame:
    """Build one node per merchant that received a payment."""
    return decimals_to_doubles(gold_merchants.select(NODE_PROPERTIES["Merchant"]))


def graph_owns_edges(accounts: DataFrame) -> DataFrame:
    """Build one owner-to-account edge per account."""
    return accounts.selectExpr(
        "customer_id AS src", "account_id AS dst", "account_type", "status"
    )


def graph_transfer_edges(pairs: DataFrame) -> DataFrame:
    """Build one edge per account pair. Use `with_both_ends` to drop edges to accounts that have no node."""
    return decimals_to_doubles(as_edges(pairs))


def as_edges(transfers: DataFrame) -> DataFrame:
    """Rename the sender column to `src` and the recipient column to `dst`."""
    return transfers.withColumnsRenamed(
        {"from_account_id": "src", "to_account_id": "dst"}
    )


def with_both_ends(
    edges: DataFrame,
    sources: DataFrame,
    targets: DataFrame,
    profile: DataFrame | None = None,
    once: bool = False,
) -> DataFrame:
    """Keep edges with `src` in `sources` and `dst` in `targets`, joining on each node table's first column.

    The remaining node columns are appended. Skewed keys are detected from `profile`, which defaults to
    `edges`. With `once`, which requires key-only node tables, edges are deduplicated within the join shuffles.
    """
    joined = edges
    skew_profile = SkewProfile(edges if profile is None else profile, "src", "dst")
    how, dedup_keys = ("left_semi", ["src", "dst"]) if once else ("inner", [])
    for key, other, nodes in (("src", "dst", sources), ("dst", "src", targets)):
        keyed = nodes.toDF(key, *nodes.columns[1:])
        joined = lookup(
            joined,
            keyed,
            key,
            how,
            spread_by=other,
            profile=skew_profile,
            once_per=dedup_keys,
        )
        dedup_keys = []
    return joined.select(*edges.columns, *sources.columns[1:], *targets.columns[1:])


def account_owners(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each account with its owner's name, country and risk score."""
    owners = customers.select("customer_id", "name", "country", "risk_score")
    return lookup(
        accounts.select("account_id", "customer_id"),
        owners,
        "customer_id",
        spread_by="account_id",
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop edges whose source and destination are the same node."""
    return edges.filter(col("src") != col("dst"))


def add_reverse_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each edge in both directions, retaining `extra_cols`."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(forward, backward)), *extra_cols)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Convert `edges` to a simple undirected graph, with each pair of neighbours exactly once per direction."""
    return add_reverse_edges(drop_self_loops(edges)).distinct()


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute each account's in-degree and out-degree. A self-loop adds one to each."""
    endpoints = edges.select(
        posexplode(array("src", "dst")).alias("is_in", "account_id")
    )
    in_degree = F.sum("is_in")
    return endpoints.groupBy("account_id").agg(
        in_degree.alias("in_degree"), (count("*") - in_degree).alias("out_degree")
    )
