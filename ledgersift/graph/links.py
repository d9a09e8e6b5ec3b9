"""Non-transfer relationships: shared contact details, shared payers, and the transaction-level graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    inline_outer,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from ledgersift.layers.gold import has_merchant
from ledgersift.operators.cleaning import decimals_to_doubles, top_n_per_key
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import SkewProfile, blocked_join, semi_join, lookup
from ledgersift.sources.scratch import materialize

# Silver columns for each node label in the transaction-level graph, key column first.
DETAILED_PROPERTIES = {
    "customer": ("customer_id", "name", "country", "risk_score", "created_at"),
    "account": ("account_id", "account_type", "currency", "balance", "status"),
    "merchant": ("merchant_id", "name", "category", "risk_tier"),
    "transaction": (
        "txn_id",
        "amount",
        "currency",
        "txn_timestamp",
        "channel",
        "txn_type",
        "is_flagged",
    ),
}


def shared_attribute_edges(customers: DataFrame, max_group_size: int = 10) -> DataFrame:
    """Return pairs of customers with the same phone digits or email domain.

    Values shared by more than `max_group_size` customers, such as a public email domain, are ignored.
    `max_group_size + 1` rows per value are enough to detect this, so no input partition shuffles more.
    """
    attributes = customers.select(
        "customer_id",
        regexp_replace("phone", "[^0-9]", "").alias("phone"),
        lower(trim(substring_index("email", "@", -1))).alias("email_domain"),
    )
    keys = ["shared_attribute", "shared_value"]
    unpivoted = attributes.unpivot(
        "customer_id", ["phone", "email_domain"], *keys
    ).filter(col("shared_value") != "")
    groups = (
        top_n_per_key(unpivoted, keys, ["customer_id"], max_group_size + 1)
        .groupBy(keys)
        .agg(sort_array(collect_list("customer_id")).alias("holders"))
        .filter(size("holders").between(2, max_group_size))
    )
    exploded = groups.select(
        posexplode("holders").alias("place", "customer_a"), "holders", *keys
    )
    later_customers = F.slice("holders", col("place") + 2, max_group_size)
    return exploded.select(
        "customer_a", explode(later_customers).alias("customer_b"), *keys
    )


def merchant_overlap(
    txns: DataFrame, merchants: DataFrame, min_shared: int = 3, hub_threshold: int = 50
) -> DataFrame:
    """Return merchant pairs with at least `min_shared` paying accounts in common, and their Jaccard index.

    An account that pays a large share of all merchants would generate a quadratic number of pairs. To limit
    this, each merchant excludes its `min_shared - 1` highest-degree payers among those that pay more than
    `hub_threshold` merchants. A qualifying pair must still share a payer that neither excluded (prefix
    filtering; Chaudhuri et al., ICDE 2006), so only those payers generate candidate pairs, in blocks for
    high-degree payers. Excluded payers are then looked up for candidates that could still reach
    `min_shared`. The result is exact for any `hub_threshold`.
    """
    payments = materialize(
        txns.filter(has_merchant())
        .selectExpr("merchant_id", "from_account_id AS payer")
        .distinct()
    )
    profiles = materialize(
        _merchant_profiles(payments, merchants, min_shared, hub_threshold)
    )
    prefix_payers = lookup(payments, profiles, "merchant_id", spread_by="payer")
    prefix_payers = prefix_payers.filter(~array_contains("aside", col("payer")))
    prefix_payers = materialize(
        prefix_payers.select("payer", "number", size("aside").alias("spare"))
    )
    sides = (prefix_payers.toDF("payer", side, f"spare_{side}") for side in "ab")
    candidates = (
        blocked_join(*sides, "payer", spread_by=("a", "b"))
        .filter(col("a") < col("b"))
        .groupBy("a", "b", (col("spare_a") + col("spare_b")).alias("spare"))
        .agg(count("*").alias("proposers"))
        .filter(col("proposers") + col("spare") >= min_shared)
    )
    skew_profile = SkewProfile(
        prefix_payers.selectExpr("number AS a", "number AS b"), "a", "b"
    )
    for side, other in ("ab", "ba"):
        side_profiles = profiles.toDF(
            f"merchant_{side}", f"accounts_{side}", f"aside_{side}", side
        )
        candidates = lookup(
            candidates, side_profiles, side, spread_by=other, profile=skew_profile
        )
    shared = col("shared_accounts")
    jaccard = shared / (col("accounts_a") + col("accounts_b") - shared)
    overlaps = _add_excluded_payer_counts(candidates, payments).filter(
        shared >= min_shared
    )
    return overlaps.select(
        "merchant_a",
        "merchant_b",
        shared,
        "accounts_a",
        "accounts_b",
        jaccard.alias("jaccard"),
    )


def _merchant_profiles(
    payments: DataFrame, merchants: DataFrame, min_shared: int, hub_threshold: int
) -> DataFrame:
    """Return the payer count, excluded payers (`aside`) and id-ordered surrogate key (`number`) per merchant.

    Only known merchants with at least `min_shared` payers are included.
    """
    degrees = payments.groupBy("payer").agg(count("*").alias("breadth"))
    hub_payments = lookup(
        payments,
        materialize(degrees.filter(col("breadth") > hub_threshold)),
        "payer",
        spread_by="merchant_id",
    )
    top_hubs = top_n_per_key(
        hub_payments, ["merchant_id"], [desc("breadth"), "payer"], min_shared - 1
    )
    excluded = top_hubs.groupBy("merchant_id").agg(collect_list("payer").alias("aside"))
    counts = (
        payments.groupBy("merchant_id")
        .agg(count("*").alias("accounts"))
        .filter(col("accounts") >= min_shared)
    )
    eligible = semi_join(counts, "merchant_id", merchants.select("merchant_id"))
    profiles = eligible.join(excluded, "merchant_id", "left").withColumn(
        "aside", coalesce("aside", array())
    )
    return profiles.orderBy("merchant_id").withColumn(
        "number", monotonically_increasing_id()
    )


def _add_excluded_payer_counts(candidates: DataFrame, payments: DataFrame) -> DataFrame:
    """Add to each pair's shared count the payers that one merchant excluded and that also pay the other."""

    def build_keys(payers: Column | str, id_col: str) -> Column:
        return transform(
            payers,
            lambda payer: struct(
                col(id_col).alias("merchant_id"), payer.alias("payer")
            ),
        )

    keys = concat(
        build_keys("aside_a", "merchant_b"),
        build_keys(array_except("aside_b", "aside_a"), "merchant_a"),
    )
    pair_cols = ["merchant_a", "merchant_b", "accounts_a", "accounts_b", "proposers"]
    joined = candidates.select(*pair_cols, inline_outer(keys)).join(
        payments.withColumn("pays", lit(True)), ["merchant_id", "payer"], "left"
    )
    return joined.groupBy(pair_cols).agg(
        (col("proposers") + count("pays")).alias("shared_accounts")
    )


def build_transaction_graph_nodes(
    silver_tables: dict[str, DataFrame],
) -> dict[str, DataFrame]:
    """Build the transaction-level graph's nodes from silver tables keyed like `DETAILED_PROPERTIES`."""
    return {
        label: decimals_to_doubles(df.select(*DETAILED_PROPERTIES[label]))
        for label, df in silver_tables.items()
    }


def build_transaction_graph_edges(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the transaction-level graph's edges, where each transaction node links its sender to its payees.

    A silver transaction has a non-null recipient or merchant country if and only if that party is known.
    """

    def make_edge(relationship: str, src: str, dst: str) -> Column:
        return struct(
            lit(relationship).alias("relationship"),
            col(src).alias("src"),
            col(dst).alias("dst"),
        )

    txn_edges = array(
        make_edge("SENT", "from_account_id", "txn_id"),
        when(
            col("to_country").isNotNull(),
            make_edge("RECEIVED_BY", "txn_id", "to_account_id"),
        ),
        when(
            col("merchant_country").isNotNull(),
            make_edge("AT_MERCHANT", "txn_id", "merchant_id"),
        ),
    )
    owns = accounts.selectExpr(
        "'OWNS' AS relationship",
        "customer_id AS src",
        "account_id AS dst",
        "opened_at AS since",
    )
    return union_by_name(
        [txns.select(inline(txn_edges)).filter(col("relationship").isNotNull()), owns]
    )
