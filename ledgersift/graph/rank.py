"""Account centrality using PageRank weighted by transfer amount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ledgersift.graph.model import drop_self_loops
from ledgersift.graph.network import Adjacency, CountedFrame, Network
from ledgersift.operators.joins import lookup
from ledgersift.sources.scratch import checkpoint_with_metrics, materialize


def compute_weighted_pagerank(
    graph: Network, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's normalized, amount-weighted PageRank over a fixed number of `iterations`.

    Edges must have the `total_amount` property. Dangling nodes (accounts without recipients) distribute
    their rank evenly across all accounts. That contribution is tracked as a scalar, so each iteration
    needs only one join and one sum over the edges.
    """
    edges = drop_self_loops(graph.edges)
    out_totals = edges.groupBy("src").agg(F.sum("total_amount").alias("sent"))
    weights = lookup(edges, out_totals, "src", spread_by="dst").selectExpr(
        "src", "dst", "total_amount / sent AS share"
    )
    num_accounts = max(graph.size, 1)
    inflows = CountedFrame(
        graph.accounts.selectExpr("vertex", "0D AS received").limit(0), 0
    )
    damped_inflow = damping * coalesce("received", lit(0.0))
    base_rank = 1 / num_accounts
    with Adjacency(materialize(weights)) as adjacency:
        for _ in range(iterations):
            inflow_sum = F.sum(col("share") * (base_rank + damped_inflow)).alias(
                "received"
            )
            contributions = (
                adjacency.leaving(inflows, "left")
                .groupBy(col("dst").alias("vertex"))
                .agg(inflow_sum)
            )
            checkpointed, metrics = checkpoint_with_metrics(
                contributions, total=F.sum("received")
            )
            inflows = CountedFrame(checkpointed, metrics["rows"])
            base_rank = (1 - damping * (metrics["total"] or 0.0)) / num_accounts
    return graph.named(inflows.frame).select(
        "account_id", (base_rank + damped_inflow).alias("flow_rank")
    )
