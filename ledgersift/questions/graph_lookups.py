"""Answer model-generated graph queries with prepared lookups.

This is not a graph query engine. Models generate the same few queries with different names, accounts
and thresholds, so each query is matched to a template (`QueryShape`), and all requests with the same shape
are answered by one join. Any other query is reported as unsupported and is never run.
"""

from collections.abc import Callable, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    sequence,
    shiftright,
    sort_array,
    to_json,
    when,
    zeroifnull,
)

from ledgersift.graph import cycles, patterns
from ledgersift.operators.frames import union_by_name, top
from ledgersift.operators.joins import (
    blocked_join,
    lookup,
    salted_join,
    shuffle_partitions,
)
from ledgersift.questions.graph_shapes import QueryShape
from ledgersift.sources.scratch import materialize

# `monotonically_increasing_id` stores the row offset in this many low bits, and the partition ID above them.
_ROW_BITS = 33
# Maximum result rows that one task ranks or generates. Larger results are split across tasks.
_RANKS_PER_TASK = 10_000


class GraphTables(NamedTuple):
    """The account nodes, `model.account_owners` and the transfer edges."""

    accounts: DataFrame
    owners: DataFrame
    transfers: DataFrame


# A lookup takes the distinct `question` structs (with `arguments` and `limit`), the graph tables, and the
# maximum limit. It returns the question, a `rank` and a unique `row_key` to sort its rows by, and the
# result columns.
type Lookup = Callable[[DataFrame, GraphTables, int], DataFrame]


class PreparedQuery(NamedTuple):
    """The lookup and options for a query shape. Queries that scan the whole graph require a `LIMIT`.

    A `numbered` lookup applies each question's limit itself, and its `rank` is a 1-based row number.
    """

    lookup: Lookup
    needs_limit: bool = False
    numbered: bool = False


def repeat_payees(asked: DataFrame, graph: GraphTables, _: int) -> DataFrame:
    """Find the accounts that an account has paid more than a given number of times."""
    edges = _join_incident_edges(asked, graph.transfers, "src", "dst").filter(
        col("txn_count") > _number(1)
    )
    return edges.select("question", lit(0), "dst", "dst", "txn_count", "max_amount")


def owners_of_payers(asked: DataFrame, graph: GraphTables, _: int) -> DataFrame:
    """Find the owners of an account's payers, grouped by name and by whether the edge's flag equals a given value."""
    edges = _join_incident_edges(asked, graph.transfers, "dst", "src")
    owners = graph.owners.selectExpr("account_id AS src", "name")
    return (
        lookup(edges, owners, "src", spread_by="question", profile=graph.transfers)
        .groupBy(
            "question",
            "name",
            col("has_flagged_txn").eqNullSafe(_number(1)).alias("marked"),
        )
        .agg(
            F.min("src").alias("first"),
            to_json(sort_array(collect_list("src"))).alias("via"),
        )
        .select("question", lit(0), "first", "name", "marked", "via")
    )


def two_steps_upstream(asked: DataFrame, graph: GraphTables, _: int) -> DataFrame:
    """Find the accounts two hops upstream of an account over distinct edges, with their path count and balance."""
    edges = graph.transfers.select("src", "dst")
    payers = _join_incident_edges(asked, edges, "dst", "src")
    paths = salted_join(
        edges.toDF("account_id", "src"), payers, "src", spread_by="account_id"
    )
    distinct_edge_paths = paths.filter(
        (col("account_id") != col("src")) | (col("src") != col("dst"))
    )
    path_counts = (
        distinct_edge_paths.groupBy("question", "account_id")
        .count()
        .join(graph.accounts, "account_id")
    )
    return path_counts.select(
        "question", lit(0), "account_id", "account_id", "count", "balance"
    )


def three_hop_rings(asked: DataFrame, graph: GraphTables, most: int) -> DataFrame:
    """Return the first rows of `cycles.find_three_hop_rotations`, ordered by account IDs."""
    rotations = cycles.find_three_hop_rotations(graph.transfers)
    return _top_n_per_question(asked, rotations, rotations.columns, most).select(
        "question", "rank", "row_key", *rotations.columns
    )


def frequent_pairs(asked: DataFrame, graph: GraphTables, most: int) -> DataFrame:
    """Return the `patterns.high_velocity_pairs` with at least a given number of transfers."""
    pairs = patterns.high_velocity_pairs(graph.transfers, min_count=0, limit=None)
    endpoint_columns = ["from_account", "to_account"]
    top_pairs = _top_n_per_question(
        asked, pairs, [desc("txn_count"), *endpoint_columns], most
    ).filter(col("txn_count") >= _number(0))
    return top_pairs.select(
        "question", "rank", "row_key", *endpoint_columns, "txn_count", "total_amount"
    )


def cross_border_flows(asked: DataFrame, graph: GraphTables, most: int) -> DataFrame:
    """Return the top `patterns.cross_border_flows` by total amount."""
    flows = patterns.cross_border_flows(graph.transfers, graph.owners, limit=None)
    endpoint_columns = ["from_account", "to_account"]
    output_columns = [
        "sender",
        "sender_country",
        *endpoint_columns,
        "receiver",
        "receiver_country",
    ]
    return _top_n_per_question(
        asked, flows, [desc("total_amount"), *endpoint_columns], most
    ).select("question", "rank", "row_key", *output_columns)


def intermediaries(asked: DataFrame, graph: GraphTables, most: int) -> DataFrame:
    """Return the hubs from `patterns.find_intermediary_hubs` with a given minimum in-degree and out-degree.

    Accounts with equal degrees match the same questions, so only the first `most` per degree pair are joined.
    """
    hubs = patterns.find_intermediary_hubs(
        graph.transfers, min_in=2, min_out=2, limit=None
    )
    row_number = F.row_number().over(
        Window.partitionBy("in_degree", "out_degree").orderBy("account_id")
    )
    hubs = materialize(
        hubs.withColumn("place", row_number).filter(col("place") <= most)
    )
    # Join each account to the questions whose minimum in-degree is in the same or a lower log2 bucket.
    bucketed_hubs = hubs.withColumn(
        "magnitude", explode(sequence(lit(1), floor(log2("in_degree"))))
    )
    bucketed_questions = asked.withColumn("magnitude", floor(log2(_number(0))))
    candidates = blocked_join(
        bucketed_hubs,
        bucketed_questions,
        "magnitude",
        spread_by=("account_id", "question"),
    )
    in_degree = col("in_degree")
    out_degree = col("out_degree")
    matches = candidates.filter((in_degree >= _number(0)) & (out_degree >= _number(1)))
    return matches.select(
        "question",
        -(in_degree + out_degree),
        "account_id",
        "account_id",
        in_degree,
        out_degree,
    )


_TRANSFER_EDGE = "-[:TRANSACTED_WITH]->"
PREPARED_QUERIES: dict[QueryShape, PreparedQuery] = {
    QueryShape(
        "MATCH ($a:Account {account_id: ?})-[$e:TRANSACTED_WITH]->($b) WHERE $e.txn_count > #",
        ("$b.account_id", "$e.txn_count", "$e.max_amount"),
    ): PreparedQuery(repeat_payees),
    QueryShape(
        "MATCH ($p:Customer)-[:OWNS]->($a)-[$e:TRANSACTED_WITH]->(:Account {account_id: ?})",
        ("$p.name", "$e.has_flagged_txn = #", "collect($a.account_id)"),
    ): PreparedQuery(owners_of_payers),
    QueryShape(
        "MATCH (:Account {account_id: ?})<-[:TRANSACTED_WITH]-()<-[:TRANSACTED_WITH]-($a)",
        ("$a.account_id", "count(*)", "$a.balance"),
    ): PreparedQuery(two_steps_upstream),
    QueryShape(
        f"MATCH ($a:Account){_TRANSFER_EDGE}($b:Account){_TRANSFER_EDGE}($c:Account){_TRANSFER_EDGE}($a) WHERE $a <> $b AND $b <> $c",
        ("$a.account_id", "$b.account_id", "$c.account_id"),
    ): PreparedQuery(three_hop_rings, needs_limit=True, numbered=True),
    QueryShape(
        f"MATCH ($a:Account){_TRANSFER_EDGE}($b:Account){_TRANSFER_EDGE}($c:Account) WHERE $a <> $c"
        " WITH $b, count(DISTINCT $a) AS $ins, count(DISTINCT $c) AS $outs WHERE $ins >= #2 AND $outs >= #2",
        ("$b.account_id", "$ins", "$outs"),
        "ORDER BY $ins + $outs DESC",
    ): PreparedQuery(intermediaries, needs_limit=True),
    QueryShape(
        "MATCH ($a:Account)-[$e:TRANSACTED_WITH]->($b:Account) WHERE $e.txn_count >= #",
        ("$a.account_id", "$b.account_id", "$e.txn_count", "$e.total_amount"),
        "ORDER BY $e.txn_count DESC",
    ): PreparedQuery(frequent_pairs, needs_limit=True, numbered=True),
    QueryShape(
        f"MATCH ($p:Customer)-[:OWNS]->($a:Account){_TRANSFER_EDGE}($b:Account)<-[:OWNS]-($q:Customer)"
        " WHERE $p.country <> $q.country",
        (
            "$p.name",
            "$p.country",
            "$a.account_id",
            "$b.account_id",
            "$q.name",
            "$q.country",
        ),
    ): PreparedQuery(cross_border_flows, needs_limit=True, numbered=True),
}


def run_graph_queries(
    requests: DataFrame,
    graph: GraphTables,
    prepared_queries: Mapping[QueryShape, PreparedQuery] = PREPARED_QUERIES,
) -> DataFrame:
    """Return the result of each distinct (`request_id`, `query`) in long format, one row per string cell.

    `row_key` identifies each result row, and `row_number` gives the order if the query has a `LIMIT`. A
    request without results gets a single row, with the outcome "no_rows" or "unsupported".
    """
    matches = (
        shape.match(col("query")).withField("shape", lit(shape_index))
        for shape_index, shape in enumerate(prepared_queries)
    )
    parsed_df = materialize(
        requests.select("request_id", coalesce(*matches).alias("found"))
    )
    needs_limit = get(
        lit(
            [prepared_query.needs_limit for prepared_query in prepared_queries.values()]
        ),
        "found.shape",
    )
    meets_limit_requirement = col("found.limit").isNotNull() | ~needs_limit
    question = when(meets_limit_requirement, col("found").dropFields("names")).alias(
        "question"
    )
    parsed_df = parsed_df.select("request_id", "found.names", question)

    max_limit_by_shape = dict(
        parsed_df.dropna()
        .groupBy("question.shape")
        .agg(zeroifnull(F.max("question.limit")))
        .collect()
    )
    results = []
    for shape_index, max_limit in (max_limit_by_shape or {0: 0}).items():
        questions = (
            parsed_df.filter(col("question.shape") == shape_index)
            .select("question")
            .distinct()
        )
        prepared_query = list(prepared_queries.values())[shape_index]
        results.append(
            _apply_limits(
                prepared_query.lookup(questions, graph, max_limit),
                max_limit,
                prepared_query.numbered,
            )
        )
    answers_df = salted_join(
        parsed_df, union_by_name(results), "question", "left", spread_by="request_id"
    )
    has_rows = col("cells").isNotNull()
    is_supported = col("question").isNotNull()
    outcome = (
        when(has_rows, "answered")
        .when(is_supported, "no_rows")
        .otherwise("unsupported")
    )
    cells = answers_df.select(
        "*", posexplode_outer("cells").alias("column_index", "cell_value")
    )
    named_cells = cells.withColumns(
        {"outcome": outcome, "column_name": get("names", "column_index")}
    )
    return named_cells.select(
        "request_id",
        "outcome",
        "row_key",
        "column_index",
        "column_name",
        "cell_value",
        "row_number",
    )


def _apply_limits(result_df: DataFrame, most: int, is_numbered: bool) -> DataFrame:
    """Apply each question's limit and pack the values into `cells` as strings. Rows without a limit aren't ranked."""
    value_columns = [f"value_{index}" for index in range(len(result_df.columns) - 3)]
    renamed_df = result_df.toDF("question", "rank", "row_key", *value_columns)
    limit = col("question.limit")
    window = Window.partitionBy(
        "question", when(limit.isNull(), col("row_key"))
    ).orderBy("rank", "row_key")
    row_number = col("rank") if is_numbered else F.row_number().over(window)
    # The constant bound lets Spark drop rows before the shuffle.
    ranked_df = renamed_df.withColumn("place", row_number).filter(
        col("place") <= max(most, 1)
    )
    return ranked_df.filter(limit.isNull() | (col("place") <= limit)).select(
        "question",
        "row_key",
        when(limit.isNotNull(), col("place")).alias("row_number"),
        array(*(col(name).cast("string") for name in value_columns)).alias("cells"),
    )


def _top_n_per_question(
    asked: DataFrame, df: DataFrame, order_by: list, most: int
) -> DataFrame:
    """Join each question to the top rows of `df`, up to its limit, with each row's `rank`."""
    ranked_df, row_count = _rank_top_n(df, order_by, most)
    max_rank = least("question.limit", lit(row_count)).cast("int")
    rank_ranges = asked.withColumn(
        "start", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_TASK)))
    )
    if row_count > _RANKS_PER_TASK:
        rank_ranges = rank_ranges.repartition(
            shuffle_partitions(asked.sparkSession), "question", "start"
        )
    ranks = sequence("start", least(col("start") + _RANKS_PER_TASK - 1, max_rank))
    requested_ranks = rank_ranges.select("question", explode(ranks).alias("rank"))
    return requested_ranks.join(
        ranked_df.selectExpr("*", "string(rank) AS row_key"), "rank"
    )


def _rank_top_n(df: DataFrame, order_by: list, most: int) -> tuple[DataFrame, int]:
    """Return the top `most` rows with a 1-based `rank`, and their row count.

    Rows are materialized in sorted range partitions, so rank = position in partition + rows in earlier partitions.
    """
    sorted_df = (
        top(df, order_by, most)
        if most <= _RANKS_PER_TASK
        else materialize(df).orderBy(*order_by)
    )
    indexed_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    rank = (
        get(lit(offsets), partition_id)
        + col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
        + 1
    )
    return indexed_df.filter(rank <= most).select(
        *df.columns, rank.try_cast("int").alias("rank")
    ), min(most, offsets[-1])


def _join_incident_edges(
    asked: DataFrame, edges: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    """Join each question to the edges whose `endpoint` is the account in its first argument."""
    account_id = regexp_extract(get("question.arguments", 0), r"(?s)\A.(.*).\z", 1)
    return salted_join(
        edges,
        asked.withColumn(endpoint, account_id),
        endpoint,
        spread_by=other_endpoint,
    )


def _number(index: int) -> Column:
    return get("question.arguments", index).try_cast("double")
