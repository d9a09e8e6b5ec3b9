"""Question-answering jobs exposed as named queries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from ledgersift.ledger import Ledger
from ledgersift.operators.cleaning import dedup_by_key
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.parallel import run_in_parallel
from ledgersift.questions import answers, graph_lookups, replies, routing, translation
from ledgersift.questions.guarded_sql import ReadOnlyViews
from ledgersift.sources.scratch import materialize
from ledgersift.sources.warehouse import LAYERS, Warehouse

ACCOUNTS_OF_FLAGGED_CUSTOMERS = """
SELECT a.account_type, a.status, count(*) AS accounts, count(DISTINCT c.customer_id) AS customers,
       CAST(sum(a.total_amount) AS DECIMAL(26, 2)) AS total_amount, max(c.pct_flagged) AS max_pct_flagged
FROM gold_account_features a
JOIN gold_customer_features c ON c.customer_id = a.customer_id
WHERE c.flagged_count > 0
GROUP BY a.account_type, a.status
"""


def sql_over_gold(
    spark: SparkSession, folder: str, sql: str = ACCOUNTS_OF_FLAGGED_CUSTOMERS
) -> DataFrame:
    """Run an analyst's read-only SQL over the gold tables. Defaults to a summary of flagged customers' accounts."""
    return ReadOnlyViews(
        spark, Ledger.open(spark, folder).tables(LAYERS["gold"])
    ).query(sql)


def parse_routed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each logged model response into its target, query, explanation and route."""
    return _load_routed_responses(Ledger.open(spark, folder)).drop("question")


def build_request_payloads(
    spark: SparkSession, folder: str, instructions: str = routing.INSTRUCTIONS
) -> DataFrame:
    """Build a safely escaped JSON payload for each logged question and graph query. No requests are sent."""
    return routing.build_request_payloads(
        _load_routed_responses(Ledger.open(spark, folder)), instructions
    )


def flatten_graph_results(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten logged graph database responses to one row per cell, with its column name and string value."""
    return replies.flatten_graph_results(
        Ledger.open(spark, folder).source("graph_replies")
    )


def answer_logged_questions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run logged SQL over the stored gold tables, write up to 20 rows per answer, and report each request's outcome."""
    ledger = Ledger.open(spark, folder)
    answers_df = answers.answer_logged_questions(
        _load_routed_responses(ledger), ReadOnlyViews(spark, ledger.reusable_gold())
    )
    stored_df = Warehouse.at(spark, output).store("question_answers", answers_df)
    return stored_df.select("request_id", "outcome", "result_rows", "shown_rows")


def run_generated_graph_queries(
    spark: SparkSession,
    folder: str,
    prepared_queries: Mapping = graph_lookups.PREPARED_QUERIES,
) -> DataFrame:
    """Answer the logged graph queries that match `prepared_queries`, returning one row per string cell."""
    ledger = Ledger.open(spark, folder)
    return graph_lookups.run_graph_queries(
        _load_routed_responses(ledger).filter("route = 'cypher'"),
        _load_graph_tables(ledger),
        prepared_queries,
    )


def answer_graph_requests(
    spark: SparkSession,
    folder: str,
    prepared_queries: Mapping = graph_lookups.PREPARED_QUERIES,
) -> DataFrame:
    """Answer the pending graph queries that match `prepared_queries`, returning one row per string cell."""
    ledger = Ledger.open(spark, folder)
    pending_requests = dedup_by_key(
        ledger.source("graph_requests"), ["request_id"]
    ).withColumnRenamed("statement", "query")
    return graph_lookups.run_graph_queries(
        pending_requests, _load_graph_tables(ledger), prepared_queries
    )


def translate_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Split the log into two folds and translate each fold's questions with templates learnt from the other."""
    log_df = materialize(_load_routed_responses(Ledger.open(spark, folder)))
    in_first_fold = xxhash64("request_id") < 0
    empty_gold_views = ReadOnlyViews(spark, Ledger.blank(spark).tables(LAYERS["gold"]))

    def translate_fold(in_fold: Column) -> DataFrame:
        templates = translation.learn_phrasebook(
            log_df.filter(~in_fold), empty_gold_views
        )
        return translation.translate_questions(log_df.filter(in_fold), templates)

    return union_by_name(
        run_in_parallel(spark, translate_fold, [in_first_fold, ~in_first_fold])
    )


def _load_graph_tables(ledger: Ledger) -> graph_lookups.GraphTables:
    return graph_lookups.GraphTables(
        ledger.graph_account_nodes, ledger.account_owners, ledger.reusable_edges()
    )


def _load_routed_responses(ledger: Ledger) -> DataFrame:
    return routing.parse_routed_responses(ledger.source("question_log"))
