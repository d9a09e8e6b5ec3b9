"""Answer a log of routed questions in batch."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, when, xxhash64

from ledgersift.functions.times import HOUR
from ledgersift.operators.frames import literal_frame
from ledgersift.operators.joins import lookup
from ledgersift.operators.parallel import run_in_parallel
from ledgersift.questions.guarded_sql import (
    ReadOnlyViews,
    RejectedQuery,
    short_error_message,
)
from ledgersift.sources import files, scratch

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = "ending string, result_rows bigint, columns array<string>, rows array<array<string>>, failure string"
_QUERY_BATCH_SIZE = 1000


def answer_logged_questions(
    routed_df: DataFrame,
    views: ReadOnlyViews,
    shown: int = 20,
    time_limit: timedelta = HOUR,
) -> DataFrame:
    """Run the SQL queries from `parse_routed_responses` and report the outcome of every request.

    The outcome is "no_answer", "unknown_target", "graph", "rejected", "failed" or "answered". An answer
    includes its row count and the first `shown` rows as strings. A query fails if any of its values
    can't be computed, or if it exceeds `time_limit`. A rejected or failed query records its reason and
    doesn't stop the others. Each distinct SQL string runs once, as a separate Spark query.
    """
    sql = when(col("route") == "sql", col("query")).alias("query")
    requests = scratch.materialize(routed_df.select("request_id", "route", sql))
    results = map_distinct_queries(
        requests,
        lambda query: _execute_query(views, query, shown, time_limit),
        _RESULT_SCHEMA,
    )
    route = col("route")
    result_rows = col("result_rows")
    outcome = (
        when(route.isNull(), "no_answer")
        .when(route == "unknown", "unknown_target")
        .when(route == "cypher", "graph")
        .otherwise(col("ending"))
    )
    shown_rows = array_size("rows").cast("long").alias("shown_rows")
    answers_df = lookup(requests, results, "query", "left", spread_by="request_id")
    return answers_df.select(
        "request_id",
        outcome.alias("outcome"),
        result_rows,
        shown_rows,
        "columns",
        "rows",
        "failure",
    )


def map_distinct_queries(
    requests: DataFrame, func: Callable[[str], tuple], schema: str
) -> DataFrame:
    """Apply `func` to each distinct `query` in `requests` and return the queries with the resulting columns.

    SQL can only be submitted from the driver, so the queries are streamed to it and their results
    are written in batches.
    """
    spark = requests.sparkSession
    schema = f"query string, {schema}"
    queries = (
        query
        for (query,) in requests.select("query").dropna().distinct().toLocalIterator()
    )
    results_path = scratch.new_scratch_path(spark, "results")
    for batch in batched(queries, _QUERY_BATCH_SIZE):
        rows = run_in_parallel(spark, lambda query: (query, *func(query)), batch)
        literal_frame(spark, rows, schema).write.parquet(results_path, mode="append")
    if not files.exists(spark, results_path):
        return literal_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(results_path)


def _execute_query(
    views: ReadOnlyViews, sql: str, shown: int, time_limit: timedelta
) -> tuple:
    try:
        result_df = views.query(sql)
        renamed_df = result_df.toDF(
            *(f"cell_{index}" for index in range(len(result_df.columns)))
        )
        string_df = renamed_df.select(
            *(col(name).cast("string") for name in renamed_df.columns)
        )
        with _job_timeout(result_df.sparkSession, time_limit):
            preview_rows = string_df.limit(shown + 1).collect()
            # A plain count would let Spark prune the columns and hide their evaluation errors.
            count_df = string_df.agg(count("*"), F.max(xxhash64(*renamed_df.columns)))
            row_count = (
                count_df.first()[0] if len(preview_rows) > shown else len(preview_rows)
            )
    except (RejectedQuery, PySparkException, Py4JJavaError) as error:
        outcome = "rejected" if isinstance(error, RejectedQuery) else "failed"
        logger.info("%r %s: %s", sql, outcome, short_error_message(error))
        return outcome, None, None, None, short_error_message(error)
    return (
        "answered",
        row_count,
        result_df.columns,
        [list(row) for row in preview_rows[:shown]],
        None,
    )


@contextmanager
def _job_timeout(spark: SparkSession, time_limit: timedelta) -> Iterator[None]:
    """Cancel the jobs that this thread starts within the block once `time_limit` has elapsed."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setJobGroup(job_group_id, "A logged question", interruptOnCancel=True)
    timer = threading.Timer(
        time_limit.total_seconds(),
        sc._jsc.sc().cancelJobGroupAndFutureJobs,
        [job_group_id],
    )
    timer.start()
    try:
        yield
    finally:
        timer.cancel()
