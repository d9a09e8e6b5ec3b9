"""Run user-written or model-generated SQL, restricted to a fixed set of views."""

import json
import uuid
from collections.abc import Iterator, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersift.session import create_isolated_session

_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}
# A valid plan may only read from inline rows and the query's own CTEs.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
    "UnionLoopRef",
}
# Plan nodes that run external programs or arbitrary Java methods.
_FORBIDDEN_NODES = {"ScriptTransformation", "CallMethodViaReflection", "TryReflect"}


class RejectedQuery(ValueError):
    """Raised when the SQL is not exactly one valid, read-only query over the allowed views."""


class ReadOnlyViews:
    """Expose tables as views in an isolated session, so queries can't access the caller's views or settings.

    Validation uses Spark's own parser and analyser, so keywords in comments and string literals have no effect.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self._checker = create_isolated_session(spark, _SETTINGS)
        self._runner = create_isolated_session(spark, _SETTINGS)
        for name, df in tables.items():
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in df.schema
            ]
            self._checker.sql("SELECT 1 WHERE false").select(
                null_columns
            ).createTempView(name)
            _transfer_to_session(df, self._runner).createTempView(name)

    def query(self, sql: str) -> DataFrame:
        """Validate `sql` with `check` and return its result as a lazy DataFrame."""
        self.check(sql)
        return self._runner.sql(sql)

    def allows(self, sql: str) -> bool:
        """Return whether `sql` passes `check`."""
        try:
            self.check(sql)
        except RejectedQuery:
            return False
        return True

    def check(self, sql: str) -> None:
        """Validate `sql` without executing it, and raise `RejectedQuery` if it is not allowed."""
        try:
            # DESCRIBE QUERY accepts only a single query, which rules out writes, SET statements and scripts.
            self._checker.sql(f"DESCRIBE QUERY {sql}")
            plan = json.loads(
                self._checker.sql(sql)._jdf.queryExecution().analyzed().toJSON()
            )
        except PySparkException as error:
            raise RejectedQuery(short_error_message(error)) from None
        if sql.count(";") > 1 and self._semicolons(sql) > 1:
            raise RejectedQuery("The query may end with one semicolon at most")
        # The checker session's views are empty stubs, so any data source in the plan is some other table.
        if forbidden_nodes := set(_find_forbidden_nodes(plan, is_plan=True)):
            raise RejectedQuery(
                f"The query reaches beyond the offered views: {', '.join(sorted(forbidden_nodes))}"
            )

    def _semicolons(self, sql: str) -> int:
        """Count the semicolons outside comments and string literals, using Spark's lexer."""
        jvm = self._checker._jvm
        stream = getattr(jvm, "org.antlr.v4.runtime.CharStreams").fromString(
            sql.upper()
        )
        tokens = getattr(jvm, "org.apache.spark.sql.catalyst.parser.SqlBaseLexer")(
            stream
        ).getAllTokens()
        return sum(token.getText() == ";" for token in tokens)


def short_error_message(error: Exception) -> str:
    """Return the first line of a Spark error message, without the plan or stack trace."""
    return str(error).strip().partition("\n")[0]


def _find_forbidden_nodes(tree: object, is_plan: bool) -> Iterator[str]:
    """Yield the forbidden node types in a JSON query plan. Subquery plans are nested under the key "plan"."""
    if isinstance(tree, list):
        for item in tree:
            yield from _find_forbidden_nodes(item, is_plan)
    elif isinstance(tree, dict):
        node_type = tree.get("class", "").rpartition(".")[2]
        if node_type in _FORBIDDEN_NODES or (
            is_plan
            and tree["num-children"] == 0
            and node_type not in _ALLOWED_LEAF_NODES
        ):
            yield node_type
        for key, value in tree.items():
            yield from _find_forbidden_nodes(value, is_plan=key == "plan")


def _transfer_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind `df` to another session through a short-lived global temp view, without evaluating it."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
