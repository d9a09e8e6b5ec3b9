"""Parse logged chat responses and build request payloads for a caller to send."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    get_json_object,
    inline,
    lit,
    lower,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from ledgersift.functions.documents import string_value, with_document, with_object
from ledgersift.operators.cleaning import dedup_by_key

ROUTES = ("sql", "cypher")
INSTRUCTIONS = "Reply with target, query and explanation as JSON."

_ANSWER_FIELDS = ("target", "query", "explanation")


def call_failed() -> Column:
    """Return a condition that is true if a logged call timed out or returned an HTTP error status."""
    return col("http_status").isNull() | (col("http_status") >= 400)


def parse_routed_responses(log_df: DataFrame) -> DataFrame:
    """Return one row per request: its question, the model's target, query and explanation, the route, and any error.

    On error, the answer columns are null. Otherwise, missing fields default to an empty string, and a
    target that is not in `ROUTES` (case-insensitive) gets the route "unknown".
    """
    first_choice = try_parse_json(get("_envelope.choices", 0))
    # Choices are read as strings, so a string containing JSON would otherwise be mistaken for an object.
    is_object = get_json_object("response", "$.choices[0].message").isNotNull()
    content = when(
        is_object,
        string_value(try_variant_get(first_choice, "$.message.content", "variant")),
    )
    error = (
        when(call_failed(), "http_error")
        .when(col("_content").isNull(), "no_content")
        .when(col("_answer").isNull(), "bad_content")
    )
    parsed_df = (
        dedup_by_key(log_df, ["request_id"])
        .transform(
            with_document,
            "_envelope",
            col("response"),
            "struct<choices: array<string>>",
        )
        .withColumn("_content", content)
        .transform(with_object, "_answer", col("_content"), _ANSWER_FIELDS)
        .withColumn("error", error)
    )
    answer_fields = {
        name: coalesce(string_value(col("_answer")[name]), lit(""))
        for name in _ANSWER_FIELDS
    }
    target = lower(answer_fields["target"])
    answer_fields["route"] = when(target.isin(*ROUTES), target).otherwise("unknown")
    answer_columns = [
        when(col("error").isNull(), value).alias(name)
        for name, value in answer_fields.items()
    ]
    return parsed_df.select("request_id", "question", *answer_columns, "error")


def build_request_payloads(
    routed_df: DataFrame,
    instructions: str = INSTRUCTIONS,
    temperature: float = 0.1,
    max_tokens: int = 1000,
) -> DataFrame:
    """Build the JSON body of a chat request for each question, and of a graph request for each graph query."""

    def build_message(role: str, content: Column) -> Column:
        return struct(lit(role).alias("role"), content.alias("content"))

    def build_request(kind: str, input_text: Column, body: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            input_text.alias("input_text"),
            to_json(body).alias("payload"),
        )

    question = col("question")
    statement = when(col("route") == "cypher", col("query"))
    chat_body = struct(
        array(
            build_message("system", lit(instructions)), build_message("user", question)
        ).alias("messages"),
        lit(temperature).alias("temperature"),
        lit(max_tokens).alias("max_tokens"),
        struct(lit("json_object").alias("type")).alias("response_format"),
    )
    graph_body = struct(array(struct(statement.alias("statement"))).alias("statements"))
    requests = inline(
        array(
            build_request("chat", question, chat_body),
            build_request("graph", statement, graph_body),
        )
    )
    return routed_df.select("request_id", requests).filter(
        col("input_text").isNotNull()
    )
