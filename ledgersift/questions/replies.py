"""Flatten logged graph database responses to one row per string cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode, regexp_replace

from ledgersift.functions.documents import with_document
from ledgersift.operators.cleaning import dedup_by_key
from ledgersift.questions.routing import call_failed

_REPLY_SCHEMA = "struct<results: array<struct<columns: array<string>, data: array<struct<row: array<string>>>>>>"

# Spark's JSON reader reformats numbers (1.50 as 1.5, 12345678.9 as 1.23456789E7). To preserve the original text,
# each number outside a string is wrapped as {key: "digits"} before parsing and unwrapped afterwards.
_NUMBER_KEY = "number-6f1c0b1e9d4a4c57"
_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
_WRAPPED_NUMBER = rf'\{{"{_NUMBER_KEY}":"([^"]++)"\}}'


def flatten_graph_results(responses: DataFrame) -> DataFrame:
    """Flatten each successful response to one row per result, row and named column, with 0-based indices.

    Strings are decoded, numbers and booleans keep their original text, and arrays and objects become compact
    JSON. Short rows are padded with nulls, and cells beyond the named columns are ignored.
    """
    successful_df = dedup_by_key(responses.filter(~call_failed()), ["request_id"])
    parsed_df = with_document(
        successful_df, "reply", _wrap_numbers(col("response")), _REPLY_SCHEMA
    )
    cell_value = _unwrap_numbers(get("row", col("column_index")))
    keys = ["request_id", "result_index", "row_index"]
    return (
        parsed_df.select(
            "request_id", posexplode("reply.results").alias("result_index", "result")
        )
        .select(
            *keys[:2],
            "result.columns",
            posexplode("result.data.row").alias("row_index", "row"),
        )
        .select(
            *keys, "row", posexplode("columns").alias("column_index", "column_name")
        )
        .select(*keys, "column_index", "column_name", cell_value.alias("cell_value"))
    )


def _wrap_numbers(text: Column) -> Column:
    return regexp_replace(text, _NUMBER, f'$1{{"{_NUMBER_KEY}":"$2"}}')


def _unwrap_numbers(text: Column) -> Column:
    return regexp_replace(text, _WRAPPED_NUMBER, "$1")
