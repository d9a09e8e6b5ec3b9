"""Strict JSON parsing.

By default, `from_json` accepts single quotes, ignores content after the first value, and coerces
values of any type to strings. These helpers keep such malformed messages from being treated as valid.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    size,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_document(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Add column `name` with `text` parsed as `schema`, or null unless it is exactly one JSON value of that type.

    The text is wrapped in an envelope whose last key is the text's hash. The parser finds this sentinel
    in the expected position only if the text is complete and has no trailing content.
    """
    sentinel = col("_seal")
    envelope = concat(lit('{"body":['), "_text", lit('],"'), sentinel, lit('":[]}'))
    entries = map_entries(
        from_json(envelope, f"map<string, array<{schema}>>", _STRICT_JSON_OPTIONS)
    )
    prepared = df.withColumn("_text", text).withColumn(
        "_seal", xxhash64("_text").cast("string")
    )
    # Spark inlines projections into downstream filters, but not generators, so explode keeps this to one parse.
    parsed = prepared.withColumn("_entries", explode(array(entries)))
    values = get("_entries", 0)["value"]
    is_valid = (get("_entries", 1)["key"] == sentinel) & (size(values) == 1)
    return parsed.withColumn(name, when(is_valid, get(values, 0))).drop(
        "_text", "_seal", "_entries"
    )


def with_object(
    df: DataFrame, name: str, text: Column, keys: Iterable[str]
) -> DataFrame:
    """Add a struct column with the `keys` of the JSON object in `text` as variants, or null if it is not an object.

    A missing key yields a SQL null, whereas an explicit JSON null yields a variant null.
    """
    return with_document(
        df, name, text, "struct<" + ", ".join(f"`{key}`: variant" for key in keys) + ">"
    )


def string_value(variant: Column) -> Column:
    """Return the decoded JSON string, or null for other types. Only JSON strings can be cast to binary."""
    return variant.try_cast("binary").cast("string")


def boolean_value(variant: Column) -> Column:
    """Return the value of a JSON boolean, or null for other types."""
    is_boolean = string_value(variant).isNull() & variant.cast("string").isin(
        "true", "false"
    )
    return when(is_boolean, variant.try_cast("boolean"))
