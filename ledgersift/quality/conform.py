"""Conform loosely typed input data to the declared schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    lit,
    regexp_replace,
    replace,
    size,
    when,
)

from ledgersift.functions.documents import boolean_value, string_value, with_object
from ledgersift.functions.times import instant
from ledgersift.quality.constraints import declared_rules
from ledgersift.sources import schemas
from ledgersift.sources.warehouse import Warehouse

_PLAIN_DECIMAL = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"
# Patterns that match ISO 8601 timestamps in extended or basic format, and capture their components.
_EXTENDED_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?"
_ZONED_ISO_TIME = (
    rf"\A({_EXTENDED_TIME}|\d{{8}}T\d{{4}}(\d\d([.,]\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)\z"
)
_TIME_PARTS = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?"


def conform_columns(df: DataFrame, table: str, loaded_at: datetime) -> DataFrame:
    """Select and cast the columns of `df` to match the schema of `table` exactly.

    Missing columns get their default values. Values that can't be cast become null.
    """

    def resolve_column(name: str) -> Column:
        if name in df.columns:
            return col(name)
        return (
            instant(loaded_at)
            if name in schemas.DEFAULTS_TO_NOW
            else lit(schemas.DEFAULTS.get(name))
        )

    return df.select(
        *(
            resolve_column(name).try_cast(dtype).alias(name)
            for name, dtype in schemas.COLUMNS[table].items()
        )
    )


def ingest_delivery(
    df: DataFrame, table: str, loaded_at: datetime, warehouse: Warehouse, name: str
) -> DataFrame:
    """Conform and validate a batch of `table`, and write it to `admitted_<name>` in a single pass.

    Returns the written rows, partitioned by `outcome`: "accepted", or "quarantined" with the violated
    constraints listed in `broken_rules`. Uniqueness and referential integrity are not checked.
    """
    violations = (
        when(rule.broken, f"{rule.column}.{rule.name}")
        for rule in declared_rules(table)
    )
    validated = conform_columns(df, table, loaded_at).withColumn(
        "broken_rules", array_compact(array(*violations))
    )
    outcome = when(size("broken_rules") == 0, "accepted").otherwise("quarantined")
    return warehouse.store(
        f"admitted_{name}",
        validated.withColumn("outcome", outcome),
        partition_by="outcome",
    )


def conform_messages(messages: DataFrame, table: str = "fact_transaction") -> DataFrame:
    """Parse each JSON `payload` into the columns of `table`, and add a `status`. Supports streaming DataFrames.

    Missing keys get their default values; explicit nulls and invalid values become null. The
    status is "malformed" if the payload is not a JSON object, "incomplete" if a required column is
    null, and "ok" otherwise.
    """
    columns = schemas.COLUMNS[table]
    parsed = with_object(messages, "_fields", col("payload"), columns)
    typed = parsed.withColumns(
        {
            name: _extract_field(col("_fields"), name, dtype)
            for name, dtype in columns.items()
        }
    )
    null_checks = [
        col(name).isNull()
        for name in columns
        if name not in schemas.OPTIONAL_COLUMNS[table]
    ]
    status = (
        when(col("_fields").isNull(), "malformed")
        .when(greatest(*null_checks), "incomplete")
        .otherwise("ok")
    )
    return typed.select(*messages.columns, status.alias("status"), *columns)


def _extract_field(fields: Column, name: str, dtype: str) -> Column:
    is_missing = fields.isNotNull() & fields[name].isNull()
    return when(is_missing, lit(schemas.DEFAULTS.get(name)).cast(dtype)).otherwise(
        _cast_variant(fields[name], dtype)
    )


def _cast_variant(variant: Column, dtype: str) -> Column:
    text = string_value(variant)
    if dtype == "string":
        return text
    if dtype == "timestamp":
        extended_iso = replace(
            regexp_replace(text, _TIME_PARTS, "$1-$2-$3T$4:$5:"), lit(","), lit(".")
        )
        with_seconds = regexp_replace(extended_iso, r":(?!\d)", ":00")
        return when(text.rlike(_ZONED_ISO_TIME), with_seconds.try_cast(dtype))
    if dtype == "boolean":
        return boolean_value(variant)
    is_number = text.isNull() & boolean_value(variant).isNull()
    return when(is_number | text.rlike(_PLAIN_DECIMAL), variant.try_cast(dtype))
