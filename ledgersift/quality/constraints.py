"""Uniqueness, foreign key and domain checks. Each returns its violations instead of raising an error."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from ledgersift.functions.times import instant
from ledgersift.operators.frames import union_by_name
from ledgersift.sources import schemas

KNOWN_CURRENCIES = ("GBP", "USD", "EUR")
VALIDITY_COLUMNS = ("currency_ok", "time_ok", "is_valid")


class Rule(NamedTuple):
    """A named validation rule on one column. `broken` is true for rows that violate it."""

    column: str
    name: str
    broken: Column


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values in each of the string `columns`. Nulls are ignored."""
    return _value_counts(df, columns).filter(col("row_count") > 1)


def check_foreign_keys(
    child_df: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return orphaned foreign key values, given a one-column DataFrame of parent keys per `child_df` column.

    Values are aggregated before the join, so a hot key joins to its parent as a single row.
    """
    parent_keys_df = union_by_name(
        keys.toDF("key_value").withColumn("column_name", lit(name))
        for name, keys in parent_keys.items()
    )
    return _value_counts(child_df, list(parent_keys)).join(
        parent_keys_df, ["column_name", "key_value"], "left_anti"
    )


def orphans(
    customers: DataFrame, merchants: DataFrame, accounts: DataFrame, txns: DataFrame
) -> DataFrame:
    """Check the four foreign keys between the core tables of one layer."""
    account_ids = accounts.select("account_id")
    account_keys = {"from_account_id": account_ids, "to_account_id": account_ids}
    return union_by_name(
        [
            check_foreign_keys(
                accounts, {"customer_id": customers.select("customer_id")}
            ),
            check_foreign_keys(
                txns, {**account_keys, "merchant_id": merchants.select("merchant_id")}
            ),
        ]
    )


def declared_rules(table: str) -> list[Rule]:
    """Build the validation rules declared in a core table's schema. A null violates only "not_null"."""
    rules = []
    for name in schemas.COLUMNS[table]:
        value = col(name)
        if name not in schemas.OPTIONAL_COLUMNS[table]:
            rules.append(Rule(name, "not_null", value.isNull()))
        if name in schemas.MAX_LENGTHS:
            rules.append(
                Rule(name, "max_length", length(value) > schemas.MAX_LENGTHS[name])
            )
        if name in schemas.ALLOWED_VALUES:
            rules.append(
                Rule(name, "allowed_values", ~value.isin(*schemas.ALLOWED_VALUES[name]))
            )
        if name in schemas.POSITIVE_COLUMNS:
            rules.append(Rule(name, "positive", value <= 0))
    return rules


def check_domains(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that violate each rule in a single pass over `df`."""
    violation_counts = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule_name"),
            count_if(rule.broken).alias("violations"),
        )
        for rule in rules
    ]
    return df.agg(array(*violation_counts).alias("tallies")).select(inline("tallies"))


def validate_currency_time(
    txns: DataFrame,
    earliest: datetime,
    latest: datetime,
    currencies: Sequence[str] = KNOWN_CURRENCIES,
) -> DataFrame:
    """Add the `VALIDITY_COLUMNS` flags: currency is known, timestamp is in range (inclusive), and both hold."""
    currency_ok = col("currency").isin(*currencies).eqNullSafe(True)
    time_ok = (
        col("txn_timestamp")
        .between(instant(earliest), instant(latest))
        .eqNullSafe(True)
    )
    return txns.withColumns(
        dict(
            zip(
                VALIDITY_COLUMNS,
                (currency_ok, time_ok, currency_ok & time_ok),
                strict=True,
            )
        )
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = df.unpivot([], list(columns), "column_name", "key_value").filter(
        col("key_value").isNotNull()
    )
    return unpivoted_df.groupBy("column_name", "key_value").agg(
        count("*").alias("row_count")
    )
