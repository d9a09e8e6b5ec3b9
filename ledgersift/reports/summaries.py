"""Summary counts, totals and table previews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, desc, explode, lit

from ledgersift.functions.numbers import money_sum
from ledgersift.operators.frames import row_counts, union_by_name


def source_summary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with raw counts of customers, merchants, accounts, transactions and flagged transactions."""
    row_count = count("*")
    counts = union_by_name(
        [
            sources["dim_customer"].agg(row_count.alias("customers")),
            sources["dim_merchant"].agg(row_count.alias("merchants")),
            sources["dim_account"].agg(row_count.alias("accounts")),
            sources["fact_transaction"].agg(
                row_count.alias("transactions"), count_if("is_flagged").alias("flagged")
            ),
        ]
    )
    return counts.agg(*(F.max(name).alias(name) for name in counts.columns))


def flag_reason_breakdown(txns: DataFrame) -> DataFrame:
    """Count flagged transactions by reason, most frequent first."""
    counts = (
        txns.filter("is_flagged")
        .groupBy("flag_reason")
        .agg(count("*").alias("txn_count"))
    )
    return counts.orderBy(desc("txn_count"), "flag_reason")


def volume_by_country(gold_accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate outgoing transaction volume by customer country, without currency conversion."""
    per_customer = gold_accounts.groupBy("customer_id").agg(
        count("*").alias("accounts"),
        F.sum("total_txn_count").alias("txn_count"),
        money_sum("total_amount").alias("total_amount"),
    )
    return (
        per_customer.join(customers.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(
            count("*").alias("customers"),
            F.sum("accounts").alias("accounts"),
            F.sum("txn_count").alias("txn_count"),
            money_sum("total_amount").alias("total_amount"),
        )
    )


def layer_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, plus a "total" row."""
    table_name = explode(array("table_name", lit("total"))).alias("table_name")
    return (
        row_counts(tables)
        .select(table_name, "row_count")
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )


def table_preview(
    df: DataFrame,
    limit: int,
    columns: Sequence[str] = ("*",),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return up to `limit` rows. Without `order_by`, the rows are arbitrary and no full scan is needed."""
    return (df.orderBy(*order_by) if order_by else df).select(*columns).limit(limit)
