"""Detect spikes in a merchant's rate of flagged transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, lag, struct, trunc

from ledgersift.layers.gold import has_merchant
from ledgersift.operators.joins import semi_join


def detect_merchant_rate_spikes(
    txns: DataFrame, merchants: DataFrame, period: str = "week", factor: int = 2
) -> DataFrame:
    """Find periods where a merchant's flag rate is positive and at least `factor` times its previous active period's.

    `period` is "week" (starting Monday), "month", "quarter" or "year", and determines the two date column names.
    """
    start_col = f"{period}_start"
    totals = (
        txns.filter(has_merchant())
        .groupBy("merchant_id", trunc("txn_date", period).alias(start_col))
        .agg(
            count("*").alias("total_txns"), count_if("is_flagged").alias("flagged_txns")
        )
        .withColumn("flag_rate", col("flagged_txns") / col("total_txns") * 100)
    )
    metrics = struct(start_col, "total_txns", "flagged_txns", "flag_rate")
    with_previous = totals.withColumn(
        "previous",
        lag(metrics).over(Window.partitionBy("merchant_id").orderBy(start_col)),
    )
    is_spike = _decimal_product(
        "flagged_txns", "previous.total_txns"
    ) >= factor * _decimal_product("previous.flagged_txns", "total_txns")
    alerts = with_previous.filter((col("flagged_txns") > 0) & is_spike).select(
        *totals.columns,
        *(
            col(f"previous.{name}").alias(f"previous_{name}")
            for name in (start_col, "flag_rate")
        ),
    )
    return semi_join(alerts, "merchant_id", merchants.select("merchant_id"))


def _decimal_product(left_col: str, right_col: str) -> Column:
    """Multiply two counts as decimals to avoid overflow. Used to compare rates exactly by cross-multiplication."""
    return col(left_col).cast("decimal(15)") * col(right_col).cast("decimal(15)")
