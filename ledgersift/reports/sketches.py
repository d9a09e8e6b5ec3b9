"""Distinct customer counts and quantiles from sketches and histograms that support map-side aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    date_format,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    trunc,
)

from ledgersift.functions.numbers import floor_div
from ledgersift.layers.gold import has_merchant
from ledgersift.operators.frames import union_by_name, union_with_source
from ledgersift.operators.joins import semi_join
from ledgersift.operators.windows import with_preceding_sum
from ledgersift.sources.scratch import materialize

_BUCKETS_PER_LOG_UNIT = 100


def merchant_customer_sketches(
    txns: DataFrame, merchants: DataFrame, precision: int = 13
) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of customers per known merchant and month.

    At the default `precision`, a sketch takes at most a few kilobytes and has a relative error of about 1%.
    """
    monthly_sketches = (
        txns.filter(has_merchant())
        .groupBy("merchant_id", trunc("txn_date", "month").alias("month"))
        .agg(
            F.count("*").alias("txn_count"),
            hll_sketch_agg("from_customer_id", precision).alias("customers"),
        )
    )
    return semi_join(monthly_sketches, "merchant_id", merchants.select("merchant_id"))


def approx_merchant_customers(sketches: DataFrame) -> DataFrame:
    """Estimate each merchant's distinct customers per month and overall (period "all") from monthly sketches."""
    overall_sketches = sketches.groupBy("merchant_id").agg(
        lit("all").alias("period"),
        F.sum("txn_count").alias("txn_count"),
        hll_union_agg("customers").alias("customers"),
    )
    period_sketches = union_by_name(
        [
            sketches.withColumn("period", date_format("month", "yyyy-MM")),
            overall_sketches,
        ]
    )
    estimate = greatest(lit(1), least(hll_sketch_estimate("customers"), "txn_count"))
    return period_sketches.select(
        "merchant_id", "period", "txn_count", estimate.alias("approx_customers")
    )


def quantiles(
    metrics: Mapping[str, DataFrame], per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute exact quantiles for each single-column DataFrame from its value counts."""
    values = {
        name: df.toDF("value").selectExpr("double(value) AS value").dropna()
        for name, df in metrics.items()
    }
    histogram = materialize(
        union_with_source(values, "measure").groupBy("measure", "value").count()
    )
    bucket = floor(asinh("value") * _BUCKETS_PER_LOG_UNIT)
    count = col("count")
    ranked = with_preceding_sum(
        histogram, "below", count, keys=["measure"], block=bucket, order=["value"]
    )
    with_totals = ranked.join(
        histogram.groupBy("measure").agg(F.sum(count).alias("value_count")), "measure"
    )

    def contains_quantile(level: Column) -> Column:
        rank = greatest(floor_div(col("value_count") * level + 999, 1000), lit(1))
        return rank.between(col("below") + 1, col("below") + count)

    levels = explode(F.filter(lit(list(per_mille)), contains_quantile)).alias(
        "per_mille"
    )
    return with_totals.select(
        "measure", levels, "value_count", col("value").alias("threshold")
    )
