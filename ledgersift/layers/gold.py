"""Gold layer: behavioural features per customer, account, account pair and merchant.

Customer and account features use outgoing transactions. Only entities with transactions have a row,
and amounts are summed without currency conversion. Aggregation runs before each dimension join,
so a hot account or merchant key is combined map-side and joins as a single row.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from ledgersift.functions.numbers import (
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    money_mean,
    money_divide,
    money_sum,
    percentage,
)
from ledgersift.functions.times import DAY, as_utc, instant, start_of_day, utc_date
from ledgersift.operators.ids import with_packed_ids
from ledgersift.operators.rollups import aggregate_by_key

TABLES = (
    "gold_customer_features",
    "gold_account_features",
    "gold_transaction_pairs",
    "gold_merchant_risk",
)
PAIR_KEY = ("from_account_id", "to_account_id")

# Silver transaction columns required to build the gold tables.
INPUT_COLUMNS = (
    "from_account_id from_customer_id to_account_id merchant_id amount txn_timestamp txn_date hour_of_day"
    " is_flagged is_international"
).split()
_LOOKBACK_DAYS = {"24h": 1, "7d": 7, "30d": 30}


@dataclass(frozen=True)
class Lookback:
    """Lookback windows relative to the `as_of` timestamp.

    Windows start at midnight UTC, so a one-day window covers yesterday and today. With `exact`, they start
    a whole number of days before `as_of` itself. There is no upper bound: rows after `as_of` are included.
    """

    as_of: datetime
    exact: bool = False

    def within(self, days: int) -> Column:
        """Return a predicate for transactions in the last `days` days."""
        reference_time = self.as_of if self.exact else start_of_day(self.as_of)
        return col("txn_timestamp") > instant(as_utc(reference_time) - days * DAY)


def gold_customer_features(
    txns: DataFrame, customers: DataFrame, as_of: datetime, exact: bool = False
) -> DataFrame:
    """Compute spending features per customer, pre-aggregating by merchant to avoid a distinct count."""
    by_merchant = aggregate_by_customer_merchant(txns, Lookback(as_of, exact))
    features = by_merchant.groupBy("customer_id").agg(
        *customer_window_counts(),
        *customer_amount_stats(),
        *customer_merchant_diversity(),
        *customer_flag_rate(),
        *customer_behaviour(),
    )
    return features.join(
        customers.select("customer_id", "name", "country", "risk_score"), "customer_id"
    )


def aggregate_by_customer_merchant(txns: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute counts and exact sums per customer and merchant. Null merchants form one group per customer."""
    amounts = {"": col("amount"), "_30d": when(lookback.within(30), col("amount"))}
    return txns.groupBy(
        col("from_customer_id").alias("customer_id"), "merchant_id"
    ).agg(
        F.count("*").alias("txns"),
        *(
            count_if(lookback.within(days)).alias(f"txns_{suffix}")
            for suffix, days in _LOOKBACK_DAYS.items()
        ),
        *(F.sum(amount).alias(f"sum{suffix}") for suffix, amount in amounts.items()),
        *(
            F.sum(amount * amount).alias(f"squares{suffix}")
            for suffix, amount in amounts.items()
        ),
        F.max("amount").alias("largest"),
        F.min("amount").alias("smallest"),
        count_if("is_flagged").alias("flagged"),
        count_if("is_international").alias("international"),
        F.sum("hour_of_day").alias("hours"),
    )


def customer_window_counts() -> list[Column]:
    """Return aggregates for transaction counts, overall and for the 1, 7 and 30-day windows."""
    window_counts = (
        F.sum(f"txns_{suffix}").alias(f"txn_count_{suffix}")
        for suffix in _LOOKBACK_DAYS
    )
    return [F.sum("txns").alias("total_txn_count"), *window_counts]


def customer_amount_stats() -> list[Column]:
    """Return amount aggregates: overall and 30-day mean and standard deviation, plus overall max and min."""
    means, stddevs = [], []
    for suffix in ("", "_30d"):
        count, total, sum_squares = (
            F.sum(name + suffix) for name in ("txns", "sum", "squares")
        )
        mean = money_divide(total, count).cast(MONEY_TYPE)
        # Deviations from the rounded mean are exact in decimal, which avoids catastrophic cancellation in doubles.
        residual = total.cast(MONEY_SUM_TYPE) - (mean * count).cast(MONEY_SUM_TYPE)
        centred_squares = sum_squares - mean * (total.cast(MONEY_SUM_TYPE) + residual)
        sum_sq_deviations = centred_squares.cast("double") - try_divide(
            residual.cast("double") ** 2, count
        )
        means.append(mean.alias(f"avg_amount{suffix}"))
        stddevs.append(
            F.round(sqrt(try_divide(sum_sq_deviations, count - 1)), 2).alias(
                f"stddev_amount{suffix}"
            )
        )
    extremes = {"max_single_txn": F.max("largest"), "min_single_txn": F.min("smallest")}
    return [
        *means,
        *stddevs,
        *(amount.cast(MONEY_TYPE).alias(name) for name, amount in extremes.items()),
    ]


def customer_merchant_diversity() -> list[Column]:
    """Return aggregates for the exact distinct merchant count, overall and for the 7-day window."""
    merchants = {
        "total": col("merchant_id"),
        "7d": when(col("txns_7d") > 0, col("merchant_id")),
    }
    return [
        F.count(merchant).alias(f"unique_merchants_{suffix}")
        for suffix, merchant in merchants.items()
    ]


def customer_flag_rate() -> list[Column]:
    """Return aggregates for the count and percentage of flagged transactions."""
    flagged_count = F.sum("flagged")
    return [
        flagged_count.alias("flagged_count"),
        percentage(flagged_count, F.sum("txns")).alias("pct_flagged"),
    ]


def customer_behaviour() -> list[Column]:
    """Return aggregates for the international transaction count and arithmetic (not circular) mean hour."""
    return [
        F.sum("international").alias("international_txn_count"),
        F.round(F.sum("hours") / F.sum("txns"), 1).alias("avg_txn_hour"),
    ]


def gold_account_features(
    txns: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute activity features per sending account, rolling up daily aggregates to scan `txns` only once.

    Transactions whose sender is not in `accounts` are excluded.
    """
    daily_volume = account_daily_volume(
        txns,
        F.min("txn_timestamp").alias("day_first"),
        F.max("txn_timestamp").alias("day_last"),
        count_if(is_night()).alias("night_count"),
    )
    totals = daily_volume.groupBy("account_id").agg(
        *account_totals(), account_night_share(), *account_daily_stats()
    )
    daily_cols = ["avg_daily_volume", "max_daily_volume"]
    features = add_account_velocity(add_account_dormancy(totals, as_of))
    attributes = accounts.select(
        "account_id", "customer_id", "account_type", "currency", "balance", "status"
    )
    return features.select(*features.drop(*daily_cols).columns, *daily_cols).join(
        attributes, "account_id"
    )


def account_daily_volume(txns: DataFrame, *extra: Column) -> DataFrame:
    """Compute transaction count and total amount per sending account and date, plus any `extra` aggregates."""
    return txns.groupBy(col("from_account_id").alias("account_id"), "txn_date").agg(
        F.count("*").alias("daily_txn_count"),
        money_sum("amount").alias("daily_amount"),
        *extra,
    )


def is_night(start: int = 22, end: int = 6) -> Column:
    """Return a predicate for overnight hours from `start` (inclusive) to `end` (exclusive)."""
    return ~col("hour_of_day").between(end, start - 1)


def account_totals() -> list[Column]:
    """Return aggregates over daily rows: transaction count, total and mean amount, and last and first timestamp."""
    count = F.sum("daily_txn_count")
    amount = money_sum("daily_amount")
    return [
        count.alias("total_txn_count"),
        amount.alias("total_amount"),
        money_divide(amount, count).cast(MONEY_TYPE).alias("avg_txn_amount"),
        F.max("day_last").alias("last_txn_at"),
        F.min("day_first").alias("first_txn_at"),
    ]


def account_night_share() -> Column:
    """Return an aggregate over daily rows for the percentage of transactions made at night."""
    return percentage(F.sum("night_count"), F.sum("daily_txn_count")).alias(
        "night_txn_pct"
    )


def account_daily_stats() -> list[Column]:
    """Return aggregates for the mean and maximum daily volume over an account's active days."""
    return [
        money_divide(F.sum("daily_amount"), F.count("*"))
        .cast(MONEY_SUM_TYPE)
        .alias("avg_daily_volume"),
        F.max("daily_amount").alias("max_daily_volume"),
    ]


def add_account_dormancy(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Add the calendar days since the last transaction and between the first and last transactions."""
    first_day = utc_date("first_txn_at")
    last_day = utc_date("last_txn_at")
    return totals.withColumns(
        {
            "dormancy_days": datediff(lit(as_utc(as_of).date()), last_day),
            "active_span_days": datediff(last_day, first_day),
        }
    )


def add_account_velocity(totals: DataFrame) -> DataFrame:
    """Add the average amount sent per day over the active span, using a minimum span of one day."""
    days = greatest("active_span_days", lit(1))
    return totals.withColumn(
        "balance_velocity",
        money_divide(col("total_amount"), days).cast("decimal(27,2)"),
    )


def gold_transaction_pairs(txns: DataFrame) -> DataFrame:
    """Aggregate transactions per ordered account pair, including self-transfers and unknown recipients."""
    return (
        txns.filter(has_recipient())
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("txn_count"),
            money_sum("amount").alias("total_amount"),
            money_mean("amount").alias("avg_amount"),
            F.min("amount").cast(MONEY_TYPE).alias("min_amount"),
            F.max("amount").cast(MONEY_TYPE).alias("max_amount"),
            F.min("txn_timestamp").alias("first_txn"),
            F.max("txn_timestamp").alias("last_txn"),
            bool_or("is_flagged").cast("int").alias("has_flagged_txn"),
        )
    )


def gold_merchant_risk(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute flag rate, distinct customer count and volume per merchant, excluding unknown merchants."""
    txn_count = F.count("*")
    flagged_count = count_if("is_flagged")
    metrics = (
        txns.filter(has_merchant())
        .groupBy("merchant_id")
        .agg(
            txn_count.alias("total_txns"),
            flagged_count.alias("flagged_txns"),
            percentage(flagged_count, txn_count).alias("flag_rate"),
            count_distinct("from_customer_id").alias("unique_customers"),
            money_mean("amount").alias("avg_txn_amount"),
            _rounded_stddev(col("amount")).alias("stddev_txn_amount"),
            F.max("amount").cast(MONEY_TYPE).alias("max_txn_amount"),
            money_sum("amount").alias("total_volume"),
        )
    )
    return metrics.join(
        merchants.select("merchant_id", "name", "category", "country", "risk_tier"),
        "merchant_id",
    )


def build_gold_tables(
    txns: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    as_of: datetime,
) -> dict[str, DataFrame]:
    """Build all four gold tables from the silver tables, keyed by table name."""
    return {
        name: build_gold_table(name, txns, customers, accounts, merchants, as_of)
        for name in TABLES
    }


def build_gold_table(
    name: str,
    txns: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one of `TABLES` from the silver tables. Materialize `txns` first, as it is scanned several times."""
    builders = (
        lambda: aggregate_by_key(
            partial(gold_customer_features, as_of=as_of),
            "from_customer_id",
            txns,
            customers,
        ),
        lambda: aggregate_by_key(
            partial(gold_account_features, as_of=as_of),
            "from_account_id",
            txns,
            accounts,
        ),
        lambda: with_packed_ids(gold_transaction_pairs, txns.filter(has_recipient())),
        lambda: aggregate_by_key(gold_merchant_risk, "merchant_id", txns, merchants),
    )
    return builders[TABLES.index(name)]()


def has_recipient() -> Column:
    """Return a predicate for transactions of any type with a recipient account ID."""
    return col("to_account_id").isNotNull()


def has_merchant() -> Column:
    """Return a predicate for transactions of any type with a merchant ID."""
    return col("merchant_id").isNotNull()


def is_at_or_before(cutoff: datetime) -> Column:
    """Return a predicate for transactions at or before `cutoff`."""
    return col("txn_timestamp") <= instant(cutoff)


def _rounded_stddev(amount: Column) -> Column:
    return F.round(stddev_samp(amount), 2)
