"""Combine six detectors into one alert list and evaluate them against the investigators' labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    try_divide,
)

from ledgersift.detectors import accounts, bursts
from ledgersift.graph import cycles, patterns
from ledgersift.ledger import Ledger
from ledgersift.operators.frames import union_by_name

# Pattern names match the values that investigators record in `flag_reason`.
FRAUD_PATTERNS = (
    "circular_ring",
    "velocity_spike",
    "structuring",
    "new_account_exploitation",
    "high_velocity_pair",
    "cross_border_anomaly",
)


def has_fraud_label() -> Column:
    """Return a predicate for transactions that an investigator flagged as one of the `FRAUD_PATTERNS`."""
    return col("is_flagged") & col("flag_reason").isin(*FRAUD_PATTERNS)


def account_alerts(ledger: Ledger) -> DataFrame:
    """Return one row per account and matched pattern, with the account's owner and pattern count.

    None of the detectors use the labels.
    """
    matches = union_by_name(
        matched_accounts.toDF("account_id").withColumn("pattern", lit(pattern))
        for pattern, matched_accounts in _run_detectors(ledger).items()
    )
    account_patterns = matches.groupBy("account_id").agg(
        collect_set("pattern").alias("patterns")
    )
    return account_patterns.join(ledger.account_owners, "account_id").select(
        "account_id",
        explode("patterns").alias("pattern"),
        "customer_id",
        "risk_score",
        size("patterns").cast("long").alias("pattern_count"),
    )


def evaluate_detectors(alerts: DataFrame, txns: DataFrame) -> DataFrame:
    """Compute precision and recall per pattern, using the senders of labelled transactions as ground truth."""
    labels = txns.filter(has_fraud_label()).selectExpr(
        "from_account_id AS account_id", "flag_reason AS pattern"
    )
    outcomes = (
        union_by_name(
            [
                alerts.withColumn("alerted", lit(True)),
                labels.withColumn("labelled", lit(True)),
            ]
        )
        .groupBy("pattern", "account_id")
        .agg(F.max("alerted").alias("alerted"), F.max("labelled").alias("labelled"))
    )
    all_patterns = txns.sparkSession.range(1).select(
        explode(lit(list(FRAUD_PATTERNS))).alias("pattern")
    )
    alerted = count("alerted")
    labelled = count("labelled")
    true_positives = count(col("alerted") & col("labelled"))
    return (
        union_by_name([outcomes, all_patterns])
        .groupBy("pattern")
        .agg(
            true_positives.alias("true_positives"),
            (alerted - true_positives).alias("false_positives"),
            (labelled - true_positives).alias("false_negatives"),
            try_divide(true_positives, alerted).alias("precision_rate"),
            try_divide(true_positives, labelled).alias("recall_rate"),
        )
    )


def _run_detectors(ledger: Ledger) -> dict[str, DataFrame]:
    """Map each pattern to a single-column DataFrame of matching account ids, which may contain duplicates."""
    edges = ledger.reusable_edges()
    large_txns = ledger.posted(col("amount") >= accounts.NEW_ACCOUNT_AMOUNT_THRESHOLD)
    large_payments = ledger.transactions(accounts.is_large_payment())
    return {
        "circular_ring": cycles.find_cycles(edges, [3, 4, 5]).select(
            explode("accounts")
        ),
        "velocity_spike": bursts.velocity_spikes(
            ledger.posted(), superset=ledger.unchecked()
        ).select("account_id"),
        "structuring": bursts.structuring(
            ledger.posted(bursts.STRUCTURING.applies())
        ).select("account_id"),
        "new_account_exploitation": accounts.new_account_abuse(
            large_txns, ledger.silver_account
        ).select("account_id"),
        "high_velocity_pair": patterns.high_velocity_pairs(edges, limit=None).select(
            "from_account"
        ),
        "cross_border_anomaly": accounts.detect_high_risk_corridor(
            large_payments
        ).select("from_account_id"),
    }
