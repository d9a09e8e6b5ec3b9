"""Anomaly scores for accounts and merchants relative to their peers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_samp,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
)

from ledgersift.operators.joins import lookup
from ledgersift.sources.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_RANK_TOLERANCE = 1e-11


def account_anomaly_scores(
    gold_accounts: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score accounts by squared Mahalanobis distance over velocity, volume, dormancy and night transaction share."""
    features = {
        "velocity": log1p("balance_velocity"),
        "volume": log1p("avg_daily_volume"),
        "dormancy": log1p(greatest("dormancy_days", lit(0))),
        "night": col("night_txn_pct"),
    }
    features_df = materialize(
        gold_accounts.withColumns(features).select("account_id", *features)
    )
    scored_df = features_df.select(
        "account_id",
        squared_mahalanobis(features_df, list(features)).alias("anomaly_score"),
    )
    return scored_df.withColumn("is_anomaly", col("anomaly_score") > threshold)


def squared_mahalanobis(df: DataFrame, columns: list[str]) -> Column:
    """Compute the mean and sample covariance of `columns` in one pass and return the squared distance expression.

    Zero-variance components are dropped, which is equivalent to using the pseudo-inverse.
    """
    means, has_variance, covariance = df.agg(
        array(*map(avg, columns)),
        array(*(F.min(name) < F.max(name) for name in columns)),
        array(
            *(
                array(*(covar_samp(row, column) for column in columns))
                for row in columns
            )
        ),
    ).first()
    varying_indices = [index for index in range(len(columns)) if has_variance[index]]
    distance = lit(0.0)
    if not varying_indices:
        return distance
    covariance = np.array(covariance)[np.ix_(varying_indices, varying_indices)]
    stddevs = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    centered = [col(columns[index]) - means[index] for index in varying_indices]
    for eigenvalue, eigenvector in zip(eigenvalues, eigenvectors.T, strict=True):
        if eigenvalue > _RANK_TOLERANCE * eigenvalues[-1]:
            weights = (eigenvector / stddevs / np.sqrt(eigenvalue)).tolist()
            distance += (
                sum(
                    value * weight
                    for value, weight in zip(centered, weights, strict=True)
                )
                ** 2
            )
    return distance


def merchant_anomaly_scores(gold_merchants: DataFrame) -> DataFrame:
    """Compute the binomial z-score of each merchant's flagged count against its category's flag rate.

    A high flag rate scores lower when it is based on few transactions. The score is null for
    categories in which no transactions, or all transactions, are flagged.
    """
    merchants = materialize(
        gold_merchants.select("merchant_id", "category", "total_txns", "flagged_txns")
    )
    categories = merchants.groupBy("category").agg(
        F.sum("total_txns").alias("all"), F.sum("flagged_txns").alias("bad")
    )
    decimal_counts = (
        col(name).cast("decimal(18)")
        for name in ("total_txns", "flagged_txns", "all", "bad")
    )
    count, flagged, peer_count, peer_flagged = decimal_counts
    scaled_excess = (flagged * peer_count - count * peer_flagged).cast("double")
    scaled_expected = (count * peer_flagged).cast("double")
    return lookup(merchants, categories, "category", spread_by="merchant_id").select(
        *merchants.columns,
        (scaled_expected / peer_count).alias("expected_flagged"),
        try_divide(
            scaled_excess, sqrt(scaled_expected * (peer_count - peer_flagged))
        ).alias("anomaly_score"),
    )
