"""Model training and scoring with a time-based train/test split."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersift.detectors.alerts import has_fraud_label
from ledgersift.functions.times import instant
from ledgersift.models import customers as customer_features
from ledgersift.models.classifier import Classifier
from ledgersift.models.transactions import feature_columns, build_transaction_features
from ledgersift.sources.scratch import materialize


def score_transactions(
    txns: DataFrame, accounts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train an `is_flagged` classifier on transactions before `cutoff` and score the rest from 0 to 1."""
    train_df, test_df = _split_by_cutoff(
        build_transaction_features(txns, accounts), cutoff
    )
    model = Classifier.fit(train_df, list(feature_columns()), "is_flagged")
    return model.probability_of(test_df, True, "score").select(
        "txn_id", "is_flagged", "score"
    )


def predict_flag_reasons(
    txns: DataFrame, accounts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on fraud-labeled transactions before `cutoff` and predict `flag_reason` for those from `cutoff` onward."""
    train_df, test_df = _split_by_cutoff(
        build_transaction_features(txns, accounts).filter(has_fraud_label()), cutoff
    )
    model = Classifier.fit(train_df, list(feature_columns()), "flag_reason")
    predictions = model.most_likely(test_df, "predicted_reason")
    return predictions.select(
        "txn_id", "flag_reason", col("predicted_reason").cast("string")
    )


def score_customers(
    txns: DataFrame,
    customers: DataFrame,
    training_cutoff: datetime,
    cutoff: datetime,
    until: datetime,
) -> DataFrame:
    """Train on flags between the two cutoffs and score each customer's risk of a flag from `cutoff` to `until`."""
    train_df = customer_features.build_customer_examples(
        txns, customers, training_cutoff, cutoff
    )
    model = Classifier.fit(train_df, customer_features.FEATURES, "flagged_next_month")
    test_df = customer_features.build_customer_examples(txns, customers, cutoff, until)
    return model.probability_of(test_df, True, "score").select(
        "customer_id", "flagged_next_month", "score"
    )


def _split_by_cutoff(
    features_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    materialized_df = materialize(features_df)
    is_before_cutoff = col("txn_timestamp") < instant(cutoff)
    return materialized_df.filter(is_before_cutoff), materialized_df.filter(
        ~is_before_cutoff
    )
