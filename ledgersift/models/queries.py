"""Named queries for the models. Each supervised model stores its scores and an evaluation metric."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersift.ledger import Ledger
from ledgersift.models import anomalies, classifier, customers, training, transactions
from ledgersift.operators.frames import literal_frame
from ledgersift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

TRAINING_CUTOFF, CUTOFF, HORIZON = (
    datetime(2024, month, 1, tzinfo=UTC) for month in (2, 3, 4)
)


def txn_flag_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train on historical flags and score transactions from `cutoff` onward for review."""
    ledger = Ledger.open(spark, folder)
    txns = ledger.reusable_transactions(*transactions.INPUT_COLUMNS)
    scores = training.score_transactions(txns, ledger.silver_account, cutoff)
    return _store_with_roc(
        Warehouse.at(spark, output), "txn_flag", scores, "is_flagged"
    )


def flag_reason_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train a model and predict the flag reason of flagged transactions, so cases can be routed to the right team."""
    ledger = Ledger.open(spark, folder)
    warehouse = Warehouse.at(spark, output)
    txns = ledger.reusable_transactions(*transactions.INPUT_COLUMNS)
    stored_df = warehouse.store(
        "flag_reason_scores",
        training.predict_flag_reasons(txns, ledger.silver_account, cutoff),
    )
    accuracy_df = classifier.accuracy_per_label(
        stored_df, "flag_reason", "predicted_reason"
    )
    logger.info(
        "Share of right predictions: %s",
        warehouse.store("flag_reason_quality", accuracy_df).collect(),
    )
    return stored_df


def customer_risk_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    training_cutoff: datetime = TRAINING_CUTOFF,
    cutoff: datetime = CUTOFF,
    until: datetime = HORIZON,
) -> DataFrame:
    """Train on one month's outcomes and predict which customers will have a flagged transaction in the next."""
    ledger = Ledger.open(spark, folder)
    txns = ledger.reusable_transactions(*customers.INPUT_COLUMNS)
    scores = training.score_customers(
        txns, ledger.silver_customer, training_cutoff, cutoff, until
    )
    return _store_with_roc(
        Warehouse.at(spark, output), "customer_risk", scores, "flagged_next_month"
    )


def account_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unsupervised anomaly scores from the distance between each account's features and the mean."""
    return anomalies.account_anomaly_scores(
        Ledger.open(spark, folder).gold_account_features
    )


def merchant_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how far each merchant's flagged count exceeds the count expected for its category."""
    return anomalies.merchant_anomaly_scores(
        Ledger.open(spark, folder).gold_merchant_risk
    )


def _store_with_roc(
    warehouse: Warehouse, model: str, scores: DataFrame, label_col: str
) -> DataFrame:
    stored_df = warehouse.store(f"{model}_scores", scores)
    auc = classifier.area_under_roc(stored_df, label_col)
    logger.info("Area under the ROC curve of the %s model: %.4f", model, auc)
    warehouse.table(f"{model}_quality").replace(
        literal_frame(warehouse.spark, [(auc,)], "area_under_roc double")
    )
    return stored_df
