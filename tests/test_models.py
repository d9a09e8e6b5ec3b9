from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgersift import statements
from ledgersift.functions.times import instant
from ledgersift.ledger import Ledger
from ledgersift.models import anomalies, queries, training, transactions
from ledgersift.models.classifier import Classifier
from ledgersift.operators.frames import literal_frame
from ledgersift.reports import queries as reports
from ledgersift.sources.scratch import materialize_counted
from ledgersift.sources.warehouse import Warehouse
from tests.bank import NOON, at, make_ledger, txn
from tests.support import duck, collect_as_map, tuples, values


def brute_force_area_under_roc(labels_and_scores):
    labels, scores = map(np.array, zip(*labels_and_scores, strict=True))
    return float(
        np.mean(
            [
                (np.sign(score - scores[~labels]).mean() + 1) / 2
                for score in scores[labels]
            ]
        )
    )


def brute_force_mahalanobis(points):
    centred = points - points.mean(axis=0)
    return np.einsum(
        "ij,jk,ik->i", centred, np.linalg.pinv(np.cov(points.T), 1e-12), centred
    )


def test_transaction_model_meets_auc_threshold_on_holdout(spark, medium, tmp_path):
    auc = brute_force_area_under_roc(
        tuples(
            queries.txn_flag_model(spark, medium, str(tmp_path)), "is_flagged", "score"
        )
    )
    assert auc > 0.93
    assert values(
        Warehouse(spark, str(tmp_path)).read("txn_flag_quality"), "area_under_roc"
    ) == [pytest.approx(auc)]


def test_transaction_scores_are_independent_of_holdout_labels_future_rows_and_partitioning(
    spark, small
):
    ledger = Ledger.open(spark, small)
    txns = ledger.reusable_transactions(*transactions.INPUT_COLUMNS)
    txn_time = col("txn_timestamp")
    modified_txns = txns.filter(txn_time < instant(at("03-15 12:00"))).repartition(5)
    modified_txns = modified_txns.withColumn(
        "is_flagged", col("is_flagged") != (txn_time >= instant(queries.CUTOFF))
    )
    before, after = (
        collect_as_map(
            training.score_transactions(df, ledger.silver_account, queries.CUTOFF),
            "txn_id",
            "score",
        )
        for df in (txns, modified_txns)
    )
    assert len(after) > 1000
    assert after == pytest.approx(
        {txn_id: before[txn_id] for txn_id in after}, abs=1e-6
    )


def test_sender_history_is_unchanged_by_sub_hour_time_buckets(spark, monkeypatch):
    monkeypatch.setattr(transactions, "time_per_task", lambda _: timedelta(minutes=7))
    ledger = make_ledger(
        spark,
        [txn("a", when=NOON + timedelta(minutes=n)) for n in (-30, 1, 1, 20, 59, 61)],
    )
    assert values(
        transactions.with_sender_history(ledger.sent(), ledger.silver_account),
        "just_now",
    ) == [1, 3, 3, 4, 5, 5]


def test_flag_reason_model_meets_accuracy_threshold_on_holdout(spark, small):
    predictions = tuples(
        queries.flag_reason_model(spark, small), "flag_reason", "predicted_reason"
    )
    assert (
        sum(label == prediction for label, prediction in predictions)
        > 0.8 * len(predictions)
        > 40
    )


def test_customer_model_meets_auc_threshold_on_next_month_flags(spark, medium):
    labels_and_scores = tuples(
        queries.customer_risk_model(spark, medium), "flagged_next_month", "score"
    )
    assert brute_force_area_under_roc(labels_and_scores) > 0.68


def test_classifier_handles_missing_classes_and_unseen_values(spark):
    train_df = literal_frame(
        spark,
        [("a", 1.0, True), ("b", None, False)] * 5,
        "kind string, size double, hit boolean",
    )
    test_df = literal_frame(
        spark, [("a", 1.0), ("new", 2.0), (None, None)], "kind string, size double"
    )

    # Count rows with an Observation first to reproduce the session state left by the graph jobs.
    train_df, _ = materialize_counted(train_df)

    def fit_and_score(df):
        return values(
            Classifier.fit(df, ["kind", "size"], "hit").probability_of(
                test_df, True, "p"
            ),
            "p",
        )

    assert all(0 < score < 1 for score in fit_and_score(train_df))
    assert fit_and_score(train_df.filter("hit")) == [1.0] * 3
    assert fit_and_score(train_df.limit(0)) == [0.0] * 3


def test_account_anomaly_scores_match_numpy(spark, small):
    features = "ln(1 + balance_velocity), ln(1 + avg_daily_volume), ln(1 + greatest(dormancy_days, 0)), night_txn_pct"
    sql = statements.expand(f"SELECT account_id, {features} FROM gold_account_features")
    rows = sorted(duck(small).sql(sql).fetchall())
    expected = brute_force_mahalanobis(np.array([row[1:] for row in rows]))
    _, scores, anomaly_flags = zip(
        *tuples(queries.account_anomaly_scores(spark, small)), strict=True
    )
    assert scores == pytest.approx(expected)
    assert list(anomaly_flags) == list(expected > 18.47)


@pytest.mark.parametrize("count", [0, 1, 2, 30])
def test_mahalanobis_handles_singular_covariance(spark, count):
    points = spark.range(count).selectExpr(
        "sqrt(id) AS a", "3 * sqrt(id) + 1 AS b", "0.1D AS c", "sin(id) AS d"
    )
    rows = tuples(
        points.withColumn("score", anomalies.squared_mahalanobis(points, list("abcd")))
    )
    expected = (
        brute_force_mahalanobis(np.array(rows)[:, :4]) if count > 1 else [0.0] * count
    )
    assert [row[4] for row in rows] == pytest.approx(expected)


def test_approx_distinct_customer_counts_are_within_tolerance(spark, small):
    exact_sql = """
        SELECT merchant_id, coalesce(month, 'all'), count(*), count(DISTINCT from_customer_id)
        FROM (SELECT *, strftime(txn_date, '%Y-%m') AS month FROM silver_transaction)
        JOIN silver_merchant USING (merchant_id) GROUP BY merchant_id, ROLLUP (month)
    """
    rows = sorted(duck(small).sql(statements.expand(exact_sql)).fetchall())
    expected = [
        (*key, pytest.approx(customer_count, rel=0.04)) for *key, customer_count in rows
    ]
    assert tuples(reports.approx_merchant_customers(spark, small)) == expected


def test_calibrated_thresholds_are_within_rank_error_tolerance(spark, small):
    measures = {
        "txn_amount": "SELECT amount::DOUBLE FROM silver_transaction",
        "daily_txn_count": "SELECT daily_txn_count FROM account_daily_volume",
        "pair_txn_count": "SELECT txn_count FROM gold_transaction_pairs",
        "merchant_flag_rate": "SELECT flag_rate FROM gold_merchant_risk",
    }
    exact = {
        name: np.ravel(duck(small).sql(statements.expand(sql)).fetchall())
        for name, sql in measures.items()
    }
    calibrated = tuples(reports.approx_threshold_calibration(spark, small))
    assert len(calibrated) == 16
    for measure, per_mille, count, threshold in calibrated:
        observed = exact[measure]
        tolerance = 0.0005 * count + 1
        assert count == len(observed) and threshold in observed
        min_rank = (observed < threshold).sum() + 1
        max_rank = (observed <= threshold).sum()
        assert min_rank - tolerance <= count * per_mille / 1000 <= max_rank + tolerance
