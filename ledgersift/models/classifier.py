"""Logistic regression on hashed features, with evaluation metrics.

Feature hashing needs no vocabulary, so unseen values need no special handling. The loss is convex and
there is no sampling, so the fitted model doesn't depend on how the input is partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, avg, col, count, get, lit

from ledgersift.sources.scratch import materialize, new_scratch_path


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. With fewer than two training `classes`, fitting is skipped and predictions are constant."""

    classes: list
    hasher: FeatureHasher
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        l2_penalty: float = 1.0,
        max_iter: int = 40,
        num_features: int = 1 << 12,
    ) -> Self:
        """Fit a model that predicts `label_col` from `feature_cols`, treating strings and booleans as categorical.

        `l2_penalty` is the precision of a Gaussian prior on each coefficient, so it matters less with more data.
        Duplicate examples are first aggregated into one weighted row. With categorical features, this keeps
        the cost of each optimizer iteration roughly independent of the number of examples.
        """
        weighted_df = materialize(
            train_df.groupBy(*feature_cols, label_col).agg(count("*").alias("_weight"))
        )
        class_counts = dict(weighted_df.groupBy(label_col).sum("_weight").collect())
        classes = sorted(class_counts)
        hasher = FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="_features",
            numFeatures=num_features,
        )
        if len(classes) < 2:
            return cls(classes, hasher, None)
        regression = LogisticRegression(
            featuresCol="_features",
            labelCol="_class",
            weightCol="_weight",
            regParam=l2_penalty / sum(class_counts.values()),
            standardization=False,
            maxIter=max_iter,
        )
        indexed_df = weighted_df.withColumn(
            "_class", array_position(lit(classes), col(label_col)) - 1
        )
        # Save and reload the model to drop its session reference, which cannot always be serialized to executors.
        path = new_scratch_path(train_df.sparkSession, "model")
        regression.fit(hasher.transform(indexed_df)).save(path)
        return cls(classes, hasher, LogisticRegressionModel.load(path))

    def probability_of(
        self, df: DataFrame, target_class: object, output_col: str
    ) -> DataFrame:
        """Add `output_col` with each row's predicted probability of `target_class`."""
        if self.regression is None:
            return df.withColumn(output_col, lit(float(target_class in self.classes)))
        return self._with(
            df,
            output_col,
            vector_to_array(col("probability"))[self.classes.index(target_class)],
        )

    def most_likely(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with each row's predicted label, or null if the training set was empty."""
        if self.regression is None:
            return df.withColumn(output_col, lit(next(iter(self.classes), None)))
        return self._with(
            df, output_col, get(lit(self.classes), col("prediction").cast("int"))
        )

    def _with(self, df: DataFrame, output_col: str, output_expr: Column) -> DataFrame:
        return self.regression.transform(self.hasher.transform(df)).select(
            *df.columns, output_expr.alias(output_col)
        )


def area_under_roc(scores: DataFrame, label_col: str) -> float:
    """Compute the ROC AUC of the `score` column against the boolean `label_col`. Ties get half credit."""
    eval_df = scores.select("score", col(label_col).cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        eval_df
    )


def accuracy_per_label(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the row count and prediction accuracy for each true label."""
    is_correct = col(label_col).eqNullSafe(col(prediction_col)).cast("int")
    return predictions.groupBy(label_col).agg(
        count("*").alias("rows"), avg(is_correct).alias("share_right")
    )
