"""L2-regularised linear models over hashed tokens: training, persistence, scoring and evaluation."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources.files import Location

# Spark requires an iteration limit. This one is effectively unbounded, so a fit runs until it converges.
_NO_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class TokenModel:
    """A model stored at ``path`` that predicts ``label`` from ``tokens``: a number, or P(label = 1) if ``binary``.

    ``prior_rows`` is the regularisation strength: roughly the number of consistent rows a token needs to reach
    half of its unregularised weight. It shrinks the weights of rare tokens and matters less as the data grows.
    """

    path: str
    binary: bool
    prior_rows: float
    feature_count: int = 2**16
    tolerance: float = 1e-4

    def train(self, df: DataFrame) -> Model | None:
        """Fit the model and save it to its path, which must be new. Return None if the input is empty."""
        row_count = df.count()
        if row_count == 0:
            return None
        estimator = (
            LogisticRegression(family="binomial")
            if self.binary
            else LinearRegression(solver="l-bfgs")
        )
        estimator.setRegParam(self.prior_rows / row_count).setStandardization(False)
        fitted_model = (
            estimator.setMaxIter(_NO_LIMIT).setTol(self.tolerance).fit(self._hashed(df))
        )
        fitted_model.save(f"{self.path}/model")
        return fitted_model

    def load(self) -> Model:
        """Load the model saved by an earlier run."""
        return (LogisticRegressionModel if self.binary else LinearRegressionModel).load(
            f"{self.path}/model"
        )

    def score(self, fitted_model: Model | None, df: DataFrame) -> DataFrame:
        """Add ``score``, which is null if there is no model."""
        if fitted_model is None:
            return df.withColumn("score", F.lit(None).cast("double"))
        score = (
            vector_to_array(F.col("probability"))[1]
            if self.binary
            else F.col("prediction")
        )
        return fitted_model.transform(self._hashed(df)).select(
            *df.columns, score.alias("score")
        )

    def report(
        self, fitted_model: Model | None, scored: DataFrame
    ) -> dict[str, float | None]:
        """Evaluate convergence and the scores of labelled rows, and save the metrics alongside the model."""
        labelled = scored.filter("label IS NOT NULL AND score IS NOT NULL")
        summary_exprs = [
            "count(*) AS rows",
            "avg(label) AS mean_label",
            "avg(score) AS mean_score",
        ]
        error_exprs = [
            "sqrt(avg(pow(score - label, 2))) AS rmse",
            "stddev_pop(label) AS rmse_of_best_constant",
        ]
        metrics = labelled.selectExpr(*summary_exprs, *error_exprs).first().asDict()
        losses = fitted_model.summary.objectiveHistory if fitted_model else []
        metrics["iterations"] = max(len(losses) - 1, 0)
        metrics["converged"] = (
            len(losses) < 2 or losses[-2] - losses[-1] <= self.tolerance * losses[0]
        )
        if self.binary and metrics["rmse_of_best_constant"]:
            metrics["area_under_roc"] = BinaryClassificationEvaluator(
                rawPredictionCol="score"
            ).evaluate(labelled)
        Location(scored.sparkSession, f"{self.path}/quality.json").write_text(
            json.dumps(metrics, indent=2)
        )
        return metrics

    def saved_report(self, spark: SparkSession) -> dict[str, float | None]:
        return json.loads(Location(spark, f"{self.path}/quality.json").read_text())

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=self.feature_count,
            binary=True,
        )
        return hashing_tf.transform(df)
