"""How likely customers are to order again, learned from who did so."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.operators.segmentation import FEATURES, METRICS, Scaler

#: Weight of half the sum of squared coefficients in the loss.
PENALTY = 0.01


class NothingToLearnError(ValueError):
    """All customers did the same, so there is nothing to tell them apart by."""


@dataclass(frozen=True)
class RepurchaseModel:
    scaler: Scaler
    intercept: float
    weights: tuple[float, ...]

    @staticmethod
    def fitted(features: DataFrame, scaler: Scaler, later_orders: DataFrame) -> RepurchaseModel:
        """A logistic regression on standardised ``features``; the customers of ``later_orders`` came back."""
        came_back = later_orders.select("customer_id").distinct().withColumn("label", F.lit(1.0))
        training = features.join(came_back, "customer_id", "left").fillna(0.0, ["label"])
        training = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(training).select("features", "label").checkpoint()
        least, most = training.agg(F.min("label"), F.max("label")).first()
        if least == most:
            raise NothingToLearnError("all customers of the training period ordered again, or none did")
        fit = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=500, tol=1e-13).fit(training)
        return RepurchaseModel(scaler, float(fit.intercept), tuple(map(float, fit.coefficients)))

    def predict(self, metrics: DataFrame) -> DataFrame:
        """``customer_id, buy_probability`` from a customer's metrics; fails if a recency is negative."""
        score = F.lit(self.intercept)
        for (name, column), weight in zip(METRICS, self.weights):
            score = score + F.lit(weight) * self.scaler.scale(name, F.col(column))
        probability = F.when(F.col("recency_days") < 0, F.raise_error(F.lit("recency_days below 0; cannot log-transform"))).otherwise(
            1 / (1 + F.exp(-score)))
        return metrics.select("customer_id", probability.cast("double").alias("buy_probability"))
