"""The repurchase forecast: the fit is the optimum, and odd cases fail."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.functions.time import ntz_literal
from shopscope.operators.forecast import NothingToLearnError, RepurchaseModel
from shopscope.operators.segmentation import FEATURES
from shopscope.plans.queries import repurchase_forecast
from shopscope.plans.workspace import workspace


def newton(z, y):
    """Minimum of the penalised loss by Newton's method."""
    x, w = np.column_stack([np.ones(len(z)), z]), np.zeros(4)
    ridge = np.diag([0, 0.01, 0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w


def test_forecast_is_the_optimum(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ws = workspace(spark, folder)
    then = ws.quarter_ago
    later = ws.clean.where(F.col("transaction_date") >= ntz_literal(then.ref))
    back = {r.customer_id for r in later.collect()}
    rows = then.features.collect()
    weights = newton(np.array([[r[c] for c in FEATURES] for r in rows]), np.array([r.customer_id in back for r in rows], dtype=float))
    model = RepurchaseModel.fitted(then.features, then.scaler, later)
    assert np.allclose([model.intercept, *model.weights], weights, atol=1e-6)
    got = repurchase_forecast(spark, folder).collect()
    assert len(got) == ws.metrics_all.count() and all(0 < r.buy_probability < 1 for r in got)
    with pytest.raises(NothingToLearnError):
        RepurchaseModel.fitted(then.features, then.scaler, later.limit(0))
    with pytest.raises(Exception, match="recency_days below 0"):
        model.predict(ws.metrics_all.withColumn("recency_days", F.lit(-1))).collect()
