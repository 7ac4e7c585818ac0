"""Churn risk and song suggestions on small made-up logs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from starforge.plans import churn

LOG = (
    "user_id string, session_id bigint, item_in_session int, ts bigint, page string, auth string, "
    "artist string, song string, level string, length double, file_name string"
)


def _log(spark, rows):
    """Rows of (user, session, item, ts, page, auth, song)."""
    return spark.createDataFrame([(u, s, i, ts, p, a, song and "A", song, "paid", 1.0, "f") for u, s, i, ts, p, a, song in rows], LOG)


def test_features_stop_at_the_first_cancellation(spark):
    rows = [("1", 1, i, i, "NextSong", "Logged In", "x") for i in range(3)]
    rows += [("1", 1, 3, 3, "Thumbs Up", "Cancelled", None), ("1", 2, 0, 4, "NextSong", "Logged In", "x")]
    rows += [("2", 3, 0, 0, "Home", "Cancelled", None), ("", 4, 0, 0, "NextSong", "Guest", None)]
    found = {r.user_id: (r.cancelled, [round(np.expm1(x)) for x in r.features]) for r in churn.usage_features(_log(spark, rows)).collect()}
    assert found == {1: (True, [3, 0, 0, 0, 1]), 2: (True, [0, 0, 0, 0, 0])}


@pytest.mark.parametrize("cancels", [0, 3, 10])
def test_risk_is_the_minimum_of_the_penalised_loss(spark, scratch, cancels):
    rows = []
    for user in range(10):
        rows += [(str(user), user, i, i, "NextSong", "Logged In", "x") for i in range(1 + user * user % 7)]
        if user < cancels:
            rows.append((str(user), user, 50, 50, "Cancel", "Cancelled", None))
    _log(spark, rows).write.parquet(f"{scratch}/play_log.parquet")
    found = churn.churn_risk(spark, scratch, f"{scratch}/model").toPandas()
    assert found.risk.mean() == pytest.approx(cancels / 10, abs=1e-6)
    if 0 < cancels < 10:
        model = LogisticRegressionModel.load(f"{scratch}/model")
        users = churn.usage_features(spark.read.parquet(f"{scratch}/play_log.parquet")).toPandas()
        x = np.array([v.toArray() for v in users.features])
        w = model.coefficients.toArray()
        risk = 1 / (1 + np.exp(-(x @ w + model.intercept)))
        slope = x.T @ (risk - users.cancelled) / len(users) + churn.PENALTY * w
        assert np.abs(slope).max() < 1e-6
