"""How likely each listener is to cancel, estimated from how they use the service.

A logistic regression over one row per user. What a user does from their first cancellation on is
left out of the features, so the model can't read the answer from them.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.skew import salted_join
from starforge.plans.songplays import logged_in, user_id_number
from starforge.session import new_work_dir
from starforge.sources.catalog import read_table

COUNTED_PAGES = ("NextSong", "Thumbs Up", "Thumbs Down", "Roll Advert")
# The loss adds half of this times the squared weights; the intercept is free.
PENALTY = 0.01


def usage_features(events: DataFrame) -> DataFrame:
    """(user_id, cancelled, features): log counts of pages and sessions before any cancellation.

    Counts are taken per session first, so a very active user is no single task's work.
    """
    rows = logged_in(events).select(user_id_number("user_id").alias("user_id"), "session_id", "ts", "page", "auth")
    rows = rows.where("user_id IS NOT NULL")
    ends = rows.groupBy(F.col("user_id").alias("user")).agg(F.min(F.when(F.col("auth") == "Cancelled", F.col("ts"))).alias("end_ts"))
    timed = salted_join(rows, ends, ["user_id"], ["user"], spread_by=["session_id", "ts"])
    before = F.col("end_ts").isNull() | (F.col("ts") < F.col("end_ts"))
    pages = [F.count_if(before & (F.col("page") == page)).alias(page) for page in COUNTED_PAGES]
    sessions = timed.groupBy("user_id", "session_id").agg(
        *pages, F.max(before & F.col("session_id").isNotNull()).alias("counts"), F.max("end_ts").alias("end_ts")
    )
    users = sessions.groupBy("user_id").agg(
        F.max("end_ts").isNotNull().alias("cancelled"),
        F.array(*[F.log1p(F.sum(page)) for page in COUNTED_PAGES], F.log1p(F.count_if("counts"))).alias("features"),
    )
    return users.withColumn("features", array_to_vector("features"))


def fit_churn_model(users: DataFrame) -> LogisticRegressionModel:
    """The model with the smallest penalised loss over all users."""
    learner = LogisticRegression(
        labelCol="label", regParam=PENALTY, standardization=False, tol=1e-13, maxIter=1000
    )
    return learner.fit(users.select("features", F.col("cancelled").cast("double").alias("label")))


def score_users(model: LogisticRegressionModel, users: DataFrame) -> DataFrame:
    """(user_id, cancelled, risk) by a fitted model."""
    scored = model.transform(users)
    return scored.select("user_id", "cancelled", vector_to_array("probability")[1].alias("risk"))


def churn_risk(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Risk of every user of the play log; the fitted model is saved for scoring new logs.

    Without any cancellation every risk is 0, and 1 if everybody cancelled.
    """
    folder = new_work_dir(spark, "churn")
    usage_features(read_table(spark, source_dir, "play_log")).write.parquet(f"{folder}/users")
    users = spark.read.parquet(f"{folder}/users")
    if users.isEmpty():
        return users.select("user_id", "cancelled", F.lit(0.0).alias("risk"))
    model = fit_churn_model(users)
    model.write().overwrite().save(model_path or f"{folder}/model")
    return score_users(model, users)
