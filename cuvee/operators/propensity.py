"""How likely each customer is to order again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_DAYS = (90, 180, 365)
FEATURES = ("log_orders", "log_days_since", "log_rate", *[f"log_orders_{days}" for days in RECENT_DAYS])


def customer_history(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each customer's orders before ``cutoff`` as model inputs.  Later orders
    have no influence."""
    c = F.col
    before = orders.filter(c("paid_at") < F.lit(cutoff))
    days_ago = (F.lit(cutoff).cast("double") - c("paid_at").cast("double")) / 86400
    counts = before.select("customer_id", days_ago.alias("days")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_before"), F.min("days").alias("last"), F.max("days").alias("first"),
        *[F.count_if(c("days") <= days).alias(f"orders_{days}") for days in RECENT_DAYS])
    inputs = counts.select(
        "customer_id", "orders_before", F.log1p("orders_before").alias("log_orders"), F.log1p("last").alias("log_days_since"),
        F.log((c("orders_before") + 1) / (c("first") + 90)).alias("log_rate"),
        *[F.log1p(f"orders_{days}").alias(f"log_orders_{days}") for days in RECENT_DAYS])
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(inputs)


def with_outcome(orders: DataFrame, cutoff: dt.datetime, horizon: dt.timedelta) -> DataFrame:
    """``customer_history`` with whether an order followed within ``horizon``."""
    c = F.col
    followed = (orders.filter((c("paid_at") >= F.lit(cutoff)) & (c("paid_at") < F.lit(cutoff + horizon)))
                .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    return customer_history(orders, cutoff).join(followed, "customer_id", "left").fillna({"label": 0.0})


def fit_propensity(history: DataFrame) -> LogisticRegressionModel | None:
    """A logistic model; None where all customers have the same outcome, from
    which nothing can be learned."""
    if history.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(regParam=1e-3, maxIter=50).fit(history)


def score_customers(model: LogisticRegressionModel | None, customers: DataFrame) -> DataFrame:
    """The probability of a further order.  Without a model the score only
    rises with the number of earlier orders."""
    if model is None:
        score = F.col("orders_before") / (F.col("orders_before") + 1)
    else:
        customers, score = model.transform(customers), vector_to_array("probability")[1]
    return customers.select("customer_id", "orders_before", score.alias("score"))


def ranking_quality(model: LogisticRegressionModel | None, history: DataFrame) -> float | None:
    """Share of pairs of a customer who ordered and one who did not that the
    model ranks rightly; None where there are no such pairs."""
    if model is None or history.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(history))
