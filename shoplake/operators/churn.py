"""Probability that a subscription ends, from what is known when it starts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import ntz, parse_shop_datetime, to_int, to_money
from shoplake.operators.lifecycle import period, started_at

TEXTS = ["schedule", "payment", "country", "product", "shipping"]
NUMBERS = ["amount", "postage", "units", "lines", "orders", "spent"]


def known_at_start(subs: DataFrame, orders: DataFrame) -> DataFrame:
    """Per current subscription: id, start, ``ended``, and features that its start already fixed.

    ``orders`` are current orders; those of the same account before the day of the start
    count. They are summed per account and day first, so an account's history is as long
    as its days, however many orders it has.
    """
    created = F.to_date(parse_shop_datetime("date_created"))
    daily = orders.filter("customer_id <> 0").groupBy("customer_id", created.alias("day")) \
        .agg(F.count("*").cast("double").alias("n"), F.sum(to_money("total")).cast("double").alias("total"))
    history = daily.filter("day is not null").groupBy("customer_id").agg(F.collect_list(F.struct("day", "n", "total")).alias("days"))
    rows = subs.withColumn("start", started_at()).filter("start is not null").join(history, "customer_id", "left")
    before = F.filter("days", lambda d: d["day"] < F.to_date("start"))

    def past(field: str):
        return F.log1p(F.coalesce(F.aggregate(before, F.lit(0.0), lambda a, d: a + F.greatest(d[field], F.lit(0.0))), F.lit(0.0)))

    first = F.get("line_items", F.lit(0))
    units = F.aggregate("line_items", F.lit(0), lambda a, li: a + F.coalesce(li["quantity"], F.lit(0)))
    texts = {"schedule": F.concat_ws(" ", to_int("billing_interval").cast("string"), period()), "payment": F.col("payment_method"),
             "country": F.col("billing.country"), "product": first["product_id"].cast("string"),
             "shipping": F.get("shipping_lines", F.lit(0))["method_id"]}
    numbers = {"amount": F.log1p(F.greatest(to_money("total").cast("double"), F.lit(0.0))), "postage": to_money("shipping_total").cast("double"),
               "units": F.log1p(F.greatest(units, F.lit(0)).cast("double")), "lines": F.size("line_items").cast("double"),
               "orders": past("n"), "spent": past("total")}
    ended = F.coalesce(F.col("status").isin("cancelled", "pending-cancel", "expired"), F.lit(False))
    return rows.select(F.col("id").alias("subscription_id"), "start", ended.alias("ended"),
                       *(F.coalesce(value, F.lit("")).alias(name) for name, value in texts.items()),
                       *(value.alias(name) for name, value in numbers.items()))


def churn_scores(features: DataFrame, split: str, size: int = 256, penalties: tuple[float, ...] = (0.02, 0.1, 0.5, 2.0)) -> DataFrame:
    """Score subscriptions started at ``split`` or later by a logistic regression over those started before.

    Of ``penalties`` on large weights the one with the best log loss on a fifth of the earlier
    subscriptions is taken. If all of them ended, or none, that share is the score; it is null
    where there is nothing to learn from.
    """
    hashed = FeatureHasher(inputCols=[*TEXTS, *NUMBERS], outputCol="features", numFeatures=size).transform(features)
    past, new = hashed.filter(F.col("start") < ntz(split)), hashed.filter(F.col("start") >= ntz(split))
    learned = past.select("features", F.col("ended").cast("double").alias("label"))
    share = learned.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return new.select("subscription_id", F.lit(share).cast("double").alias("churn_probability"), "ended")
    regression = LogisticRegression(family="binomial", maxIter=50)
    choice = TrainValidationSplit(estimator=regression, estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, penalties).build(),
                                  evaluator=MulticlassClassificationEvaluator(metricName="logLoss"), trainRatio=0.8, seed=1)
    scored = choice.fit(learned).transform(new)
    return scored.select("subscription_id", F.element_at(vector_to_array("probability"), 2).alias("churn_probability"), "ended")
