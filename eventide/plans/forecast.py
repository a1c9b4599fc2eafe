"""Which shop users will buy on the next day."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedup import unique_deliveries
from eventide.plans.shop import BEHAVIORS
from eventide.session import new_output_dir
from eventide.sources.sinks import read_back, write_table
from eventide.sources.tables import read_table

DAY_S = 86_400

#: 2026-03-08 00:00 UTC, the day to forecast in the logs at hand.
FORECAST_DAY = 1_772_928_000

#: No forecast is closer to 0 or 1.
MARGIN = 1e-6


def user_history(events: DataFrame, until: int) -> DataFrame:
    """One row per user with events before ``until``: what they did, how often and how recently, on a log scale."""
    buy, chosen = F.col("behavior") == "buy", F.col("behavior").isin("cart", "fav")
    recent = F.col("epoch_s") >= until - DAY_S

    def count(condition: Column) -> Column:
        return F.log1p(F.count(F.when(condition, 1)))

    def age(condition: Column) -> Column:
        # Without such an event, as if it was 60 days ago.
        return F.log1p((until - F.coalesce(F.max(F.when(condition, F.col("epoch_s"))), F.lit(until - 60 * DAY_S))) / 3600)

    return events.where(F.col("epoch_s") < until).groupBy("user_id").agg(
        count(F.lit(True)).alias("events"), count(buy).alias("buys"), count(chosen).alias("chosen"),
        count(recent).alias("recent_events"), count(recent & buy).alias("recent_buys"), count(recent & chosen).alias("recent_chosen"),
        age(F.lit(True)).alias("age"), age(buy).alias("buy_age"), age(chosen).alias("chosen_age"))


def buyers(events: DataFrame, day: int) -> DataFrame:
    """Users who buy within the 24 hours from ``day`` on."""
    return events.where((F.col("behavior") == "buy") & F.col("epoch_s").between(day, day + DAY_S - 1)).select("user_id", F.lit(1.0).alias("bought")).distinct()


def buyer_forecast(events: DataFrame, day: int = FORECAST_DAY) -> DataFrame:
    """For every user with events before ``day``, the chance that they buy within the next 24 hours.

    A logistic regression learns from the day before: from what each user had done until then, and whether
    they bought on it. Later events change nothing. Without any earlier day to learn from, every chance is one half.
    """
    users = user_history(events, day)
    features = [c for c in users.columns if c != "user_id"]
    known = user_history(events, day - DAY_S).join(buyers(events, day - DAY_S), "user_id", "left").fillna(0.0, ["bought"])
    vectors = VectorAssembler(inputCols=features, outputCol="features")
    learned_from = read_back(events.sparkSession, write_table(known, new_output_dir(events.sparkSession, "buyer_forecast_training")))
    if learned_from.isEmpty():
        return users.select("user_id", F.lit(0.5).alias("chance"))
    model = LogisticRegression(labelCol="bought", family="binomial", regParam=1e-4).fit(vectors.transform(learned_from))
    chance = vector_to_array("probability")[1]
    return model.transform(vectors.transform(users)).select(
        "user_id", F.least(F.greatest(chance, F.lit(MARGIN)), F.lit(1 - MARGIN)).alias("chance"))


def forecast_loss(forecast: DataFrame, events: DataFrame, day: int = FORECAST_DAY) -> DataFrame:
    """Mean log loss of the forecast, and of giving everybody the true share of buyers (one row)."""
    bought = F.col("bought").isNotNull()
    share = F.avg(bought.cast("double"))
    both = forecast.join(buyers(events, day), "user_id", "left").agg(
        F.count("*").alias("users"), F.avg(-F.log(F.when(bought, F.col("chance")).otherwise(1 - F.col("chance")))).alias("loss"), share.alias("share"))
    equal = -(F.col("share") * F.log("share") + (1 - F.col("share")) * F.log(1 - F.col("share")))
    return both.select("users", "share", "loss", F.when(F.col("share").between(MARGIN, 1 - MARGIN), equal).otherwise(0.0).alias("equal_share_loss"))


def buyer_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the forecast and, beside it, how good it was; returns the forecast."""
    rows = read_table(spark, base_dir, "user_behavior").where(F.col("behavior").isin(*BEHAVIORS))
    events = unique_deliveries(rows.select("user_id", "behavior", "epoch_s", "seq"), "seq")
    out = new_output_dir(spark, "buyer_forecast")
    forecast = read_back(spark, write_table(buyer_forecast(events), f"{out}/forecast"))
    write_table(forecast_loss(forecast, events), f"{out}/loss")
    return forecast
