"""Dividing shop users by how recently, how often and how much they shop."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedup import unique_deliveries
from eventide.plans.shop import BEHAVIORS
from eventide.session import new_output_dir
from eventide.sources.sinks import read_back, write_table
from eventide.sources.tables import read_table

#: Clusterings from different random starts, of which the tightest is taken.
STARTS = 8


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: days from their last event to the newest of all, events and purchases."""
    users = events.groupBy("user_id").agg(F.max("epoch_s").alias("last"), F.count("*").alias("events"),
                                          F.count(F.when(F.col("behavior") == "buy", 1)).alias("buys"))
    newest = events.agg(F.max("epoch_s").alias("newest"))
    return users.join(F.broadcast(newest)).select("user_id", ((F.col("newest") - F.col("last")) / 86_400).alias("recency_days"), "events", "buys")


def customer_segments(users: DataFrame, segments: int = 4, starts: int = STARTS) -> DataFrame:
    """``users`` with their ``segment``, from 1 on in no special order.

    Recency, ln(1 + events) and ln(1 + buys) are scaled to mean 0 and deviation 1; one that is the same for everybody
    counts as 0. Users with equal features are one weighted point, so they share a segment; up to ``segments`` kinds of
    users have one each. ``users`` is read
    several times and should be a written table.
    """
    raw = {"recency": F.col("recency_days"), "frequency": F.log1p("events"), "purchases": F.log1p("buys")}
    stats = users.agg(*[f(column).alias(f"{name}_{part}") for name, column in raw.items() for part, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    if stats["recency_mean"] is None:
        return users.withColumn("segment", F.lit(1))
    scaled = [((column - stats[f"{name}_mean"]) / stats[f"{name}_std"] if stats[f"{name}_std"] > 1e-12 else F.lit(0.0)).alias(name)
              for name, column in raw.items()]
    vectors = VectorAssembler(inputCols=list(raw), outputCol="features")
    points = vectors.transform(users.select(*scaled).groupBy(*raw).agg(F.count("*").cast("double").alias("weight")))
    few = points.limit(segments + 1).select(*raw).collect()
    if len(few) <= segments:
        kinds = users.sparkSession.createDataFrame([(*row, i) for i, row in enumerate(few, 1)], [*raw, "segment"])
        return users.select("*", *scaled).join(F.broadcast(kinds), list(raw)).select(*users.columns, F.col("segment").cast("int").alias("segment"))
    points.persist()
    try:
        models = [KMeans(k=segments, seed=seed, initSteps=5, weightCol="weight", maxIter=100, tol=1e-6).fit(points) for seed in range(starts)]
    finally:
        points.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    found = best.transform(vectors.transform(users.select("*", *scaled)))
    return found.select(*users.columns, (F.col("prediction") + 1).alias("segment"))


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Users and mean features per segment."""
    return segments.groupBy("segment").agg(F.count("*").alias("users"), *[F.avg(c).alias(c) for c in ("recency_days", "events", "buys")])


def customer_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every user's segment and a profile per segment; returns the former."""
    rows = read_table(spark, base_dir, "user_behavior").where(F.col("behavior").isin(*BEHAVIORS))
    events = unique_deliveries(rows.select("user_id", "behavior", "epoch_s", "seq"), "seq")
    out = new_output_dir(spark, "customer_segments")
    users = read_back(spark, write_table(user_activity(events), f"{out}/users"))
    found = read_back(spark, write_table(customer_segments(users), f"{out}/segments"))
    write_table(segment_profiles(found), f"{out}/profiles")
    return found.select("user_id", "segment", "recency_days", "events", "buys")
