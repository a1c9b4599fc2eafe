"""Shop users over time: visits, retention by first day, and the way from view to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import ts_seconds, utc_day
from eventide.operators.dedup import unique_deliveries
from eventide.operators.sequence import ordered_scan, time_bucket
from eventide.plans.shop import BEHAVIORS
from eventide.sources.tables import read_table


def shop_sessions(user_behavior: DataFrame, pause_s: int = 1800) -> DataFrame:
    """Visits of each user: events at most ``pause_s`` apart, with their span and counts.

    Two ordered scans share one shuffle by user and week: the first finds the pause before each
    event, the second numbers the visits that pauses start.
    """
    events = user_behavior.where(F.col("behavior").isin(*BEHAVIORS)).select("user_id", "item_id", "behavior", "epoch_s", "seq")
    slices, order = time_bucket("epoch_s", 7 * 86_400), ["epoch_s", "seq"]
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    timed = ordered_scan(events, ["user_id"], order, slices, unique=["seq"], previous={"before": "epoch_s"}, keep_layout=True,
                         tasks=tasks)
    starts = F.coalesce(F.col("epoch_s") - F.col("before") > pause_s, F.lit(True)).cast("int")
    visits = ordered_scan(timed.withColumn("starts", starts), ["user_id"], order, slices, running_sum={"visit": "starts"})
    return visits.groupBy("user_id", "visit").agg(
        ts_seconds(F.min("epoch_s")).alias("session_start"), ts_seconds(F.max("epoch_s")).alias("session_end"),
        F.count("*").alias("events"), *[F.count_if(F.col("behavior") == b).alias(b) for b in BEHAVIORS],
        F.count_distinct("item_id").alias("items")).drop("visit")


def user_retention(user_behavior: DataFrame) -> DataFrame:
    """For users who first came on ``cohort_day``, how many were active on that and every later day."""
    active = user_behavior.select("user_id", utc_day(ts_seconds("epoch_s")).alias("day")).distinct()
    active = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    days = active.groupBy("cohort_day", "day").agg(F.count("*").alias("users"))
    # One row per pair of days from here on.
    cohort = F.max(F.when(F.col("day") == F.col("cohort_day"), F.col("users"))).over(Window.partitionBy("cohort_day"))
    return days.select("cohort_day", "day", cohort.alias("cohort_users"), "users", (F.col("users") / cohort).alias("rate"))


def purchase_funnel(user_behavior: DataFrame) -> DataFrame:
    """Per category, users who viewed, then put an item in the cart or a list, then bought.

    The first want after the first view and any purchase after that want decide, so no event of
    a user needs sorting.
    """
    events = unique_deliveries(user_behavior.where("category_id IS NOT NULL").select(
        "category_id", "user_id", "behavior", "epoch_s", "seq"))
    same, at = Window.partitionBy("category_id", "user_id"), F.struct("epoch_s", "seq")
    viewed = events.withColumn("viewed", F.min(F.when(F.col("behavior") == "pv", at)).over(same))
    wants = F.col("behavior").isin("cart", "fav") & (at > F.col("viewed"))
    wanted = viewed.withColumn("wanted", F.min(F.when(wants, at)).over(same))
    users = wanted.where("viewed IS NOT NULL").groupBy("category_id", "user_id").agg(
        F.max(F.col("wanted").isNotNull()).alias("wanted"),
        F.max(F.coalesce((F.col("behavior") == "buy") & (at > F.col("wanted")), F.lit(False))).alias("bought"))
    return users.groupBy("category_id").agg(F.count("*").alias("viewed"), F.count_if("wanted").alias("wanted"),
                                            F.count_if("bought").alias("bought"))


def shop_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shop_sessions(read_table(spark, base_dir, "user_behavior"))


def user_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_retention(read_table(spark, base_dir, "user_behavior"))


def purchase_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_funnel(read_table(spark, base_dir, "user_behavior"))


# --- expected results as DuckDB SQL over the raw logs registered as views -------------------------

SHOP_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, item_id, behavior, epoch_s, seq FROM user_behavior
           WHERE behavior IN ('pv', 'cart', 'fav', 'buy')),
p AS (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS pause FROM e),
v AS (SELECT *, sum(CASE WHEN pause <= 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit FROM p)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start, make_timestamp(max(epoch_s) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'cart') AS cart,
       count(*) FILTER (behavior = 'fav') AS fav, count(*) FILTER (behavior = 'buy') AS buy, count(DISTINCT item_id) AS items
FROM v GROUP BY user_id, visit
"""

USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM user_behavior),
c AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, day, cohort_users, count(*) AS users, count(*) / cohort_users AS rate
FROM a JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_users
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT category_id, user_id, behavior, (epoch_s, seq) AS at FROM user_behavior WHERE category_id IS NOT NULL),
v AS (SELECT DISTINCT category_id, user_id FROM e WHERE behavior = 'pv'),
w AS (SELECT p.category_id, p.user_id, min(c.at) AS at FROM e p JOIN e c USING (category_id, user_id)
      WHERE p.behavior = 'pv' AND c.behavior IN ('cart', 'fav') AND c.at > p.at GROUP BY ALL),
b AS (SELECT DISTINCT category_id, user_id, true AS bought FROM w JOIN e USING (category_id, user_id) WHERE behavior = 'buy' AND e.at > w.at)
SELECT category_id, count(*) AS viewed, count(w.at) AS wanted, count(bought) AS bought
FROM v LEFT JOIN w USING (category_id, user_id) LEFT JOIN b USING (category_id, user_id) GROUP BY category_id
"""
