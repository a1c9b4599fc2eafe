"""Shop clickstream jobs: trending items and categories, page views, visitors, daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import render_rank_report
from eventide.functions.time import micros, to_micros, ts_seconds, utc_day
from eventide.operators.dedup import unique_deliveries
from eventide.operators.sketches import heavy_hitters_sliding
from eventide.operators.windows import sliding_distinct, sliding_top_counts, tumbling_aggregate
from eventide.session import new_output_dir
from eventide.sources.sinks import read_back, write_table
from eventide.sources.tables import read_table

BEHAVIORS = ("pv", "cart", "fav", "buy")  # the valid behavior codes, exact text


def page_view_rows(user_behavior: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the time ``ts`` of distinct deliveries with behavior exactly ``pv``.

    Whole rows are compared to find copies, so only what is needed is read and moved.
    """
    pv = user_behavior.where(F.col("behavior") == "pv").select("seq", "epoch_s", *columns)
    return unique_deliveries(pv, "seq").select(*columns, ts_seconds("epoch_s").alias("ts"))


def hot_ranking(rows: DataFrame, key: str, n: int = 3, size="1 hour", slide="5 minutes") -> DataFrame:
    """Top ``n`` keys by row count per sliding window, ties broken by key ascending."""
    return sliding_top_counts(rows.select(key, "ts"), "ts", size, slide, key, n)


def hot_items(user_behavior: DataFrame, n: int = 3, size="1 hour", slide="5 minutes") -> DataFrame:
    """Top ``n`` items by page views in each window of ``size`` sliding by ``slide``."""
    return hot_ranking(page_view_rows(user_behavior, "item_id"), "item_id", n, size, slide)


def hot_categories(user_behavior: DataFrame, n: int = 3, size="1 hour", slide="5 minutes") -> DataFrame:
    """Top ``n`` categories by page views per sliding window; rows without a category are left out."""
    rows = page_view_rows(user_behavior.where(F.col("category_id").isNotNull()), "category_id")
    return hot_ranking(rows, "category_id", n, size, slide)


def hot_items_report(user_behavior: DataFrame, n: int = 3, size="1 hour", slide="5 minutes") -> DataFrame:
    """One English text report per window: its end time, a line per ranked item, a rule."""
    ranked = hot_items(user_behavior, n, size, slide)
    per_window = ranked.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("item_id").alias("key"), "cnt"))).alias("top"))
    return per_window.select("window_end", render_rank_report(F.col("window_end"), F.col("top"),
                                                              "item", "count").alias("report"))


def hot_items_approx(user_behavior: DataFrame, n: int = 3, size="1 hour", slide="5 minutes",
                     counters: int = 1000) -> DataFrame:
    """Approximate top ``n`` items per sliding window from bounded per-window summaries.

    Each window keeps at most ``counters`` item counters (a mergeable Misra-Gries
    summary); an estimate exceeds the true count by at most ``N / (counters + 1)``
    for a window of ``N`` page views and never falls below it.
    """
    rows = page_view_rows(user_behavior, "item_id")
    return heavy_hitters_sliding(rows, "ts", "item_id", size, slide, n, counters)


def page_views(user_behavior: DataFrame, size="1 hour") -> DataFrame:
    """Page views per tumbling window (whole UTC hours by default)."""
    return tumbling_aggregate(page_view_rows(user_behavior), "ts", size, [], [F.count(F.lit(1)).alias("pv")])


def unique_visitors(user_behavior: DataFrame, size="1 hour") -> DataFrame:
    """Exact distinct page-viewing users per tumbling window.

    Users are made distinct per window first (a hash exchange on window and user,
    evenly spread), then counted per window with a partial aggregate.
    """
    pv = user_behavior.where(F.col("behavior") == "pv").withColumn("ts", ts_seconds("epoch_s"))
    start = (micros("ts") - F.pmod(micros("ts"), F.lit(to_micros(size)))).alias("_start")
    users = pv.select(start, "user_id").distinct()
    out = users.groupBy("_start").agg(F.count(F.lit(1)).alias("uv"))
    return out.select(F.timestamp_micros(F.col("_start") + F.lit(to_micros(size))).alias("window_end"), "uv")


def rolling_visitors(user_behavior: DataFrame, size="1 day", slide="5 minutes") -> DataFrame:
    """Exact distinct page-viewing users in the past ``size``, for every ``slide``."""
    pv = user_behavior.where(F.col("behavior") == "pv").select("user_id", ts_seconds("epoch_s").alias("ts"))
    return sliding_distinct(pv, "ts", "user_id", size, slide).withColumnRenamed("members", "visitors")


def unique_visitors_approx(user_behavior: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct page-viewing users per UTC hour and per UTC day.

    Each hour keeps one HyperLogLog sketch (2^lg_k registers, about 0.8% error at
    14); days merge their hours' sketches instead of re-reading users.
    """
    pv = user_behavior.where(F.col("behavior") == "pv").withColumn("ts", ts_seconds("epoch_s"))
    hour_us = to_micros("1 hour")
    hours = pv.groupBy((micros("ts") - F.pmod(micros("ts"), F.lit(hour_us))).alias("_start")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("_sketch"))
    hour_rows = hours.select(F.lit("hour").alias("grain"),
                             F.timestamp_micros(F.col("_start") + F.lit(hour_us)).alias("window_end"),
                             F.hll_sketch_estimate("_sketch").alias("uv_est"))
    day_us = to_micros("1 day")
    days = hours.groupBy((F.col("_start") - F.pmod("_start", F.lit(day_us))).alias("_day")).agg(
        F.hll_union_agg("_sketch").alias("_sketch"))
    day_rows = days.select(F.lit("day").alias("grain"),
                           F.timestamp_micros(F.col("_day") + F.lit(day_us)).alias("window_end"),
                           F.hll_sketch_estimate("_sketch").alias("uv_est"))
    return hour_rows.unionByName(day_rows)


def item_daily_behavior(user_behavior: DataFrame) -> DataFrame:
    """Per item and UTC day: page views, carts, favourites, buys and distinct users."""
    rows = user_behavior.where(F.col("behavior").isin(*BEHAVIORS)).select("seq", "item_id", "user_id", "behavior", "epoch_s")
    # One shuffle serves both the removal of copies and the counts per user. The number of tasks is fixed, as few large ones
    # would hold all their rows in memory.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("day", utc_day(ts_seconds("epoch_s"))).repartition(tasks, "item_id", "day", "user_id")
    rows = unique_deliveries(rows, "seq")
    # Per (item, day, user) and then per (item, day) instead of a distinct aggregate, so a hot item is spread and then reduced.
    counts = [F.count(F.when(F.col("behavior") == b, 1)).alias(b) for b in BEHAVIORS]
    per_user = rows.groupBy("item_id", "day", "user_id").agg(*counts)
    return per_user.groupBy("item_id", "day").agg(*[F.sum(b).cast("long").alias(b) for b in BEHAVIORS],
                                                  F.count(F.lit(1)).alias("users"))


def daily_active_users(user_behavior: DataFrame, login_log: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """Distinct active users per UTC day over shop events, successful logins and ad clicks.

    The three sources are tagged and unioned; one aggregate per ``(day, user)`` both
    removes repeats and records which sources saw the user, then a partial aggregate
    per day counts them.
    """
    def tag(df: DataFrame, source: str) -> DataFrame:
        return df.select(utc_day(ts_seconds("epoch_s")).alias("day"), "user_id", F.lit(source).alias("src"))

    seen = tag(user_behavior, "shop").unionByName(
        tag(login_log.where(F.col("status") == "success"), "login")).unionByName(tag(ad_clicks, "ad"))
    per_user = seen.groupBy("day", "user_id").agg(
        *[F.max((F.col("src") == s).cast("int")).alias(s) for s in ("shop", "login", "ad")])
    return per_user.groupBy("day").agg(F.count(F.lit(1)).alias("dau"),
                                       *[F.sum(s).cast("long").alias(s) for s in ("shop", "login", "ad")])


def user_activity_feed(user_behavior: DataFrame, login_log: DataFrame, ad_clicks: DataFrame) -> DataFrame:
    """One typed activity row per delivery of a shop event, login attempt or ad click."""
    def part(df: DataFrame, kind: str, detail) -> DataFrame:
        return unique_deliveries(df, "seq").select(
            F.lit(kind).alias("kind"), "seq", "user_id", ts_seconds("epoch_s").alias("ts"),
            detail.alias("detail"))

    return (part(user_behavior, "shop", F.col("behavior"))
            .unionByName(part(login_log, "login", F.col("status")))
            .unionByName(part(ad_clicks, "ad_click", F.col("ad_id").cast("string"))))


def processing_time_page_views(user_behavior: DataFrame, size="1 hour") -> DataFrame:
    """Page views per hour of processing time: every row counts in the hour it is processed.

    In a batch run the whole table is processed at one instant, so there is one row;
    the streaming form in ``eventide.streaming.jobs`` gives one row per arrival hour.
    """
    pv = page_view_rows(user_behavior).withColumn("ts", F.current_timestamp())
    return tumbling_aggregate(pv, "ts", size, [], [F.count(F.lit(1)).alias("pv")])


# --- jobs over a folder of raw logs -------------------------------------------------------

def _finish(spark: SparkSession, name: str, df: DataFrame, partition_by=None) -> DataFrame:
    path = write_table(df, new_output_dir(spark, name), partition_by)
    return read_back(spark, path, df.columns)


def hot_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the hourly hot-items ranking (table keyed by window_end, rank)."""
    return _finish(spark, "hot_items", hot_items(read_table(spark, base_dir, "user_behavior")))


def hot_items_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_report(read_table(spark, base_dir, "user_behavior"))


def hot_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_categories(read_table(spark, base_dir, "user_behavior"))


def hot_items_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_items_approx(read_table(spark, base_dir, "user_behavior"))


def page_views_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_views(read_table(spark, base_dir, "user_behavior"))


def unique_visitors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_visitors(read_table(spark, base_dir, "user_behavior"))


def rolling_visitors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_visitors(read_table(spark, base_dir, "user_behavior"))


def unique_visitors_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_visitors_approx(read_table(spark, base_dir, "user_behavior"))


def item_daily_behavior_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_daily_behavior(read_table(spark, base_dir, "user_behavior"))


def daily_active_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_active_users(read_table(spark, base_dir, "user_behavior"),
                              read_table(spark, base_dir, "login_log"), read_table(spark, base_dir, "ad_clicks"))


def user_activity_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_activity_feed(read_table(spark, base_dir, "user_behavior"),
                              read_table(spark, base_dir, "login_log"), read_table(spark, base_dir, "ad_clicks"))


def processing_time_page_views_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return processing_time_page_views(read_table(spark, base_dir, "user_behavior"))


# --- expected results as DuckDB SQL over the raw logs registered as views -------------------------

HOT_ITEMS_SQL = """
WITH pv AS (SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
counts AS (
  SELECT (CAST(floor(epoch_s / 300) AS BIGINT) + r.k) * 300 AS end_s, item_id, count(*) AS cnt
  FROM pv CROSS JOIN range(1, 13) AS r(k) GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rnk FROM counts)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rnk AS INTEGER) AS rank, item_id,
       CAST(cnt AS BIGINT) AS cnt
FROM ranked WHERE rnk <= 3
"""

HOT_CATEGORIES_SQL = """
WITH pv AS (SELECT DISTINCT seq, category_id, epoch_s FROM user_behavior
            WHERE behavior = 'pv' AND category_id IS NOT NULL),
counts AS (
  SELECT (CAST(floor(epoch_s / 300) AS BIGINT) + r.k) * 300 AS end_s, category_id, count(*) AS cnt
  FROM pv CROSS JOIN range(1, 13) AS r(k) GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, category_id) AS rnk FROM counts)
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rnk AS INTEGER) AS rank, category_id,
       CAST(cnt AS BIGINT) AS cnt
FROM ranked WHERE rnk <= 3
"""

HOT_ITEMS_REPORT_SQL = """
WITH pv AS (SELECT DISTINCT seq, item_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
counts AS (
  SELECT (CAST(floor(epoch_s / 300) AS BIGINT) + r.k) * 300 AS end_s, item_id, count(*) AS cnt
  FROM pv CROSS JOIN range(1, 13) AS r(k) GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rnk FROM counts)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       'window end: ' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No.' || rnk || ' item=' || item_id || ' count=' || cnt, chr(10) ORDER BY rnk)
       || chr(10) || '==========' AS report
FROM ranked WHERE rnk <= 3 GROUP BY end_s
"""

PAGE_VIEWS_SQL = """
SELECT make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       CAST(count(DISTINCT seq) AS BIGINT) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((CAST(floor(epoch_s / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       CAST(count(DISTINCT user_id) AS BIGINT) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

ITEM_DAILY_BEHAVIOR_SQL = """
WITH r AS (SELECT DISTINCT seq, item_id, user_id, behavior, epoch_s FROM user_behavior
           WHERE behavior IN ('pv', 'cart', 'fav', 'buy'))
SELECT item_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day,
       CAST(count(*) FILTER (WHERE behavior = 'pv') AS BIGINT) AS pv,
       CAST(count(*) FILTER (WHERE behavior = 'cart') AS BIGINT) AS cart,
       CAST(count(*) FILTER (WHERE behavior = 'fav') AS BIGINT) AS fav,
       CAST(count(*) FILTER (WHERE behavior = 'buy') AS BIGINT) AS buy,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM r GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = """
WITH seen AS (
  SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, user_id, 'shop' AS src FROM user_behavior
  UNION ALL
  SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE), user_id, 'login' FROM login_log WHERE status = 'success'
  UNION ALL
  SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE), user_id, 'ad' FROM ad_clicks)
SELECT day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(DISTINCT user_id) FILTER (WHERE src = 'shop') AS BIGINT) AS shop,
       CAST(count(DISTINCT user_id) FILTER (WHERE src = 'login') AS BIGINT) AS login,
       CAST(count(DISTINCT user_id) FILTER (WHERE src = 'ad') AS BIGINT) AS ad
FROM seen GROUP BY day
"""

USER_ACTIVITY_FEED_SQL = """
SELECT DISTINCT 'shop' AS kind, seq, user_id, make_timestamp(epoch_s * 1000000) AS ts, behavior AS detail
FROM user_behavior
UNION ALL
SELECT DISTINCT 'login', seq, user_id, make_timestamp(epoch_s * 1000000), status FROM login_log
UNION ALL
SELECT DISTINCT 'ad_click', seq, user_id, make_timestamp(epoch_s * 1000000), CAST(ad_id AS VARCHAR) FROM ad_clicks
"""

ROLLING_VISITORS_SQL = """
WITH p AS (SELECT DISTINCT user_id, CAST(floor(epoch_s / 300) AS BIGINT) AS pane FROM user_behavior WHERE behavior = 'pv')
SELECT make_timestamp((pane + r.k) * 300 * 1000000) AS window_end, CAST(count(DISTINCT user_id) AS BIGINT) AS visitors
FROM p CROSS JOIN range(1, 289) AS r(k) GROUP BY pane + r.k
"""
