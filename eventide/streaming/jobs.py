"""Streaming jobs. Each ``*_stream`` function maps a streaming DataFrame of raw log rows
to a streaming result; each ``run_*`` function runs one to completion over what is
available, writing through a checkpoint so a restart resumes without loss or repeats,
and returns the result table.

Windowed jobs emit a window once, when the watermark passes its end (append mode);
keyed jobs with per-key order use ``OrderedProcessor``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.functions.text import words
from eventide.functions.time import interval_text, ts_millis, ts_seconds, utc_day
from eventide.operators.windows import expand_by_time, top_of_stretches, tumbling_aggregate
from eventide.session import named_output_dir, new_output_dir
from eventide.sources.ingest import ORDER_STATUSES, web_log_rows
from eventide.sources.sinks import path_exists, read_upserts, upsert_batch
from eventide.streaming import machines as M
from eventide.streaming.ordered import run_ordered
from eventide.streaming.sliding import sliding_stretches_stream


# --- transformations -----------------------------------------------------------------------

def _pv_stream(user_behavior: DataFrame, delay: str) -> DataFrame:
    pv = user_behavior.where(F.col("behavior") == "pv").withColumn("ts", ts_seconds("epoch_s"))
    # Copies share seq and ts, so the dedup state is dropped with the watermark.
    return pv.withWatermark("ts", delay).dropDuplicates(["seq", "ts"])


def page_views_stream(user_behavior: DataFrame, delay: str = "1 second", size: str = "1 hour") -> DataFrame:
    return tumbling_aggregate(_pv_stream(user_behavior, delay), "ts", size, [], [F.count(F.lit(1)).alias("pv")])


def unique_visitors_stream(user_behavior: DataFrame, delay: str = "1 second", size: str = "1 hour") -> DataFrame:
    """Exact distinct users per window: one row per (window, user) first, then a count per window."""
    pv = user_behavior.where(F.col("behavior") == "pv").withColumn("ts", ts_seconds("epoch_s"))
    per_user = pv.withWatermark("ts", delay).groupBy(F.window("ts", interval_text(size)).alias("w"), "user_id").count()
    out = per_user.groupBy(F.window(F.window_time("w"), interval_text(size)).alias("w2")).agg(
        F.count(F.lit(1)).alias("uv"))
    return out.select(F.col("w2.end").alias("window_end"), "uv")


def channel_counts_stream(market_events: DataFrame, delay: str = "1 second", size: str = "10 seconds") -> DataFrame:
    rows = market_events.withColumn("ts", ts_millis("epoch_ms")).withWatermark("ts", delay)
    return tumbling_aggregate(rows, "ts", size, ["channel", "behavior"], [F.count(F.lit(1)).alias("cnt")])


def hot_counts_stream(user_behavior: DataFrame, key: str, delay: str = "1 second", size: str = "1 hour",
                      slide: str = "5 minutes") -> DataFrame:
    """Page views per ``key`` in closed windows, as stretches of windows; rank each micro-batch with ``top_of_stretches``."""
    pv = user_behavior.where(F.col("behavior") == "pv").withColumn("ts", ts_seconds("epoch_s")).withWatermark("ts", delay)
    return sliding_stretches_stream(pv, "ts", [key], size, slide, unique="seq")


def hot_page_counts_stream(web_log_lines: DataFrame, delay: str = "1 minute", size: str = "10 minutes",
                           slide: str = "5 seconds") -> tuple[DataFrame, DataFrame]:
    valid, bad = web_log_rows(web_log_lines)
    return sliding_stretches_stream(valid.select("url", "ts").withWatermark("ts", delay), "ts", ["url"], size, slide), bad


def word_counts_stream(word_lines: DataFrame) -> DataFrame:
    """Running count per word (update mode: each batch emits the words it changed)."""
    return word_lines.select(F.explode(words(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"))


def sensor_max_stream(sensor_readings: DataFrame) -> DataFrame:
    """Largest level and reading count per sensor so far (update mode).

    Every reading counts however late it comes, so the numbers of all readings are kept as state to
    recognise copies: about 30 bytes for each reading, on disk in the state store.
    """
    rows = sensor_readings.where(F.col("level").isNotNull()).dropDuplicates(["seq"])
    return rows.groupBy("sensor_id").agg(F.max("level").alias("max_level"), F.count(F.lit(1)).alias("readings"))


def allowed_lateness_stream(sensor_readings: DataFrame, size: str = "2 seconds", delay: str = "2 seconds",
                            lateness: str = "3 seconds") -> DataFrame:
    """Tumbling counts per sensor kept open ``lateness`` past the watermark (update mode).

    The watermark follows the window ends, so a reading is only dropped once its whole window is
    past. Until then a late reading updates its window and the new count is emitted again, so
    the sink upserts by sensor and window.
    """
    from eventide.functions.time import to_micros

    seconds = to_micros(size) // 1_000_000
    end = (F.floor(F.col("epoch_s") / seconds) + 1) * seconds
    # A window may end ``size`` after its newest reading.
    total = f"{to_micros(size) + to_micros(delay) + to_micros(lateness)} microseconds"
    rows = sensor_readings.withColumn("window_end", F.timestamp_seconds(end))
    rows = rows.withWatermark("window_end", total).dropDuplicates(["seq", "window_end"])
    return rows.groupBy("sensor_id", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


def login_failures_stream(login_log: DataFrame, delay: str = "10 seconds", fails: int = 2,
                          within_s: int = 2) -> DataFrame:
    rows = login_log.withColumn("ts", ts_seconds("epoch_s")).withWatermark("ts", delay)
    return run_ordered(rows, ["user_id"], "ts", M.AdjacentFails(fails, within_s * 1000), ["status", "ip"],
                       ts_out=["first_ts", "last_ts"])


def _readings(sensor_readings: DataFrame, delay: str) -> DataFrame:
    return sensor_readings.where(F.col("level").isNotNull()).withColumn("ts", ts_seconds("epoch_s")).withWatermark("ts", delay)


def level_jump_stream(sensor_readings: DataFrame, delay: str = "10 seconds", jump: int = 40) -> DataFrame:
    return run_ordered(_readings(sensor_readings, delay), ["sensor_id"], "ts", M.LevelJump(jump), ["level"],
                       ts_out=["ts"])


def level_rising_stream(sensor_readings: DataFrame, delay: str = "10 seconds", hold_s: int = 5) -> DataFrame:
    return run_ordered(_readings(sensor_readings, delay), ["sensor_id"], "ts", M.LevelRising(hold_s * 1000),
                       ["level"], ts_out=["rise_ts", "alert_ts"])


def level_alerts_stream(sensor_readings: DataFrame, delay: str = "10 seconds", hold_s: int = 5,
                        jump: int = 40) -> DataFrame:
    """Rising and jump alerts of every sensor as one stream, ``kind`` telling them apart."""
    return run_ordered(_readings(sensor_readings, delay), ["sensor_id"], "ts", M.LevelAlerts(hold_s * 1000, jump),
                       ["level"], ts_out=["event_ts", "alert_ts"])


def alarm_then_recover_stream(alarms: DataFrame, lows: DataFrame, delay: str = "10 seconds", within_s: int = 60) -> DataFrame:
    """Every alarm reading (level > 100) with every later low one (<= 50) of its sensor less than ``within_s`` after it.

    Both arguments are streams of the readings. The join keeps a reading until the watermark says that no partner can
    come any more, and pairs are emitted as soon as both readings are there, whichever came first.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return _readings(rows, delay).dropDuplicates(["seq", "ts"]).select(F.col("sensor_id").alias(f"{name}_sensor"), *[F.col(c).alias(f"{name}_{c}") for c in ("seq", "ts", "level")])

    a, b = side(alarms.where("level > 100"), "a"), side(lows.where("level <= 50"), "b")
    later = F.expr(f"a_sensor = b_sensor AND b_ts >= a_ts AND b_ts < a_ts + INTERVAL {within_s} SECONDS AND (b_ts > a_ts OR b_seq > a_seq)")
    return a.join(b, later).select(F.col("a_sensor").alias("sensor_id"), "a_seq", "b_seq", "a_ts", "b_ts", "a_level", "b_level")


def count_window_stream(sensor_readings: DataFrame, delay: str = "10 seconds", n: int = 10) -> DataFrame:
    return run_ordered(_readings(sensor_readings, delay), ["sensor_id"], "ts", M.CountBlocks(n), ["level"])


def _orders(order_log: DataFrame, delay: str) -> DataFrame:
    return order_log.where(F.col("status").isin(*ORDER_STATUSES)).withColumn("ts", ts_seconds("epoch_s")).withWatermark("ts", delay)


def order_timeout_stream(order_log: DataFrame, delay: str = "1 minute", within_s: int = 900) -> DataFrame:
    return run_ordered(_orders(order_log, delay), ["order_id"], "ts", M.OrderTimeout(within_s * 1000),
                       ["status", "tx_id"], ts_out=["create_ts", "pay_ts"])


def order_reconcile_stream(order_log: DataFrame, delay: str = "1 minute", create_wait_s: int = 900,
                           pay_wait_s: int = 180) -> DataFrame:
    return run_ordered(_orders(order_log, delay), ["order_id"], "ts",
                       M.OrderReconcile(create_wait_s * 1000, pay_wait_s * 1000), ["status", "tx_id"],
                       ts_out=["create_ts", "pay_ts"])


def ad_limit_stream(ad_clicks: DataFrame, delay: str = "10 seconds", limit: int = 100) -> DataFrame:
    """Clean clicks (``kind = 'clean'``) and warnings (``kind = 'warning'``) of the daily limit.

    The output's ``ts`` is an event-time column, so a windowed aggregation can follow
    in the same query.
    """
    rows = ad_clicks.withColumn("ts", ts_seconds("epoch_s")).withWatermark("ts", delay).withColumn("day", utc_day("ts"))
    return run_ordered(rows, ["user_id", "ad_id", "day"], "ts", M.DailyClickLimit(limit), ["province", "city"],
                       ts_out=["ts"], event_time_out="ts")


def ad_limit_wall_clock_stream(ad_clicks: DataFrame, limit: int = 100) -> DataFrame:
    """The daily click limit by the job's own clock: clicks count in the order in which they arrive, per user and ad,
    whatever time they carry, and a wall-clock timer resets the count at the next UTC midnight.

    No click is late. All numbers seen are kept to recognise copies, as in sensor_max_stream. Pending
    wall-clock timers keep a query running, so this can't end by itself; see ``run_until_read``.
    """
    from eventide.streaming.ordered import run_arrival

    rows = ad_clicks.dropDuplicates(["seq"]).withColumn("click_ms", F.col("epoch_s") * 1000)
    return run_arrival(rows, ["user_id", "ad_id"], M.DailyClickLimit(limit), ["province", "city", "click_ms"], ts_out=["ts"])


def ad_click_counts_stream(ad_clicks: DataFrame, delay: str = "10 seconds", size: str = "1 hour",
                              slide: str = "5 seconds") -> DataFrame:
    """Clean clicks per user and ad in closed windows, as stretches of windows with the same count."""
    clean = ad_limit_stream(ad_clicks, delay).where(F.col("kind") == "clean")
    return sliding_stretches_stream(clean.select("user_id", "ad_id", "ts"), "ts", ["user_id", "ad_id"], size, slide, drop_late=False)


# --- running to completion -------------------------------------------------------------------

#: Least number of partitions for the state of a new query, unless the session asks for fewer.
STATE_PARTITIONS = 24


def start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state lies in two partitions for each core, or in ``STATE_PARTITIONS`` if that is more.

    Every partition of state is opened and committed in each micro-batch, however little it holds, so the usual number
    of shuffle partitions costs more than the rows do. A query keeps its number when it is started again.
    """
    key = "spark.sql.shuffle.partitions"
    asked = spark.conf.get(key)
    spark.conf.set(key, str(min(int(asked), max(2 * spark.sparkContext.defaultParallelism, STATE_PARTITIONS))))
    try:
        # The query takes a copy of the session's settings here.
        return writer.start()
    finally:
        spark.conf.set(key, asked)


def run_append(df: DataFrame, name: str, out: str | None = None, partition_by: Sequence[str] | None = None,
               available_now: bool = True):
    """Run a streaming query in append mode into a Parquet table (exactly once via its checkpoint)."""
    spark = df.sparkSession
    out = out or new_output_dir(spark, name)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/table"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = start(writer.trigger(availableNow=True) if available_now else writer, spark)
    if available_now:
        query.awaitTermination()
    return out


def run_until_read(df: DataFrame, out: str, partition_by: Sequence[str]) -> None:
    """Append to the table ``out``/table until a batch finds no new input, then stop.

    For queries that wall-clock timers keep running. The next run goes on from the checkpoint.
    """
    writer = (df.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/table")
              .partitionBy(*partition_by).trigger(processingTime="1 second"))
    query = start(writer, df.sparkSession)
    while not query.awaitTermination(1):
        batches = query.recentProgress
        # The first batch may be one in which the run before was stopped, planned without the newest input.
        if len(batches) > 1 and batches[-1]["numInputRows"] == 0:
            query.stop()


def run_batches(df: DataFrame, name: str, handle: Callable[[DataFrame, int], None], mode: str = "append",
                out: str | None = None) -> str:
    """Run a streaming query whose micro-batches ``handle(batch, batch_id)`` writes idempotently."""
    spark = df.sparkSession
    out = out or new_output_dir(spark, name)
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(handle)
    start(writer.trigger(availableNow=True), spark).awaitTermination()
    return out


def _batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return handle


def _read(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def _empty_or_read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The per-batch table at ``path``; empty with ``schema`` when no batch has written yet."""
    columns = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*columns)


def run_page_views(spark: SparkSession, user_behavior: DataFrame, out: str | None = None) -> DataFrame:
    out = run_append(page_views_stream(user_behavior), "page_views_stream", out)
    return _read(spark, f"{out}/table", ["window_end", "pv"])


def run_unique_visitors(spark: SparkSession, user_behavior: DataFrame, out: str | None = None) -> DataFrame:
    out = run_append(unique_visitors_stream(user_behavior), "unique_visitors_stream", out)
    return _read(spark, f"{out}/table", ["window_end", "uv"])


def run_channel_counts(spark: SparkSession, market_events: DataFrame, out: str | None = None) -> DataFrame:
    out = run_append(channel_counts_stream(market_events), "channel_counts_stream", out)
    return _read(spark, f"{out}/table", ["window_end", "channel", "behavior", "cnt"])


def run_hot_items(spark: SparkSession, user_behavior: DataFrame, n: int = 3, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "hot_items_stream")
    run_batches(hot_counts_stream(user_behavior, "item_id"), "hot_items_stream",
                _batch_writer(f"{out}/table", lambda b: top_of_stretches(b, "item_id", n, "5 minutes")), out=out)
    return _empty_or_read(spark, f"{out}/table", "window_end TIMESTAMP, rank INT, item_id BIGINT, cnt BIGINT")


def run_hot_pages(spark: SparkSession, web_log_lines: DataFrame, n: int = 3, out: str | None = None) -> DataFrame:
    counts, bad = hot_page_counts_stream(web_log_lines)
    out = out or new_output_dir(spark, "hot_pages_stream")
    run_append(bad, "hot_pages_stream_quarantine", out=f"{out}/quarantine")
    run_batches(counts, "hot_pages_stream", _batch_writer(f"{out}/table", lambda b: top_of_stretches(b, "url", n, "5 seconds")),
                out=out)
    return _empty_or_read(spark, f"{out}/table", "window_end TIMESTAMP, rank INT, url STRING, cnt BIGINT")


def run_word_count(spark: SparkSession, word_lines: DataFrame, out: str | None = None) -> DataFrame:
    """Upserts each batch's changed counts into a table keyed by word; returns current counts."""
    out = out or new_output_dir(spark, "word_count_stream")
    run_batches(word_counts_stream(word_lines), "word_count_stream",
                lambda b, i: upsert_batch(b, i, f"{out}/upserts"), mode="update", out=out)
    return read_upserts(spark, f"{out}/upserts", ["word"], ["word", "cnt"])


def run_allowed_lateness(spark: SparkSession, sensor_readings: DataFrame, out: str | None = None) -> DataFrame:
    """Upserts updated window counts by sensor and window; returns the current counts."""
    out = out or new_output_dir(spark, "sensor_allowed_lateness_stream")
    run_batches(allowed_lateness_stream(sensor_readings), "sensor_allowed_lateness_stream",
                lambda b, i: upsert_batch(b, i, f"{out}/upserts"), mode="update", out=out)
    return read_upserts(spark, f"{out}/upserts", ["sensor_id", "window_end"], ["sensor_id", "window_end", "cnt"])


def run_sensor_max(spark: SparkSession, sensor_readings: DataFrame, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "sensor_running_max_stream")
    run_batches(sensor_max_stream(sensor_readings), "sensor_running_max_stream",
                lambda b, i: upsert_batch(b, i, f"{out}/upserts"), mode="update", out=out)
    return read_upserts(spark, f"{out}/upserts", ["sensor_id"], ["sensor_id", "max_level", "readings"])


def run_login_failures(spark: SparkSession, login_log: DataFrame, out: str | None = None) -> DataFrame:
    df = login_failures_stream(login_log)
    out = run_append(df, "login_failures_stream", out)
    return _read(spark, f"{out}/table", df.columns)


def run_level_jump(spark: SparkSession, sensor_readings: DataFrame, out: str | None = None) -> DataFrame:
    df = level_jump_stream(sensor_readings)
    return _read(spark, f"{run_append(df, 'level_jump_stream', out)}/table", df.columns)


def run_level_rising(spark: SparkSession, sensor_readings: DataFrame, out: str | None = None) -> DataFrame:
    df = level_rising_stream(sensor_readings)
    return _read(spark, f"{run_append(df, 'level_rising_stream', out)}/table", df.columns)


def run_level_alerts(spark: SparkSession, sensor_readings: DataFrame, out: str | None = None) -> DataFrame:
    """Appends alerts of both kinds to one alert table."""
    df = level_alerts_stream(sensor_readings)
    return _read(spark, f"{run_append(df, 'sensor_alerts_stream', out)}/table", df.columns)


def run_alarm_then_recover(spark: SparkSession, alarms: DataFrame, lows: DataFrame, out: str | None = None) -> DataFrame:
    df = alarm_then_recover_stream(alarms, lows)
    return _read(spark, f"{run_append(df, 'sensor_alarm_then_recover_stream', out)}/table", df.columns)


def run_hot_categories(spark: SparkSession, user_behavior: DataFrame, n: int = 3, out: str | None = None) -> DataFrame:
    """Top ``n`` categories by page views per closed 1 h window sliding 5 min."""
    out = out or new_output_dir(spark, "hot_categories_stream")
    rows = user_behavior.where(F.col("category_id").isNotNull())
    run_batches(hot_counts_stream(rows, "category_id"), "hot_categories_stream",
                _batch_writer(f"{out}/table", lambda b: top_of_stretches(b, "category_id", n, "5 minutes")), out=out)
    return _empty_or_read(spark, f"{out}/table", "window_end TIMESTAMP, rank INT, category_id INT, cnt BIGINT")


def run_count_window(spark: SparkSession, sensor_readings: DataFrame, out: str | None = None) -> DataFrame:
    df = count_window_stream(sensor_readings)
    return _read(spark, f"{run_append(df, 'sensor_count_window_stream', out)}/table", df.columns)


def run_order_timeout(spark: SparkSession, order_log: DataFrame, out: str | None = None) -> DataFrame:
    """Paid and timed-out creations, written under their outcome label."""
    df = order_timeout_stream(order_log)
    out = run_append(df, "order_timeout_stream", out, partition_by=["outcome"])
    return _read(spark, f"{out}/table", df.columns)


def run_order_reconcile(spark: SparkSession, order_log: DataFrame, out: str | None = None) -> DataFrame:
    df = order_reconcile_stream(order_log)
    return _read(spark, f"{run_append(df, 'order_reconcile_stream', out)}/table", df.columns)


def run_ad_blacklist(spark: SparkSession, ad_clicks: DataFrame, out: str | None = None) -> DataFrame:
    """Clean clicks and warnings (second output) of the streaming daily limit; returns clean clicks."""
    out = out or new_output_dir(spark, "ad_blacklist_stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("kind") == "clean").drop("kind").write.mode("overwrite").parquet(
            f"{out}/clean/batch_id={batch_id}")
        batch.where(F.col("kind") == "warning").select(
            "user_id", "ad_id", utc_day("ts").alias("day"), "ts", "seq").write.mode("overwrite").parquet(
            f"{out}/warnings/batch_id={batch_id}")
        batch.unpersist()

    run_batches(ad_limit_stream(ad_clicks), "ad_blacklist_stream", handle, out=out)
    return _empty_or_read(spark, f"{out}/clean",
                          "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts TIMESTAMP")


def run_ad_limit_wall_clock(spark: SparkSession, ad_clicks: DataFrame, out: str | None = None) -> DataFrame:
    """Passing clicks under the limit per day of the job's own clock; warnings are the table's rows of kind ``warning``."""
    out = out or new_output_dir(spark, "ad_blacklist_wall_clock")
    df = ad_limit_wall_clock_stream(ad_clicks)
    run_until_read(df, out, ["kind"])
    return spark.read.schema(df.schema).parquet(f"{out}/table").where("kind = 'clean'").drop("kind")


def run_ad_click_counts(spark: SparkSession, ad_clicks: DataFrame, out: str | None = None) -> DataFrame:
    """Appends closed windows to a table and returns one row for each window.

    A click counts in 720 windows, so the table has one row for each stretch of windows with the same count.
    """
    out = run_append(ad_click_counts_stream(ad_clicks, slide="5 seconds"), "ad_click_counts_stream", out)
    stretches = _read(spark, f"{out}/table", ["user_id", "ad_id", "_pos", "_next", "cnt"])
    return expand_by_time(stretches, ["user_id", "ad_id"], ["cnt"], "5 seconds")


# --- jobs over a folder of raw logs, read as streams -------------------------------------------
# Called again with the same ``run`` name, a job goes on where it stopped and reads only new files.

def _stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    from eventide.sources.tables import stream_table
    return stream_table(spark, base_dir, table)


def ad_blacklist_wall_clock_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_ad_limit_wall_clock(spark, _stream(spark, base_dir, "ad_clicks"), out=named_output_dir(spark, "ad_blacklist_wall_clock", run))


def page_views_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_page_views(spark, _stream(spark, base_dir, "user_behavior"), out=named_output_dir(spark, "page_views_stream", run))


def unique_visitors_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_unique_visitors(spark, _stream(spark, base_dir, "user_behavior"), out=named_output_dir(spark, "unique_visitors_stream", run))


def channel_counts_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_channel_counts(spark, _stream(spark, base_dir, "market_events"), out=named_output_dir(spark, "channel_counts_stream", run))


def hot_items_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_hot_items(spark, _stream(spark, base_dir, "user_behavior"), out=named_output_dir(spark, "hot_items_stream", run))


def hot_pages_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_hot_pages(spark, _stream(spark, base_dir, "web_log_lines"), out=named_output_dir(spark, "hot_pages_stream", run))


def sensor_allowed_lateness_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_allowed_lateness(spark, _stream(spark, base_dir, "sensor_readings"),
                                out=named_output_dir(spark, "sensor_allowed_lateness_stream", run))


def word_count_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_word_count(spark, _stream(spark, base_dir, "word_lines"), out=named_output_dir(spark, "word_count_stream", run))


def sensor_alarm_then_recover_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    sides = [_stream(spark, base_dir, "sensor_readings") for _ in range(2)]
    return run_alarm_then_recover(spark, *sides, out=named_output_dir(spark, "sensor_alarm_then_recover_stream", run))


def sensor_running_max_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_sensor_max(spark, _stream(spark, base_dir, "sensor_readings"), out=named_output_dir(spark, "sensor_running_max_stream", run))


def hot_categories_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_hot_categories(spark, _stream(spark, base_dir, "user_behavior"), out=named_output_dir(spark, "hot_categories_stream", run))


def processing_time_page_views_stream(user_behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Page views per hour of arrival (processing) time, counted as rows are read."""
    # All numbers seen are kept to recognise copies, as in sensor_max_stream.
    pv = user_behavior.where(F.col("behavior") == "pv").dropDuplicates(["seq"]).withColumn("ts", F.current_timestamp())
    return pv.groupBy(F.window("ts", interval_text(size)).alias("w")).agg(F.count(F.lit(1)).alias("pv")).select(
        F.col("w.end").alias("window_end"), "pv")


def run_processing_time_page_views(spark: SparkSession, user_behavior: DataFrame,
                                   out: str | None = None) -> DataFrame:
    """Upserts page views per hour of arrival time; returns the current counts."""
    out = out or new_output_dir(spark, "processing_time_page_views_stream")
    run_batches(processing_time_page_views_stream(user_behavior), "processing_time_page_views_stream",
                lambda b, i: upsert_batch(b, i, f"{out}/upserts"), mode="update", out=out)
    return read_upserts(spark, f"{out}/upserts", ["window_end"], ["window_end", "pv"])


def processing_time_page_views_stream_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    return run_processing_time_page_views(spark, _stream(spark, base_dir, "user_behavior"), out=named_output_dir(spark, "processing_time_page_views_stream", run))


SENSOR_RUNNING_MAX_STREAM_SQL = """
SELECT sensor_id, max(level) AS max_level, CAST(count(DISTINCT seq) AS BIGINT) AS readings
FROM sensor_readings WHERE level IS NOT NULL GROUP BY sensor_id
"""

AD_BLACKLIST_WALL_CLOCK_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ad_id, province, city, epoch_s FROM ad_clicks),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) AS click_no FROM c)
SELECT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts FROM n WHERE click_no < 100
"""
