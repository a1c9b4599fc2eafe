"""Streams equal their batch jobs: several input files, a restart from the checkpoint, and an
end-of-input row so that nothing stays buffered behind the watermark."""

import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.functions.time import from_millis
from eventide.plans import orders, sensors, shop, text
from eventide.plans.text import lines_to_topic_job
from eventide.session import work_dir
from eventide.sources.tables import RAW_SCHEMAS, read_table, stream_table
from eventide.streaming import jobs
from tests.conftest import data_root
from tests.helpers import normalise

FAR = 4_102_444_800


def _chunks(spark, df, table, parts, order="seq"):
    """Write ``df`` as ``parts`` files in arrival order; returns the folder and the file paths."""
    folder = f"{work_dir(spark)}/test-input/{uuid.uuid4().hex}"
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    files = []
    for p in range(1, parts + 1):
        path = f"{folder}/staging/part{p}"
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    os.makedirs(f"{folder}/live", exist_ok=True)
    return folder, files


def _release(folder, files):
    for path in files:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(f"{path}/{name}", f"{folder}/live/{os.path.basename(path)}-{name}")


def _same(a, b):
    cols = list(a.columns)
    left, right = normalise(a.toPandas(), cols), normalise(b.select(cols).toPandas(), cols)
    assert len(left) == len(right)
    assert left.equals(right)


def test_word_count_stream_restart(spark):
    lines = read_table(spark, f"{data_root()}/sf0.01", "word_lines")
    folder, files = _chunks(spark, lines, "word_lines", 4, "line_id")
    def src():
        return spark.readStream.schema(RAW_SCHEMAS["word_lines"]).parquet(f"{folder}/live")
    out = f"{folder}/out"
    _release(folder, files[:2])
    jobs.run_word_count(spark, src(), out)
    _release(folder, files[2:])
    result = jobs.run_word_count(spark, src(), out)       # restart from the same checkpoint
    _same(result, text.word_count(lines))


def test_level_jump_and_rising_stream_restart(spark):
    readings = read_table(spark, f"{data_root()}/sf0.01", "sensor_readings")
    # A made-up end-of-input reading of a sensor of its own, far in the future.
    end = spark.createDataFrame([("~end", FAR, 0, 10**9)], RAW_SCHEMAS["sensor_readings"])
    folder, files = _chunks(spark, readings.unionByName(end), "sensor_readings", 3)
    def src():
        return spark.readStream.schema(RAW_SCHEMAS["sensor_readings"]).parquet(f"{folder}/live")
    _release(folder, files[:2])
    jobs.run_level_jump(spark, src(), f"{folder}/jump")
    jobs.run_level_rising(spark, src(), f"{folder}/rise")
    _release(folder, files[2:])
    _same(jobs.run_level_jump(spark, src(), f"{folder}/jump"), sensors.level_jump(readings))
    _same(jobs.run_level_rising(spark, src(), f"{folder}/rise"), sensors.level_rising(readings).drop("level"))


def test_sensor_alerts_stream_equals_batch(spark):
    readings = read_table(spark, f"{data_root()}/odd", "sensor_readings")
    end = spark.createDataFrame([("~end", FAR, 0, 10**9)], RAW_SCHEMAS["sensor_readings"])
    folder, files = _chunks(spark, readings.unionByName(end), "sensor_readings", 2)
    _release(folder, files)
    got = jobs.run_level_alerts(spark, spark.readStream.schema(RAW_SCHEMAS["sensor_readings"]).parquet(f"{folder}/live"))
    _same(got, sensors.sensor_alerts(readings))


def test_hot_categories_stream_windows_equal_batch(spark):
    base = f"{data_root()}/sf0.01"
    got = jobs.run_hot_categories(spark, stream_table(spark, base, "user_behavior"))
    want = shop.hot_categories(read_table(spark, base, "user_behavior")).join(
        got.select("window_end").distinct(), "window_end")
    assert got.count() > 0
    _same(got, want)


def test_order_streams_equal_batch(spark):
    log = read_table(spark, f"{data_root()}/sf0.01", "order_log")
    end = spark.createDataFrame([(-1, "create", None, FAR, 10**9)], RAW_SCHEMAS["order_log"])
    folder, files = _chunks(spark, log.unionByName(end), "order_log", 1)
    _release(folder, files)
    def src():
        return spark.readStream.schema(RAW_SCHEMAS["order_log"]).parquet(f"{folder}/live")
    _same(jobs.run_order_timeout(spark, src()), orders.order_timeout(log))
    _same(jobs.run_order_reconcile(spark, src()), orders.order_reconcile(log))


def test_hot_items_stream_windows_equal_batch(spark):
    base = f"{data_root()}/sf0.01"
    got = jobs.run_hot_items(spark, stream_table(spark, base, "user_behavior"))
    want = shop.hot_items(read_table(spark, base, "user_behavior")).join(
        got.select("window_end").distinct(), "window_end")
    assert got.count() > 0
    _same(got, want)


@pytest.mark.parametrize("name", ["page_views", "channel_counts"])
def test_window_streams_never_exceed_batch(spark, name):
    base = f"{data_root()}/sf0.01"
    if name == "page_views":
        got = jobs.run_page_views(spark, stream_table(spark, base, "user_behavior"))
        want = shop.page_views(read_table(spark, base, "user_behavior"))
        keys, value = ["window_end"], "pv"
    else:
        from eventide.plans.marketing import channel_counts
        got = jobs.run_channel_counts(spark, stream_table(spark, base, "market_events"))
        want = channel_counts(read_table(spark, base, "market_events"))
        keys, value = ["window_end", "channel", "behavior"], "cnt"
    joined = got.alias("g").join(want.alias("w"), [F.col(f"g.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys])
    assert joined.count() == got.count()
    assert joined.where(F.col(f"g.{value}") != F.col(f"w.{value}")).count() == 0


def test_allowed_lateness_stream_counts_every_reading_of_one_batch(spark):
    """In a single micro-batch nothing is late, so the upserted counts equal plain window counts."""
    base = f"{data_root()}/sf0.01"
    got = jobs.run_allowed_lateness(spark, stream_table(spark, base, "sensor_readings"))
    want = sensors.late_drop(read_table(spark, base, "sensor_readings"), delay_s=10**9)
    _same(got, want)


def test_hot_pages_stream_windows_equal_batch(spark):
    from eventide.plans import web

    base = f"{data_root()}/sf0.01"
    got = jobs.run_hot_pages(spark, stream_table(spark, base, "web_log_lines"))
    want = web.hot_pages(read_table(spark, base, "web_log_lines"))[0].join(
        got.select("window_end").distinct(), "window_end")
    assert got.count() > 0
    _same(got, want)


def test_processing_time_page_views_stream_counts_every_view_once(spark):
    base = f"{data_root()}/odd"
    got = jobs.run_processing_time_page_views(spark, stream_table(spark, base, "user_behavior"))
    views = read_table(spark, base, "user_behavior").where("behavior = 'pv'").select("seq").distinct().count()
    assert got.agg(F.sum("pv")).collect()[0][0] == views


def test_wall_clock_click_limit_counts_by_arrival(spark):
    """Invented clicks of one user, some copied, whose times run backwards over two days; the job is stopped once in between."""
    clicks = spark.createDataFrame(
        [(1, 7, "P", "C", 1_772_409_600 - 1000 * i, i) for i in [*range(120), 50, 99]] + [(2, 8, "P", None, 1_772_409_600, 500)],
        RAW_SCHEMAS["ad_clicks"])
    folder, files = _chunks(spark, clicks, "ad_clicks", 2)

    def run():
        src = spark.readStream.schema(RAW_SCHEMAS["ad_clicks"]).parquet(f"{folder}/live")
        return jobs.run_ad_limit_wall_clock(spark, src, f"{folder}/out")

    _release(folder, files[:1])
    run()
    _release(folder, files[1:])
    got = {r["seq"]: r["ts"] for r in run().withColumn("ts", F.unix_seconds("ts")).collect()}
    assert got == {i: 1_772_409_600 - 1000 * i for i in range(99)} | {500: 1_772_409_600}
    warnings = spark.read.parquet(f"{folder}/out/table").where("kind = 'warning'")
    assert [(r["user_id"], r["ad_id"], r["seq"]) for r in warnings.collect()] == [(1, 7, 99)]


def test_ordered_stream_reads_a_backlog_in_small_batches(spark):
    """Rows wait in the buffer over several batches, and none is lost or out of order."""
    readings = read_table(spark, f"{data_root()}/odd", "sensor_readings").where("sensor_id < 'ws_000_0006'")
    end = spark.createDataFrame([("~end", FAR, 0, 10**9)], RAW_SCHEMAS["sensor_readings"])
    # Every file spans all days, so a high watermark would drop rows: the delay is longer than the data.
    folder, files = _chunks(spark, readings.unionByName(end), "sensor_readings", 5)
    _release(folder, files)
    src = spark.readStream.schema(RAW_SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", "1").parquet(f"{folder}/live")
    out = jobs.run_append(jobs.level_jump_stream(src, delay="30 days"), "level_jump_backlog")
    _same(spark.read.parquet(f"{out}/table"), sensors.level_jump(readings))


def test_unique_visitors_stream_never_exceeds_batch(spark):
    base = f"{data_root()}/sf0.01"
    got = jobs.run_unique_visitors(spark, stream_table(spark, base, "user_behavior"))
    want = shop.unique_visitors(read_table(spark, base, "user_behavior"))
    joined = got.alias("g").join(want.alias("w"), "window_end")
    assert got.count() > 0 and joined.count() == got.count()
    assert joined.where("g.uv <> w.uv").count() == 0


def test_login_failures_and_count_window_streams_equal_batch(spark):
    from eventide.plans import logins

    logs = read_table(spark, f"{data_root()}/odd", "login_log")
    end = spark.createDataFrame([(-1, None, "success", FAR, 10**9)], RAW_SCHEMAS["login_log"])
    folder, files = _chunks(spark, logs.unionByName(end), "login_log", 1)
    _release(folder, files)
    got = jobs.run_login_failures(spark, spark.readStream.schema(RAW_SCHEMAS["login_log"]).parquet(f"{folder}/live"))
    _same(got, logins.login_failures(logs))

    readings = read_table(spark, f"{data_root()}/odd", "sensor_readings")
    end = spark.createDataFrame([("~end", FAR, 0, 10**9)], RAW_SCHEMAS["sensor_readings"])
    folder, files = _chunks(spark, readings.unionByName(end), "sensor_readings", 1)
    _release(folder, files)
    got = jobs.run_count_window(spark, spark.readStream.schema(RAW_SCHEMAS["sensor_readings"]).parquet(f"{folder}/live"))
    _same(got, sensors.count_window(readings))


def test_empty_input_and_folder_tables(spark):
    folder = f"{work_dir(spark)}/test-input/{uuid.uuid4().hex}"
    os.makedirs(f"{folder}/empty")
    empty = spark.readStream.schema(RAW_SCHEMAS["user_behavior"]).parquet(f"{folder}/empty")
    out = jobs.run_hot_items(spark, empty)
    assert out.count() == 0 and out.columns == ["window_end", "rank", "item_id", "cnt"]
    # A table stored as a folder of files named like the table.
    read_table(spark, f"{data_root()}/sf0.001", "word_lines").repartition(3).write.parquet(
        f"{folder}/word_lines.parquet")
    got = jobs.run_word_count(spark, stream_table(spark, folder, "word_lines"))
    _same(got, text.word_count(read_table(spark, f"{data_root()}/sf0.001", "word_lines")))


def test_click_counts_table_holds_stretches_of_windows(spark, tmp_path):
    """Two invented clicks of one user and ad: 1,440 windows are returned, but only few rows are written for them."""
    start = 1_772_409_600
    rows = [(1, 7, "P", None, start, 1), (1, 7, "P", None, start + 7200, 2), (2, 7, "P", None, start + 90_000, 3)]
    _write(spark, f"{tmp_path}/ad_clicks.parquet", rows, RAW_SCHEMAS["ad_clicks"])
    got = jobs.run_ad_click_counts(spark, stream_table(spark, str(tmp_path), "ad_clicks"), f"{tmp_path}/out")
    assert got.where("user_id = 1").count() == 1440
    assert spark.read.parquet(f"{tmp_path}/out/table").count() < 10


def test_state_partitions_follow_cores_not_shuffle_partitions(spark, tmp_path):
    """An invented order, in a session with many shuffle partitions; the session keeps its setting."""
    _write(spark, f"{tmp_path}/order_log.parquet", [(1, "create", None, 1_772_409_600, 1)], RAW_SCHEMAS["order_log"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        jobs.run_append(jobs.order_timeout_stream(stream_table(spark, str(tmp_path), "order_log")), "order_timeout_stream", f"{tmp_path}/out")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(f"{tmp_path}/out/_checkpoint/state/0") if name.isdigit()]
    assert len(partitions) == jobs.STATE_PARTITIONS


def test_missing_times_do_not_overflow():
    """Memory that held huge numbers before must not matter to a missing time."""
    values = pd.Series([None, 1_772_409_601_000] * 20)
    for _ in range(200):
        del [np.full(40, 1.7e308) for _ in range(12)][:]
        times = from_millis(values)
    assert times.isna().tolist() == [True, False] * 20
    assert times[1] == pd.Timestamp(1_772_409_601, unit="s", tz="UTC")


def _write(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_readings_far_behind_still_count(spark, tmp_path):
    """Two runs of one named stream: a reading 200,000 numbers late raises the maximum, a copy changes nothing."""
    schema, folder = RAW_SCHEMAS["sensor_readings"], f"{tmp_path}/sensor_readings.parquet"
    _write(spark, folder, [("a", 1000, 10, 200000)], schema)
    jobs.sensor_running_max_stream_job(spark, str(tmp_path), run=tmp_path.name)
    _write(spark, folder, [("a", 5, 99, 5), ("a", 1000, 10, 200000)], schema)
    found = jobs.sensor_running_max_stream_job(spark, str(tmp_path), run=tmp_path.name).collect()
    assert [(r.sensor_id, r.max_level, r.readings) for r in found] == [("a", 99, 2)]


def test_named_topic_run_publishes_each_line_once(spark, tmp_path):
    folder = f"{tmp_path}/word_lines.parquet"
    for part in (["one", "two"], ["three"]):
        _write(spark, folder, [(hash(w), w) for w in part], RAW_SCHEMAS["word_lines"])
        found = lines_to_topic_job(spark, str(tmp_path), run=tmp_path.name)
    assert sorted(r.value for r in found.collect()) == ["one", "three", "two"]


def test_late_reading_corrects_its_window(spark, tmp_path):
    """The second batch brings a reading 4 s late for an open window, a copy, and one whose window is long past."""
    schema, folder = RAW_SCHEMAS["sensor_readings"], f"{tmp_path}/sensor_readings.parquet"
    for part in ([("a", 100, 1, 1), ("a", 104, 1, 2)], [("a", 100, 5, 3), ("a", 104, 1, 2), ("a", 120, 1, 4)], [("a", 100, 1, 5)]):
        _write(spark, folder, part, schema)
        found = jobs.sensor_allowed_lateness_stream_job(spark, str(tmp_path), run=tmp_path.name)
    assert sorted((int(r.window_end.timestamp()), r.cnt) for r in found.collect()) == [(102, 2), (106, 1), (122, 1)]
