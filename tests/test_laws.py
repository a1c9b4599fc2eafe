"""Conservation laws of the jobs on the odd table copy (nulls, repeated rows, repeated keys)."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import marketing, sensors, shop, text
from eventide.sources import ingest
from eventide.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return f"{data_root()}/odd"


def _seqs(df):
    return {r[0] for r in df.select("seq").distinct().collect()}


@pytest.mark.parametrize("table,rows_fn", [("user_behavior", ingest.user_behavior_rows),
                                           ("login_log", ingest.login_rows), ("order_log", ingest.order_rows)])
def test_clean_and_quarantine_hold_every_delivery_once(spark, base, table, rows_fn):
    raw = read_table(spark, base, table)
    valid, bad = rows_fn(raw)
    v, b = valid.select("seq").collect(), bad.select("seq").collect()
    assert len(v) == len({r[0] for r in v}) and len(b) == len({r[0] for r in b})
    assert {r[0] for r in v} | {r[0] for r in b} == _seqs(raw)
    assert not ({r[0] for r in v} & {r[0] for r in b})


def test_web_log_valid_plus_quarantine_is_every_line(spark, base):
    lines = read_table(spark, base, "web_log_lines")
    valid, bad = ingest.web_log_rows(lines)
    assert valid.count() + bad.count() == lines.count()


def test_totals_are_preserved(spark, base):
    ub = read_table(spark, base, "user_behavior")
    pv_seqs = ub.where("behavior = 'pv'").select("seq").distinct().count()
    assert shop.page_views(ub).agg(F.sum("pv")).collect()[0][0] == pv_seqs
    me = read_table(spark, base, "market_events")
    assert marketing.channel_counts(me).agg(F.sum("cnt")).collect()[0][0] == me.count()
    wl = read_table(spark, base, "word_lines")
    tokens = wl.select(F.explode(F.split("value", " ", -1)).alias("t")).where("t <> ''").count()
    assert text.word_count(wl).agg(F.sum("cnt")).collect()[0][0] == tokens
    sr = read_table(spark, base, "sensor_readings")
    readings = sr.where("level IS NOT NULL").select("seq").distinct().count()
    assert sensors.sliding_window(sr).agg(F.sum("cnt")).collect()[0][0] == 3 * readings
    listed = sensors.window_readings(sr).select(F.explode("readings").alias("r")).select("r.seq")
    assert listed.count() == listed.distinct().count() == sr.select("seq").distinct().count()


def test_daily_active_users_bounds(spark, base):
    out = shop.daily_active_users(read_table(spark, base, "user_behavior"), read_table(spark, base, "login_log"),
                                  read_table(spark, base, "ad_clicks")).collect()
    for r in out:
        assert max(r["shop"], r["login"], r["ad"]) <= r["dau"] <= r["shop"] + r["login"] + r["ad"]


def test_running_max_never_decreases(spark, base):
    out = sensors.running_max(read_table(spark, base, "sensor_readings"))
    assert out.where("running_max < level").count() == 0
    sums = sensors.running_sum(read_table(spark, base, "sensor_readings"))
    last = sums.groupBy("sensor_id").agg(F.max_by("running_sum", F.struct("ts", "seq")).alias("last"))
    total = (read_table(spark, base, "sensor_readings").where("level IS NOT NULL").dropDuplicates(["seq"])
             .groupBy("sensor_id").agg(F.sum("level").alias("total")))
    assert last.join(total, "sensor_id").where("last <> total").count() == 0


def test_allowed_lateness_keeps_at_least_late_drop(spark, base):
    sr = read_table(spark, base, "sensor_readings")
    kept = sensors.allowed_lateness(sr).alias("a").join(sensors.late_drop(sr).alias("d"),
                                                        ["sensor_id", "window_end"])
    assert kept.where("a.cnt < d.cnt").count() == 0


def test_processing_time_page_views_counts_every_view_once(spark, base):
    ub = read_table(spark, base, "user_behavior")
    out = shop.processing_time_page_views(ub).collect()
    assert len(out) == 1
    assert out[0]["pv"] == ub.where("behavior = 'pv'").select("seq").distinct().count()
