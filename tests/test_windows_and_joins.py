"""Rolling distinct counts, purchases credited to clicks, and the join of two streams."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.asof import last_before
from eventide.operators.windows import sliding_distinct
from eventide.plans import sensors
from eventide.sources.tables import RAW_SCHEMAS, read_table, stream_table
from eventide.streaming import jobs


def test_sliding_distinct_equals_sets(spark):
    """Invented members with gaps around the window's length."""
    rnd = random.Random(2)
    rows = [(rnd.choice("abcdef"), rnd.choice([rnd.randint(0, 60), rnd.randint(200, 230), 500])) for _ in range(60)]
    df = spark.createDataFrame(rows, "member string, s int").withColumn("ts", F.timestamp_seconds("s"))
    found = {int(r.e): r.members for r in sliding_distinct(df, "ts", "member", "10 seconds", "2 seconds").select(F.unix_seconds("window_end").alias("e"), "members").collect()}
    expected = {end: len({m for m, s in rows if end - 10 <= s < end}) for end in range(0, 600, 2)}
    assert found == {end: n for end, n in expected.items() if n}


def test_last_before_equals_a_loop(spark):
    """Equal times, rows exactly at the limit, and one key with most rows."""
    rnd = random.Random(3)
    clicks = [("x" if rnd.random() < 0.7 else "y", rnd.randint(0, 300), i, f"c{i}") for i in range(120)]
    buys = [(rnd.choice("xyz"), rnd.randint(0, 300), i) for i in range(200)]
    found = last_before(spark.createDataFrame(buys, "k string, t long, seq long"),
                        spark.createDataFrame(clicks, "k string, t long, seq long, name string"), ["k"], "t", "seq", 5, bucket_width=20)
    for r in found.collect():
        best = max(((t, i, name) for k, t, i, name in clicks if k == r.k and t <= r.t and r.t - t < 5), default=None)
        assert (r["last"] and tuple(r["last"])) == best
    assert found.count() == len(buys)


def test_two_streams_pair_like_the_batch_job_and_resume(spark, tmp_path):
    """Invented readings, some late, arrive in three files; the run stops after each and goes on from its checkpoint."""
    rnd = random.Random(9)
    data = [(f"s{rnd.randint(0, 5)}", 1_772_409_600 + i // 2 - (rnd.random() < 0.2) * rnd.randint(0, 14), rnd.choice([None, 10, 50, 70, 100, 101, 150]), i)
            for i in range(900)]
    data += data[100:110]
    table = f"{tmp_path}/sensor_readings.parquet"
    rows = spark.createDataFrame(data, RAW_SCHEMAS["sensor_readings"])
    for part in range(3):
        rows.where(f"seq DIV 300 = {part}").coalesce(1).write.mode("append").parquet(table)
        found = jobs.run_alarm_then_recover(spark, *[stream_table(spark, str(tmp_path), "sensor_readings") for _ in range(2)], out=f"{tmp_path}/run")
    pairs = {(r.a_seq, r.b_seq): r for r in found.collect()}
    assert len(pairs) == found.count() > 0
    batch = {(r.a_seq, r.b_seq): r for r in sensors.alarm_then_recover(rows).select(found.columns).collect()}
    assert all(batch[p] == r for p, r in pairs.items())
    # Only readings 10 s or more behind the newest one read before may have been dropped.
    newest, late = 0, set()
    for r in sorted(set(rows.collect()), key=lambda r: r.seq):
        late |= {r.seq} if r.epoch_s <= newest - 10 else set()
        newest = max(newest, r.epoch_s)
    assert all(a in late or b in late for a, b in batch.keys() - pairs.keys())
