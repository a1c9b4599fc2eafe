"""User function surface: vectorised maps, emitters, folds, two-phase aggregates and keyed processes."""

from pyspark.sql import functions as F

from eventide.operators.routing import connect_map, union_all
from eventide.operators.udx import flat_map_rows, map_rows, per_window, user_aggregate, window_fold
from eventide.sources.tables import read_table
from tests.conftest import data_root

T0 = 1_772_409_600
SENSOR = "sensor_id string, epoch_s long, level int, seq long"


def test_map_and_flat_map(spark):
    df = spark.createDataFrame([("a", T0, 3, 1), ("b", T0, 7, 2)], SENSOR)
    mapped = map_rows(df, lambda p: p.assign(text=p.sensor_id + "_" + p.level.astype(str))[["seq", "text"]],
                      "seq long, text string")
    assert sorted(r["text"] for r in mapped.collect()) == ["a_3", "b_7"]
    emitted = flat_map_rows(df, lambda r: [(r["seq"], i) for i in range(r["level"] % 4)], "seq long, i long")
    assert emitted.count() == 3 + 3


def test_window_fold_running_max_with_own_time(spark):
    df = spark.createDataFrame([("s", T0 + t, lv, t) for t, lv in enumerate([33, 21, 22, 77])], SENSOR)
    rows = df.withColumn("epoch_ts", F.timestamp_seconds("epoch_s"))
    out = window_fold(rows, "epoch_ts", "10 seconds", ["sensor_id"], ["level"],
                      lambda acc, r: F.struct(r["epoch_ts"].alias("epoch_ts"),
                                              F.greatest(acc["level"], r["level"]).alias("level")))
    result = out.collect()[0]["result"]
    assert result["level"] == 77


def test_user_aggregate_matches_builtin(spark):
    df = read_table(spark, f"{data_root()}/sf0.01", "sensor_readings").where("level IS NOT NULL")
    got = user_aggregate(df, ["sensor_id"], lambda: (0, 0), lambda a, r: (a[0] + r["level"], a[1] + 1),
                         lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a: a[0] / a[1], "double")
    want = df.groupBy("sensor_id").agg(F.avg("level").alias("want"))
    joined = got.join(want, "sensor_id")
    assert joined.count() == want.count()
    assert joined.where(F.abs(F.col("result") - F.col("want")) > 1e-9).count() == 0


def test_windows_are_cut_from_shared_batches(spark):
    """Invented readings in batches of three rows: long windows go on over several, and one has no sensor."""
    rows = [(s, T0 + 10 * w + i, i, 0) for w, (s, n) in enumerate([("a", 8), ("a", 1), ("b", 4), (None, 5), ("b", 2)]) for i in range(n)]
    df = spark.createDataFrame(rows, SENSOR).withColumn("ts", F.timestamp_seconds("epoch_s"))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = per_window(df, "ts", "10 seconds", ["sensor_id"],
                           lambda p: p.iloc[:1][["sensor_id", "window_end"]].assign(cnt=len(p), total=p["level"].sum()),
                           "sensor_id string, window_end timestamp, cnt long, total long")
        got = {(r["sensor_id"], int(r["window_end"].timestamp()) - T0): (r["cnt"], r["total"]) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {("a", 10): (8, 28), ("a", 20): (1, 0), ("b", 30): (4, 6), (None, 40): (5, 10), ("b", 50): (2, 1)}
    assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().executedPlan().toString()


def test_union_and_connect(spark):
    a = spark.createDataFrame([("a", T0, 98, 1), ("a", T0, 33, 2)], SENSOR)
    b = spark.createDataFrame([("b", T0, 225, 3), ("b", T0, 24, 4)], SENSOR)
    assert union_all(a, b).count() == 4
    both = connect_map(a, b.withColumnRenamed("level", "vc"),
                       [F.col("sensor_id"), F.col("level").cast("string").alias("v")],
                       [F.col("sensor_id"), F.concat(F.col("vc").cast("string"), F.lit("cm")).alias("v")])
    assert sorted(r["v"] for r in both.collect()) == ["225cm", "24cm", "33", "98"]


def test_hourly_trend_is_the_median_of_all_slopes(spark):
    """Invented levels: steady rise with one wrong reading; equal times form no pair; a lone reading gives no row."""
    from eventide.plans.levels import hourly_trend

    rows = [("a", 0, 0, 1), ("a", 3600 // 4, 10, 2), ("a", 3600 // 2, 20, 3), ("a", 3600 // 2, 400, 4), ("a", 2700, 30, 5),
            ("a", 2700, 30, 5), ("a", 60, None, 6), ("b", 10, 1, 7), ("b", 10, 2, 8), ("a", 3600, 9, 9)]
    found = hourly_trend(spark.createDataFrame(rows, "sensor_id string, epoch_s long, level int, seq long")).collect()
    assert [(r.sensor_id, int(r.window_end.timestamp()), r.readings, r.slope) for r in found] == [("a", 3600, 5, 40.0)]
