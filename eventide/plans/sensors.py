"""Water-level sensor jobs: alerts, running values, windows, routing and late-data handling.

Per-sensor order is ``(ts, seq)``. Ordered work uses ``ordered_scan`` with one-minute
time slices, so a sensor that reports far more often than the others still spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ts_seconds
from eventide.operators.dedup import unique_deliveries
from eventide.operators.lateness import with_arrival_watermark
from eventide.operators.patterns import followed_by_any
from eventide.operators.routing import tag_by_thresholds, union_all
from eventide.operators.sequence import ordered_scan, time_bucket
from eventide.operators.windows import count_blocks, sliding_aggregate, tumbling_aggregate, window_collect
from eventide.session import new_output_dir
from eventide.sources.sinks import read_back, write_outputs, write_table
from eventide.sources.tables import read_table

KEY = ["sensor_id"]
ORDER = ["epoch_s", "seq"]
LEVEL_TAGS = [("normal", 50), ("warn", 100), ("alarm", None)]  # upper bounds in cm, inclusive


def _bucket(width: int = 60):
    return time_bucket("epoch_s", width)


def readings_with_level(sensor_readings: DataFrame) -> DataFrame:
    return sensor_readings.where(F.col("level").isNotNull())


def previous_delta(sensor_readings: DataFrame) -> DataFrame:
    """Each reading with the same sensor's previous level and the difference (NULL for the first)."""
    scanned = ordered_scan(readings_with_level(sensor_readings), KEY, ORDER, _bucket(), unique=["seq"],
                           previous={"prev_level": "level"})
    return scanned.select("seq", "sensor_id", ts_seconds("epoch_s").alias("ts"), "level", "prev_level",
                          (F.col("level") - F.col("prev_level")).alias("delta"))


def level_jump(sensor_readings: DataFrame, jump: int = 40) -> DataFrame:
    """Readings at least ``jump`` above the same sensor's previous reading; falls never alert."""
    d = previous_delta(sensor_readings)
    return d.where(F.col("delta") >= jump).select("seq", "sensor_id", "ts", "prev_level", "level")


def level_rising(sensor_readings: DataFrame, hold_s: int = 5) -> DataFrame:
    """Alert when a level rises and no fall follows within ``hold_s`` seconds.

    A first reading or a fall starts a run; the run's first strict rise sets the
    deadline ``rise + hold_s``; the run alerts unless the next run's opening fall is at
    or before the deadline. Runs are numbered by a running count of their starts, so
    "the next run" is an equi-join on ``(sensor, run + 1)``.
    """
    prev = ordered_scan(readings_with_level(sensor_readings), KEY, ORDER, _bucket(), unique=["seq"],
                        previous={"_prev": "level"}, keep_layout=True)
    flagged = (prev.withColumn("_start", (F.col("_prev").isNull() | (F.col("level") < F.col("_prev"))).cast("int"))
               .withColumn("_rise", F.col("level") > F.col("_prev")))
    runs = ordered_scan(flagged, KEY, ORDER, _bucket(), running_sum={"_run": "_start"})
    rises = runs.where(F.col("_rise")).groupBy("sensor_id", "_run").agg(
        F.min(F.struct("epoch_s", "seq", "level")).alias("r"))
    next_start = runs.where(F.col("_start") == 1).select(
        "sensor_id", (F.col("_run") - 1).alias("_run"), F.col("epoch_s").alias("_next_fall"))
    alerts = rises.join(next_start, ["sensor_id", "_run"], "left").where(
        F.col("_next_fall").isNull() | (F.col("_next_fall") > F.col("r.epoch_s") + hold_s))
    return alerts.select(F.col("r.seq").alias("rise_seq"), "sensor_id", ts_seconds("r.epoch_s").alias("rise_ts"),
                         ts_seconds(F.col("r.epoch_s") + hold_s).alias("alert_ts"),
                         F.col("r.level").alias("level"))


def sensor_alerts(sensor_readings: DataFrame, hold_s: int = 5, jump: int = 40) -> DataFrame:
    """Rising-level and level-jump alerts in one shape, ``kind`` telling them apart."""
    rising = level_rising(sensor_readings, hold_s).select(
        F.lit("rising").alias("kind"), F.col("rise_seq").alias("event_seq"), "sensor_id",
        F.col("rise_ts").alias("event_ts"), "level", "alert_ts")
    jumps = level_jump(sensor_readings, jump).select(
        F.lit("jump").alias("kind"), F.col("seq").alias("event_seq"), "sensor_id", F.col("ts").alias("event_ts"),
        "level", F.col("ts").alias("alert_ts"))
    return union_all(rising, jumps)


def running_max(sensor_readings: DataFrame) -> DataFrame:
    """Largest level so far per sensor, one row per reading."""
    s = ordered_scan(readings_with_level(sensor_readings), KEY, ORDER, _bucket(), unique=["seq"],
                     running_max={"running_max": "level"})
    return s.select("seq", "sensor_id", ts_seconds("epoch_s").alias("ts"), "level", "running_max")


def running_sum(sensor_readings: DataFrame) -> DataFrame:
    """Sum of levels so far per sensor (bigint), one row per reading."""
    rows = readings_with_level(sensor_readings).withColumn("_lv", F.col("level").cast("long"))
    s = ordered_scan(rows, KEY, ORDER, _bucket(), unique=["seq"], running_sum={"running_sum": "_lv"})
    return s.select("seq", "sensor_id", ts_seconds("epoch_s").alias("ts"), "level", "running_sum")


def window_stats(sensor_readings: DataFrame, size="3 seconds") -> DataFrame:
    """Count, level sum and maximum per sensor and tumbling window."""
    rows = unique_deliveries(readings_with_level(sensor_readings), "seq").withColumn("ts", ts_seconds("epoch_s"))
    return tumbling_aggregate(rows, "ts", size, KEY, [F.count(F.lit(1)).alias("cnt"),
                                                      F.sum("level").cast("long").alias("sum_level"),
                                                      F.max("level").alias("max_level")])


def sliding_window(sensor_readings: DataFrame, size="3 seconds", slide="1 second") -> DataFrame:
    """Reading count and level sum per sensor in windows of ``size`` sliding by ``slide``."""
    rows = unique_deliveries(readings_with_level(sensor_readings), "seq").withColumn("ts", ts_seconds("epoch_s"))
    out = sliding_aggregate(rows, "ts", size, slide, KEY, {"cnt": F.count(F.lit(1)),
                                                          "sum_level": F.sum("level").cast("long")})
    return out.select("sensor_id", "window_end", "cnt", "sum_level")


def count_window(sensor_readings: DataFrame, n: int = 10) -> DataFrame:
    """Aggregates over each full block of ``n`` consecutive readings per sensor."""
    numbered = ordered_scan(readings_with_level(sensor_readings), KEY, ORDER, _bucket(), unique=["seq"],
                            position="_pos")
    blocks = count_blocks(numbered, KEY, "_pos", n, [
        F.min_by("seq", "_pos").alias("first_seq"), F.max_by("seq", "_pos").alias("last_seq"),
        F.sum("level").cast("long").alias("sum_level"), F.max("level").alias("max_level")])
    return blocks.select("sensor_id", "block", "first_seq", "last_seq", "sum_level", "max_level",
                         (F.col("sum_level") / F.lit(n)).cast("double").alias("avg_level"))


def window_readings(sensor_readings: DataFrame, size="2 seconds") -> DataFrame:
    """Every reading of a sensor per tumbling window, sorted by ``(ts, seq)``, NULL levels kept."""
    rows = unique_deliveries(sensor_readings, "seq").withColumn("ts", ts_seconds("epoch_s"))
    out = window_collect(rows, "ts", size, KEY, ["ts", "seq", "level"])
    return out.select("sensor_id", "window_start", "window_end", "readings")


def _arrival_windows(sensor_readings: DataFrame, size_s: int, delay_s: int) -> DataFrame:
    rows = unique_deliveries(sensor_readings, "seq")
    rows = with_arrival_watermark(rows, "epoch_s", "seq", delay_s)
    return rows.withColumn("_end", (F.floor(F.col("epoch_s") / size_s) + 1).cast("long") * size_s)


def late_drop(sensor_readings: DataFrame, size_s: int = 2, delay_s: int = 2) -> DataFrame:
    """Tumbling counts per sensor, dropping readings whose window closed before they arrived.

    Arrival order is ``seq``; a reading is late when its window end is at or before
    the watermark (largest earlier event time minus ``delay_s``).
    """
    rows = _arrival_windows(sensor_readings, size_s, delay_s)
    kept = rows.where(F.col("watermark").isNull() | (F.col("_end") > F.col("watermark")))
    out = kept.groupBy("sensor_id", "_end").agg(F.count(F.lit(1)).alias("cnt"))
    return out.select("sensor_id", ts_seconds("_end").alias("window_end"), "cnt")


def allowed_lateness(sensor_readings: DataFrame, size_s: int = 2, delay_s: int = 2,
                     lateness_s: int = 3) -> DataFrame:
    """Tumbling counts that keep windows open ``lateness_s`` longer; late readings update them.

    ``late_updates`` counts the kept readings that arrived after their window had fired,
    each of which re-emits the window's result.
    """
    rows = _arrival_windows(sensor_readings, size_s, delay_s)
    kept = rows.where(F.col("watermark").isNull() | (F.col("_end") + lateness_s > F.col("watermark")))
    out = kept.groupBy("sensor_id", "_end").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(F.col("_end") <= F.col("watermark"), 1)).alias("late_updates"))
    return out.select("sensor_id", ts_seconds("_end").alias("window_end"), "cnt", "late_updates")


def alarm_then_recover(sensor_readings: DataFrame, within_s: int = 60) -> DataFrame:
    """Every alarm reading (level > 100) paired with every later low reading (<= 50) within ``within_s``."""
    rows = unique_deliveries(readings_with_level(sensor_readings), "seq").select("sensor_id", "seq", "epoch_s", "level")
    pairs = followed_by_any(rows.where(F.col("level") > 100), rows.where(F.col("level") <= 50),
                            KEY, "epoch_s", "seq", within_s)
    return pairs.select("sensor_id", "a_seq", "b_seq", ts_seconds("a_epoch_s").alias("a_ts"),
                        ts_seconds("b_epoch_s").alias("b_ts"), "a_level", "b_level")


def routing(sensor_readings: DataFrame) -> DataFrame:
    """Each reading tagged normal (<= 50), warn (51 to 100) or alarm (> 100); NULL levels left out."""
    rows = unique_deliveries(readings_with_level(sensor_readings), "seq")
    return rows.select("seq", "sensor_id", ts_seconds("epoch_s").alias("ts"), "level",
                       tag_by_thresholds(F.col("level"), LEVEL_TAGS).alias("tag"))


def side_output(sensor_readings: DataFrame, threshold: int = 5) -> DataFrame:
    """Levels of at least ``threshold`` go to the side as integers; the rest to main as text."""
    rows = unique_deliveries(readings_with_level(sensor_readings), "seq")
    side = F.col("level") >= threshold
    return rows.select("seq", F.when(side, F.lit("side")).otherwise(F.lit("main")).alias("branch"),
                       F.when(side, F.col("level")).alias("side_level"),
                       F.when(~side, F.concat_ws(",", "sensor_id", F.col("epoch_s").cast("string"),
                                                 F.col("level").cast("string"))).alias("main_text"))


# --- jobs over a folder of raw logs -------------------------------------------------------

def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def level_rising_job(spark, base_dir):
    return level_rising(_readings(spark, base_dir)).drop("level")


def level_jump_job(spark, base_dir):
    return level_jump(_readings(spark, base_dir))


def sensor_alerts_job(spark, base_dir):
    """Writes both kinds of alerts to one alert table and returns it."""
    out = new_output_dir(spark, "sensor_alerts")
    alerts = sensor_alerts(_readings(spark, base_dir))
    write_table(alerts, out)
    return read_back(spark, out, alerts.columns)


def sensor_previous_delta_job(spark, base_dir):
    return previous_delta(_readings(spark, base_dir))


def sensor_running_max_job(spark, base_dir):
    return running_max(_readings(spark, base_dir))


def sensor_running_sum_job(spark, base_dir):
    return running_sum(_readings(spark, base_dir))


def sensor_window_stats_job(spark, base_dir):
    return window_stats(_readings(spark, base_dir)).select("sensor_id", "window_end", "cnt", "sum_level",
                                                           "max_level")


def sensor_sliding_window_job(spark, base_dir):
    return sliding_window(_readings(spark, base_dir))


def sensor_count_window_job(spark, base_dir):
    return count_window(_readings(spark, base_dir))


def sensor_window_readings_job(spark, base_dir):
    return window_readings(_readings(spark, base_dir))


def sensor_late_drop_job(spark, base_dir):
    return late_drop(_readings(spark, base_dir))


def sensor_allowed_lateness_job(spark, base_dir):
    """Writes the window results as an upsert table keyed by sensor and window."""
    out = new_output_dir(spark, "sensor_allowed_lateness")
    write_table(allowed_lateness(_readings(spark, base_dir)), out)
    return read_back(spark, out, ["sensor_id", "window_end", "cnt", "late_updates"])


def sensor_alarm_then_recover_job(spark, base_dir):
    return alarm_then_recover(_readings(spark, base_dir))


def sensor_routing_job(spark, base_dir):
    """Writes each tag to its own output and normal plus warn as one merged output."""
    tagged = routing(_readings(spark, base_dir))
    out = new_output_dir(spark, "sensor_routing")
    columns = {c: F.col(c) for c in tagged.columns}
    written = write_outputs(tagged, f"{out}/by_tag", {tag: (F.col("tag") == tag, columns) for tag, _ in LEVEL_TAGS})
    write_table(union_all(written["normal"], written["warn"]), f"{out}/normal_and_warn")
    return union_all(*written.values())


def sensor_side_output_job(spark, base_dir):
    """Writes the main text branch and the integer side branch as two outputs of one job."""
    rows = side_output(_readings(spark, base_dir))
    out = new_output_dir(spark, "sensor_side_output")
    write_table(rows, out, partition_by=["branch"])
    return read_back(spark, out, ["seq", "branch", "side_level", "main_text"])


# --- expected results as DuckDB SQL over the raw logs registered as views -------------------------

_READINGS = "(SELECT DISTINCT seq, sensor_id, epoch_s, level FROM sensor_readings WHERE level IS NOT NULL)"

SENSOR_PREVIOUS_DELTA_SQL = f"""
WITH p AS (SELECT *, lag(level) OVER (PARTITION BY sensor_id ORDER BY epoch_s, seq) AS prev_level FROM {_READINGS})
SELECT seq, sensor_id, make_timestamp(epoch_s * 1000000) AS ts, level, prev_level,
       level - prev_level AS delta FROM p
"""

LEVEL_JUMP_SQL = f"""
WITH p AS (SELECT *, lag(level) OVER (PARTITION BY sensor_id ORDER BY epoch_s, seq) AS prev_level FROM {_READINGS})
SELECT seq, sensor_id, make_timestamp(epoch_s * 1000000) AS ts, prev_level, level FROM p
WHERE level - prev_level >= 40
"""

LEVEL_RISING_SQL = f"""
WITH p AS (SELECT *, lag(level) OVER (PARTITION BY sensor_id ORDER BY epoch_s, seq) AS prev FROM {_READINGS}),
f AS (SELECT *, CAST(prev IS NULL OR level < prev AS INTEGER) AS st, level > prev AS rise FROM p),
r AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS run FROM f),
rises AS (SELECT sensor_id, run, min({{'e': epoch_s, 's': seq}}) AS m FROM r WHERE rise GROUP BY 1, 2),
starts AS (SELECT sensor_id, run - 1 AS run, epoch_s AS nf FROM r WHERE st = 1)
SELECT m.s AS rise_seq, rises.sensor_id, make_timestamp(m.e * 1000000) AS rise_ts,
       make_timestamp((m.e + 5) * 1000000) AS alert_ts
FROM rises LEFT JOIN starts USING (sensor_id, run) WHERE nf IS NULL OR nf > m.e + 5
"""

SENSOR_RUNNING_MAX_SQL = f"""
SELECT seq, sensor_id, make_timestamp(epoch_s * 1000000) AS ts, level,
       max(level) OVER (PARTITION BY sensor_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS running_max
FROM {_READINGS}
"""

SENSOR_RUNNING_SUM_SQL = f"""
SELECT seq, sensor_id, make_timestamp(epoch_s * 1000000) AS ts, level,
       CAST(sum(level) OVER (PARTITION BY sensor_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS running_sum
FROM {_READINGS}
"""

SENSOR_WINDOW_STATS_SQL = f"""
SELECT sensor_id, make_timestamp((CAST(floor(epoch_s / 3) AS BIGINT) + 1) * 3 * 1000000) AS window_end,
       CAST(count(*) AS BIGINT) AS cnt, CAST(sum(level) AS BIGINT) AS sum_level, max(level) AS max_level
FROM {_READINGS} GROUP BY 1, 2
"""

SENSOR_SLIDING_WINDOW_SQL = f"""
SELECT sensor_id, make_timestamp((epoch_s + r.k) * 1000000) AS window_end, CAST(count(*) AS BIGINT) AS cnt,
       CAST(sum(level) AS BIGINT) AS sum_level
FROM {_READINGS} CROSS JOIN range(1, 4) AS r(k) GROUP BY sensor_id, epoch_s + r.k
"""

SENSOR_COUNT_WINDOW_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY epoch_s, seq) AS pos FROM {_READINGS})
SELECT sensor_id, CAST((pos - 1) // 10 AS BIGINT) AS block, arg_min(seq, pos) AS first_seq,
       arg_max(seq, pos) AS last_seq, CAST(sum(level) AS BIGINT) AS sum_level, max(level) AS max_level,
       sum(level) / 10.0 AS avg_level
FROM n GROUP BY 1, 2 HAVING count(*) = 10
"""

SENSOR_WINDOW_READINGS_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, epoch_s, level FROM sensor_readings)
SELECT sensor_id, make_timestamp(CAST(floor(epoch_s / 2) AS BIGINT) * 2 * 1000000) AS window_start,
       make_timestamp((CAST(floor(epoch_s / 2) AS BIGINT) + 1) * 2 * 1000000) AS window_end,
       list({'ts': make_timestamp(epoch_s * 1000000), 'seq': seq, 'level': level} ORDER BY epoch_s, seq)
         AS readings
FROM r GROUP BY 1, 2, 3
"""

_ARRIVAL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, epoch_s, level FROM sensor_readings),
w AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
             (CAST(floor(epoch_s / 2) AS BIGINT) + 1) * 2 AS e FROM r)
"""

SENSOR_LATE_DROP_SQL = _ARRIVAL + """
SELECT sensor_id, make_timestamp(e * 1000000) AS window_end, CAST(count(*) AS BIGINT) AS cnt
FROM w WHERE wm IS NULL OR e > wm GROUP BY 1, 2
"""

SENSOR_ALLOWED_LATENESS_SQL = _ARRIVAL + """
SELECT sensor_id, make_timestamp(e * 1000000) AS window_end, CAST(count(*) AS BIGINT) AS cnt,
       CAST(count(*) FILTER (WHERE e <= wm) AS BIGINT) AS late_updates
FROM w WHERE wm IS NULL OR e + 3 > wm GROUP BY 1, 2
"""

SENSOR_ALARM_THEN_RECOVER_SQL = f"""
SELECT a.sensor_id, a.seq AS a_seq, b.seq AS b_seq, make_timestamp(a.epoch_s * 1000000) AS a_ts,
       make_timestamp(b.epoch_s * 1000000) AS b_ts, a.level AS a_level, b.level AS b_level
FROM {_READINGS} a JOIN {_READINGS} b ON a.sensor_id = b.sensor_id
WHERE a.level > 100 AND b.level <= 50 AND (b.epoch_s > a.epoch_s OR (b.epoch_s = a.epoch_s AND b.seq > a.seq))
  AND b.epoch_s - a.epoch_s < 60
"""

SENSOR_ROUTING_SQL = f"""
SELECT seq, sensor_id, make_timestamp(epoch_s * 1000000) AS ts, level,
       CASE WHEN level <= 50 THEN 'normal' WHEN level <= 100 THEN 'warn' ELSE 'alarm' END AS tag
FROM {_READINGS}
"""

SENSOR_SIDE_OUTPUT_SQL = f"""
SELECT seq, CASE WHEN level >= 5 THEN 'side' ELSE 'main' END AS branch,
       CASE WHEN level >= 5 THEN level END AS side_level,
       CASE WHEN level < 5 THEN sensor_id || ',' || epoch_s || ',' || level END AS main_text
FROM {_READINGS}
"""

SENSOR_ALERTS_SQL = f"""
WITH p AS (SELECT *, lag(level) OVER (PARTITION BY sensor_id ORDER BY epoch_s, seq) AS prev FROM {_READINGS}),
f AS (SELECT *, CAST(prev IS NULL OR level < prev AS INTEGER) AS st, level > prev AS rise FROM p),
r AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY epoch_s, seq ROWS UNBOUNDED PRECEDING) AS run FROM f),
rises AS (SELECT sensor_id, run, min({{'e': epoch_s, 's': seq, 'l': level}}) AS m FROM r WHERE rise GROUP BY 1, 2),
starts AS (SELECT sensor_id, run - 1 AS run, epoch_s AS nf FROM r WHERE st = 1)
SELECT 'rising' AS kind, m.s AS event_seq, rises.sensor_id, make_timestamp(m.e * 1000000) AS event_ts,
       m.l AS level, make_timestamp((m.e + 5) * 1000000) AS alert_ts
FROM rises LEFT JOIN starts USING (sensor_id, run) WHERE nf IS NULL OR nf > m.e + 5
UNION ALL
SELECT 'jump', seq, sensor_id, make_timestamp(epoch_s * 1000000), level, make_timestamp(epoch_s * 1000000)
FROM p WHERE level - prev >= 40
"""
