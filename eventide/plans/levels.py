"""Water-level jobs that run user functions: smoothing, rises, alarm episodes and trends.

Readings count once per ``seq``, without a level not at all, and are ordered by ``(epoch_s, seq)``. Pass
another fold, emitter or window function to do the same for a measure of your own.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ts_seconds, utc_day
from eventide.operators.dedup import unique_deliveries
from eventide.operators.emitters import emit_rows
from eventide.operators.folds import Fold, ordered_fold, running_fold
from eventide.operators.sequence import time_bucket
from eventide.operators.udx import per_window
from eventide.sources.tables import read_table

ORDER = ["epoch_s", "seq"]

#: Time slices of the folds: a sensor's readings of one hour are handled together.
SLICE_S = 3600


class Smoothing(Fold):
    """Exponential smoothing: ``weight`` for the new level, the rest for what was smoothed before.

    A stretch of readings maps the value before it to ``kept * value + added``. The first level of all is the value to start from.
    """

    def __init__(self, weight: float = 0.2):
        self.weight = weight

    def lift(self, level):
        return 1 - self.weight, self.weight * level, level

    def combine(self, earlier, later):
        return earlier[0] * later[0], earlier[1] * later[0] + later[1], earlier[2]

    def value(self, result):
        kept, added, first = result
        return kept * first + added


class LargestRise(Fold):
    """Largest rise from any level to any later one, with the numbers of both rows; None without a rise."""

    def lift(self, level, seq):
        return (level, seq), (level, seq), (0, None, None)

    def combine(self, earlier, later):
        low, high = min(earlier[0], later[0]), max(earlier[1], later[1])
        across = later[1][0] - earlier[0][0], earlier[0][1], later[1][1]
        return low, high, max(earlier[2], later[2], across, key=lambda rise: rise[0])

    def value(self, result):
        return dict(zip(("rise", "low_seq", "high_seq"), result[2])) if result[2][0] > 0 else None


class AlarmEpisodes:
    """Emits a row for each stretch from an alarm level until the level is normal again."""

    start, normal = 100, 50

    def __init__(self):
        self.first = None

    def eval(self, row):
        if self.first is None and row["level"] > self.start:
            self.first, self.readings, self.peak = row, 0, row["level"]
        if self.first is not None and row["level"] <= self.normal:
            yield self.episode(row["epoch_s"])
            self.first = None
        elif self.first is not None:
            self.readings, self.peak = self.readings + 1, max(self.peak, row["level"])

    def terminate(self):
        if self.first is not None:
            yield self.episode(None)

    def episode(self, end):
        return self.first["sensor_id"], self.first["seq"], self.first["epoch_s"], end, self.readings, self.peak


def readings(sensor_readings: DataFrame) -> DataFrame:
    rows = sensor_readings.where("level IS NOT NULL").select("seq", "sensor_id", "epoch_s", "level")
    return unique_deliveries(rows, "seq")


def smoothed_level(sensor_readings: DataFrame, fold: Fold | None = None) -> DataFrame:
    """Every reading with the sensor's level smoothed up to there."""
    found = running_fold(readings(sensor_readings), ["sensor_id"], ORDER, time_bucket("epoch_s", SLICE_S), ["level"],
                         fold or Smoothing(), "smoothed", "double")
    return found.select("seq", "sensor_id", ts_seconds("epoch_s").alias("ts"), "level", "smoothed")


def largest_rise(sensor_readings: DataFrame) -> DataFrame:
    """Each sensor's largest rise within a UTC day, and the readings between which it lies."""
    rows = readings(sensor_readings).withColumn("day", utc_day(ts_seconds("epoch_s")))
    found = ordered_fold(rows, ["sensor_id", "day"], ORDER, time_bucket("epoch_s", SLICE_S), ["level", "seq"], LargestRise(),
                         "struct<rise: bigint, low_seq: bigint, high_seq: bigint>")
    return found.select("sensor_id", "day", "result.*")


def alarm_episodes(sensor_readings: DataFrame, emitter: type = AlarmEpisodes) -> DataFrame:
    """Stretches above alarm level that last until the level is normal; the last one of a sensor may have no end yet."""
    found = emit_rows(readings(sensor_readings), ["sensor_id"], ORDER, time_bucket("epoch_s", SLICE_S), emitter,
                      "sensor_id string, start_seq bigint, start_s bigint, end_s bigint, readings bigint, peak int",
                      fresh_after=F.col("level") <= emitter.normal)
    return found.select("sensor_id", "start_seq", ts_seconds("start_s").alias("start_ts"), ts_seconds("end_s").alias("end_ts"), "readings", "peak")


def falling_pairs(values: np.ndarray) -> int:
    """How many pairs of places hold no larger value at the later one, by merging sorted runs of doubling length."""
    ranks = np.unique(values, return_inverse=True)[1]
    size, found = 1 << (len(ranks) - 1).bit_length(), 0
    # Filled up with values that rise to the end, which adds no pair.
    runs = np.concatenate([ranks, np.arange(len(ranks), size)])[:, None]
    while len(runs) > 1:
        left, right = runs[0::2], runs[1::2]
        shift = np.arange(len(left))[:, None] * size
        smaller = np.searchsorted((left + shift).ravel(), (right + shift).ravel()).reshape(right.shape) - np.arange(len(left))[:, None] * left.shape[1]
        found += int((left.shape[1] - smaller).sum())
        runs = np.sort(np.concatenate([left, right], axis=1), axis=1, kind="stable")
    return found


#: Up to so many readings, all pairs of a window are formed; their median is the same.
FEW = 500


def median_slope(times: np.ndarray, levels: np.ndarray) -> float | None:
    """The median slope per unit of time over all pairs of integer levels at different integer times; None without such a pair.

    A pair rises by at most ``s`` if its rest, the level less ``s`` times the time, doesn't rise. Such pairs can be
    counted without forming them, so halving finds the slope in the middle. Slopes are fractions with denominators
    up to the longest time difference, so close together only one of them remains.
    """
    if len(times) <= FEW:
        later, earlier = np.nonzero(times[:, None] > times[None, :])
        return float(np.median((levels[later] - levels[earlier]) / (times[later] - times[earlier]))) if len(later) else None
    order = np.lexsort((levels, times))
    times, levels = times[order].astype(np.int64) - times.min(), levels[order].astype(np.int64)
    longest, step = int(times[-1]), 2 * int(times[-1]) ** 2
    at_once, same = (np.unique(np.column_stack(c), axis=0, return_counts=True)[1] for c in ([times], [times, levels]))
    pairs = len(times) * (len(times) - 1) // 2 - int((at_once * (at_once - 1) // 2).sum())
    if not pairs:
        return None
    # Pairs at equal times only count if their levels are equal too.
    never = int((same * (same - 1) // 2).sum())

    def nth(n: int) -> float:
        high = (int(levels.max()) - int(levels.min())) * step
        low = -high - 1
        while high - low > 1:
            middle = (low + high) // 2
            if falling_pairs(levels * step - times * middle) - never >= n:
                high = middle
            else:
                low = middle
        slope = Fraction(2 * high - 1, 2 * step).limit_denominator(longest)
        return slope.numerator / slope.denominator

    middle = nth((pairs + 1) // 2)
    return middle if pairs % 2 else (middle + nth(pairs // 2 + 1)) / 2


def hourly_trend(sensor_readings: DataFrame) -> DataFrame:
    """Median slope, in cm per hour, over all pairs of a sensor's readings within each UTC hour.

    A few wrong readings hardly move it. Memory follows the number of readings in an hour, not of their pairs.
    """
    def trend(hour: pd.DataFrame) -> pd.DataFrame:
        slope = median_slope(hour["epoch_s"].to_numpy(), hour["level"].to_numpy())
        found = hour.iloc[:0 if slope is None else 1][["sensor_id", "window_end"]]
        return found.assign(readings=len(hour), slope=0.0 if slope is None else slope * 3600)

    return per_window(readings(sensor_readings).withColumn("ts", ts_seconds("epoch_s")), "ts", "1 hour", ["sensor_id"], trend,
                      "sensor_id string, window_end timestamp, readings bigint, slope double")


def sensor_smoothed_level_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return smoothed_level(read_table(spark, base_dir, "sensor_readings"))


def sensor_largest_rise_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_rise(read_table(spark, base_dir, "sensor_readings"))


def sensor_alarm_episodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alarm_episodes(read_table(spark, base_dir, "sensor_readings"))


def sensor_hourly_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_trend(read_table(spark, base_dir, "sensor_readings"))


SENSOR_ALARM_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT seq, sensor_id, epoch_s, level FROM sensor_readings WHERE level IS NOT NULL),
-- Stretches that end with a normal reading; an episode is what follows the first alarm in one.
s AS (SELECT *, sum(CAST(level <= 50 AS INT)) OVER before AS stretch
      FROM r WINDOW before AS (PARTITION BY sensor_id ORDER BY epoch_s, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
a AS (SELECT *, max(CAST(level > 100 AS INT)) OVER (PARTITION BY sensor_id, coalesce(stretch, 0) ORDER BY epoch_s, seq) AS alarmed FROM s)
SELECT sensor_id, arg_min(seq, {'e': epoch_s, 's': seq}) AS start_seq, make_timestamp(min(epoch_s) * 1000000) AS start_ts,
       make_timestamp(max(CASE WHEN level <= 50 THEN epoch_s END) * 1000000) AS end_ts,
       CAST(count(*) FILTER (WHERE level > 50) AS BIGINT) AS readings, max(level) AS peak
FROM a WHERE alarmed = 1 GROUP BY sensor_id, coalesce(stretch, 0)
"""
