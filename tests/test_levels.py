"""User folds, emitters and window functions against plain loops, over small and one-sided tables."""

import random
from collections import defaultdict

import numpy as np
import pytest

from eventide.operators.folds import Fold, running_fold
from eventide.operators.sequence import time_bucket
from eventide.plans import levels
from eventide.sources.tables import RAW_SCHEMAS, read_table
from tests.conftest import data_root
from tests.helpers import assert_same

T0 = 1_772_409_600


@pytest.fixture(scope="module")
def hot(spark):
    """Invented readings, most of them of one sensor, with equal times, missing levels and repeated rows."""
    rnd = random.Random(4)
    rows = [("hot" if i % 4 else f"s{i % 3}", T0 + rnd.randint(0, 200_000), rnd.choice([None, *range(0, 160, 7)]), i) for i in range(6000)]
    return spark.createDataFrame(rows + rows[:500], RAW_SCHEMAS["sensor_readings"]).cache()


def in_order(df):
    """Distinct readings per sensor by time and number."""
    found = defaultdict(list)
    for r in sorted({(r.epoch_s, r.seq, r.level, r.sensor_id) for r in df.where("level IS NOT NULL").collect()}):
        found[r[3]].append(r[:3])
    return found


@pytest.mark.parametrize("table", ["hot", "sf0.01", "odd"])
def test_smoothed_level_equals_a_loop(spark, hot, table):
    df = hot if table == "hot" else read_table(spark, f"{data_root()}/{table}", "sensor_readings")
    expected = {}
    for rows in in_order(df).values():
        value = rows[0][2]
        for _, seq, level in rows:
            value = 0.2 * level + 0.8 * value
            expected[seq] = value
    found = {r.seq: r.smoothed for r in levels.smoothed_level(df).collect()}
    assert found.keys() == expected.keys()
    assert max(abs(found[s] - expected[s]) for s in expected) < 1e-6


def test_any_fold_can_be_passed(hot):
    """The text of all levels so far, which shows every wrong order."""
    class Listing(Fold):
        def lift(self, level):
            return str(level)

        def combine(self, earlier, later):
            return f"{earlier},{later}"

    few = levels.readings(hot.where("epoch_s % 20 = 0"))
    found = {r.seq: r.listing for r in running_fold(few, ["sensor_id"], levels.ORDER, time_bucket("epoch_s", 900), ["level"],
                                                    Listing(), "listing", "string").collect()}
    for rows in in_order(few).values():
        assert [found[seq] for _, seq, _ in rows] == [",".join(str(r[2]) for r in rows[:n + 1]) for n in range(len(rows))]


@pytest.mark.parametrize("table", ["hot", "sf0.01", "odd"])
def test_largest_rise_equals_all_pairs(spark, hot, table):
    df = hot if table == "hot" else read_table(spark, f"{data_root()}/{table}", "sensor_readings")
    expected, place = {}, {}
    for sensor, rows in in_order(df).items():
        for n, (time, seq, level) in enumerate(rows):
            place[seq] = n, level
        for day in {t // 86400 for t, _, _ in rows}:
            level = np.array([r[2] for r in rows if r[0] // 86400 == day])
            rise = int(np.triu(level[None, :] - level[:, None]).max())
            if rise > 0:
                expected[sensor, day] = rise
    found = levels.largest_rise(df).collect()
    assert {(r.sensor_id, (r.day.toordinal() - 719163)): r.rise for r in found} == expected
    assert all(place[r.low_seq][0] < place[r.high_seq][0] and place[r.high_seq][1] - place[r.low_seq][1] == r.rise for r in found)


def test_alarm_episodes(spark, hot, monkeypatch):
    for table in ("sf0.01", "odd"):
        assert assert_same(levels.sensor_alarm_episodes_job(spark, f"{data_root()}/{table}"), f"{data_root()}/{table}", levels.SENSOR_ALARM_EPISODES_SQL) > 10
    expected = []
    for sensor, rows in in_order(hot).items():
        start = None
        for time, seq, level in rows:
            if start is None and level > 100:
                start = [sensor, seq, 0, level]
            if start and level <= 50:
                expected.append(start)
                start = None
            elif start:
                start[2:] = start[2] + 1, max(start[3], level)
        expected += [start] if start else []
    monkeypatch.setattr("eventide.operators.emitters.STRETCHES", 7)
    found = levels.alarm_episodes(hot).collect()
    assert sorted([r.sensor_id, r.start_seq, r.readings, r.peak] for r in found) == sorted(expected)


def test_median_slope_without_pairs_equals_all_pairs(monkeypatch):
    rnd = np.random.default_rng(1)
    for n in (2, 3, 7, 40, 300, 1500):
        for spread in (2, 60, 3600):
            times, level = rnd.integers(0, spread, n), rnd.integers(0, 400, n)
            monkeypatch.setattr(levels, "FEW", 10**6)
            expected = levels.median_slope(times, level)
            monkeypatch.setattr(levels, "FEW", 0)
            assert levels.median_slope(times, level) == expected


def test_median_slope_of_many_readings():
    """100,000 readings of one hour have 5 billion pairs."""
    times = np.random.default_rng(2).integers(0, 3600, 100_000)
    assert levels.median_slope(times, times // 36 + 5) == pytest.approx(1 / 36, rel=0.01)
