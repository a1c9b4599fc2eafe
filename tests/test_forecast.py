"""The forecast of buyers: better than one chance for everybody, and blind to what comes later."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import forecast, logins
from eventide.sources.tables import read_table
from tests.helpers import assert_same


@pytest.fixture(scope="module")
def events(spark, sf001):
    return read_table(spark, sf001.replace("sf0.01", "sf0.1"), "user_behavior").where(F.col("behavior").isin(*forecast.BEHAVIORS)).distinct().cache()


def test_forecast_beats_the_equal_share(events):
    found = forecast.buyer_forecast(events).cache()
    report = forecast.forecast_loss(found, events).first()
    assert found.count() == report.users == events.where(F.col("epoch_s") < forecast.FORECAST_DAY).select("user_id").distinct().count()
    assert found.where("chance > 0 AND chance < 1").count() == report.users
    assert report.loss <= 0.98 * report.equal_share_loss, report


def test_forecast_of_odd_histories(spark):
    """Invented users: nobody to learn from, and nobody who ever buys."""
    day, schema = forecast.FORECAST_DAY, "user_id bigint, behavior string, epoch_s bigint, seq bigint"
    fresh = spark.createDataFrame([(1, "pv", day - 5, 1), (2, "buy", day + 5, 2)], schema)
    assert [tuple(r) for r in forecast.buyer_forecast(fresh).collect()] == [(1, 0.5)]
    idle = spark.createDataFrame([(u, "pv", day - 90_000 - u, u) for u in range(5)], schema)
    assert all(0 < r.chance < 0.01 for r in forecast.buyer_forecast(idle).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suspicious_logins(spark, sf001, folder):
    base = sf001.replace("sf0.01", folder)
    assert_same(logins.suspicious_logins_job(spark, base), base, logins.SUSPICIOUS_LOGINS_SQL)
