"""Segments of users against many runs of a plain clustering."""

import numpy as np
import pytest

from eventide.plans import segments

SCHEMA = "user_id bigint, recency_days double, events bigint, buys bigint"


def spread(points, labels):
    return sum(((points[labels == s] - points[labels == s].mean(0)) ** 2).sum() for s in np.unique(labels))


def best_known(points, k=4, runs=60):
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(runs):
        centers = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            labels = ((points[:, None] - centers) ** 2).sum(2).argmin(1)
            centers = np.array([points[labels == i].mean(0) if (labels == i).any() else centers[i] for i in range(k)])
        best = min(best, spread(points, labels))
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spread_is_close_to_the_best_known(spark, sf001, folder):
    found = segments.customer_segments_job(spark, sf001.replace("sf0.01", folder)).toPandas()
    points = np.column_stack([found.recency_days, np.log1p(found.events), np.log1p(found.buys)])
    points = (points - points.mean(0)) / points.std(0)
    assert found.user_id.is_unique and set(found.segment) == {1, 2, 3, 4}
    assert spread(points, found.segment.to_numpy()) <= 1.1 * best_known(points)
    assert (found.groupby(["recency_days", "events", "buys"]).segment.nunique() == 1).all()


def test_few_or_equal_users(spark):
    """Invented users: none, and fewer kinds than segments."""
    assert segments.customer_segments(spark.createDataFrame([], SCHEMA)).count() == 0
    users = spark.createDataFrame([(1, 0.5, 3, 0), (2, 0.5, 3, 0), (3, 6.0, 3, 0)], SCHEMA)
    found = {r.user_id: r.segment for r in segments.customer_segments(users).collect()}
    assert found[1] == found[2] != found[3]
