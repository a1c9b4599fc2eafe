"""Ordered scans and patterns against plain Python loops on random small inputs.

Tiny time slices force many buckets per key, so the carries between buckets are
exercised on every example.
"""

import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.patterns import adjacent_matches, followed_by, followed_by_any
from eventide.operators.sequence import ordered_scan, time_bucket

events = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.sampled_from(["fail", "success"]),
                            st.integers(-5, 60)), min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(k, t, s, v, i) for i, (k, t, s, v) in enumerate(rows)]
    return spark.createDataFrame(data, "key int, t long, status string, v int, seq long")


def _ordered(rows):
    data = sorted(((k, t, i, s, v) for i, (k, t, s, v) in enumerate(rows)))
    return {k: list(g) for k, g in groupby(data, key=lambda r: r[0])}


@settings(max_examples=25, deadline=None)
@given(rows=events, width=st.integers(1, 7))
def test_ordered_scan_matches_loop(spark, rows, width):
    df = _frame(spark, rows)
    out = ordered_scan(df, ["key"], ["t", "seq"], time_bucket("t", width), position="pos",
                       running_sum={"rs": "v"}, running_max={"rm": "v"}, running_max_before={"rmb": "v"},
                       previous={"pv": "v"}, following={"nv": "v"})
    got = {r["seq"]: (r["pos"], r["rs"], r["rm"], r["rmb"], r["pv"], r["nv"]) for r in out.collect()}
    want = {}
    for _, seq_rows in _ordered(rows).items():
        vals = [r[4] for r in seq_rows]
        for i, r in enumerate(seq_rows):
            want[r[2]] = (i + 1, sum(vals[:i + 1]), max(vals[:i + 1]), max(vals[:i]) if i else None,
                          vals[i - 1] if i else None, vals[i + 1] if i + 1 < len(vals) else None)
    assert got == want


@settings(max_examples=20, deadline=None)
@given(rows=events, n=st.integers(2, 4), within=st.integers(1, 6))
def test_adjacent_matches_matches_loop(spark, rows, n, within):
    df = _frame(spark, rows)
    hits = adjacent_matches(df, ["key"], "t", "seq", F.col("status") == "fail", n, within, ["seq"],
                            bucket_width=3)
    got = sorted((r["first_seq"], r["last_seq"]) for r in hits.collect())
    want = []
    for _, seq_rows in _ordered(rows).items():
        for i in range(len(seq_rows) - n + 1):
            run = seq_rows[i:i + n]
            if all(r[3] == "fail" for r in run) and run[-1][1] - run[0][1] < within:
                want.append((run[0][2], run[-1][2]))
    assert got == sorted(want)


@settings(max_examples=20, deadline=None)
@given(rows=events)
def test_followed_by_matches_loop(spark, rows):
    df = _frame(spark, rows)
    m = followed_by(df, ["key"], "t", "seq", F.col("status") == "fail", F.col("status") == "success",
                    ["seq"], ["seq"], bucket_width=2)
    got = sorted((r["seq"], r["b_seq"]) for r in m.collect())
    want = []
    for _, seq_rows in _ordered(rows).items():
        for i, r in enumerate(seq_rows):
            if r[3] == "fail":
                nxt = next((x[2] for x in seq_rows[i + 1:] if x[3] == "success"), None)
                want.append((r[2], nxt))
    assert got == sorted(want, key=lambda p: (p[0], p[1] is None, p[1]))


@settings(max_examples=20, deadline=None)
@given(rows=events, within=st.integers(1, 10))
def test_followed_by_any_matches_loop(spark, rows, within):
    df = _frame(spark, rows).select(F.col("key").alias("k"), "t", "seq", "v")
    pairs = followed_by_any(df.where("v > 30"), df.where("v <= 10"), ["k"], "t", "seq", within)
    got = sorted((r["a_seq"], r["b_seq"]) for r in pairs.collect())
    want = []
    for _, seq_rows in _ordered(rows).items():
        for i, a in enumerate(seq_rows):
            for b in seq_rows[i + 1:]:
                if a[4] > 30 and b[4] <= 10 and b[1] - a[1] < within:
                    want.append((a[2], b[2]))
    assert got == sorted(want)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hot_key_spreads_over_buckets(spark, seed):
    """One key holding most rows still gives exact positions across many buckets."""
    rnd = random.Random(seed)
    rows = [(0 if rnd.random() < 0.8 else rnd.randint(1, 5), rnd.randint(0, 5000), "fail", 1) for _ in range(3000)]
    out = ordered_scan(_frame(spark, rows), ["key"], ["t", "seq"], time_bucket("t", 50), position="pos")
    per_key = out.groupBy("key").agg(F.count("*").alias("n"), F.max("pos").alias("m"),
                                     F.count_distinct("pos").alias("d")).collect()
    for r in per_key:
        assert r["n"] == r["m"] == r["d"]
