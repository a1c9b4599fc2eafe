"""Approximate jobs within their stated error, and the reconcile fold against a plain loop."""

from pyspark.sql import functions as F

from eventide.operators.sketches import heavy_hitters_sliding
from eventide.operators.windows import sliding_aggregate
from eventide.plans import orders, shop
from eventide.sources.tables import read_table
from tests.conftest import data_root


def test_heavy_hitters_within_bound(spark):
    """With only 5 counters per window the summary is lossy; the Misra-Gries bound must hold."""
    ub = read_table(spark, f"{data_root()}/sf0.01", "user_behavior")
    rows = shop.page_view_rows(ub, "item_id")
    k = 5
    approx = heavy_hitters_sliding(rows, "ts", "item_id", "1 hour", "5 minutes", 3, k).toPandas()
    exact = sliding_aggregate(rows, "ts", "1 hour", "5 minutes", ["item_id"], {"cnt": F.count(F.lit(1))}).toPandas()
    totals = exact.groupby("window_end").cnt.sum()
    true = {(w, i): c for w, i, c in exact[["window_end", "item_id", "cnt"]].itertuples(index=False)}
    assert set(approx.window_end) == set(totals.index)
    for w, group in approx.groupby("window_end"):
        bound = totals[w] / (k + 1)
        counts = exact[exact.window_end == w].cnt.sort_values(ascending=False).tolist()
        c3 = counts[2] if len(counts) > 2 else 0
        for item, est in group[["item_id", "est_cnt"]].itertuples(index=False):
            c = true[(w, item)]
            assert c <= est <= c + bound
            assert c >= c3 - bound
        listed = set(group.item_id)
        for (ww, item), c in true.items():
            if ww == w and c > c3 + bound:
                assert item in listed


def test_unique_visitors_approx_within_five_percent(spark):
    ub = read_table(spark, f"{data_root()}/sf0.01", "user_behavior")
    approx = {(r["grain"], r["window_end"]): r["uv_est"] for r in shop.unique_visitors_approx(ub).collect()}
    pv = ub.where(F.col("behavior") == "pv").withColumn("ts", F.timestamp_seconds("epoch_s"))
    for grain, fmt in (("hour", "hour"), ("day", "day")):
        exact = pv.groupBy(F.date_trunc(fmt, "ts").alias("s")).agg(F.count_distinct("user_id").alias("n")).collect()
        for r in exact:
            end = r["s"] + (__import__("datetime").timedelta(hours=1) if grain == "hour"
                            else __import__("datetime").timedelta(days=1))
            assert abs(approx[(grain, end)] - r["n"]) <= 0.05 * r["n"]


def _reconcile_loop(events, create_wait=900, pay_wait=180):
    out, state = [], None
    for t, seq, status, tx in events:
        if state and t > state["deadline"]:
            out.append(_timeout(state))
            state = None
        if state is None:
            state = {"status": status, "seq": seq, "t": t, "tx": tx,
                     "deadline": t + (create_wait if status == "create" else pay_wait)}
        elif status != state["status"]:
            ct, pt, txid = (state["t"], t, tx) if state["status"] == "create" else (t, state["t"], state["tx"])
            out.append((state["seq"], ct, pt, txid, "completed"))
            state = None
    if state:
        out.append(_timeout(state))
    return out


def _timeout(state):
    if state["status"] == "create":
        return (state["seq"], state["t"], None, None, "created_not_paid")
    return (state["seq"], None, state["t"], state["tx"], "paid_not_created")


def test_reconcile_fold_matches_loop(spark):
    log = read_table(spark, f"{data_root()}/odd", "order_log")
    rows = log.where(F.col("status").isin("create", "pay")).dropDuplicates(["seq"]).toPandas()
    want = []
    for oid, g in rows.groupby("order_id"):
        g = g.sort_values(["epoch_s", "seq"])
        evs = [(int(r.epoch_s), int(r.seq), r.status, (r.tx_id or None) if isinstance(r.tx_id, str) else None)
               for r in g.itertuples()]
        want += [(int(oid), *row) for row in _reconcile_loop(evs)]
    got = orders.order_reconcile(log).select(
        "order_id", "open_seq", F.unix_seconds("create_ts").alias("c"), F.unix_seconds("pay_ts").alias("p"),
        "tx_id", "outcome").collect()
    got = sorted((r[0], r[1], r[2], r[3], r[4], r[5]) for r in got)
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


def test_reconcile_random_orders_match_loop(spark):
    """Random orders, one of them with hundreds of events, so chains need several doubling rounds."""
    import random

    rnd = random.Random(7)
    rows, seq = [], 0
    for oid in range(40):
        n = 400 if oid == 0 else rnd.randint(1, 8)
        t = 1_772_409_600 + rnd.randint(0, 5000)
        for _ in range(n):
            t += rnd.choice([0, 1, 30, 170, 180, 181, 600, 900, 901, 2000])
            seq += 1
            status = rnd.choice(["create", "pay"])
            rows.append((oid, status, rnd.choice([None, "", f"tx{seq}"]) if status == "pay" else "", t, seq))
    log = spark.createDataFrame(rows, "order_id long, status string, tx_id string, epoch_s long, seq long")
    want = []
    for oid in sorted({r[0] for r in rows}):
        evs = sorted(((r[3], r[4], r[1], r[2] or None) for r in rows if r[0] == oid))
        want += [(oid, *row) for row in _reconcile_loop(evs)]
    got = orders.order_reconcile(log).select(
        "order_id", "open_seq", F.unix_seconds("create_ts").alias("c"), F.unix_seconds("pay_ts").alias("p"),
        "tx_id", "outcome").collect()
    assert sorted(tuple(r) for r in got) == sorted(want, key=lambda r: (r[0], r[1]))
