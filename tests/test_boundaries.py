"""Small invented inputs for the boundary cases of windows, rankings, routing, alerts and orders."""

from pyspark.sql import functions as F

from eventide.operators.windows import sliding_top_counts
from eventide.plans import logins, orders, sensors, shop, web
from eventide.sources.ingest import web_log_rows

T0 = 1_772_409_600  # 2026-03-02 00:00:00 UTC

SENSOR = "sensor_id string, epoch_s long, level int, seq long"
LOGIN = "user_id long, ip string, status string, epoch_s long, seq long"
ORDER = "order_id long, status string, tx_id string, epoch_s long, seq long"
CLICK = "user_id long, ad_id long, province string, city string, epoch_s long, seq long"
BEHAVIOR = "user_id long, item_id long, category_id int, behavior string, epoch_s long, seq long"


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_window_end_boundary_and_top_n_ties(spark):
    # Two items tie on count; the smaller id ranks first. A row exactly at 00:05 opens the next pane.
    ub = spark.createDataFrame([(1, 20, 1, "pv", T0 + 10, 1), (2, 10, 1, "pv", T0 + 20, 2),
                                (3, 30, 1, "pv", T0 + 300, 3), (3, 30, 1, "pv", T0 + 300, 3),
                                (4, 40, 1, " pv", T0 + 30, 4), (5, 50, 1, "PV", T0 + 30, 5)], BEHAVIOR)
    first = shop.hot_items(ub).where(F.col("window_end") == F.timestamp_seconds(F.lit(T0 + 300)))
    assert rows_of(first, "rank", "item_id", "cnt") == [(1, 10, 1), (2, 20, 1)]
    second = shop.hot_items(ub).where(F.col("window_end") == F.timestamp_seconds(F.lit(T0 + 600)))
    assert rows_of(second, "rank", "item_id", "cnt") == [(1, 10, 1), (2, 20, 1), (3, 30, 1)]


def test_routing_levels_and_side_output(spark):
    df = spark.createDataFrame([("s_1", T0, lv, i) for i, lv in enumerate([50, 51, 100, 101, 4, 5, 0])]
                               + [("s_1", T0, None, 99)], SENSOR)
    assert rows_of(sensors.routing(df), "level", "tag") == sorted(
        [(50, "normal"), (51, "warn"), (100, "warn"), (101, "alarm"), (4, "normal"), (5, "normal"), (0, "normal")])
    side = {r["seq"]: (r["branch"], r["side_level"], r["main_text"]) for r in sensors.side_output(df).collect()}
    assert side[4] == ("main", None, f"s_1,{T0},4") and side[5] == ("side", 5, None) and 99 not in side


def test_level_rising_deadline_edges(spark):
    # s_a: rise at +1, fall exactly at the deadline +6 -> no alert. s_b: rise, plateau, no fall -> alert.
    # s_c: rise at +1, fall at +7 (after the deadline) -> alert. Level 0 is a real reading.
    df = spark.createDataFrame([
        ("s_a", T0, 10, 1), ("s_a", T0 + 1, 20, 2), ("s_a", T0 + 6, 15, 3),
        ("s_b", T0, 0, 4), ("s_b", T0 + 1, 5, 5), ("s_b", T0 + 2, 5, 6), ("s_b", T0 + 3, 9, 7),
        ("s_c", T0, 10, 8), ("s_c", T0 + 1, 20, 9), ("s_c", T0 + 7, 15, 10)], SENSOR)
    assert rows_of(sensors.level_rising(df), "sensor_id", "rise_seq") == [("s_b", 5), ("s_c", 9)]


def test_level_jump_thresholds(spark):
    df = spark.createDataFrame([("s", T0 + i, lv, i) for i, lv in enumerate([0, 39, 79, 39, 0, 40])]
                               + [("t", T0, 100, 50)], SENSOR)
    # 0->39 no, 39->79 (40) yes, 79->39 fall no, 39->0 no, 0->40 yes (0 is a real previous level)
    assert rows_of(sensors.level_jump(df), "seq", "prev_level", "level") == [(2, 39, 79), (5, 0, 40)]


def test_count_window_tail_never_fires(spark):
    df = spark.createDataFrame([("s", T0 + i, 1, i) for i in range(21)] + [("t", T0 + i, 2, 100 + i) for i in range(9)],
                               SENSOR)
    out = sensors.count_window(df)
    assert rows_of(out, "sensor_id", "block", "first_seq", "last_seq", "sum_level") == [
        ("s", 0, 0, 9, 10), ("s", 1, 10, 19, 10)]


def test_login_pairs_edges(spark):
    df = spark.createDataFrame([
        (1, "a", "fail", T0, 1), (1, "a", "success", T0 + 1, 2), (1, "a", "fail", T0 + 1, 3),   # success breaks
        (2, None, "fail", T0, 4), (2, "b", "fail", T0 + 2, 5),                                  # exactly 2 s: no
        (3, "c", "fail", T0, 6), (3, "c", "fail", T0, 7), (3, "c", "fail", T0 + 1, 8),           # equal times
        (4, "d", "fail", T0, 9), (4, "d", "fail", T0 + 1, 11), (4, "d", "success", T0 + 1, 10)], LOGIN)
    assert rows_of(logins.login_failures(df), "first_seq", "last_seq") == [(6, 7), (7, 8)]
    assert rows_of(logins.login_fail_streaks(df), "first_seq", "last_seq") == [(6, 8)]


def test_order_timeout_and_reconcile_edges(spark):
    df = spark.createDataFrame([
        (1, "create", "", T0, 1), (1, "pay", "tx1", T0 + 900, 2),          # pay exactly at 15 min
        (2, "pay", "tx2", T0, 3), (2, "create", None, T0 + 60, 4),         # pay before create
        (3, "create", "", T0, 5), (3, "create", "", T0 + 10, 6), (3, "pay", "tx3", T0 + 20, 7),  # repeated create
        (4, "pay", "tx4", T0, 8)], ORDER)                                  # lone pay
    t = {r["create_seq"]: r["outcome"] for r in orders.order_timeout(df).collect()}
    assert t == {1: "timeout", 4: "timeout", 5: "paid", 6: "paid"}
    r = {r["open_seq"]: (r["outcome"], r["tx_id"]) for r in orders.order_reconcile(df).collect()}
    assert r == {1: ("completed", "tx1"), 3: ("completed", "tx2"), 5: ("completed", "tx3"),
                 8: ("paid_not_created", "tx4")}


def test_web_log_parsing_dirt(spark):
    # Made-up access-log lines covering the dirt the parser must survive.
    lines = spark.createDataFrame([
        (1, "10.0.0.1 1001 - 02/03/2026:00:00:01 +0000 GET /item/1   "),
        (2, "10.0.0.1 - - 02/03/2026:00:00:02 +0000 GET /héllo?q=" + "x" * 1200),
        (3, "10.0.0.1  1001 - 02/03/2026:00:00:03 +0000 GET /item/2"),
        (4, "10.0.0.1 1001 - 32/03/2026:00:00:04 +0000 GET /item/3"),
        (5, "10.0.0.1 1001 - 02/03/2026"),
        (6, ""),
        (7, "10.0.0.1 abc - 30/02/2026:00:00:05 +0000 GET /item/4")], "line_id long, value string")
    valid, bad = web_log_rows(lines)
    got = {r["line_id"]: (r["user_id"], r["url"][:6]) for r in valid.collect()}
    assert got == {1: (1001, "/item/"), 2: (None, "/héllo")}
    assert sorted(r["line_id"] for r in bad.collect()) == [3, 4, 5, 6, 7]
    ranked, _ = web.hot_pages(lines)
    assert ranked.count() > 0


def test_alarm_then_recover_pairs(spark):
    df = spark.createDataFrame([("s", T0, 120, 1), ("s", T0 + 10, 130, 2), ("s", T0 + 30, 40, 3),
                                ("s", T0 + 70, 20, 4), ("s", T0 + 69, 50, 5)], SENSOR)
    got = rows_of(sensors.alarm_then_recover(df), "a_seq", "b_seq")
    # seq 2 -> seq 4 is exactly 60 s apart, which is not within the bound.
    assert got == [(1, 3), (2, 3), (2, 5)]


def test_results_do_not_depend_on_session_zone(spark):
    """Window ends, days and parsed log times are the same instants under any session zone."""
    from eventide.sources.tables import read_table
    from tests.conftest import data_root

    base = f"{data_root()}/sf0.01"

    def snapshot():
        logs, _ = web_log_rows(read_table(spark, base, "web_log_lines"))
        t = logs.agg(F.sum(F.unix_seconds("ts")), F.count("*")).collect()[0]
        h = shop.hot_items(read_table(spark, base, "user_behavior")).agg(
            F.sum(F.unix_seconds("window_end")), F.count("*")).collect()[0]
        d = shop.item_daily_behavior(read_table(spark, base, "user_behavior")).agg(
            F.sum(F.unix_date("day")), F.count("*")).collect()[0]
        return tuple(t), tuple(h), tuple(d)

    utc = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sliding_distinct_users_matches_brute_force(spark):
    """Non-mergeable aggregates over sliding windows use one copy of a row per window."""
    from eventide.operators.windows import sliding_aggregate_expand

    rows = [(u, T0 + t) for u, t in [(1, 0), (2, 1), (1, 2), (3, 4), (2, 7), (1, 9)]]
    df = spark.createDataFrame(rows, "user_id long, epoch_s long").withColumn("ts", F.timestamp_seconds("epoch_s"))
    got = {r["e"]: r["users"] for r in sliding_aggregate_expand(
        df, "ts", "4 seconds", "2 seconds", [], {"users": F.count_distinct("user_id")})
        .select(F.unix_seconds("window_end").alias("e"), "users").collect()}
    want = {}
    for end in range(T0, T0 + 14, 2):
        users = {u for u, t in rows if end - 4 <= t < end}
        if users:
            want[end] = len(users)
    assert got == want


def test_user_ids_of_nineteen_digits_survive(spark):
    """Invented log lines: the largest bigint fits, one more does not."""
    lines = [f"1.2.3.4 {user} - 02/03/2026:10:00:00 +0000 GET /" for user in (2**63 - 1, 2**63, "-", -5)]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    line_user = {r.line_id: r.user_id for r in web_log_rows(rows)[0].collect()}
    assert line_user == {0: 2**63 - 1, 1: None, 2: None, 3: -5}


def test_hot_pages_rank_ties_like_a_plain_count(spark):
    """Invented views of few pages within few panes, so most windows have ties."""
    import random
    from collections import Counter

    rnd = random.Random(3)
    views = [(rnd.randint(0, 60), f"/p{rnd.randint(0, 5)}") for _ in range(70)]
    df = spark.createDataFrame(views, "s long, url string").selectExpr("timestamp_seconds(s) AS ts", "url")
    found = {(int(r.window_end.timestamp()), r["rank"]): (r.url, r.cnt)
             for r in sliding_top_counts(df, "ts", "20 seconds", "5 seconds", "url", 3).collect()}
    expected = {}
    for end in range(5, 85, 5):
        counts = Counter(url for s, url in views if end - 20 <= s < end)
        for rank, (url, n) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:3], 1):
            expected[end, rank] = (url, n)
    assert found == expected
