"""Login security jobs: back-to-back failed logins, short failure streaks, and logins that succeed after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ts_seconds
from eventide.operators.dedup import unique_deliveries
from eventide.operators.patterns import adjacent_matches
from eventide.operators.sequence import ordered_scan, time_bucket
from eventide.session import new_output_dir
from eventide.sources.sinks import read_back, write_table
from eventide.sources.tables import read_table


def login_failures(login_log: DataFrame, within_s: int = 2, fails: int = 2) -> DataFrame:
    """``fails`` adjacent failed logins of one user spanning less than ``within_s`` seconds.

    Every event of the user takes part in the order, so a success in between breaks
    a match; matches overlap. Defaults give pairs of failures under 2 s apart.
    """
    fields = ["seq", "epoch_s", "ip"]
    hits = adjacent_matches(login_log, ["user_id"], "epoch_s", "seq", F.col("status") == "fail",
                            fails, within_s, fields, bucket_width=3600, unique=["seq"])
    return hits.select("user_id", F.col("first_seq"), F.col("last_seq"),
                       ts_seconds("first_epoch_s").alias("first_ts"), ts_seconds("last_epoch_s").alias("last_ts"),
                       "first_ip", "last_ip")


def login_fail_streaks(login_log: DataFrame, n: int = 3, within_s: int = 2) -> DataFrame:
    """Runs of ``n`` consecutive failed logins of one user spanning less than ``within_s``."""
    hits = adjacent_matches(login_log, ["user_id"], "epoch_s", "seq", F.col("status") == "fail",
                            n, within_s, ["seq", "epoch_s"], bucket_width=3600, unique=["seq"])
    return hits.select("user_id", "first_seq", "last_seq", ts_seconds("first_epoch_s").alias("first_ts"),
                       ts_seconds("last_epoch_s").alias("last_ts"), F.lit(n).cast("int").alias("fails"))


def suspicious_logins(login_log: DataFrame, user_behavior: DataFrame, fails_within_s: int = 2, wait_s: int = 600,
                      watch_s: int = 86_400) -> DataFrame:
    """Logins that succeed right after a burst of failures, and what the account did in the shop afterwards.

    The two logins just before must have failed less than ``fails_within_s`` apart, the later one at most ``wait_s``
    ago. ``fails`` is the length of the run of failures, ``new_ip`` whether no earlier success came from this address
    (null without an address or an earlier success), ``events`` and ``buys`` what follows within ``watch_s``.
    """
    bucket = time_bucket("epoch_s", 3600)
    order = ["epoch_s", "seq"]
    logins = (login_log.select("user_id", "seq", "epoch_s", "ip", "status").withColumn("_this", F.struct("status", "epoch_s"))
              .withColumn("_success", F.when(F.col("status") == "success", 1)))
    once = ordered_scan(logins, ["user_id"], order, bucket, unique=["seq"], position="_pos", previous={"_last": "_this"}, keep_layout=True)
    once = once.withColumn("_other", F.when(F.col("status") != "fail", F.col("_pos")))
    found = ordered_scan(once, ["user_id"], order, bucket, previous={"_second": "_last"},
                         running_max_before={"_other_before": "_other", "_success_before": "_success"}).where(
        (F.col("status") == "success") & (F.col("_last.status") == "fail") & (F.col("_second.status") == "fail")
        & (F.col("_last.epoch_s") - F.col("_second.epoch_s") < fails_within_s) & (F.col("epoch_s") - F.col("_last.epoch_s") <= wait_s))
    # Few rows are left, and several steps start from them.
    path = write_table(found.select("user_id", "seq", "epoch_s", "ip", "_success_before",
                                    (F.col("_pos") - 1 - F.coalesce("_other_before", F.lit(0))).alias("fails")),
                       new_output_dir(login_log.sparkSession, "suspicious_logins"))
    found = read_back(login_log.sparkSession, path)

    first = (login_log.where("status = 'success' AND ip IS NOT NULL").join(found.select("user_id").distinct(), "user_id", "left_semi")
             .groupBy("user_id", "ip").agg(F.min(F.struct("epoch_s", "seq")).alias("_first")))
    known = F.when(F.col("_success_before").isNotNull(), F.col("_first") == F.struct("epoch_s", "seq"))

    # Events before the end of the watch less those before the login: two places on the account's timeline, and no pairs.
    events = unique_deliveries(user_behavior.select("user_id", "epoch_s", "seq", "behavior"), "seq").join(
        found.select("user_id").distinct(), "user_id", "left_semi")
    marks = found.select("user_id", "seq", F.explode(F.array(F.struct(F.col("epoch_s").alias("at"), F.lit(-1).alias("sign")),
                                                             F.struct((F.col("epoch_s") + watch_s).alias("at"), F.lit(1).alias("sign")))).alias("_m"))
    timeline = marks.select("user_id", F.col("_m.at").alias("epoch_s"), "seq", F.col("_m.sign").alias("sign"), F.lit(0).alias("_turn")).unionByName(
        events.select("user_id", "epoch_s", "seq", F.lit(1).alias("_turn"), F.lit(1).alias("_event"),
                      (F.col("behavior") == "buy").cast("int").alias("_buy")), allowMissingColumns=True)
    counted = ordered_scan(timeline, ["user_id"], ["epoch_s", "_turn", "seq"], bucket, running_sum={"_events": "_event", "_buys": "_buy"})
    after = counted.where("_turn = 0").groupBy("seq").agg(
        *[F.sum(F.col("sign") * F.coalesce(c, F.lit(0))).cast("long").alias(c[1:]) for c in ("_events", "_buys")])
    return found.join(first, ["user_id", "ip"], "left").join(after, "seq").select(
        "seq", "user_id", ts_seconds("epoch_s").alias("ts"), "ip", F.col("fails").cast("long").alias("fails"), known.alias("new_ip"), "events", "buys")


def login_failures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return login_failures(read_table(spark, base_dir, "login_log"))


def login_fail_streaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return login_fail_streaks(read_table(spark, base_dir, "login_log"))


def suspicious_logins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return suspicious_logins(read_table(spark, base_dir, "login_log"), read_table(spark, base_dir, "user_behavior"))


LOGIN_FAILURES_SQL = """
WITH e AS (SELECT DISTINCT user_id, ip, status, epoch_s, seq FROM login_log),
n AS (SELECT *, lead(status) OVER w AS n_status, lead(epoch_s) OVER w AS n_epoch,
             lead(seq) OVER w AS n_seq, lead(ip) OVER w AS n_ip
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, seq AS first_seq, n_seq AS last_seq, make_timestamp(epoch_s * 1000000) AS first_ts,
       make_timestamp(n_epoch * 1000000) AS last_ts, ip AS first_ip, n_ip AS last_ip
FROM n WHERE status = 'fail' AND n_status = 'fail' AND n_epoch - epoch_s < 2
"""

LOGIN_FAIL_STREAKS_SQL = """
WITH e AS (SELECT DISTINCT user_id, status, epoch_s, seq FROM login_log),
n AS (SELECT *, lead(status, 1) OVER w AS s1, lead(status, 2) OVER w AS s2,
             lead(epoch_s, 2) OVER w AS e2, lead(seq, 2) OVER w AS q2
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq))
SELECT user_id, seq AS first_seq, q2 AS last_seq, make_timestamp(epoch_s * 1000000) AS first_ts,
       make_timestamp(e2 * 1000000) AS last_ts, CAST(3 AS INTEGER) AS fails
FROM n WHERE status = 'fail' AND s1 = 'fail' AND s2 = 'fail' AND e2 - epoch_s < 2
"""

SUSPICIOUS_LOGINS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ip, status, epoch_s, seq FROM login_log),
n AS (SELECT *, row_number() OVER w AS pos, lag(status) OVER w AS s1, lag(status, 2) OVER w AS s2, lag(epoch_s) OVER w AS e1, lag(epoch_s, 2) OVER w AS e2
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
b AS (SELECT DISTINCT user_id, behavior, epoch_s, seq FROM user_behavior)
SELECT seq, user_id, make_timestamp(epoch_s * 1000000) AS ts, ip,
       CAST(pos - 1 - coalesce((SELECT max(o.pos) FROM n o WHERE o.user_id = n.user_id AND o.pos < n.pos AND o.status <> 'fail'), 0) AS BIGINT) AS fails,
       CASE WHEN ip IS NOT NULL AND EXISTS (SELECT 1 FROM n o WHERE o.user_id = n.user_id AND o.pos < n.pos AND o.status = 'success')
            THEN NOT EXISTS (SELECT 1 FROM n o WHERE o.user_id = n.user_id AND o.pos < n.pos AND o.status = 'success' AND o.ip = n.ip) END AS new_ip,
       (SELECT count(*) FROM b WHERE b.user_id = n.user_id AND b.epoch_s >= n.epoch_s AND b.epoch_s < n.epoch_s + 86400) AS events,
       (SELECT count(*) FROM b WHERE b.user_id = n.user_id AND b.epoch_s >= n.epoch_s AND b.epoch_s < n.epoch_s + 86400 AND behavior = 'buy') AS buys
FROM n WHERE status = 'success' AND s1 = 'fail' AND s2 = 'fail' AND e1 - e2 < 2 AND epoch_s - e1 <= 600
"""
