"""Order jobs: payment timeouts, create/pay reconciliation and matching payments to receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ts_seconds
from eventide.operators.dedup import unique_deliveries
from eventide.operators.patterns import followed_by
from eventide.operators.sequence import ordered_scan, time_bucket
from eventide.session import new_output_dir
from eventide.sources.ingest import ORDER_STATUSES
from eventide.sources.sinks import read_back, write_labelled
from eventide.sources.tables import read_table

OUTCOME_COLUMNS = ["create_seq", "order_id", "create_ts", "pay_ts", "tx_id", "outcome"]


#: Orders have few events each, so their timelines are cut by day only.
DAY_S = 86_400


def _no_empty(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def order_timeout(order_log: DataFrame, within_s: int = 900) -> DataFrame:
    """Each create is ``paid`` if the first later pay of its order comes less than ``within_s``
    after it, else ``timeout``. A lone pay gives nothing; several creates may share a pay.
    """
    events = order_log.where(F.col("status").isin(*ORDER_STATUSES))
    m = followed_by(events, ["order_id"], "epoch_s", "seq", F.col("status") == "create",
                    F.col("status") == "pay", ["seq", "epoch_s"], ["epoch_s", "tx_id"], bucket_width=DAY_S, unique=["seq"])
    paid = F.col("b_epoch_s").isNotNull() & (F.col("b_epoch_s") - F.col("epoch_s") < within_s)
    return m.select(F.col("seq").alias("create_seq"), "order_id", ts_seconds("epoch_s").alias("create_ts"),
                    F.when(paid, ts_seconds("b_epoch_s")).alias("pay_ts"),
                    F.when(paid, _no_empty(F.col("b_tx_id"))).alias("tx_id"),
                    F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("outcome"))


def _wait_outcomes(order_log: DataFrame, create_wait_s: int, pay_wait_s: int) -> DataFrame:
    """For every event, the row it would emit if it opened a wait, and where handling resumes.

    A create opening a wait completes with the first later pay if that pay is at or
    before ``ts + create_wait_s``; otherwise the wait times out and handling resumes at
    the first event past the deadline. Pays mirror this with the first later create.
    "First later pay" is found by numbering pays; "first event past the deadline" by a
    probe row at the deadline (sorted after every real event of that second) whose
    running count of real events gives the position before it.
    """
    events = order_log.where(F.col("status").isin(*ORDER_STATUSES)).select(
        "order_id", "epoch_s", "seq", "status", _no_empty(F.col("tx_id")).alias("tx_id"))
    wait = F.when(F.col("status") == "create", F.lit(create_wait_s)).otherwise(F.lit(pay_wait_s))
    real = events.select("*", F.col("seq").alias("src_seq"), F.lit(1).alias("_real"))
    probes = events.select("order_id", (F.col("epoch_s") + wait).alias("epoch_s"),
                           F.lit(2**63 - 1).cast("long").alias("seq"), F.lit("probe").alias("status"),
                           F.lit(None).cast("string").alias("tx_id"), F.col("seq").alias("src_seq"),
                           F.lit(0).alias("_real"))
    both = real.unionByName(probes).withColumn("_pay", (F.col("status") == "pay").cast("int")).withColumn(
        "_create", (F.col("status") == "create").cast("int"))
    scanned = ordered_scan(both, ["order_id"], ["epoch_s", "seq"], time_bucket("epoch_s", DAY_S), unique=["seq"],
                           running_sum={"_pos": "_real", "_npay": "_pay", "_ncreate": "_create"}).persist()
    rows = scanned.where(F.col("_real") == 1)
    reach_before = scanned.where(F.col("_real") == 0).select(
        "order_id", F.col("src_seq").alias("seq"), F.col("_pos").alias("_upto"))

    def numbered(status: str, counter: str) -> DataFrame:
        return rows.where(F.col("status") == status).select(
            "order_id", F.col(counter).alias("_k"), F.col("_pos").alias("b_pos"), F.col("epoch_s").alias("b_e"),
            F.col("tx_id").alias("b_tx"))

    creates = rows.where(F.col("status") == "create").withColumn("_k", F.col("_npay") + 1).join(
        numbered("pay", "_npay"), ["order_id", "_k"], "left")
    pays = rows.where(F.col("status") == "pay").withColumn("_k", F.col("_ncreate") + 1).join(
        numbered("create", "_ncreate"), ["order_id", "_k"], "left")
    cand = creates.unionByName(pays).join(reach_before, ["order_id", "seq"])
    done = F.col("b_pos").isNotNull() & (F.col("b_pos") <= F.col("_upto"))
    is_create = F.col("status") == "create"
    out = cand.select(
        "order_id", F.col("_pos").alias("pos"),
        F.when(done, F.col("b_pos") + 1).otherwise(F.col("_upto") + 1).alias("nxt"),
        F.col("seq").alias("open_seq"),
        F.when(is_create, F.col("epoch_s")).when(done, F.col("b_e")).alias("create_e"),
        F.when(~is_create, F.col("epoch_s")).when(done, F.col("b_e")).alias("pay_e"),
        F.when(~is_create, F.col("tx_id")).when(done, F.col("b_tx")).alias("tx_id"),
        F.when(done, F.lit("completed")).when(is_create, F.lit("created_not_paid"))
        .otherwise(F.lit("paid_not_created")).alias("outcome"))
    # One row per event, written once: its five branches share the cached scan, and the
    # doubling rounds and the final join read the written copy.
    written = out.checkpoint()
    scanned.unpersist()
    return written


def follow_chains(nodes: DataFrame, keys: list[str], pos: str = "pos", nxt: str = "nxt") -> DataFrame:
    """Positions on the path from position 1 of each key along ``nxt`` (which always moves forward).

    Pointer doubling: after round k the reached set holds every node within 2^k steps,
    and the jump table maps each node to its 2^k-th successor. Each round is two
    equi-joins on ``(key, position)``; rounds grow with the log of the path length; round
    tables are cached, and every third round checkpointed to cut the lineage.
    """
    from eventide.session import work_dir

    work_dir(nodes.sparkSession)
    exists = nodes.select(*keys, pos)
    jumps = nodes.select(*keys, pos, F.col(nxt).alias("_to")).join(
        exists.withColumnRenamed(pos, "_to"), [*keys, "_to"], "left_semi").persist()
    reached = nodes.where(F.col(pos) == 1).select(*keys, pos).persist()
    held = [jumps, reached]
    rounds = 0
    try:
        while True:
            step = reached.join(jumps, [*keys, pos]).select(*keys, F.col("_to").alias(pos))
            if step.isEmpty():
                return reached.checkpoint()
            rounds += 1
            further = jumps.alias("a").join(
                jumps.alias("b"), [*[F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys], F.col("a._to") == F.col(f"b.{pos}")])
            reached = reached.unionByName(step)
            jumps = further.select(*[F.col(f"a.{k}") for k in keys], F.col(f"a.{pos}"), F.col("b._to"))
            # Cached rounds keep the loop cheap; every third round the lineage is cut on disk.
            if rounds % 3 == 0:
                reached, jumps = reached.checkpoint(), jumps.checkpoint()
            else:
                reached, jumps = reached.persist(), jumps.persist()
            held += [reached, jumps]
    finally:
        for frame in held:
            frame.unpersist()


def order_reconcile(order_log: DataFrame, create_wait_s: int = 900, pay_wait_s: int = 180) -> DataFrame:
    """Pair creates and pays arriving in either order: ``completed``, ``created_not_paid``
    (no pay within ``create_wait_s``) or ``paid_not_created`` (no create within ``pay_wait_s``).

    Deadlines are inclusive; while a wait is open a repeat of the same status is ignored.
    Each event's outcome-if-opened and resume position are computed in parallel; the
    events that really open a wait are the chain from each order's first event.
    """
    from eventide.session import work_dir

    work_dir(order_log.sparkSession)
    cand = _wait_outcomes(order_log, create_wait_s, pay_wait_s)
    openers = follow_chains(cand.select("order_id", "pos", "nxt"), ["order_id"])
    rows = cand.join(openers, ["order_id", "pos"], "left_semi")
    return rows.select("open_seq", "order_id", ts_seconds("create_e").alias("create_ts"),
                       ts_seconds("pay_e").alias("pay_ts"), "tx_id", "outcome")


def order_receipt_match(order_log: DataFrame, receipt_log: DataFrame) -> DataFrame:
    """Payments matched to provider receipts on exact ``tx_id``; unmatched ones on both sides.

    Each side is reduced to one row per ``tx_id`` with a partial aggregate (earliest
    pay; earliest receipt, smallest non-NULL channel at that time), then the two are
    joined with a full outer join on ``tx_id``.
    """
    pays = unique_deliveries(order_log.where((F.col("status") == "pay") & F.col("tx_id").isNotNull()
                                             & (F.col("tx_id") != "")), "seq")
    pay_side = pays.groupBy("tx_id").agg(F.min(F.struct("epoch_s", "seq", "order_id")).alias("p"))
    receipts = receipt_log.select("tx_id", "epoch_s", "pay_channel")
    receipt_side = receipts.groupBy("tx_id").agg(
        F.min(F.struct("epoch_s", F.col("pay_channel").isNull().alias("_none"), "pay_channel")).alias("r"))
    joined = pay_side.join(receipt_side, "tx_id", "full_outer")
    outcome = (F.when(F.col("p").isNotNull() & F.col("r").isNotNull(), F.lit("matched"))
               .when(F.col("p").isNotNull(), F.lit("no_receipt")).otherwise(F.lit("no_pay")))
    return joined.select("tx_id", F.col("p.order_id").alias("order_id"), ts_seconds("p.epoch_s").alias("pay_ts"),
                         ts_seconds("r.epoch_s").alias("receipt_ts"), F.col("r.pay_channel").alias("pay_channel"),
                         outcome.alias("outcome"))


def order_timeout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes paid and timed-out creations under their outcome label; returns both."""
    path = write_labelled(order_timeout(read_table(spark, base_dir, "order_log")),
                          new_output_dir(spark, "order_timeout"), "outcome")
    return read_back(spark, path, OUTCOME_COLUMNS)


def order_reconcile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_reconcile(read_table(spark, base_dir, "order_log"))


def order_receipt_match_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_receipt_match(read_table(spark, base_dir, "order_log"), read_table(spark, base_dir, "receipt_log"))


ORDER_TIMEOUT_SQL = """
WITH e AS (SELECT DISTINCT order_id, status, tx_id, epoch_s, seq FROM order_log WHERE status IN ('create', 'pay')),
c AS (SELECT * FROM e WHERE status = 'create'),
m AS (
  SELECT c.seq, c.order_id, c.epoch_s,
         (SELECT min({'e': p.epoch_s, 's': p.seq, 't': p.tx_id}) FROM e p
          WHERE p.order_id = c.order_id AND p.status = 'pay'
            AND (p.epoch_s > c.epoch_s OR (p.epoch_s = c.epoch_s AND p.seq > c.seq))) AS b
  FROM c)
SELECT seq AS create_seq, order_id, make_timestamp(epoch_s * 1000000) AS create_ts,
       CASE WHEN b.e - epoch_s < 900 THEN make_timestamp(b.e * 1000000) END AS pay_ts,
       CASE WHEN b.e - epoch_s < 900 THEN nullif(b.t, '') END AS tx_id,
       CASE WHEN b.e - epoch_s < 900 THEN 'paid' ELSE 'timeout' END AS outcome
FROM m
"""

ORDER_RECEIPT_MATCH_SQL = """
WITH p AS (SELECT tx_id, min({'e': epoch_s, 's': seq, 'o': order_id}) AS p FROM
             (SELECT DISTINCT * FROM order_log) WHERE status = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
           GROUP BY tx_id),
r AS (SELECT tx_id, min({'e': epoch_s, 'n': pay_channel IS NULL, 'c': pay_channel}) AS r FROM receipt_log
      GROUP BY tx_id)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.p.o AS order_id, make_timestamp(p.p.e * 1000000) AS pay_ts,
       make_timestamp(r.r.e * 1000000) AS receipt_ts, r.r.c AS pay_channel,
       CASE WHEN p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL THEN 'matched'
            WHEN p.tx_id IS NOT NULL THEN 'no_receipt' ELSE 'no_pay' END AS outcome
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id
"""
