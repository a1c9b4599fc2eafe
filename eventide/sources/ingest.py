"""Ingest jobs: raw log rows in, typed rows out, repeated deliveries removed, bad rows quarantined.

Every ``*_rows`` function returns ``(valid, quarantine)`` DataFrames and is lazy;
``ingest`` writes both below a fresh folder, the valid rows partitioned by UTC date.
The quarantine keeps the original columns and a ``reason``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import decimal_long, field, parse_log_time, split_keep_inner
from eventide.functions.time import ts_millis, ts_seconds, utc_day
from eventide.operators.dedup import unique_deliveries, unique_rows
from eventide.session import new_output_dir
from eventide.sources.sinks import output_rows, write_outputs, write_table
from eventide.sources.tables import read_table

BEHAVIORS = ("pv", "cart", "fav", "buy")  # valid shop behaviors, exact text
LOGIN_STATUSES = ("success", "fail")      # valid login outcomes, exact text
ORDER_STATUSES = ("create", "pay")        # valid order events, exact text


class Split(tuple):
    """``(valid, quarantine)``, with what ``write_outputs`` needs to write both in one pass."""

    def __new__(cls, tagged: DataFrame, typed: dict[str, Column], raw_columns: Sequence[str] = ()):
        """``tagged`` has a ``reason``, null for valid rows; those get the columns ``typed``, others keep ``raw_columns``."""
        valid = F.col("reason").isNull()
        outputs = {"clean": (valid, typed), "quarantine": (~valid, {c: F.col(c) for c in [*raw_columns, "reason"]})}
        split = super().__new__(cls, [output_rows(tagged, output) for output in outputs.values()])
        split.tagged, split.outputs = tagged, outputs
        return split


def _typed(*names: str, ts: Column | None = None) -> dict[str, Column]:
    return {name: ts if name == "ts" and ts is not None else F.col(name) for name in names}


def _no_rejects(rows: DataFrame, typed: dict[str, Column]) -> Split:
    return Split(rows.withColumn("reason", F.lit(None).cast("string")), typed)


def user_behavior_rows(raw: DataFrame) -> Split:
    """Valid shop events: behavior exactly one of pv, cart, fav, buy; one row per seq."""
    reason = F.when(F.col("behavior").isNull() | ~F.col("behavior").isin(*BEHAVIORS), F.lit("unknown_behavior"))
    return Split(unique_deliveries(raw, "seq").withColumn("reason", reason),
                 _typed("seq", "user_id", "item_id", "category_id", "behavior", "ts", ts=ts_seconds("epoch_s")), raw.columns)


def ad_click_rows(raw: DataFrame) -> Split:
    """Typed ad clicks, one per seq; times are seconds. Nothing is rejected."""
    return _no_rejects(unique_deliveries(raw, "seq"),
                       _typed("seq", "user_id", "ad_id", "province", "city", "ts", ts=ts_seconds("epoch_s")))


def login_rows(raw: DataFrame) -> Split:
    """Valid logins: status exactly success or fail (NULL ip allowed); one row per seq."""
    reason = F.when(F.col("status").isNull() | ~F.col("status").isin(*LOGIN_STATUSES), F.lit("unknown_status"))
    return Split(unique_deliveries(raw, "seq").withColumn("reason", reason),
                 _typed("seq", "user_id", "ip", "status", "ts", ts=ts_seconds("epoch_s")), raw.columns)


def order_rows(raw: DataFrame) -> Split:
    """Valid order events: status exactly create or pay; empty tx_id becomes NULL; one row per seq."""
    reason = F.when(F.col("status").isNull() | ~F.col("status").isin(*ORDER_STATUSES), F.lit("unknown_status"))
    typed = _typed("seq", "order_id", "status", "tx_id", "ts", ts=ts_seconds("epoch_s"))
    return Split(unique_deliveries(raw, "seq").withColumn("reason", reason), typed | {"tx_id": F.nullif("tx_id", F.lit(""))}, raw.columns)


def receipt_rows(raw: DataFrame) -> Split:
    """Typed receipts; exact repeats count once (receipts carry no delivery id)."""
    return _no_rejects(unique_rows(raw.select("tx_id", "pay_channel", "epoch_s")), _typed("tx_id", "pay_channel", "ts", ts=ts_seconds("epoch_s")))


def sensor_rows(raw: DataFrame) -> Split:
    """Typed water-level readings, one per seq; NULL levels stay, 0 is a real level."""
    return _no_rejects(unique_deliveries(raw, "seq"), _typed("seq", "sensor_id", "ts", "level", ts=ts_seconds("epoch_s")))


def market_event_rows(raw: DataFrame) -> Split:
    """Typed marketing events with millisecond times. Rows have no id, so all rows stay."""
    return _no_rejects(raw, _typed("channel", "behavior", "ts", ts=ts_millis("epoch_ms")))


def parsed_web_log(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """All columns of ``lines`` with the fields of the access-log line ``value`` and ``reason``, null for a valid line.

    A line reads ``ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url``.

    Trailing spaces are dropped and the line is split on every single space, inner
    empty fields kept. A line is valid with at least 7 fields and a real calendar
    time in field 3; ``user`` is NULL when it is ``-`` or not a decimal number.
    """
    parts = split_keep_inner(F.col("value"), " ")
    split = lines.withColumn("_f", parts)
    reason = F.when(F.size("_f") < 7, F.lit("too_few_fields")).when(F.col("ts").isNull(), F.lit("bad_time"))
    return split.withColumn("ts", parse_log_time(field(F.col("_f"), 3), zone=zone)).select(
        *lines.columns, field(F.col("_f"), 0).alias("ip"), decimal_long(field(F.col("_f"), 1)).alias("user_id"), "ts",
        field(F.col("_f"), 5).alias("method"), field(F.col("_f"), 6).alias("url"), reason.alias("reason"))


def web_log_rows(lines: DataFrame, zone: str = "UTC") -> Split:
    """Typed access events of valid lines, and the other lines with the reason."""
    return Split(parsed_web_log(lines.select("line_id", "value"), zone),
                 _typed("line_id", "ip", "user_id", "ts", "method", "url"), ["line_id", "value"])


def ingest(spark: SparkSession, name: str, split: Split, dated: bool = True) -> dict[str, DataFrame]:
    """Write the valid rows, partitioned by UTC date unless ``dated`` is false, and the quarantine below a fresh folder.

    Returns both tables as read back, by the names ``clean`` and ``quarantine``.
    """
    outputs = dict(split.outputs)
    if dated:
        valid, typed = outputs["clean"]
        outputs["clean"] = valid, typed | {"date": utc_day(typed["ts"])}
    return write_outputs(split.tagged, new_output_dir(spark, name), outputs, ["date"] if dated else [])


def ingest_report(raw: DataFrame, clean: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Counts of rows read, written, repeated and quarantined (one row).

    Clean and quarantined rows together hold every distinct delivery once, so the
    repeats are what is left of the rows read; no extra pass over the data is needed.
    """
    read, written, quarantined = raw.count(), clean.count(), quarantine.count()
    return raw.sparkSession.createDataFrame([(read, written, read - written - quarantined, quarantined)],
                                            "read long, written long, repeated long, quarantined long")


def _job(spark: SparkSession, base_dir: str, table: str, name: str, rows_fn, columns: Sequence[str], dated: bool = True) -> DataFrame:
    return ingest(spark, name, rows_fn(read_table(spark, base_dir, table)), dated)["clean"].select(*columns)


def ingest_user_behavior_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean shop events partitioned by date, a quarantine, and a report with the counts."""
    raw = read_table(spark, base_dir, "user_behavior")
    written = ingest(spark, "ingest_user_behavior", user_behavior_rows(raw))
    write_table(ingest_report(raw, written["clean"], written["quarantine"]), new_output_dir(spark, "ingest_user_behavior_report"))
    return written["clean"].select("seq", "user_id", "item_id", "category_id", "behavior", "ts")


def ingest_ad_clicks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir, "ad_clicks", "ingest_ad_clicks", ad_click_rows,
                ["seq", "user_id", "ad_id", "province", "city", "ts"])


def ingest_login_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir, "login_log", "ingest_login", login_rows, ["seq", "user_id", "ip", "status", "ts"])


def ingest_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir, "order_log", "ingest_orders", order_rows,
                ["seq", "order_id", "status", "tx_id", "ts"])


def ingest_receipts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir, "receipt_log", "ingest_receipts", receipt_rows,
                ["tx_id", "pay_channel", "ts"], dated=False)


def ingest_sensor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir, "sensor_readings", "ingest_sensor", sensor_rows, ["seq", "sensor_id", "ts", "level"])


def ingest_market_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir, "market_events", "ingest_market_events", market_event_rows,
                ["channel", "behavior", "ts"])


def ingest_web_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _job(spark, base_dir, "web_log_lines", "ingest_web_log", web_log_rows,
                ["line_id", "ip", "user_id", "ts", "method", "url"])


# --- expected results as DuckDB SQL over the raw logs registered as views -------------------------

INGEST_USER_BEHAVIOR_SQL = """
SELECT DISTINCT seq, user_id, item_id, category_id, behavior, make_timestamp(epoch_s * 1000000) AS ts
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
"""

INGEST_AD_CLICKS_SQL = """
SELECT DISTINCT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts FROM ad_clicks
"""

INGEST_LOGIN_SQL = """
SELECT DISTINCT seq, user_id, ip, status, make_timestamp(epoch_s * 1000000) AS ts
FROM login_log WHERE status IN ('success', 'fail')
"""

INGEST_ORDERS_SQL = """
SELECT DISTINCT seq, order_id, status, nullif(tx_id, '') AS tx_id, make_timestamp(epoch_s * 1000000) AS ts
FROM order_log WHERE status IN ('create', 'pay')
"""

INGEST_RECEIPTS_SQL = """
SELECT DISTINCT tx_id, pay_channel, make_timestamp(epoch_s * 1000000) AS ts FROM receipt_log
"""

INGEST_SENSOR_SQL = """
SELECT DISTINCT seq, sensor_id, make_timestamp(epoch_s * 1000000) AS ts, level FROM sensor_readings
"""

INGEST_MARKET_EVENTS_SQL = """
SELECT channel, behavior, make_timestamp(epoch_ms * 1000) AS ts FROM market_events
"""

WEB_LOG_PARSED_SQL = """
WITH f AS (SELECT line_id, string_split(regexp_replace(value, ' +$', ''), ' ') AS p FROM web_log_lines),
t AS (SELECT line_id, p, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS t FROM f WHERE len(p) >= 7)
SELECT line_id, p[1] AS ip,
       CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS user_id,
       CAST(t AS TIMESTAMP) AS ts, p[6] AS method, p[7] AS url
FROM t WHERE t IS NOT NULL AND strftime(t, '%d/%m/%Y:%H:%M:%S') = p[4]
"""
