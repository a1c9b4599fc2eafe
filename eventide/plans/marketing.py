"""App-marketing jobs: event counts per channel and behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ts_millis
from eventide.operators.windows import tumbling_aggregate
from eventide.sources.tables import read_table


def channel_counts(market_events: DataFrame, size="10 seconds") -> DataFrame:
    """Rows per channel and behavior per tumbling window; exact text groups, NULL channel a group."""
    rows = market_events.withColumn("ts", ts_millis("epoch_ms"))
    return tumbling_aggregate(rows, "ts", size, ["channel", "behavior"], [F.count(F.lit(1)).alias("cnt")])


def channel_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return channel_counts(read_table(spark, base_dir, "market_events"))


CHANNEL_COUNTS_SQL = """
SELECT make_timestamp((CAST(floor(epoch_ms / 10000) AS BIGINT) + 1) * 10000 * 1000) AS window_end,
       channel, behavior, CAST(count(*) AS BIGINT) AS cnt
FROM market_events GROUP BY 1, 2, 3
"""
