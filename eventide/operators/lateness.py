"""Replaying event-time watermarks over a table in arrival order.

A stream's watermark before a row is the largest event time of the rows that
arrived before it, minus the allowed delay. Replaying that over a table needs a
running maximum in arrival order across all keys: ``ordered_scan`` with no keys and
buckets of consecutive arrival numbers computes it in parallel, with one summary row
per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.sequence import arrival_bucket, ordered_scan


def with_arrival_watermark(df: DataFrame, time_col: str, arrival_col: str, delay: int | float,
                           out: str = "watermark", block: int = 1 << 20) -> DataFrame:
    """Add the watermark in force when each row arrived (NULL for the first row).

    ``time_col`` and ``delay`` share a unit; ``arrival_col`` orders arrival.
    """
    scanned = ordered_scan(df, [], [arrival_col], arrival_bucket(arrival_col, block),
                           running_max_before={"_seen": time_col})
    return scanned.withColumn(out, F.col("_seen") - F.lit(delay)).drop("_seen")
