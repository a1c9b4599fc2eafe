"""Removing repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def unique_deliveries(df: DataFrame, key: Sequence[str] | str = "seq") -> DataFrame:
    """One row per delivery id. A repeated delivery is an exact copy, so any copy may stay.

    In a batch whole rows are compared, which Spark does by hashing alone; their values include
    the delivery id, so they are spread evenly whatever the skew of the business keys. A stream
    compares ids, and needs a watermark upstream to bound the state.
    """
    if not df.isStreaming:
        return df.distinct()
    cols = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(cols)


def unique_rows(df: DataFrame) -> DataFrame:
    """Exact repeats count once (for logs that carry no delivery id)."""
    return df.distinct()
