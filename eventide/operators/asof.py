"""Joining each row with the last earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.sequence import ordered_scan, time_bucket


def last_before(events: DataFrame, earlier: DataFrame, keys: Sequence[str], time_col: str, seq_col: str,
                within: int, bucket_width: int = 3600) -> DataFrame:
    """Each row of ``events`` with the struct ``last``: the key's last row of ``earlier`` at or before it.

    Rows are ordered by ``(time_col, seq_col)``; one of the same time counts, one that is ``within`` or more
    older doesn't, and ``last`` is null then. Both tables become one timeline, in which the latest row so far
    is a running maximum. That is found per time slice and carried on to the later slices, so a key with very many rows
    is spread over many tasks and no pairs are formed.
    """
    keys = list(keys)
    last = F.struct(F.col(time_col), F.col(seq_col), *[c for c in earlier.columns if c not in (time_col, seq_col, *keys)])
    event = F.struct(*[c for c in events.columns if c not in keys])
    timeline = earlier.select(*keys, time_col, seq_col, F.lit(0).alias("_turn"), last.alias("last")).unionByName(
        events.select(*keys, time_col, seq_col, F.lit(1).alias("_turn"), event.alias("_event")), allowMissingColumns=True)
    found = ordered_scan(timeline, keys, [time_col, "_turn", seq_col], time_bucket(time_col, bucket_width), running_max={"_last": "last"})
    recent = F.when(F.col("_event")[time_col] - F.col("_last")[time_col] < within, F.col("_last"))
    return found.where("_turn = 1").select(*keys, "_event.*", recent.alias("last"))
