"""Two-step and n-step sequence patterns over keyed, ordered events, in batch.

A pattern's steps are predicates on rows. Order is ``(time, seq)`` within a key.

* ``adjacent_matches``  every run of ``n`` adjacent rows that all satisfy a predicate
  and span less than ``within`` ("next" contiguity; matches overlap);
* ``followed_by``       for each ``a`` row, the first later ``b`` row (relaxed
  contiguity; several ``a`` may share one ``b``);
* ``followed_by_any``   every later ``b`` within ``within`` of each ``a``.

All three are built on per-key ordinals from ``ordered_scan`` and equi-joins on
``(key, ordinal)`` or ``(key, time slice)``, so no key is ever processed by a single
task and no pairs beyond the matches are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.sequence import ordered_scan, time_bucket


def adjacent_matches(events: DataFrame, keys: Sequence[str], time_col: str, seq_col: str, step: Column,
                     n: int, within: int | float, fields: Sequence[str], bucket_width: int = 60,
                     unique: Sequence[str] | None = None) -> DataFrame:
    """Runs of ``n`` adjacent events of a key that all satisfy ``step``, ``last - first < within``.

    Nothing is filtered before ordering, so any event that fails ``step`` breaks a run.
    Output: the keys, then ``first_<f>`` and ``last_<f>`` for each of ``fields``.
    """
    if n < 2:
        raise ValueError("a pattern needs at least two steps")
    keys = list(keys)
    flagged = events.withColumn("_step", step.cast("int"))
    bucket = time_bucket(time_col, bucket_width)
    if n == 2:
        nxt = {f"_n_{f}": f for f in dict.fromkeys([*fields, time_col, "_step"])}
        scanned = ordered_scan(flagged, keys, [time_col, seq_col], bucket, unique=unique, following=nxt)
        hits = scanned.where((F.col("_step") == 1) & (F.col("_n__step") == 1)
                             & (F.col(f"_n_{time_col}") - F.col(time_col) < within))
        return hits.select(*keys, *[F.col(f).alias(f"first_{f}") for f in fields],
                           *[F.col(f"_n_{f}").alias(f"last_{f}") for f in fields])
    scanned = ordered_scan(flagged, keys, [time_col, seq_col], bucket, unique=unique,
                           position="_pos", running_sum={"_steps": "_step"})
    steps = scanned.where(F.col("_step") == 1)
    cols = dict.fromkeys([*fields, time_col])
    first = steps.select(*keys, (F.col("_pos") + (n - 1)).alias("_pos"), F.col("_steps").alias("_s0"),
                         *[F.col(f).alias(f"first_{f}") for f in cols])
    last = steps.select(*keys, "_pos", F.col("_steps").alias("_s1"),
                        *[F.col(f).alias(f"last_{f}") for f in cols])
    joined = first.join(last, [*keys, "_pos"])
    # All n rows satisfy the step iff the step count grew by n - 1 between first and last.
    hits = joined.where((F.col("_s1") - F.col("_s0") == n - 1)
                        & (F.col(f"last_{time_col}") - F.col(f"first_{time_col}") < within))
    return hits.select(*keys, *[f"first_{f}" for f in fields], *[f"last_{f}" for f in fields])


def followed_by(events: DataFrame, keys: Sequence[str], time_col: str, seq_col: str, is_a: Column,
                is_b: Column, a_fields: Sequence[str], b_fields: Sequence[str], bucket_width: int = 60,
                unique: Sequence[str] | None = None) -> DataFrame:
    """Each ``a`` event with the first ``b`` event after it (``b_<f>`` columns, NULL when none).

    The ``b`` rows are numbered by a running count; the first ``b`` after an ``a`` is
    the one numbered one more than the count at the ``a``: an equi-join, not a range scan.
    """
    keys = list(keys)
    flagged = events.withColumn("_a", is_a).withColumn("_b", is_b.cast("int"))
    scanned = ordered_scan(flagged, keys, [time_col, seq_col], time_bucket(time_col, bucket_width),
                           unique=unique, running_sum={"_nb": "_b"})
    a = scanned.where(F.col("_a")).select(*keys, (F.col("_nb") + 1).alias("_idx"), *a_fields)
    b = scanned.where(F.col("_b") == 1).select(*keys, F.col("_nb").alias("_idx"),
                                               *[F.col(f).alias(f"b_{f}") for f in b_fields])
    return a.join(b, [*keys, "_idx"], "left").drop("_idx")


def followed_by_any(a_rows: DataFrame, b_rows: DataFrame, keys: Sequence[str], time_col: str, seq_col: str,
                    within: int) -> DataFrame:
    """Every pair of an ``a`` and a later ``b`` of the same key with ``b.t - a.t < within``.

    Columns of ``a_rows`` are prefixed ``a_`` and of ``b_rows`` ``b_`` (keys stay).
    Rows are matched on ``(key, time slice of width within)``: a ``b`` can only pair
    with an ``a`` of its own slice or the one before, so each ``b`` is sent to two
    slices and the join is an equi-join spread over the key's whole timeline.
    """
    keys = list(keys)
    a = a_rows.select(*keys, F.floor(F.col(time_col) / within).cast("long").alias("_slice"),
                      *[F.col(c).alias(f"a_{c}") for c in a_rows.columns if c not in keys])
    b = b_rows.select(*keys, F.explode(F.array(F.floor(F.col(time_col) / within).cast("long"),
                                               F.floor(F.col(time_col) / within).cast("long") - 1)).alias("_slice"),
                      *[F.col(c).alias(f"b_{c}") for c in b_rows.columns if c not in keys])
    later = ((F.col(f"b_{time_col}") > F.col(f"a_{time_col}"))
             | ((F.col(f"b_{time_col}") == F.col(f"a_{time_col}")) & (F.col(f"b_{seq_col}") > F.col(f"a_{seq_col}"))))
    pairs = a.join(b, [*keys, "_slice"]).where(later & (F.col(f"b_{time_col}") - F.col(f"a_{time_col}") < within))
    return pairs.drop("_slice")
