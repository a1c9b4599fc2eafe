"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

Running totals, positions, previous and next values all depend on the order of a
key's rows. ``Window.partitionBy(key)`` would send every row of a key to one task,
so a key holding a third of the data would hold a third of the work. Here each key's
timeline is cut into buckets by a column that never decreases along the order (an
epoch-aligned time slice, or a block of arrival numbers):

1. rows are hash-partitioned by ``(key, bucket)`` and scanned with a window inside
   each bucket, so a hot key spreads over as many tasks as it has buckets;
2. a summary with one row per ``(key, bucket)`` (count, sums, maxima, first and last
   row) is built with partial aggregation and scanned per key: this is the only
   per-key step, and it is as long as the key's number of buckets, not its rows;
3. the summary's carries (totals of earlier buckets, last row of the previous bucket,
   first row of the next one) are joined back on ``(key, bucket)``.

The data is shuffled once; the summary is small and AQE broadcasts it when its
measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, *,
                 unique: Sequence[str] | None = None,
                 position: str | None = None,
                 running_sum: dict[str, str] | None = None,
                 running_max: dict[str, str] | None = None,
                 running_max_before: dict[str, str] | None = None,
                 previous: dict[str, str] | None = None,
                 following: dict[str, str] | None = None,
                 keep_layout: bool = False, tasks: int | None = None) -> DataFrame:
    """Add ordered per-key columns to ``df``.

    keys       columns whose rows form one sequence (NULL is a key value like any other)
    order      columns giving a total order within a key, e.g. ``["ts", "seq"]``
    bucket     column that never decreases along ``order`` within a key
    unique     delivery id columns: rows equal in them are exact copies and count once
    position   name for the 1-based ordinal of the row within its key
    running_sum, running_max
               ``{output: input}``: total / maximum of ``input`` over the key's rows
               up to and including this one (NULL inputs are skipped)
    running_max_before
               ``{output: input}``: maximum over the rows strictly before this one
    previous, following
               ``{output: input}``: ``input`` of the previous / next row of the key,
               NULL for the first / last row
    keep_layout
               keep the internal key and slice columns, so a second scan of the result
               with the same keys and bucket reuses its partitioning without a shuffle
    tasks      fixed number of tasks; by default Spark merges small ones, which then hold more rows in memory
    """
    running_sum = running_sum or {}
    running_max = running_max or {}
    running_max_before = running_max_before or {}
    previous = previous or {}
    following = following or {}
    keys = list(keys)
    order_cols = [F.col(c) for c in order]

    # Non-nullable stand-ins for the keys and the bucket: joins on them infer no extra
    # filters, so the scan below and its summary share one exchange, and NULL keys stay.
    surrogate = [c for i in range(len(keys)) for c in (f"_k{i}", f"_kn{i}")]
    part = surrogate + [_B]
    laid_out = all(c in df.columns for c in part)
    base = df
    if not laid_out:
        for i, k in enumerate(keys):
            base = base.withColumn(f"_k{i}", F.coalesce(F.col(k).cast("string"), F.lit("")))
            base = base.withColumn(f"_kn{i}", F.col(k).isNull())
        base = base.withColumn(_B, F.coalesce(bucket, F.lit(0)).cast("long")).repartition(*([tasks] if tasks else []), *part)
    if unique:
        # Rows equal in ``unique`` are exact copies, so dropping repeated rows keeps one
        # per id. Copies share key and bucket, so the same exchange serves both, and
        # grouping on every column (no first() buffers) leaves the plan identical in
        # both branches below, so Spark reuses the exchange.
        base = base.distinct()

    w = Window.partitionBy(*part).orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    strictly_before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = [F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(whole).alias("_n")]
    local += [F.sum(src).over(upto).alias(f"_ls_{out}") for out, src in running_sum.items()]
    local += [F.max(src).over(upto).alias(f"_lm_{out}") for out, src in running_max.items()]
    local += [F.max(src).over(upto).alias(f"_lmi_{out}") for out, src in running_max_before.items()]
    local += [F.max(src).over(strictly_before).alias(f"_lmb_{out}") for out, src in running_max_before.items()]
    local += [F.lag(src).over(w).alias(f"_lp_{out}") for out, src in previous.items()]
    local += [F.lead(src).over(w).alias(f"_lf_{out}") for out, src in following.items()]
    local += [F.first(src).over(whole).alias(f"_fst_{out}") for out, src in following.items()]
    scanned = base.select("*", *local)

    # One summary row per (key, bucket): the bucket's last row already holds its totals.
    last = scanned.where(F.col("_rn") == F.col("_n"))
    ws = (Window.partitionBy(*surrogate) if surrogate else Window).orderBy(_B)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.col(c) for c in part]
    carry_cols.append(F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_c_n"))
    carry_cols += [F.sum(f"_ls_{out}").over(before).alias(f"_c_s_{out}") for out in running_sum]
    carry_cols += [F.max(f"_lm_{out}").over(before).alias(f"_c_m_{out}") for out in running_max]
    carry_cols += [F.max(f"_lmi_{out}").over(before).alias(f"_c_mb_{out}") for out in running_max_before]
    if previous:
        carry_cols.append(F.lag(F.struct(*[F.col(src).alias(out) for out, src in previous.items()]))
                          .over(ws).alias("_c_last"))
    if following:
        carry_cols.append(F.lead(F.struct(*[F.col(f"_fst_{out}").alias(out) for out in following]))
                          .over(ws).alias("_c_first"))
    carries = last.select(*carry_cols)
    joined = scanned.join(carries, part, "inner")

    out_cols = [F.col(c) for c in df.columns]
    if keep_layout and not laid_out:
        out_cols += [F.col(c) for c in part]
    if position:
        out_cols.append((F.col("_c_n") + F.col("_rn")).alias(position))
    for out in running_sum:
        local_sum = F.col(f"_ls_{out}")
        carry = F.col(f"_c_s_{out}")
        out_cols.append(F.when(local_sum.isNull(), carry)
                        .otherwise(local_sum + F.coalesce(carry, F.lit(0))).alias(out))
    for out in running_max:
        out_cols.append(F.greatest(F.col(f"_lm_{out}"), F.col(f"_c_m_{out}")).alias(out))
    for out in running_max_before:
        out_cols.append(F.greatest(F.col(f"_lmb_{out}"), F.col(f"_c_mb_{out}")).alias(out))
    for out in previous:
        out_cols.append(F.when(F.col("_rn") == 1, F.col("_c_last")[out])
                        .otherwise(F.col(f"_lp_{out}")).alias(out))
    for out in following:
        out_cols.append(F.when(F.col("_rn") == F.col("_n"), F.col("_c_first")[out])
                        .otherwise(F.col(f"_lf_{out}")).alias(out))
    return joined.select(*out_cols)


def time_bucket(epoch_col: str, width_seconds: int) -> Column:
    """Epoch-aligned time slice number, for use as an ``ordered_scan`` bucket."""
    return F.floor(F.col(epoch_col) / F.lit(width_seconds)).cast("long")


def arrival_bucket(seq_col: str, width: int) -> Column:
    """Block of consecutive arrival numbers, for scans in arrival order."""
    return F.floor(F.col(seq_col) / F.lit(width)).cast("long")
