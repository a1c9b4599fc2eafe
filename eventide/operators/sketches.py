"""Bounded-memory summaries: mergeable heavy hitters and distinct-count sketches.

Heavy hitters use the Misra-Gries summary in its mergeable form (Agarwal et al.,
"Mergeable Summaries", 2012): a summary holds at most ``k`` counters; merging adds
counters and subtracts the (k+1)-th largest from all of them. Counters never exceed
the true counts, and the total subtracted, ``delta``, is at most
``(N - sum of counters) / (k + 1)``. Reporting ``counter + delta`` therefore gives
an estimate in ``[c, c + N / (k + 1)]`` for every kept item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import micros, to_micros
from eventide.operators.windows import top_n


def misra_gries_reduce(counts: DataFrame, group: str, key: str, value: str, k: int):
    """Shrink each group's counters to at most ``k``.

    Returns ``(kept, cut)``: ``kept`` has the top ``k`` counters per group minus the
    (k+1)-th largest value, ``cut`` has that subtracted value per group in ``_cut``.
    """
    top = top_n(counts, [group], [F.col(value).desc(), F.col(key).asc()], k + 1, "_r")
    cut = top.groupBy(group).agg(
        F.when(F.count(F.lit(1)) > k, F.min(value)).otherwise(F.lit(0)).cast("long").alias("_cut"))
    kept = (top.where(F.col("_r") <= k).join(cut, group)
            .select(group, key, (F.col(value) - F.col("_cut")).alias(value)))
    return kept, cut


def heavy_hitters_sliding(rows: DataFrame, ts: str, key: str, size, slide, n: int, k: int = 1000) -> DataFrame:
    """Approximate top ``n`` keys by row count per sliding window, ``k`` counters per window.

    Panes (slide-sized) are counted exactly and reduced to ``k`` counters; each window
    merges the summaries of its panes and reduces again. Output: ``window_end``,
    ``rank``, the key and ``est_cnt``.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    overlap = size_us // slide_us
    pane = F.floor(micros(ts) / F.lit(slide_us)).cast("long").alias("_pane")
    panes = rows.groupBy(pane, key).agg(F.count(F.lit(1)).alias("c"))
    kept, cut = misra_gries_reduce(panes, "_pane", key, "c", k)

    def fan_out(df: DataFrame) -> DataFrame:
        return df.withColumn("_end", F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + overlap)))

    merged = fan_out(kept).groupBy("_end", key).agg(F.sum("c").alias("c"))
    pane_cut = fan_out(cut).groupBy("_end").agg(F.sum("_cut").alias("_pane_cut"))
    win_kept, win_cut = misra_gries_reduce(merged, "_end", key, "c", k)
    est = (win_kept.join(win_cut, "_end").join(pane_cut, "_end")
           .select("_end", key, (F.col("c") + F.col("_cut") + F.col("_pane_cut")).cast("long").alias("est_cnt")))
    ranked = top_n(est, ["_end"], [F.col("est_cnt").desc(), F.col(key).asc()], n)
    return ranked.select(F.timestamp_micros(F.col("_end") * F.lit(slide_us)).alias("window_end"),
                         F.col("rank").cast("int").alias("rank"), key, "est_cnt")

