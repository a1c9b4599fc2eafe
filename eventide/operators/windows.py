"""Time windows, count windows, window listings and top-n rankings.

Sliding windows are computed from panes (Li et al., "No Pane, No Gain", 2005):
rows are first aggregated per key and slide-sized pane, which Spark does with a
partial and a final hash aggregate, and only those pane rows are fanned out to
the ``size / slide`` windows that contain them. ``F.window`` would instead expand
every input row ``size / slide`` times before aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, interval_text, micros, to_micros
from eventide.operators.sequence import ordered_scan


def tumbling_aggregate(df: DataFrame, ts: str, size, keys: Sequence[str], aggs: Sequence[Column],
                       with_start: bool = False) -> DataFrame:
    """Aggregates per key and epoch-aligned window ``[start, start + size)``.

    Output has ``window_end`` (and ``window_start`` if asked), the keys and ``aggs``.
    Empty windows give no rows. On a stream the window is ``F.window`` so a watermark
    on ``ts`` can close it.
    """
    if df.isStreaming:
        out = df.groupBy(F.window(ts, interval_text(size)).alias("_w"), *keys).agg(*aggs)
        cols = [F.col("_w.end").alias("window_end")]
        if with_start:
            cols.insert(0, F.col("_w.start").alias("window_start"))
        return out.select(*cols, *keys, *[c for c in out.columns if c not in keys and c != "_w"])
    start = floor_to(ts, size)
    out = df.groupBy(start.alias("_start"), *keys).agg(*aggs)
    cols = [F.timestamp_micros(F.col("_start") + F.lit(to_micros(size))).alias("window_end")]
    if with_start:
        cols.insert(0, F.timestamp_micros("_start").alias("window_start"))
    return out.select(*cols, *keys, *[c for c in out.columns if c not in keys and c != "_start"])


def sliding_aggregate(df: DataFrame, ts: str, size, slide, keys: Sequence[str],
                      pane_aggs: dict[str, Column], merge: dict[str, str] | None = None,
                      by_time: bool = False) -> DataFrame:
    """Mergeable aggregates per key in windows ``[end - size, end)``, ``end`` a multiple of ``slide``.

    ``pane_aggs`` maps output names to aggregates computed per pane; ``merge`` names the
    function (``sum``, ``max``, ``min``) that combines panes into a window, ``sum`` by
    default. ``size`` must be a multiple of ``slide``. ``by_time`` lays out sums in the order of time, see ``_sweep``.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    merge = merge or {}
    if df.isStreaming:
        panes = df.groupBy(F.window(ts, interval_text(slide)).alias("_p"), *keys).agg(
            *[agg.alias(name) for name, agg in pane_aggs.items()])
        wins = panes.groupBy(
            F.window(F.window_time("_p"), interval_text(size), interval_text(slide)).alias("_w"), *keys
        ).agg(*[getattr(F, merge.get(name, "sum"))(name).alias(name) for name in pane_aggs])
        return wins.select(F.col("_w.end").alias("window_end"), *keys, *pane_aggs)
    overlap = size_us // slide_us
    panes = df.groupBy(F.floor(micros(ts) / F.lit(slide_us)).cast("long").alias("_pane"), *keys).agg(
        *[agg.alias(name) for name, agg in pane_aggs.items()])
    if all(merge.get(name, "sum") == "sum" for name in pane_aggs):
        return _sweep(panes, keys, list(pane_aggs), overlap, slide_us, by_time)
    # A pane p covers [p*slide, (p+1)*slide) and lies in the windows ending at (p+1..p+overlap)*slide.
    ends = panes.withColumn("_end", F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + overlap)))
    wins = ends.groupBy("_end", *keys).agg(
        *[getattr(F, merge.get(name, "sum"))(name).alias(name) for name in pane_aggs])
    return wins.select(F.timestamp_micros(F.col("_end") * F.lit(slide_us)).alias("window_end"),
                       *keys, *pane_aggs)


def _segments(panes: DataFrame, keys: Sequence[str], values: list[str], overlap: int) -> DataFrame:
    """Per key, maximal runs of window ends ``[_pos, _next)`` over which the window totals are constant.

    A pane ``p`` enters the windows ending at ``p + 1`` and leaves after ``p + overlap``.
    Per key, each pane adds its totals at ``p + 1`` and subtracts them at
    ``p + overlap + 1``; a running sum over these breakpoints (an ``ordered_scan``, so a
    hot key stays parallel) gives the totals on each segment up to the next breakpoint.
    The first value must be a count: segments where it is 0 hold no rows and are dropped.
    """
    from eventide.operators.sequence import ordered_scan

    edges = panes.select(*keys, F.explode(F.array(
        F.struct((F.col("_pane") + 1).alias("_pos"), *[F.col(v).alias(v) for v in values]),
        F.struct((F.col("_pane") + overlap + 1).alias("_pos"), *[(-F.col(v)).alias(v) for v in values]),
    )).alias("_e")).select(*keys, "_e.*")
    merged = edges.groupBy(*keys, "_pos").agg(*[F.sum(v).alias(v) for v in values])
    scanned = ordered_scan(merged, keys, ["_pos"], F.floor(F.col("_pos") / F.lit(overlap * 16)).cast("long"),
                           running_sum={f"_t_{v}": v for v in values}, following={"_next": "_pos"})
    live = scanned.where(F.col(f"_t_{values[0]}") > 0)
    return live.select(*keys, "_pos", "_next", *[F.col(f"_t_{v}").alias(v) for v in values])


def _expand(segments: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    return segments.select(*keys, *values, F.explode(F.sequence(F.col("_pos"), F.col("_next") - 1)).alias("_end"))


def _sweep(panes: DataFrame, keys: Sequence[str], values: list[str], overlap: int, slide_us: int,
           by_time: bool = False) -> DataFrame:
    """Window totals from pane totals by a sweep line instead of fanning panes out.

    Segments are expanded to one row per window end only in the final projection, so
    the ``overlap``-fold rows are never shuffled.

    With ``by_time`` every task expands the segments of one stretch of time, in order. Neighbouring segments then repeat the
    same window ends, which table files compress to a fraction; worth a shuffle of the segments where ``overlap`` is large.
    """
    segments = _segments(panes, keys, values, overlap)
    return (expand_by_time if by_time else expand_stretches)(segments, keys, values, slide_us / 1_000_000)


def expand_by_time(segments: DataFrame, keys: Sequence[str], values: Sequence[str], slide) -> DataFrame:
    """As ``expand_stretches``, each task expanding the segments of one stretch of time, in order."""
    # A fixed number of tasks: segments are small, but not what they expand to.
    tasks = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return expand_stretches(segments.repartitionByRange(tasks, "_pos").sortWithinPartitions("_pos"), keys, values, slide)


def expand_stretches(segments: DataFrame, keys: Sequence[str], values: Sequence[str], slide) -> DataFrame:
    """One row for each window of every segment ``[_pos, _next)`` of window ends, counted in ``slide``."""
    ends = _expand(segments, keys, values)
    return ends.select(F.timestamp_micros(F.col("_end") * F.lit(to_micros(slide))).alias("window_end"), *keys, *values)


def sliding_top_counts(df: DataFrame, ts: str, size, slide, key: str, n: int) -> DataFrame:
    """Top ``n`` keys by row count per sliding window (count descending, key ascending).

    Exact, and cheaper than ranking every (window, key) pair, see ``top_of_stretches``.
    Output: ``window_end``, ``rank``, the key, ``cnt``.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    overlap = size_us // slide_us
    panes = df.groupBy(F.floor(micros(ts) / F.lit(slide_us)).cast("long").alias("_pane"), key).agg(
        F.count(F.lit(1)).alias("cnt"))
    return top_of_stretches(_segments(panes, [key], ["cnt"], overlap), key, n, slide)


def top_of_stretches(segments: DataFrame, key: str, n: int, slide) -> DataFrame:
    """Top ``n`` keys per window from segments ``[_pos, _next)`` of window ends with the same ``cnt``.

    Segments with the same bounds compete in the same windows, so of each such group only the best ``n`` can
    ever be ranked. Only those are expanded to their windows, and the windows are ranked once.
    """
    by_count = [F.col("cnt").desc(), F.col(key).asc()]
    best = top_n(segments, ["_pos", "_next"], by_count, n).drop("rank")
    ranked = top_n(_expand(best, [key], ["cnt"]), ["_end"], by_count, n)
    return ranked.select(F.timestamp_micros(F.col("_end") * F.lit(to_micros(slide))).alias("window_end"),
                         F.col("rank").cast("int").alias("rank"), key, "cnt")


def sliding_aggregate_expand(df: DataFrame, ts: str, size, slide, keys: Sequence[str],
                             aggs: dict[str, Column]) -> DataFrame:
    """Any aggregate over sliding windows using ``F.window`` (one copy of a row per window)."""
    out = df.groupBy(F.window(ts, interval_text(size), interval_text(slide)).alias("_w"), *keys).agg(
        *[agg.alias(name) for name, agg in aggs.items()])
    return out.select(F.col("_w.end").alias("window_end"), *keys, *aggs)


def top_n(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each partition in ``order_by`` order, numbered 1..n.

    Spark plans ``row_number() <= n`` as a WindowGroupLimit, which also runs before
    the shuffle, so each map task sends at most ``n`` rows per partition key.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def window_collect(df: DataFrame, ts: str, size, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """All rows of each key and tumbling window as one sorted list, with the window bounds.

    The list is sorted by the listed fields in order, so put the time and a tie
    breaker first.
    """
    item = F.struct(*[F.col(f) for f in fields])
    out = tumbling_aggregate(df, ts, size, keys, [F.array_sort(F.collect_list(item)).alias("readings")],
                             with_start=True)
    return out


def sliding_distinct(df: DataFrame, ts: str, member: str, size, slide) -> DataFrame:
    """Exact number of different ``member`` values in each window of ``size`` sliding by ``slide``.

    A member's rows are reduced to the slides in which it occurs. Each lies in ``size / slide`` windows in a row, and where those
    of two slides meet they are joined to one stretch. So a member counts once in every window, and only the
    ends of stretches are added up. Windows with nobody in them give no row.
    """
    width, spans = to_micros(slide), to_micros(size) // to_micros(slide)
    slides = df.select(F.floor(F.unix_micros(ts) / width).alias("_slide"), member).distinct()
    # A member has at most one row for each slide.
    own = Window.partitionBy(member).orderBy("_slide")
    alone = spans + 1
    before = F.coalesce(F.col("_slide") - F.lag("_slide").over(own), F.lit(alone))
    after = F.coalesce(F.lead("_slide").over(own) - F.col("_slide"), F.lit(alone))
    ends = slides.select("_slide", before.alias("_before"), after.alias("_after")).select(F.explode(F.array(
        F.when(F.col("_before") > spans, F.struct((F.col("_slide") + 1).alias("end"), F.lit(1).alias("change"))),
        F.when(F.col("_after") > spans, F.struct((F.col("_slide") + 1 + spans).alias("end"), F.lit(-1).alias("change"))))).alias("_e"))
    changes = ends.where("_e IS NOT NULL").groupBy("_e.end").agg(F.sum("_e.change").alias("_change"))
    # One row for each slide in which the number changes, cut into slices for the running sum.
    counted = ordered_scan(changes, [], ["end"], F.floor(F.col("end") / 10_000), running_sum={"members": "_change"}, following={"_next": "end"})
    filled = counted.where("members > 0").select(F.explode(F.sequence("end", F.col("_next") - 1)).alias("_end"), "members")
    return filled.select(F.timestamp_micros(F.col("_end") * width).alias("window_end"), "members")


def count_blocks(df_with_position: DataFrame, keys: Sequence[str], position: str, n: int,
                 aggs: Sequence[Column]) -> DataFrame:
    """Aggregates over each full block of ``n`` consecutive rows per key; the tail gives nothing.

    ``position`` is the 1-based ordinal of a row within its key (see ``ordered_scan``).
    """
    block = F.floor((F.col(position) - 1) / F.lit(n)).cast("long")
    out = df_with_position.groupBy(*keys, block.alias("block")).agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return out.where(F.col("_n") == n).drop("_n")
