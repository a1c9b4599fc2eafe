"""User functions: row maps, multi-row emitters, folds, user aggregates and keyed processes.

These are the extension points for logic the built-in operators cannot express. All
Python code runs on Arrow batches (``mapInPandas`` / ``applyInPandas``), never one
row per call, and every shape keeps the work distributed:

* ``map_rows`` / ``flat_map_rows``  run per input batch, no shuffle;
* ``user_aggregate``  computes partial accumulators per input batch and merges them per
  key, so a key is never gathered in one place (at most one partial per batch);
* ``window_fold``  folds a key's rows in a tumbling window JVM-side;
* ``per_window`` / ``keyed_process``  hand a whole group (one key and window, or one key)
  to a Python function; use them for groups known to be small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, from_millis, to_micros


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a vectorised function to each Arrow batch of rows (one row in, one row out)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Emit zero or more output rows per input row from a plain Python function."""
    from pyspark.sql.types import StructType
    names = [f.name for f in StructType.fromDDL(schema).fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [row for rec in pdf.to_dict("records") for row in fn(rec)]
            yield pd.DataFrame(out, columns=names)
    return df.mapInPandas(run, schema)


def window_fold(df: DataFrame, ts: str, size, keys: Sequence[str], fields: Sequence[str],
                step: Callable[[Column, Column], Column]) -> DataFrame:
    """Fold each key's rows of a tumbling window in ``(ts, ...)`` order, seeded with the first row.

    ``step(acc, row)`` builds the next accumulator (same struct type as a row) from Spark
    column expressions, so the fold runs in the JVM. Output: ``window_end``, keys, ``result``.
    """
    item = F.struct(*[F.col(f) for f in [ts, *[f for f in fields if f != ts]]])
    grouped = df.groupBy(floor_to(ts, size).alias("_start"), *keys).agg(F.array_sort(F.collect_list(item)).alias("_rows"))
    folded = F.aggregate(F.slice("_rows", 2, F.size("_rows")), F.col("_rows")[0], step)
    return grouped.select(F.timestamp_micros(F.col("_start") + F.lit(to_micros(size))).alias("window_end"),
                          *keys, folded.alias("result"))


def user_aggregate(df: DataFrame, keys: Sequence[str], create: Callable[[], object],
                   add: Callable[[object, dict], object], merge: Callable[[object, object], object],
                   result: Callable[[object], object], result_type: str) -> DataFrame:
    """A user accumulator (create, add, merge, result) per key, computed in two phases.

    Phase one folds each Arrow batch's rows into one accumulator per key; the
    accumulators (pickled) are shuffled by key and merged by ``applyInPandas``. A key's
    merge step sees at most one accumulator per input batch, however many rows it has.
    """
    import pickle

    keys = list(keys)
    partial_schema = ", ".join([f"{k} {df.schema[k].dataType.simpleString()}" for k in keys] + ["_acc binary"])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for key, group in pdf.groupby(keys, dropna=False, sort=False):
                acc = create()
                for rec in group.to_dict("records"):
                    acc = add(acc, rec)
                key = key if isinstance(key, tuple) else (key,)
                rows.append((*key, pickle.dumps(acc)))
            yield pd.DataFrame(rows, columns=[*keys, "_acc"])

    out_schema = ", ".join([f"{k} {df.schema[k].dataType.simpleString()}" for k in keys] + [f"result {result_type}"])

    def merged(pdf: pd.DataFrame) -> pd.DataFrame:
        accs = [pickle.loads(b) for b in pdf["_acc"]]
        total = accs[0]
        for acc in accs[1:]:
            total = merge(total, acc)
        return pd.DataFrame([[*pdf.iloc[0][keys].tolist(), result(total)]], columns=[*keys, "result"])

    return df.mapInPandas(partials, partial_schema).groupBy(*keys).applyInPandas(merged, out_schema)


def per_window(df: DataFrame, ts: str, size, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
               schema: str) -> DataFrame:
    """Run ``fn`` on all rows of each key and tumbling window (with ``window_end`` added).

    Windows come to Python in sorted batches and are cut apart there, since most are small and handing over each by
    itself would take longer than ``fn``.
    """
    group = [*keys, "window_end"]
    framed = df.withColumn("window_end", F.timestamp_micros(floor_to(ts, size) + F.lit(to_micros(size))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for pdf in batches:
            rows = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
            codes = rows.groupby(group, dropna=False, sort=False).ngroup().to_numpy()
            cuts = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist()]
            # The last window may go on in the next batch.
            rest = rows.iloc[cuts[-1]:]
            yield from results(rows.iloc[a:b] for a, b in zip(cuts, cuts[1:]))
        if rest is not None:
            yield from results([rest])

    def results(windows: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [out for out in (fn(rows.reset_index(drop=True)) for rows in windows) if len(out)]
        if found:
            yield pd.concat(found, ignore_index=True)

    return framed.repartition(*group).sortWithinPartitions(*group).mapInPandas(run, schema)


def keyed_process(df: DataFrame, keys: Sequence[str], order: Sequence[str], machine, payload: Sequence[str],
                  time_col: str) -> DataFrame:
    """Batch form of a keyed state machine: each key's rows in ``order``, through ``machine``.

    ``machine`` is an ``eventide.streaming.ordered.Machine``; ``time_col`` holds event
    time in epoch seconds. Deadlines fire as on a stream, a row exactly at a deadline
    first, and pending deadlines fire after the last row.
    """
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(machine.output_schema)
    names = [f.name for f in schema.fields]
    ts_cols = [f.name for f in schema.fields if f.dataType.simpleString() == "timestamp"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order))
        key = tuple(pdf.iloc[0][k] for k in keys)
        st, out = machine.initial(), []
        for rec in pdf.to_dict("records"):
            ms = int(rec[time_col]) * 1000
            while st.get("deadline") is not None and st["deadline"] < ms:
                out += machine.on_deadline(key, st)
            event = {c: rec[c] for c in payload}
            event["ms"], event["seq"] = ms, int(rec["seq"])
            out += machine.on_event(key, st, event)
        while st.get("deadline") is not None:
            out += machine.on_deadline(key, st)
        frame = pd.DataFrame(out, columns=names)
        for c in ts_cols:
            frame[c] = from_millis(frame[c])
        return frame

    return df.groupBy(*keys).applyInPandas(run, schema)
