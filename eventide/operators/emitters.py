"""User functions that take a key's rows in order and emit any number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.sequence import ordered_scan

#: Stretches that one call of a function goes through.
STRETCHES = 200


def emit_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, emitter: type, schema: str,
              fresh_after: Column | None = None) -> DataFrame:
    """Run a Python table function over each key's rows in ``order``.

    ``emitter`` is a class whose ``eval(row)`` gets one row after the other and yields tuples of ``schema``;
    ``terminate()`` may yield more at the end. Spark hands the rows over sorted and one at a time, so a long key needs
    time but no memory. ``fresh_after`` marks rows after which the function is as it was at the start. A key may then
    be cut there, and its parts run in parallel, each on a new instance of the class.
    """
    part = []
    if fresh_after is not None:
        marked = df.withColumn("_fresh", fresh_after.cast("int"))
        scanned = ordered_scan(marked, keys, order, bucket, running_sum={"_stretch": "_fresh"})
        # The marked row itself still belongs to the stretch that it ends.
        df = scanned.withColumn("_part", F.floor((F.col("_stretch") - F.col("_fresh")) / STRETCHES)).drop("_fresh", "_stretch")
        part = ["_part"]
    rows = df.asTable().partitionBy(*keys, *part).orderBy(*order)
    return F.udtf(emitter, returnType=schema)(rows)
