"""Routing rows to tagged outputs, side outputs and merged streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_by_thresholds(value: Column, tags: Sequence[tuple[str, int | None]]) -> Column:
    """First tag whose upper bound (inclusive) holds the value; ``None`` bound means no limit.

    ``tag_by_thresholds(level, [("normal", 50), ("warn", 100), ("alarm", None)])``
    """
    expr = None
    for tag, upper in tags:
        cond = F.lit(True) if upper is None else value <= upper
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return F.when(value.isNull(), F.lit(None)).otherwise(expr)


def split_outputs(df: DataFrame, condition: Column, main: Callable[[DataFrame], DataFrame],
                  side: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Two disjoint outputs of possibly different shapes from one input."""
    return main(df.where(~condition | condition.isNull())), side(df.where(condition))


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge frames of one shape by column name, keeping repeats."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect_map(a: DataFrame, b: DataFrame, map_a: Sequence[Column], map_b: Sequence[Column]) -> DataFrame:
    """Map two inputs of different shapes to one shape, each with its own projection, and merge."""
    return a.select(*map_a).unionByName(b.select(*map_b))
