"""Folds over a key's rows in order, written by the user, that also run in parallel for one large key.

A fold that looks at one row after the other can't be split. One whose intermediate results can be
combined can: each time slice of a key is folded on its own, a key's few slice results are combined in
order, and every slice then starts from what came before it. The user gives a ``Fold``:

* ``lift(*fields)``            the result for one row alone
* ``combine(earlier, later)``  the result for two neighbouring stretches of rows; must be associative
* ``value(result)``            what is reported
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Fold:
    """How to fold rows; see the module's description."""

    def lift(self, *fields) -> Any:
        raise NotImplementedError

    def combine(self, earlier: Any, later: Any) -> Any:
        raise NotImplementedError

    def value(self, result: Any) -> Any:
        return result


def _sorted(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """All rows of equal ``keys`` in one partition, one after the other in ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def _rows(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*(batch.column(c).to_pylist() for c in columns))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _folded(df: DataFrame, keys: Sequence[str], order: Sequence[str], fields: Sequence[str], lift: Callable, combine: Callable,
            finish: Callable, result_type: str) -> DataFrame:
    """One row per key with ``result``. Python sees sorted rows in batches of any size and keeps one result at a time."""
    types = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys) + f", result {result_type}"
    schema = to_arrow_schema(StructType.fromDDL(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, result = None, None
        for batch in batches:
            done = []
            for key, item in zip(_rows(batch, keys), map(lift, *(batch.column(f).to_pylist() for f in fields))):
                if key == current:
                    result = combine(result, item)
                else:
                    done += [] if current is None else [(*current, finish(result))]
                    current, result = key, item
            yield _table([row for row in done if row[-1] is not None], schema)
        last = () if current is None else (*current, finish(result))
        yield _table([last] if last and last[-1] is not None else [], schema)

    return _sorted(df.select(*dict.fromkeys([*keys, *order, *fields])), keys, order).mapInArrow(run, types)


def _slice_results(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, fields: Sequence[str], fold: Fold) -> DataFrame:
    rows = df.withColumn("_slice", bucket.cast("long"))
    return _folded(rows, [*keys, "_slice"], order, fields, fold.lift, fold.combine, pickle.dumps, "binary")


def ordered_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, fields: Sequence[str],
                 fold: Fold, result_type: str) -> DataFrame:
    """One row per key with ``result``, the fold over all its rows in ``order``.

    ``bucket`` never decreases along the order; it decides how finely a key is split. A key whose ``value``
    is None gives no row. Structs are reported as dicts.
    """
    slices = _slice_results(df, keys, order, bucket, fields, fold)
    return _folded(slices, keys, ["_slice"], ["result"], pickle.loads, fold.combine, fold.value, result_type)


def running_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, fields: Sequence[str],
                 fold: Fold, out: str, out_type: str) -> DataFrame:
    """``df`` with the column ``out``: the fold over the key's rows in ``order`` up to and including each row."""
    slices = _slice_results(df, keys, order, bucket, fields, fold)
    out_arrow = to_arrow_schema(StructType.fromDDL(f"`{out}` {out_type}")).field(0)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before = None, None
        for batch in batches:
            carried = []
            for key, result in zip(_rows(batch, keys), batch.column("result").to_pylist()):
                carried.append(pickle.dumps(before) if key == current else None)
                before = fold.combine(before, pickle.loads(result)) if key == current else pickle.loads(result)
                current = key
            yield batch.set_column(len(keys) + 1, "result", pa.array(carried, pa.binary()))

    carries = _sorted(slices, keys, ["_slice"]).mapInArrow(carry, slices.schema).where("result IS NOT NULL")
    # What came before a slice stands in front of its rows.
    both = df.withColumn("_slice", bucket.cast("long")).unionByName(carries.withColumnRenamed("result", "_before"), allowMissingColumns=True)

    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, result = None, None
        for batch in batches:
            values = []
            for key, before, row in zip(_rows(batch, [*keys, "_slice"]), batch.column("_before").to_pylist(), _rows(batch, fields)):
                if before is not None:
                    current, result = key, pickle.loads(before)
                    continue
                item = fold.lift(*row)
                current, result = key, fold.combine(result, item) if key == current else item
                values.append(fold.value(result))
            rows = batch.select(names).filter(batch.column("_before").is_null())
            yield rows.append_column(out_arrow, pa.array(values, out_arrow.type))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) + f", `{out}` {out_type}"
    return _sorted(both, [*keys, "_slice"], [F.col("_before").isNull(), *order]).mapInArrow(run, schema)
