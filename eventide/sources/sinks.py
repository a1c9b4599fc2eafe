"""Writers for result tables, quarantines, labelled outputs and keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system or object store it names."""
    fs, hadoop_path = _status(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _status(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                fmt: str = "parquet") -> str:
    """Write ``df`` as a new table at ``path`` (it must not exist yet) and return the path."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_back(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a written table, optionally in a fixed column order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


#: When a row belongs to an output, and the output's columns by name.
Output = tuple[Column, dict[str, Column]]


def output_rows(rows: DataFrame, output: Output) -> DataFrame:
    """The rows of one output with its own columns."""
    condition, columns = output
    return rows.where(condition).select(*[column.alias(name) for name, column in columns.items()])


def write_outputs(rows: DataFrame, path: str, outputs: dict[str, Output], partition_by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Write several outputs in one pass over ``rows`` and return each as read back.

    No row may belong to two outputs; one that belongs to none isn't written. The outputs are partitions of one
    table, ``output=<name>``, so nothing is computed twice and nothing is cached. Columns of the same name must have
    the same type; a column that an output doesn't have is null there. Rows are gathered by partition before the
    write, and large partitions are split again, so the number of files follows the data.
    """
    names = dict.fromkeys(name for _, columns in outputs.values() for name in columns)
    merged = rows.select(
        F.coalesce(*[F.when(condition, F.lit(name)) for name, (condition, _) in outputs.items()]).alias("output"),
        *[F.coalesce(*[F.when(condition, columns[name]) for condition, columns in outputs.values() if name in columns]).alias(name)
          for name in names]).where("output IS NOT NULL")
    write_table(merged.hint("rebalance", "output", *partition_by), path, ["output", *partition_by])
    # The schema is given, as a table without rows has no files to take it from.
    table = rows.sparkSession.read.schema(merged.schema).parquet(path)
    return {name: table.where(F.col("output") == name).select(*columns) for name, (_, columns) in outputs.items()}


def write_labelled(df: DataFrame, path: str, label_col: str = "label") -> str:
    """Emit each row under its label: one folder per label value."""
    return write_table(df, path, partition_by=[label_col])


def write_console(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Print rows for debugging, under an optional label (a table sink is the real output)."""
    if label:
        print(f"{label}>")
    df.show(n, truncate=False)


def upsert_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Record a micro-batch's new values of keyed rows in an upsert log.

    Each batch goes to its own ``batch_id=<n>`` folder, written with overwrite, so a
    batch replayed after a restart replaces its earlier attempt instead of adding to it.
    ``read_upserts`` returns the newest value per key.
    """
    batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_upserts(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current value per key of an upsert log: the row from the latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values]).select(*columns)
