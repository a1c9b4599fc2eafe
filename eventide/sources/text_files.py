"""Plain text files as a source: every line with its file and line number, read once or as a stream.

Spark reads a large file in blocks, on many tasks. Lines are numbered inside their block first, then the
lines of the blocks before are added, so no file is gathered in one place. A line ends with LF, CR or both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import named_output_dir, new_output_dir
from eventide.sources.ingest import parsed_web_log


def _placed(lines: DataFrame) -> DataFrame:
    """Lines with the file and the block that they come from."""
    return lines.select("value", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_path").alias("_path"),
                        F.col("_metadata.file_block_start").alias("_block"))


def _numbered(placed: DataFrame) -> DataFrame:
    """``file``, ``line_no`` from 1 and ``value`` of placed lines as they were read; whole files must be there."""
    placed = placed.withColumn("_at", F.monotonically_increasing_id())
    block = Window.partitionBy("_path", "_block")
    sizes = placed.groupBy("_path", "_block").agg(F.count("*").alias("_lines"), F.min("_at").alias("_first"))
    # One row for each block of each file.
    before = F.sum("_lines").over(Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_path", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    # A task numbers its rows without gaps, and reads a block from its first line to its last.
    return (placed.join(starts, ["_path", "_block"])
            .select("file", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_no"), "value"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` (its name), ``line_no`` from 1 and ``value`` of every line of the text files in ``folder``."""
    return _numbered(_placed(spark.read.text(folder)))


def _write(lines: DataFrame, parse: Callable[[DataFrame], DataFrame], path: str) -> None:
    """Parse all lines and write valid and invalid ones apart, in one pass. Only invalid lines keep their text."""
    rows = parse(lines).withColumn("valid", F.col("reason").isNull().cast("int"))
    rows = rows.withColumn("value", F.when(F.col("valid") == 0, F.col("value")))
    rows.write.mode("overwrite").partitionBy("valid").parquet(path)


def _tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    rows = spark.read.parquet(path)
    valid = rows.where("valid = 1").drop("valid", "value", "reason", "batch_id")
    return valid, rows.where("valid = 0").select("file", "line_no", "value", "reason")


def ingest_log_files(spark: SparkSession, folder: str, parse: Callable[[DataFrame], DataFrame] = parsed_web_log) -> tuple[DataFrame, DataFrame]:
    """The typed lines of all text files in ``folder``, and a quarantine with file, line number, text and reason.

    ``parse`` adds columns to ``file``, ``line_no`` and ``value``, among them ``reason``, which is null for a valid line.
    """
    out = new_output_dir(spark, "log_files")
    _write(read_lines(spark, folder), parse, out)
    return _tables(spark, out)


def stream_log_files(spark: SparkSession, folder: str, parse: Callable[[DataFrame], DataFrame] = parsed_web_log,
                     run: str | None = None, files_at_once: int = 1000) -> tuple[DataFrame, DataFrame]:
    """As ``ingest_log_files``, for files that haven't been read before by the run of this name.

    A file must be complete when it appears. Each batch has a folder of its own, which a repeated attempt replaces.
    """
    out = named_output_dir(spark, "log_files_stream", run)
    lines = _placed(spark.readStream.option("maxFilesPerTrigger", str(files_at_once)).text(folder))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write(_numbered(batch), parse, f"{out}/lines/batch_id={batch_id}")

    lines.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(handle).trigger(availableNow=True).start().awaitTermination()
    return _tables(spark, f"{out}/lines")
