"""What the text operators share: reading documents, intermediate tables, global ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventide.session import new_output_dir
from eventide.sources.tables import table_path

#: White space that separates words, as the inside of a character class.
SPACE = "\\x20\\x09-\\x0D"

#: Ranks are counted inside this many hash buckets first, so the table of bucket sizes is bounded.
RANK_BUCKETS = 4096


#: Bytes that Spark sends to a Python worker at a time, and its own default. A batch exists several times, on both sides.
BATCH_BYTES, DEFAULT_BATCH_BYTES = "4194304b", "67108864b"


def read_documents(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """One of the corpus tables. Unless the session has a setting of its own, texts go to Python in small batches from now on."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, DEFAULT_BATCH_BYTES) == DEFAULT_BATCH_BYTES:
        spark.conf.set(setting, BATCH_BYTES)
    return spark.read.parquet(table_path(base_dir, name))


def full_text(text: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps then depend on the files alone: a lost executor costs no recomputation,
    and Spark knows the table's true size when it plans the joins with it.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, number: str) -> DataFrame:
    """Add a number to every row that stays the same whenever the rows are read again.

    Rows read from Parquet files are numbered by file and position, without another copy of the data. Others are
    written first.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = saved(df, "numbered_rows")
    place = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    paths = sorted(r["_file"] for r in place.select("_file").distinct().collect())
    # One row for each file, as many as the driver lists to plan the scan.
    files = df.sparkSession.createDataFrame(list(enumerate(paths)), "_number bigint, _file string")
    return (place.join(F.broadcast(files), "_file")
            .withColumn(number, F.shiftleft("_number", 40) + F.col("_index")).select(*df.columns, number))


class Rounds:
    """A table that each round of a job writes anew; the one before is deleted once the new one is complete."""

    def __init__(self, first: DataFrame, name: str):
        self.spark, self.name, self.path = first.sparkSession, name, None
        self.update(first)

    def update(self, table: DataFrame) -> None:
        old, self.path = self.path, new_output_dir(self.spark, self.name)
        table.write.parquet(self.path)
        self.table = self.spark.read.schema(table.schema).parquet(self.path)
        if old:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def with_global_rank(df: DataFrame, order: Sequence[str], rank: str, total: str,
                     within: str | None = None, buckets: int | Column = RANK_BUCKETS) -> DataFrame:
    """Number all rows from 0 without a global sort; ``total`` holds the row count.

    Rows are dealt into a fixed number of hash buckets of the first ``order`` column, numbered
    inside their bucket in ``order``, and moved up by the size of the buckets before. The
    numbering depends on the rows only, not on files or partitions. Rows equal in every
    ``order`` column may swap numbers. ``within`` names a column of few distinct values, each of
    which is numbered on its own; ``buckets`` may depend on it.
    """
    keys = [within] if within else []
    bucket = F.pmod(F.xxhash64(order[0]), buckets if isinstance(buckets, Column) else F.lit(buckets)).cast("int")
    sizes = df.groupBy(*keys, bucket.alias("_bucket")).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
                          F.sum("_n").over(group).alias(total))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    numbered = df.withColumn("_bucket", bucket).withColumn("_inside", F.row_number().over(inside).cast("long"))
    # At most one row of numbers for each bucket and value of ``within``.
    return (numbered.join(F.broadcast(starts), [*keys, "_bucket"])
            .withColumn(rank, F.col("_start") + F.col("_inside") - 1)
            .drop("_bucket", "_inside", "_start"))
