"""Declared schemas of the raw logs and readers for them.

Tables are read with their declared schema, never inferred. A table named ``t``
lives at ``<base>/t.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS: dict[str, str] = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT, seq BIGINT",
    "web_log_lines": "line_id BIGINT, value STRING",
    "market_events": "channel STRING, behavior STRING, epoch_ms BIGINT",
    "ad_clicks": "user_id BIGINT, ad_id BIGINT, province STRING, city STRING, epoch_s BIGINT, seq BIGINT",
    "login_log": "user_id BIGINT, ip STRING, status STRING, epoch_s BIGINT, seq BIGINT",
    "order_log": "order_id BIGINT, status STRING, tx_id STRING, epoch_s BIGINT, seq BIGINT",
    "receipt_log": "tx_id STRING, pay_channel STRING, epoch_s BIGINT",
    "sensor_readings": "sensor_id STRING, epoch_s BIGINT, level INT, seq BIGINT",
    "word_lines": "line_id BIGINT, value STRING",
}


#: Files that a stream reads at a time.
FILES_AT_ONCE = 1000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one raw log with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = FILES_AT_ONCE) -> DataFrame:
    """Streaming read of one raw log: new Parquet files under ``base_dir`` named like the table.

    Files named ``<name>.parquet`` directly in ``base_dir`` and files inside a
    ``<name>.parquet`` folder are both picked up. A backlog is read in batches of so many files, so
    that what a batch buffers is bounded.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    from eventide.sources.sinks import is_folder

    folder = table_path(base_dir, name)
    if is_folder(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
