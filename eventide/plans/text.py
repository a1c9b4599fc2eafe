"""Text-line jobs: word counts and publishing lines to a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import words
from eventide.sources.tables import read_table


def word_count(lines: DataFrame, sep: str = " ") -> DataFrame:
    """Occurrences of every exact, case-sensitive word; empty tokens are not words."""
    tokens = lines.select(F.explode(words(F.col("value"), sep)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def topic_messages(lines: DataFrame) -> DataFrame:
    """One message per line: NULL key, the line's text unchanged as value."""
    return lines.select(F.lit(None).cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_lines(lines: DataFrame, topic: str, checkpoint: str, bootstrap_servers: str | None = None,
                  topic_dir: str | None = None):
    """Publish each line of a (streaming) table as one message with a NULL key.

    With ``bootstrap_servers`` the messages go to a Kafka topic (Spark's Kafka sink
    delivers at least once). Without it they go to a file-backed topic folder, whose
    sink log makes delivery exactly once across restarts. Returns the started query.
    """
    messages = topic_messages(lines)
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if bootstrap_servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    else:
        writer = writer.format("parquet").option("path", topic_dir)
    return writer.trigger(availableNow=True).start()


def lines_to_topic_job(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Publishes every text line to the topic and returns the messages as written.

    The topic is named by ``spark.eventide.topic`` (default ``lines``); Kafka is used
    when ``spark.eventide.kafka.bootstrapServers`` is set, else a topic folder. Called again with
    the same ``run`` name, the job publishes only lines of new files.
    """
    from eventide.session import named_output_dir
    from eventide.sources.tables import stream_table

    topic = spark.conf.get("spark.eventide.topic", "lines")
    servers = spark.conf.get("spark.eventide.kafka.bootstrapServers", None)
    out = named_output_dir(spark, f"topic_{topic}", run)
    query = publish_lines(stream_table(spark, base_dir, "word_lines"), topic, f"{out}/_checkpoint", servers,
                          f"{out}/messages")
    query.awaitTermination()
    if servers:
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
                .load().selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value"))
    return spark.read.parquet(f"{out}/messages").select("key", "value")


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(read_table(spark, base_dir, "word_lines"))


LINES_TO_TOPIC_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key, value FROM word_lines
"""

WORD_COUNT_SQL = """
WITH t AS (SELECT unnest(string_split(value, ' ')) AS word FROM word_lines)
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM t WHERE word <> '' GROUP BY word
"""
