"""Token counts of documents through a cache keyed by content digest and tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunk_table import sentencepiece_table, slices, tokenizer_bytes
from eventide.llm.common import full_text, read_documents
from eventide.session import new_output_dir
from eventide.sources.sinks import is_folder

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens bigint"


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    if not is_folder(spark, path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path).where(F.col("tokenizer") == tokenizer)


def token_counts(docs: DataFrame, model: bytes, cache: str) -> DataFrame:
    """Count every document's tokens, encoding only texts whose digest the cache doesn't hold.

    ``cache`` is a folder of earlier counts, made when missing; new counts are appended to it, one
    for each distinct text, by one job at a time. Returns one row per input row: ``doc_id``,
    ``n_bytes`` and ``n_tokens``. A null text counts as empty; repeated rows and equal texts
    are encoded once; an empty table gives no rows; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(model).hexdigest()
    keyed = docs.select("doc_id", full_text().alias("text"), F.sha2(full_text(), 256).alias("digest"))
    known = read_cache(spark, cache, version).select("digest")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sentencepiece_table(model)
        for part, texts in slices(batches):
            counts = pa.array([len(ids) // 4 for ids in table.ids(texts)], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("digest"), counts], ["digest", "n_tokens"])

    # One document stands for all of its text, so a text with many copies is neither moved to one task nor encoded twice.
    chosen = (keyed.select("digest", "doc_id").join(known, "digest", "left_anti")
              .groupBy("digest").agg(F.min("doc_id").alias("doc_id")))
    same = (keyed["digest"] == chosen["digest"]) & keyed["doc_id"].eqNullSafe(chosen["doc_id"])
    missing = keyed.join(chosen, same, "left_semi").select("digest", "text")
    counted = missing.mapInArrow(count, "digest string, n_tokens bigint").distinct()
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    sizes = docs.select("doc_id", F.octet_length(full_text()).cast("long").alias("n_bytes"),
                        F.sha2(full_text(), 256).alias("digest"))
    return (sizes.join(read_cache(spark, cache, version), "digest")
            .select("doc_id", "n_bytes", "n_tokens"))


def token_counts_job(spark: SparkSession, base_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens.

    Name a ``cache`` folder to reuse counts between runs; each run has one of its own otherwise.
    """
    counts = token_counts(read_documents(spark, base_dir), tokenizer_bytes("piece_bpe_32k.model"),
                          cache or new_output_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
