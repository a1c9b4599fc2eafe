"""Turn raw documents into packed training sequences.

Five stages run one after the other: reject documents of low quality, keep one of each group of
identical texts, keep one of each group of near duplicates, mask personal data, and pack what is
left. Each stage is written as Parquet and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import exact_dedup, jaccard_join, packing, personal_data, quality_classifier
from eventide.llm.chunk_table import tokenizer_bytes
from eventide.llm.common import numbered, read_documents, saved


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered rows but for those in ``dropped``, which is written first: few numbers, which Spark can send to all tasks."""
    return rows.join(saved(dropped, "dropped_rows"), "_row", "left_anti").drop("_row")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, scores below 0.5.

    Null and empty texts score like a text about which nothing is known. An empty table stays empty.
    """
    labels = read_documents(spark, sf_dir, "labels").where(~quality_classifier.held_out())
    return quality_classifier.good_documents(docs, quality_classifier.fit_quality(docs, labels))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id. A null text equals the empty one."""
    rows = numbered(docs, "_row")
    copies = exact_dedup.exact_copies(rows.select(F.struct("doc_id", "_row").alias("doc_id"), "text"))
    return without(rows, copies.where("NOT kept").select("doc_id._row"))


def keep_unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates, a null id only if the group has no other, and all texts without words."""
    rows = numbered(docs, "_row")
    groups = jaccard_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = saved(groups.select(F.col("doc_id").alias("_row"), "component_id"), "groups").join(rows.select("_row", "doc_id"), "_row")
    best = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("best"))
    return without(rows, groups.join(best, "component_id").where("_row <> best._row").select("_row"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind. Null texts stay null, and an empty table empty."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048. A null or empty text is one end id; an empty table gives no rows."""
    return packing.packed_documents(docs, tokenizer_bytes("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near-duplicate join", keep_unlike),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``sf_dir`` and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
