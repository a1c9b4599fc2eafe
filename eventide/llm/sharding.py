"""Reproducible shuffle of documents into equal shards.

Every document gets a global row number, and a keyed Feistel permutation maps the number to
its place in the shuffled corpus. Shard and slot follow from the place by division, so the
position of any row can be computed again from its number alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import full_text, read_documents, with_global_rank

#: Feistel rounds; an even number, so both halves end on their own side.
ROUNDS = 6

#: Steps of the cycle walk. Fewer than sqrt(n) numbers lie outside the range, so the walk
#: always ends for n up to 4096; beyond, it outlasts 64 steps with a chance under 64^-64.
WALK = 64


def permuted(number: Column, total: Column, seed: int) -> Column:
    """The image of ``number`` under a permutation of 0 .. total-1 that ``seed`` picks.

    The number is split into two digits in bases ``a`` and ``b`` with ``a * b >= total``. Each
    round adds a hash of one digit to the other and swaps them, which can be undone, so the
    whole is a permutation of 0 .. a*b-1. Images outside the range are permuted again.
    """
    a = F.greatest(F.ceil(F.sqrt(total)), F.lit(1)).cast("long")
    b = F.greatest(F.ceil(total / a), F.lit(1)).cast("long")
    keys = F.array(*[F.lit(seed * 1_000_003 + i) for i in range(ROUNDS)])

    def mix(s: Column, key: Column) -> Column:
        moved = F.pmod(s["left"] + F.pmod(F.xxhash64(s["right"], key), s["left_base"]), s["left_base"])
        return F.struct(s["right"].alias("left"), moved.alias("right"),
                        s["right_base"].alias("left_base"), s["left_base"].alias("right_base"))

    def once(x: Column) -> Column:
        digits = F.struct(F.floor(x / b).cast("long").alias("left"), (x % b).alias("right"),
                          a.alias("left_base"), b.alias("right_base"))
        return F.aggregate(keys, digits, mix, lambda s: s["left"] * b + s["right"])

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), once(number),
                         lambda x, _: F.when(x < total, x).otherwise(once(x)))
    return F.when(walked < total, walked).otherwise(F.raise_error(F.lit("the cycle walk did not end")))


def shuffled_shards(docs: DataFrame, n_shards: int = 24, seed: int = 7) -> DataFrame:
    """Deal documents into ``n_shards`` shards of equal row count (at most one apart), shuffled.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard`` and
    ``slot`` (0, 1, ... in each shard). The order depends on the rows and the seed only. A null
    text counts as empty; repeated rows and null ids each take a slot of their own; an empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", (F.octet_length(full_text()) + 8).cast("long").alias("size"),
                       F.crc32(full_text()).alias("text_crc32"))
    ranked = with_global_rank(rows, ["doc_id", "size", "text_crc32"], "number", "total")
    placed = ranked.withColumn("place", permuted(F.col("number"), F.col("total"), seed))
    return placed.select("doc_id", "size", "text_crc32", (F.col("place") % n_shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / n_shards).cast("long").alias("slot"))


def document_shards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shuffled shards whose row counts are at most one apart."""
    shards = shuffled_shards(read_documents(spark, base_dir))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
