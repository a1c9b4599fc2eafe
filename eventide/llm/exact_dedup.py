"""Exact duplicate documents by content-defined chunks.

A text is cut where its own content says so, each chunk gets a short identifier, and a
document becomes a recipe: the ordered list of its chunk identifiers. Distinct chunks move
once to prove that no identifier stands for two different chunks; after that only recipes
are grouped and joined, never whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import full_text, read_documents, saved

#: A chunk ends at the first line end after 1024 characters, at the latest after 8192.
CHUNK = r"(?s).{1024,8192}?\n|.{1,8192}"

#: What the job returns, as SQL over ``documents``.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, width: int) -> Column:
    return F.substring(F.unhex(F.sha2(chunk, 256)), 1, width)


def identifiers_are_unique(docs: DataFrame, width: int) -> bool:
    """Whether every chunk identifier of ``width`` bytes stands for one chunk only, by comparing the chunks."""
    distinct = (docs.select(F.explode(chunks(full_text())).alias("chunk"))
                .select(identifier(F.col("chunk"), width).alias("id"), "chunk").distinct())
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


def exact_copies(docs: DataFrame, id_width: int = 16) -> DataFrame:
    """Group documents of identical text; of each group the row with the largest ``doc_id`` stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. A null text equals the empty text. Exactly one row of a group is kept, also
    when rows repeat with the same id; a null id stays only if the whole group has none. An empty
    table gives no rows; other columns of ``docs`` are ignored. Should two different chunks share
    an identifier, the identifiers are made wider and the recipes are written anew.
    """
    docs = docs.select("doc_id", "text")
    while not identifiers_are_unique(docs, id_width):
        if id_width >= 32:
            raise ValueError("two different chunks have the same SHA-256 digest")
        id_width = min(32, 2 * id_width)
    recipes = saved(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.sha2(full_text(), 256).alias("text_sha256"),
        F.transform(chunks(full_text()), lambda c: identifier(c, id_width)).alias("recipe")), "recipes")
    groups = (recipes.groupBy("recipe")
              .agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size")))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def exact_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical documents over the whole corpus, and which row of each stays."""
    return exact_copies(read_documents(spark, base_dir))
