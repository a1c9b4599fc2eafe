"""SentencePiece encoding and decoding of whole documents by a table of distinct chunks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunk_table import packed, sentencepiece_model, sentencepiece_table, slices, tokenizer_bytes
from eventide.llm.common import read_documents


def piece_round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every text with begin and end ids, and decode the ids again.

    Returns one row per input row: ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit ids)
    and ``decoded``. A null text counts as empty and gives the begin and end ids alone; repeated
    rows are encoded each; an empty table gives no rows; other columns of ``docs`` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pieces = sentencepiece_table(model), sentencepiece_model(model)
        begin, end = packed([pieces.bos_id()]), packed([pieces.eos_id()])
        for part, texts in slices(batches):
            ids = [begin + i + end for i in table.ids(texts)]
            decoded = [pieces.decode(memoryview(i).cast("I").tolist()) for i in ids]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()),
                                              pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids binary, decoded string")


def piece_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = piece_round_trip(read_documents(spark, base_dir), tokenizer_bytes("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
