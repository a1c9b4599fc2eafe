"""Pack tokenised documents into fixed-length training sequences with almost no padding.

Documents longer than a sequence fill whole sequences first; what remains of each document is
a piece shorter than a sequence. Only the number of pieces of every length matters for packing
them, so the plan is made from that histogram, whatever the size of the corpus, and the pieces
then look up their places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunk_table import packed, slices, tokenizer_bytes, word_bpe_table
from eventide.llm.common import read_documents, saved, with_global_rank

#: Pieces of one length are numbered in so many buckets; with at most ``size`` lengths this
#: bounds the table of bucket sizes, and it spreads a length that very many pieces share. Long
#: texts consist of full pieces above all, so these have more buckets.
LENGTH_BUCKETS, FULL_BUCKETS = 64, 8192


def token_pieces(docs: DataFrame, tokenizer: bytes, size: int, end_id: int) -> DataFrame:
    """Tokenise every text, append ``end_id`` and cut the ids into pieces of at most ``size``.

    Returns per piece ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (binary:
    little-endian unsigned 32-bit ids). A null text counts as empty and gives the end id alone.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end, step = word_bpe_table(tokenizer), packed([end_id]), 4 * size
        for part, texts in slices(batches):
            ids = [i + end for i in table.ids(texts)]
            cuts = [(row, at) for row, i in enumerate(ids) for at in range(0, len(i), step)]
            pieces = [ids[row][at:at + step] for row, at in cuts]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array([row for row, _ in cuts])),
                pa.array([at // 4 for _, at in cuts], pa.int64()),
                pa.array([len(p) // 4 for p in pieces], pa.int64()),
                pa.array([len(ids[row]) // 4 for row, _ in cuts], pa.int64()),
                pa.array(pieces, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary")


def closest_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``capacity`` from below.

    Bit ``s`` of ``reach`` says that some multiset of the lengths so far sums to ``s``. The search
    ends as soon as the capacity itself is reachable; the counts are found by walking back.
    """
    reach, steps = 1, []
    within = (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        if reach >> capacity & 1:
            break
        copies = min(counts[length], capacity // length)
        if not copies:
            continue
        steps.append((length, reach))
        done, shift = 0, 1
        while done < copies:
            shift = min(shift, copies - done)
            reach |= (reach << (shift * length)) & within
            done, shift = done + shift, shift * 2
    total, used = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            used[length] = n
    return used


def sequence_patterns(histogram: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Patterns of piece lengths with the number of sequences that follow each.

    A sequence takes the longest piece left and the filling that leaves the least slack. The same
    pattern is repeated while its pieces last, so every pattern uses up a length or nearly so, and
    their number depends on the number of lengths, not of pieces.
    """
    left, patterns = Counter({k: v for k, v in histogram.items() if v}), []
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = Counter(closest_filling(+left, size - longest))
        left[longest] += 1
        pattern[longest] += 1
        times = min(left[length] // n for length, n in pattern.items())
        patterns.append((dict(pattern), times))
        left = +Counter({length: n - times * pattern.get(length, 0) for length, n in left.items()})
    return patterns


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Give every piece (``doc_id``, ``start``, ``length`` of 1 to ``size``) a ``sequence_id`` and an ``offset``.

    All other columns are carried along. Sequences are numbered from 0 and filled from offset 0
    without gaps. No piece gives no sequence.
    """
    spark = pieces.sparkSession
    # At most ``size`` rows.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, taken, first = [], Counter(), 0
    for pattern, times in sequence_patterns(histogram, size):
        offset = 0
        for length, n in pattern.items():
            runs.append((length, taken[length], taken[length] + n * times, first, times, offset))
            taken[length] += n * times
            offset += n * length
        first += times
    places = spark.createDataFrame(runs, "length bigint, _from bigint, _to bigint, _first bigint, _times bigint, _offset bigint")
    # A long document has many pieces, which the bucket must tell apart.
    ranked = with_global_rank(pieces.withColumn("_piece", F.xxhash64("doc_id", "start")), ["_piece", "doc_id", "start"], "_rank", "_count", within="length",
                              buckets=F.when(F.col("length") == size, FULL_BUCKETS).otherwise(LENGTH_BUCKETS))
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    nth = F.col("_rank") - F.col("_from")
    # The patterns' lengths: their number is bounded by ``size``, not by the corpus.
    found = ranked.join(F.broadcast(places.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & inside)
    return found.select(*pieces.columns, (F.col("_first") + nth % F.col("_times")).alias("sequence_id"),
                        (F.col("_offset") + F.floor(nth / F.col("_times")).cast("long") * F.col("length")).alias("offset"))


def packed_documents(docs: DataFrame, tokenizer: bytes, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise and pack all documents; the ids travel with their pieces.

    Returns per piece ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and
    ``offset``. A null or empty text is a piece of one end id; repeated rows are packed each; an
    empty table gives no rows; other columns of ``docs`` are ignored.
    """
    return pack_pieces(saved(token_pieces(docs, tokenizer, size, end_id), "token_pieces"), size)


def packed_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens, with digests of the ids."""
    pieces = token_pieces(read_documents(spark, base_dir), tokenizer_bytes("word_bpe_49k.json"), 2048, 1)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(saved(digests, "token_pieces"), 2048)
