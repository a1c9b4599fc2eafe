"""Exact similarity join of documents on word n-grams, and the groups it links.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold. All
n-grams have one global order, rare ones first, and only a prefix of each set is indexed: similar
sets must agree somewhere in their prefixes. A rare n-gram is indexed by itself. A frequent one
would bring together everything that shares a passage, so frequent ones are indexed in pairs of
neighbours, for which the prefix is made longer. Sets that share an index key are compared whole.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.chunk_table import slices
from eventide.llm.common import read_documents, saved
from eventide.llm.components import connected_components
from eventide.llm.text_scan import SPREAD, mixed, scan, word_grams

#: N-grams are counted in a table of 2^22 counters, whatever the size of the corpus, and sent in blocks.
COUNTER_BITS, BLOCK = 22, 1 << 17

#: Sets of fewer members also index frequent ones by themselves. From 70 % on, only sets of up to nine need it.
SMALL_SET = 16

#: 64-bit words of the parity sketch.
PARITY_WORDS = 8


def gram_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct word n-grams; a shorter text is one n-gram, an empty one none."""
    found = scan(texts, lower=True)
    bounds = np.searchsorted(found.word_text, np.arange(len(texts) + 1))
    grams = word_grams(found.words, n)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= n:
            sets.append(np.unique(grams[start:end - n + 1]))
        else:
            sets.append(word_grams(found.words[start:end], end - start) if end > start else grams[:0])
    return sets


def summed_table(rows: DataFrame, places: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """Count hashes in a table of 2^22 counters, each task in a table of its own, which are then added up.

    ``places`` yields the 64-bit hashes of a batch. The result has the same size for any corpus.
    """
    schema = "block int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for hashes in places(batch):
                np.add.at(total, (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), np.uint32(1))
        blocks = total.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks), dtype=np.int32)),
                                          pa.array([zlib.compress(b.tobytes(), 1) for b in blocks], pa.binary())], ["block", "counts"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BLOCK, np.uint32)
        for counts in part["counts"]:
            total += np.frombuffer(zlib.decompress(counts), np.uint32)
        return pd.DataFrame({"block": part["block"].iloc[:1], "counts": [zlib.compress(total.tobytes(), 1)]})

    partial = rows.mapInArrow(count, schema).withColumn("part", F.spark_partition_id() % 32)
    total = partial.groupBy("block", "part").applyInPandas(add, schema).groupBy("block").applyInPandas(add, schema)
    # 2^22 counters, whatever the size of the corpus.
    counts = {r["block"]: np.frombuffer(zlib.decompress(r["counts"]), np.uint32) for r in total.collect()}
    return np.concatenate([counts[b] for b in range(len(counts))]) if counts else np.zeros(1 << COUNTER_BITS, np.uint32)


def frequent_grams(docs: DataFrame, n: int) -> bytes:
    """One bit per counter: whether its n-grams are clearly more frequent than the average counter's.

    A counter holds at least as much as each of its n-grams, so no frequent one is missed. Any
    choice of bits gives the same links; a good one gives fewer comparisons.
    """
    table = summed_table(docs.select("text"), lambda batch: (np.concatenate(gram_sets(texts, n)) for _, texts in slices([batch])))
    return np.packbits(table > 1.5 * table.mean() + 40).tobytes()


def has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (7 - (place & 7)) & 1).astype(bool)


def index_keys(grams: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two different sets with ``percent`` % similarity or more share one.

    Of a set of ``size``, at most ``lost`` members are missing in a similar set, and at most ``apart``
    are in only one of the two. If the first member they share is rare, it is among the first
    ``lost + 1`` of both. If all shared ones are frequent, every rare member is one of those apart;
    each of the others can separate one pair of shared neighbours, so one of the first
    ``apart - rare + 1`` such pairs is intact, and at most ``lost - rare`` more members stand before it.
    Small sets and low similarities may leave too few shared members for that, so there frequent
    members are indexed by themselves as well.
    """
    size = len(grams)
    lost, apart = size - -(-percent * size // 100), (100 - percent) * size // percent
    common = has_bit(frequent, grams)
    rare, often = grams[~common], grams[common]
    keys = rare[:lost + 1]
    if size < SMALL_SET or percent < 70:
        keys = np.concatenate([rare, often])[:lost + 1]
    if len(rare) <= lost:
        often = often[:apart + lost + 2 - 2 * len(rare)]
        keys = np.concatenate([keys, mixed(often[:-1] * SPREAD[0] + often[1:])])
    return keys


def parity(grams: np.ndarray) -> np.ndarray:
    """Whether each of 512 classes holds an odd number of members.

    Each member in only one of two sets changes one bit, so the sets differ in at least as many
    members as their sketches in bits.
    """
    odd = np.bincount((mixed(grams * SPREAD[1]) >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def class_counts(grams: np.ndarray) -> bytes:
    """How many members fall into each of 256 classes, up to 255."""
    classes = (mixed(grams * SPREAD[2]) >> np.uint64(56)).astype(np.int64)
    return np.bincount(classes, minlength=256).clip(max=255).astype(np.uint8).tobytes()


def within_reach(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose class counts already differ by more than similar sets can."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 256).astype(np.int64) for c in ("x", "y"))
            near = (100 + percent) * np.abs(x - y).sum(axis=1) <= (100 - percent) * batch.column("total").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(near))

    both = (pairs.join(sketches.select(F.col("node").alias("a"), F.col("size").alias("x_size"), F.col("counts").alias("x")), "a")
            .join(sketches.select(F.col("node").alias("b"), F.col("size").alias("y_size"), F.col("counts").alias("y")), "b"))
    return both.select("a", "b", "x", "y", (F.col("x_size") + F.col("y_size")).alias("total")).mapInArrow(compare, pairs.schema)


def linked_pairs(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` of document ids whose whole n-gram sets are similar enough.

    Sets are built again for the documents in the pairs only. Instead of joining all texts with
    the pairs, the tasks that read the texts skip ids that miss in a table of hashed ids.
    """
    pairs = saved(within_reach(pairs, sketches, percent), "candidate_pairs")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(F.xxhash64("id").alias("hash"))
    wanted = np.packbits(summed_table(ids, lambda batch: [batch.column("hash").to_numpy().view(np.uint64)]) > 0).tobytes()

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted, np.uint8)
        for batch in batches:
            found = batch.filter(pa.array(has_bit(bits, batch.column("hash").to_numpy().view(np.uint64))))
            for part, texts in slices([found]):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in gram_sets(texts, n)], pa.binary())],
                                                 ["node", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = saved(docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("doc_id").alias("hash"), "text")
                 .mapInArrow(sets_of, f"node {id_type}, grams binary"), "gram_sets")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b")), "b"))
    return saved(both.select("a", "b", "grams_a", "grams_b").mapInArrow(compare, pairs.schema), "links")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link all documents whose word n-gram sets have a Jaccard similarity of ``percent`` % or more.

    Words are runs without white space, A to Z read as a to z. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the smallest id that links lead
    to. A text of fewer than ``n`` words is one n-gram; null, empty and blank texts have none and
    link with nothing. Rows that share an id count as one document; a null id links with nothing. An
    empty table gives no rows; other columns of ``docs`` are ignored.

    Equal sets are represented by one document. Every document is first compared with one
    other, of those most copied among its index keys the one that shares most keys, which joins most groups. Then groups that share a key
    are compared by one document each; after that only documents that are still in different groups are compared, so a group of near
    copies is never expanded into pairs.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    frequent = frequent_grams(docs, n)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent, np.uint8)
        for part, texts in slices(batches):
            sets = gram_sets(texts, n)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                pa.array([parity(s) for s in sets], pa.list_(pa.int64())), pa.array([class_counts(s) for s in sets], pa.binary()),
                pa.array([index_keys(s, bits, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "parity", "counts", "keys"])

    entries = saved(docs.mapInArrow(index, f"doc_id {id_type}, n_shingles bigint, digest binary, parity array<bigint>, "
                                           "counts binary, keys array<bigint>"), "gram_index")
    equal = saved(entries.where("digest IS NOT NULL").groupBy("digest")
                  .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "equal_sets")
    nodes = entries.join(equal.select("node", "copies"), F.col("doc_id") == F.col("node"))
    sketches = saved(nodes.select("node", F.col("n_shingles").alias("size"), "parity", "counts"), "sketches")

    same = Window.partitionBy("key")
    met = nodes.select(F.explode("keys").alias("key"), "node", "copies").select(
        "key", "node", F.count("*").over(same).alias("met"),
        F.first("node").over(same.orderBy(F.desc("copies"), "node")).alias("centre"))
    met = saved(met.where("met > 1"), "shared_keys")

    x, y = sketches.alias("x"), sketches.alias("y")
    around = met.where("node <> centre").groupBy("node", "centre").agg(F.count("*").alias("shared"))
    around = (around.join(x, F.col("centre") == F.col("x.node")).join(y, around["node"] == F.col("y.node")).where(may_link(percent))
              .groupBy(around["node"].alias("b")).agg(F.max_by("centre", F.struct("shared", "centre")).alias("a")).select("a", "b"))
    links = linked_pairs(around, sketches, docs, n, percent)
    between = linked_pairs(group_pairs(met, connected_components(links), sketches, percent), sketches, docs, n, percent)
    links = links.unionByName(between)
    groups = connected_components(links)

    # What remains are pairs that share a key and are still in different groups.
    unsettled = saved(met.join(sketches, "node").join(groups, "node", "left")
                      .select("key", "node", "size", "parity", F.coalesce("component", "node").alias("group")), "unsettled_keys")
    x, y = unsettled.alias("x"), unsettled.alias("y")
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node"))
                  & (F.col("x.group") != F.col("y.group")) & may_link(percent))
    rest = rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    more = linked_pairs(rest, sketches, docs, n, percent)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    return (entries.join(equal, "digest", "left").join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", equal["node"], "doc_id").alias("component_id")))


def group_pairs(met: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """For each ``key`` of ``met``, a document of one group with a document of every other group, if they may link.

    A different document stands for a group at each key, so two groups that share many keys are compared by many pairs,
    yet there are never more pairs than rows in ``met``.
    """
    placed = met.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group"))
    chosen = placed.groupBy("key", "group").agg(F.min_by("node", F.xxhash64("key", "node")).alias("node"))
    first = chosen.groupBy("key").agg(F.min_by("node", "group").alias("a"), F.count("*").alias("n_groups")).where("n_groups > 1")
    pairs = chosen.join(first, "key").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    x, y = sketches.alias("x"), sketches.alias("y")
    return (pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node")).where(may_link(percent)).select("a", "b"))


def may_link(percent: int) -> Column:
    """A condition on ``x`` and ``y`` that all similar sets meet: their sizes and sketches are close enough."""
    total = F.col("x.size") + F.col("y.size")
    differing = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return ((100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
            & ((100 + percent) * differing <= (100 - percent) * total))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % or more of their four-word shingles."""
    return similar_documents(read_documents(spark, base_dir), n=4, percent=85)
