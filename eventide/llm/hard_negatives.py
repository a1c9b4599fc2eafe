"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Vectors are scaled to integers, so scores are exact. Several candidates share one number: their
components lie in separate fields of a wide integer, one multiplication for each anchor component adds
to the scores of all of them, and a last component lifts every lower field by half its width, so that
no negative score borrows from the field above. All sums stay below 2^53, up to where floating-point
numbers hold every integer, so whole blocks are multiplied as matrices.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import saved

#: Anchors and candidates that meet in one task, on average, and anchors multiplied at a time.
ANCHORS, CANDIDATES, AT_ONCE = 1024, 65536, 32

#: Small tables are cut further, into up to this many parts of at least so many candidates.
SMALL_PARTS, SMALL_PART = 16, 4096

#: Integers up to this many bits are exact in a 64-bit floating-point number.
EXACT_BITS = 53


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """One row for each id that has a label and only finite components, which become ``floor(scale * x)``."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return usable.groupBy("vec_id").agg(F.min(F.struct("label", scaled.alias("vector"))).alias("row")).select("vec_id", "row.*")


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of equal width, filled up with zeros."""
    lists = vectors.combine_chunks()
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


class PackedScores:
    """Inner products of any anchors up to a length with a block of candidates."""

    def __init__(self, candidates: np.ndarray, longest_anchor: float):
        bound = int(longest_anchor * np.sqrt((candidates.astype(float) ** 2).sum(axis=1).max(initial=0)) * (1 + 1e-9)) + 2
        if bound >> 62:
            raise ValueError("the scores of these vectors need more than 64 bits")
        self.count, self.bits = len(candidates), bound.bit_length() + 1
        # The highest field keeps its sign, so it needs no room above the largest score.
        self.fields = max(1, 1 + (EXACT_BITS - bound.bit_length()) // self.bits)
        kind = np.float64 if bound.bit_length() <= EXACT_BITS else np.int64
        self.lift = 1 << (self.bits - 1)
        columns = -(-self.count // self.fields)
        self.packed = np.zeros((candidates.shape[1] + 1, columns), kind)
        for field in range(self.fields):
            part = candidates[field * columns:(field + 1) * columns].T
            self.packed[:-1, :part.shape[1]] += part * kind(1 << (self.bits * field))
            if field < self.fields - 1:
                self.packed[-1] += self.lift << (self.bits * field)

    def __call__(self, anchors: np.ndarray) -> np.ndarray:
        lifted = np.column_stack([anchors, np.ones(len(anchors), np.int64)]).astype(self.packed.dtype)
        sums = (lifted @ self.packed).astype(np.int64)
        scores = [(sums >> (self.bits * field) & (2 * self.lift - 1)) - self.lift for field in range(self.fields - 1)]
        return np.concatenate([*scores, sums >> (self.bits * (self.fields - 1))], axis=1)[:, :self.count]


def best(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores in descending order, earlier places first among equals."""
    if len(scores) > n:
        least = np.partition(scores, len(scores) - n)[len(scores) - n]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[:n - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def positives_of(anchor: dict, ids: np.ndarray, scores: np.ndarray, same: np.ndarray, n: int):
    """The ``n`` best other candidates of the anchor's label."""
    found = np.flatnonzero(same & (ids != anchor["vec_id"]))
    for at in found[best(scores[found], n)].tolist():
        yield None, None, ids[at], scores[at]


def negatives_of(anchor: dict, ids: np.ndarray, scores: np.ndarray, same: np.ndarray, n: int, low: int, high: int):
    """For each positive the ``n`` best candidates of other labels with ``low`` to ``high`` percent of its score."""
    found = np.flatnonzero(~same & (scores <= high * anchor["positives"][0]["score"] // 100))
    # From the lowest positive on, whatever was too low for one is too low for the next.
    for positive in reversed(anchor["positives"]):
        least, most = -(-low * positive["score"] // 100), high * positive["score"] // 100
        inside = found[(scores[found] >= least) & (scores[found] <= most)]
        inside = inside[best(scores[inside], n)]
        if len(inside) == n:
            found = found[scores[found] >= scores[inside[-1]]]
        for at in inside.tolist():
            yield positive["vec_id"], positive["score"], ids[at], scores[at]


def compare(anchors: pa.Table, candidates: pa.Table, pick) -> pa.Table:
    """Score all anchors of a cell against all its candidates, of which ``pick`` chooses for each anchor."""
    names, out = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"], []
    if len(anchors) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (anchors, candidates))
        vectors, ids = matrix(anchors.column("vector"), width), candidates.column("vec_id").to_numpy()
        labels = pa.chunked_array(anchors.column("label").chunks + candidates.column("label").chunks).combine_chunks()
        labels = labels.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        own, others = labels[:len(anchors)], labels[len(anchors):]
        scores_of = PackedScores(matrix(candidates.column("vector"), width), np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max()))
        rows = anchors.drop_columns(["vector", "label"]).to_pylist()
        for start in range(0, len(anchors), AT_ONCE):
            for i, scores in enumerate(scores_of(vectors[start:start + AT_ONCE]), start):
                out += [(rows[i]["vec_id"], *found) for found in pick(rows[i], ids, scores, others == own[i])]
    return pa.table([pa.array(c, pa.int64()) for c in zip(*out)] if out else [pa.array([], pa.int64())] * 5, names)


def met(anchors: DataFrame, candidates: DataFrame, parts: tuple[int, int], pick) -> DataFrame:
    """Let every anchor meet every candidate once, in a grid of cells of bounded size."""
    def dealt(rows: DataFrame, own: int, other: int, across: bool) -> DataFrame:
        mine, copies = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        # Columns under new names: both sides come from the same table, and Spark must tell them apart.
        fresh = [F.col(c).alias(c) for c in rows.columns]
        rows = rows.select(*fresh, mine.alias("_mine"), copies.alias("_other"))
        cell = F.col("_mine") * other + F.col("_other") if across else F.col("_other") * own + F.col("_mine")
        return rows.select(cell.alias("cell"), *rows.columns[:-2]).groupBy("cell")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return compare(left, right, pick)

    return (dealt(anchors, *parts, True).cogroup(dealt(candidates, *reversed(parts), False))
            .applyInArrow(run, "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels within a range of scores.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A score is the inner product of two vectors
    of integers ``floor(scale * x)``; equal scores are ordered by id. An anchor's positives are the best other rows
    of its label; a negative must reach ``low`` to ``high`` percent of the positive's score. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a null id,
    label, vector or component, or one that isn't finite, take no part; rows that share an id count as one, the
    smallest; a shorter vector is filled up with zeros; an empty table gives no rows; other columns are ignored.
    """
    rows = saved(integer_vectors(vectors, scale), "integer_vectors")
    anchors = rows.where(is_anchor)
    total, chosen = rows.agg(F.count("*"), F.count(F.when(is_anchor, 1))).first()
    parts = max(1, -(-chosen // ANCHORS)), max(1, -(-total // CANDIDATES), min(SMALL_PARTS, total // SMALL_PART))

    by_score = [F.desc("score"), F.col("vec_id")]
    nearest = met(anchors, rows, parts, partial(positives_of, n=positives))
    nearest = nearest.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score))).where(F.col("rank") <= positives)
    # At most ``positives`` rows for each anchor.
    nearest = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    anchors = saved(anchors.join(nearest, anchors["vec_id"] == nearest["anchor_id"]).drop("anchor_id"), "anchors")

    found = met(anchors, rows, parts, partial(negatives_of, n=negatives, low=low, high=high))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*by_score))
    return (found.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
