"""Exact k-means over integer vectors that skips most distance computations.

Every vector remembers its nearest and second-nearest centroid, an upper bound of its distance to
the first and a lower bound of that to all others. While the bounds stay apart it isn't looked at.
Otherwise the search starts from the closer of the two remembered centroids and goes through that
one's neighbours, nearest first. No centroid outside a ball around the start can come first or
second, and the ball shrinks with every closer one that is found. Distances are compared as exact
integers, so the result equals that of a full search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import Rounds, read_documents, saved

#: Vectors per row of the written table: their ids, components and bounds travel as arrays.
BLOCK = 4096

#: Bounds are floating-point numbers, widened by this share so that rounding never hides a centroid.
SLACK = 1e-9

#: Larger scaled components could give distances beyond 64 bits.
LARGEST = 1 << 27

STATE = np.dtype([("first", "i4"), ("second", "i4"), ("upper", "f8"), ("lower", "f8")])


def whole_vectors(column: pa.Array, dimension: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold ``dimension`` finite numbers, and ``floor(scale * x)`` of their components."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == dimension)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimension)
    finite = np.isfinite(values).all(axis=1)
    values = np.floor(scale * values[finite])
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // scale} are too large for exact distances")
    return rows[finite], values.astype(np.int32)


def vector_blocks(vectors: DataFrame, dimension: int, scale: int) -> DataFrame:
    """The usable vectors as rows of ``ids``, ``components`` and ``state``; a row holds up to ``BLOCK``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, components = whole_vectors(batch.column("embedding"), dimension, scale)
            ids = batch.column("vec_id").take(pa.array(rows)).cast(pa.int64()).to_numpy(zero_copy_only=False)
            for at in range(0, len(ids), BLOCK):
                state = np.zeros(len(ids[at:at + BLOCK]), STATE)
                state["upper"] = np.inf
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (
                    ids[at:at + BLOCK], components[at:at + BLOCK], state)], ["ids", "components", "state"])

    return (vectors.where("vec_id IS NOT NULL").select("vec_id", "embedding")
            .mapInArrow(run, "ids binary, components binary, state binary"))


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    gap = vectors.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", gap, gap)


class Centroids:
    """Centroids with each one's neighbours in order of distance."""

    def __init__(self, points: np.ndarray, moved: np.ndarray | None = None):
        self.points = points
        gaps = points[:, None].astype(np.float64) - points[None]
        self.apart = np.sqrt((gaps * gaps).sum(axis=2)) * (1 - SLACK)
        np.fill_diagonal(self.apart, -1)
        self.neighbours = np.argsort(self.apart, axis=1, kind="stable")
        #: How far each centroid has moved, and how far the others have at most.
        self.moved = np.zeros(len(points)) if moved is None else moved
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0) for i in range(len(points))])

    def assign(self, vectors: np.ndarray, state: np.ndarray) -> None:
        """Bring ``state`` up to date after the centroids have moved."""
        state["upper"] += self.moved[state["first"]]
        state["lower"] -= self.others_moved[state["first"]]
        near = self.apart[np.arange(len(self.points)), self.neighbours[:, min(1, len(self.points) - 1)]] / 2
        unsure = np.flatnonzero(state["upper"] >= np.maximum(state["lower"], near[state["first"]]))
        first, second = state["first"][unsure].astype(np.int64), state["second"][unsure].astype(np.int64)
        nearest = squared(vectors[unsure], self.points[first])
        upper = np.sqrt(nearest) * (1 + SLACK)
        state["upper"][unsure] = upper
        still = upper >= np.maximum(state["lower"][unsure], near[first])
        unsure, first, second, nearest = unsure[still], first[still], second[still], nearest[still]
        if not len(unsure) or len(self.points) == 1:
            return
        second = np.where(second == first, (first + 1) % len(self.points), second)
        runner_up = squared(vectors[unsure], self.points[second])
        swap = (runner_up < nearest) | ((runner_up == nearest) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        nearest, runner_up = np.where(swap, runner_up, nearest), np.where(swap, nearest, runner_up)
        start, reach = first.copy(), np.sqrt(nearest)
        searching, tried = np.arange(len(unsure)), second.copy()
        for rank in range(1, len(self.points)):
            other = self.neighbours[start[searching], rank]
            # By the triangle inequality, all further neighbours are behind the second-nearest.
            inside = self.apart[start[searching], other] <= (reach[searching] + np.sqrt(runner_up[searching])) * (1 + SLACK)
            searching, other = searching[inside], other[inside]
            new = other != tried[searching]
            at, other = searching[new], other[new]
            gap = squared(vectors[unsure[at]], self.points[other])
            best = (gap < nearest[at]) | ((gap == nearest[at]) & (other < first[at]))
            closer = at[best]
            second[closer], runner_up[closer] = first[closer], nearest[closer]
            first[closer], nearest[closer] = other[best], gap[best]
            between = ~best & (gap < runner_up[at])
            second[at[between]], runner_up[at[between]] = other[between], gap[between]
        state["first"][unsure], state["second"][unsure] = first, second
        state["upper"][unsure], state["lower"][unsure] = np.sqrt(nearest) * (1 + SLACK), np.sqrt(runner_up) * (1 - SLACK)


def assigned(blocks: DataFrame, centroids: Centroids, dimension: int) -> DataFrame:
    """``blocks`` with new states, and ``sums``: per centroid the sum of the block's vectors and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            vectors, state = unpacked(block, dimension)
            centroids.assign(vectors, state)
            sums = np.zeros((len(centroids.points), dimension + 1), np.int64)
            for k in range(len(sums)):
                mine = state["first"] == k
                sums[k] = [*vectors[mine].sum(axis=0, dtype=np.int64), np.count_nonzero(mine)]
            yield pa.RecordBatch.from_arrays([block.column("ids"), block.column("components"), pa.array([state.tobytes()], pa.binary()),
                                              pa.array([sums.ravel()], pa.list_(pa.int64()))], ["ids", "components", "state", "sums"])

    return blocks.select("ids", "components", "state").mapInArrow(run, "ids binary, components binary, state binary, sums array<bigint>")


def unpacked(block: pa.RecordBatch, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(block.column("components")[0].as_buffer(), np.int32).reshape(-1, dimension),
            np.frombuffer(block.column("state")[0].as_buffer(), STATE).copy())


def first_centroids(vectors: DataFrame, k: int, dimension: int, scale: int, seed: str) -> np.ndarray:
    """The usable vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, as a reproducible random choice."""
    usable = (F.size("embedding") == dimension) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    chosen = (vectors.where("vec_id IS NOT NULL").where(usable)
              .select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"), "embedding")
              .orderBy("hash", "embedding").limit(k))
    rows = [r["embedding"] for r in chosen.collect()]
    return np.floor(scale * np.array(rows, np.float64).reshape(len(rows), dimension)).astype(np.int64)


def clusters(vectors: DataFrame, k: int = 8, dimension: int = 64, scale: int = 1024, rounds: int = 10, seed: str = "3") -> DataFrame:
    """Cluster the vectors ``embedding`` with ``dimension`` finite components, as integers ``floor(scale * x)``.

    Each round assigns every vector to its nearest centroid (the smaller number of equals) and moves
    the centroids to the mean of their vectors, rounded down; centroids without vectors stay. Returns per
    usable vector ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, and ``centroid``, the
    centroid's components. Vectors that are null, of another length or hold null or non-finite components
    are left out, as are rows without an id; repeated rows count each; fewer vectors than ``k`` give fewer
    clusters; an empty table gives no rows; other columns are ignored.
    """
    points = first_centroids(vectors, k, dimension, scale, seed)
    blocks = Rounds(vector_blocks(vectors, dimension, scale), "vector_blocks")
    centroids = Centroids(points)
    for _ in range(rounds if len(points) else 0):
        blocks.update(assigned(blocks.table, centroids, dimension))
        # One row for each component of each centroid.
        sums = blocks.table.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
        sums = np.array([r["total"] for r in sums], np.int64).reshape(-1, dimension + 1)
        means = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), points)
        moved = np.sqrt(((means - points).astype(np.float64) ** 2).sum(axis=1)) * (1 + SLACK)
        points, centroids = means, Centroids(means, moved)
        if not moved.any():
            break

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            vectors, state = unpacked(block, dimension)
            centroids.assign(vectors, state)
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(block.column("ids")[0].as_buffer(), np.int64)), pa.array(state["first"]),
                                              pa.array(squared(vectors, points[state["first"]]))], ["vec_id", "cluster", "distance"])

    found = blocks.table.select("ids", "components", "state").mapInArrow(result, "vec_id bigint, cluster int, distance bigint")
    # At most ``k`` rows.
    table = vectors.sparkSession.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "cluster int, centroid array<bigint>")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "centroid")


def clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every vector in ``embeddings``, with the spread of each cluster and of all."""
    found = saved(clusters(read_documents(spark, base_dir, "embeddings")), "clusters")
    # At most one row for each cluster.
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    return (found.join(F.broadcast(spread), "cluster").join(F.broadcast(total))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")))
