"""Document quality classifier on learned subword embeddings.

Words, word pairs and character triples are hashed into one table of learned vectors. A
document is the average of its vectors, a softmax layer turns it into class probabilities, and
both are trained together by stochastic gradient descent on labelled documents. As the layer is
linear, every table row's share of the final score is known after training, so scoring needs one
number per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunk_table import slices
from eventide.llm.common import read_documents
from eventide.llm.text_scan import SPREAD, mixed, scan, word_grams

#: Rows of the vector table (a power of two) and their length.
TABLE_BITS, DIMENSION = 17, 12

#: Labelled documents used for training at most, chosen by a hash of their id.
TRAINING_ROWS = 6000

EPOCHS, RATE = 8, 2.0

#: Zero vectors that join every average, so that a text of a few words stays close to the offset.
CALM = 10


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words, word pairs and character triples, and the text that each is in.

    A word that follows itself makes the same pair whatever the word, so that the model can learn
    about repetition as such.
    """
    found = scan(texts)
    same = found.word_text[1:] == found.word_text[:-1]
    pairs = np.where(found.words[1:] == found.words[:-1], SPREAD[0], word_grams(found.words, 2))[same]
    codes = found.codes
    triples = codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42)
    triple_text = np.repeat(np.arange(len(texts)), np.diff(found.text_ends, prepend=-1))[:-2]
    inside = np.arange(len(triples)) + 2 <= found.text_ends[triple_text]
    hashes = np.concatenate([found.words, pairs, mixed(triples[inside] * SPREAD[0])])
    owner = np.concatenate([found.word_text, found.word_text[1:][same], triple_text[inside]])
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64), owner


def train(rows: list[np.ndarray], weights: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> tuple[np.ndarray, float]:
    """Learn the vectors and the softmax layer; returns each table row's share of the log-odds, and their offset.

    ``rows`` and ``weights`` hold, per document, its distinct table rows and their shares.
    """
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / DIMENSION, 1 / DIMENSION, (1 << TABLE_BITS, DIMENSION)).astype(np.float32)
    layer, offset = np.zeros((DIMENSION, 2), np.float32), np.zeros(2, np.float32)
    steps, total = 0, EPOCHS * len(rows)
    for _ in range(EPOCHS):
        for k in random.permutation(len(rows)):
            rate = RATE * (1 - steps / total)
            steps += 1
            mean = weights[k] @ table[rows[k]]
            odds = mean @ layer + offset
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[labels[k]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            offset -= 0.02 * rate * error
            # Shares are small, so they are scaled up to let rare rows learn within a few epochs.
            table[rows[k]] -= rate * np.outer(np.sqrt(weights[k]), back)
    share = table @ (layer[:, 1] - layer[:, 0])
    return share.astype(np.float32), float(offset[1] - offset[0])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most ``max_rows`` labelled documents, reading their whole texts on the executors.

    The driver gets each document's distinct table rows only. Without labelled documents the model
    is neutral and scores every text 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def extract(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for part, texts in slices(batches):
            rows, owner = features(texts)
            out = []
            for i in range(len(texts)):
                distinct, counts = np.unique(rows[owner == i], return_counts=True)
                out.append((distinct.astype(np.int32).tobytes(), (counts / (CALM + counts.sum())).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array([o[0] for o in out], pa.binary()),
                                              pa.array([o[1] for o in out], pa.binary())], ["doc_id", "quality", "rows", "shares"])

    # ``chosen`` has at most ``max_rows`` rows of two numbers.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
              .mapInArrow(extract, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, rows binary, shares binary"))
    found = sorted(sample.collect(), key=lambda r: (r["doc_id"], bytes(r["rows"])))
    if not found:
        return np.zeros(1 << TABLE_BITS, np.float32), 0.0
    return train([np.frombuffer(r["rows"], np.int32) for r in found], [np.frombuffer(r["shares"], np.float32) for r in found],
                 np.array([int(r["quality"] > 0) for r in found]))


def text_scores(texts: list[str], model: tuple[np.ndarray, float]) -> np.ndarray:
    share, offset = model
    rows, owner = features(texts)
    odds = np.bincount(owner, share[rows], len(texts)) / (CALM + np.bincount(owner, minlength=len(texts))) + offset
    return 1 / (1 + np.exp(-odds))


def quality_scores(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Score every whole text with a fitted model.

    Returns one row per input row: ``doc_id`` and ``score`` (0 to 1, higher for better texts). A
    null or empty text has no features and gets the score of the model's offset; equal texts get
    equal scores; an empty table gives no rows; other columns of ``docs`` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for part, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(text_scores(texts, model))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def good_documents(docs: DataFrame, model: tuple[np.ndarray, float], least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose texts score ``least`` or more, as they are; scores as in ``quality_scores``."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for part, texts in slices(batches):
            yield part.filter(pa.array(text_scores(texts, model) >= least))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, by a checksum of the id, never used for training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones that are not held out."""
    docs, labels = read_documents(spark, base_dir), read_documents(spark, base_dir, "labels")
    scores = quality_scores(docs, fit_quality(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
