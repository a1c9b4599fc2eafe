"""Language identification by character models with interpolated Kneser-Ney smoothing.

One model per language gives every letter of a word a probability from the letters before it. A
text gets the language whose model needs the fewest bits per letter. Words are scored apart from each
other, so a word that comes again costs a table lookup only. Texts that even the best model finds
much stranger than its own language's documents are marked as rejected.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunk_table import RecentTable, slices
from eventide.llm.common import read_documents, saved
from eventide.llm.quality_classifier import held_out
from eventide.llm.text_scan import SPREAD, mixed

#: Letters that a model looks at, the predicted one included.
ORDER = 5

#: Documents of known language used for training at most, chosen by a hash of their id; every fifth sets the rejection limits.
TRAINING_ROWS, HELD_BACK = 4000, 5

#: A text is rejected beyond this many standard deviations above the bits per letter usual in its language.
UNUSUAL = 6.0

#: Weight of evidence: scores follow from the lead in bits per letter, times at most so many letters.
LETTERS = 40

WORDS_AT_ONCE = 10_000

WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def letter_grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For every letter, hashes of the 1 to ``ORDER`` letters that end with it, its word, and its place there.

    Each word stands between two spaces, of which the first is never predicted. The hash is 0 where a sequence would
    begin before it.
    """
    codes = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams, total = [], np.zeros(len(codes), np.uint64)
    for n in range(ORDER):
        total = mixed(total * SPREAD[2] + np.concatenate([np.zeros(n, np.uint64), codes[:len(codes) - n]]) + np.uint64(n + 1))
        grams.append(np.where(place >= n, total, np.uint64(0)))
    return grams, owner, place


@dataclass
class LanguageModels:
    languages: list[str]
    #: Per order, the sorted hashes of all letter sequences seen, and for each language the bits of the last
    #: letter after the others (infinite if unseen) and the bits it costs if what follows the sequence is unseen.
    hashes: list[np.ndarray]
    bits: list[np.ndarray]
    added: list[np.ndarray]
    #: Bits of a letter that a language has never shown.
    unseen: np.ndarray
    #: Bits per letter beyond which a text is rejected, per language.
    limits: np.ndarray

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for each word."""
        grams, owner, place = letter_grams(words)
        total, back = np.tile(self.unseen, (len(owner), 1)), 0.0
        for n, keys in enumerate(grams):
            at = np.minimum(np.searchsorted(self.hashes[n], keys), len(self.hashes[n]) - 1)
            known = (self.hashes[n][at] == keys)[:, None]
            bits = np.where(known, self.bits[n][at], np.inf)
            total = np.where(np.isfinite(bits), bits, total + np.where((keys > 0)[:, None], back, 0))
            # The next order's letters before the last are this order's sequence one place to the left.
            back = np.roll(np.where(known, self.added[n][at], 0), 1, axis=0)
        total[place == 0] = 0
        return np.add.reduceat(total, np.flatnonzero(place == 0), axis=0) if words else total


def kneser_ney(words: list[str], counts: np.ndarray, letters: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per order: hashes of the letter sequences, probabilities of their last letters, hashes of the contexts, and their weights.

    The longest sequences count as often as they occur, shorter ones once for each letter seen before them, or, at
    the start of a word, as often as they occur. Each count gives up a discount, which is shared out by the next shorter order.
    """
    grams, owner, place = letter_grams(words)
    weight, model = counts[owner].astype(float), []
    for n, keys in enumerate(grams):
        at = np.flatnonzero(place >= max(n, 1))
        if n < ORDER - 1:
            _, first = np.unique(grams[n + 1], return_index=True)
            at = np.concatenate([first[place[first] > n], at[place[at] == n]])
            share = np.where(place[at] > n, 1.0, weight[at])
        else:
            share = weight[at]
        hashes, one, index = np.unique(keys[at], return_index=True, return_inverse=True)
        count, one = np.bincount(index, share), at[one]
        once, twice = np.count_nonzero(count == 1), np.count_nonzero(count == 2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, context = np.unique(grams[n - 1][one - 1] if n else np.zeros(len(one), np.uint64), return_inverse=True)
        total, kinds = np.bincount(context, count), np.bincount(context)
        rest = discount * kinds / total
        shorter = model[-1][1][np.searchsorted(model[-1][0], grams[n - 1][one])] if n else 1 / letters
        model.append((hashes, (count - discount) / total[context] + rest[context] * shorter, contexts, rest))
    return model


def merged_models(counts: dict[str, dict[str, int]]) -> LanguageModels:
    """One table for all languages from the word counts of each."""
    languages, letters = sorted(counts), len(set().union(*(set(w) for c in counts.values() for w in c))) + 2
    models = [kneser_ney(list(counts[lang]), np.array(list(counts[lang].values())), letters) for lang in languages]
    unseen = np.array([np.log2(letters) - np.log2(m[0][3][0]) for m in models])
    result = LanguageModels(languages, [], [], [], unseen, np.full(len(languages), np.inf))
    for n in range(ORDER if languages else 0):
        hashes = np.unique(np.concatenate([m[n][0] for m in models]))
        bits, added = np.full((len(hashes), len(models)), np.inf, np.float32), np.zeros((len(hashes), len(models)), np.float32)
        for i, m in enumerate(models):
            bits[np.searchsorted(hashes, m[n][0]), i] = -np.log2(m[n][1])
            if n < ORDER - 1:
                known = np.isin(m[n + 1][2], hashes)
                added[np.searchsorted(hashes, m[n + 1][2][known]), i] = -np.log2(m[n + 1][3][known])
        result.hashes.append(hashes)
        result.bits.append(bits)
        result.added.append(added)
    return result


@lru_cache(maxsize=1)
def word_scorer(model: bytes) -> tuple[LanguageModels, RecentTable]:
    """The model and the bits of the words that a Python worker has met lately."""
    models = pickle.loads(model)
    # Some words at a time, as every letter needs a number for each language and order.
    return models, RecentTable(lambda words: [bits.tobytes() for i in range(0, len(words), WORDS_AT_ONCE)
                                              for bits in models.word_bits(words[i:i + WORDS_AT_ONCE])])


def text_bits(models: LanguageModels, table: RecentTable, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bits per letter in each language, and the number of letters (spaces behind words included)."""
    split = [words_of(t) for t in texts]
    bits = np.array([np.frombuffer(b"".join(b)).reshape(-1, len(models.languages)).sum(axis=0) for b in table.values(split)])
    letters = np.array([len(" ".join(words)) + 1 if words else 0 for words in split])
    return bits / np.maximum(letters, 1)[:, None], letters


def fit_languages(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModels:
    """Learn one model for each value of ``lang`` from about ``max_rows`` documents, chosen by a hash of their id.

    The driver gets the distinct words of these documents with their counts. Rows without a language or a text are left out.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("draw"))
    total = known.count()
    sample = saved(known.where(F.col("draw") * total < max_rows * (1 << 30)), "language_sample")
    back = F.col("draw") % HELD_BACK == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            found = Counter((lang, word) for lang, text in zip(part.column("lang").to_pylist(), texts) for word in words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()),
                                              pa.array(found.values(), pa.int64())], ["lang", "word", "n"])

    words = sample.where(~back).select("lang", "text").mapInArrow(count, "lang string, word string, n bigint")
    counts: dict[str, dict[str, int]] = {}
    # Bounded by ``max_rows`` documents.
    for r in words.groupBy("lang", "word").agg(F.sum("n").alias("n")).orderBy("lang", "word").toLocalIterator():
        counts.setdefault(r["lang"], {})[r["word"]] = r["n"]
    models = merged_models(counts)
    if models.languages:
        scored = languages_of(sample.where(back).select(F.col("lang").alias("doc_id"), "text"), models)
        usual = scored.where("letters > 0 AND doc_id = language").groupBy("doc_id").agg(F.avg("bits").alias("mean"), F.stddev_pop("bits").alias("spread"))
        # One row for each language.
        for r in usual.collect():
            models.limits[models.languages.index(r["doc_id"])] = r["mean"] + UNUSUAL * max(r["spread"], 0.05)
    return models


def languages_of(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The most likely language of every whole text.

    Returns one row per input row: ``doc_id``, ``language`` (``und`` for a text without letters, a null text,
    or if no language was learned), ``score`` (0 to 1; 0 for ``und``), ``bits`` per letter in that
    language, ``letters`` counted, and ``rejected``: whether the text is too strange for the language. Equal texts get
    equal results; an empty table gives no rows; other columns of ``docs`` are ignored.
    """
    id_type, model = docs.schema["doc_id"].dataType.simpleString(), pickle.dumps(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, table = word_scorer(model)
        for part, texts in slices(batches):
            bits, letters = text_bits(models, table, texts) if models.languages else (np.zeros((len(texts), 1)), np.zeros(len(texts), int))
            first = bits.argmin(axis=1)
            least = bits[np.arange(len(texts)), first]
            lead = np.exp2(-(bits - least[:, None]) * np.minimum(letters, LETTERS)[:, None])
            some = letters > 0
            names = [models.languages[i] if s else "und" for i, s in zip(first, some)]
            limits = models.limits[first] if models.languages else least
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(some, 1 / lead.sum(axis=1), 0.0)),
                                              pa.array(least), pa.array(letters.astype(np.int64)), pa.array(some & (least > limits))],
                                             ["doc_id", "language", "score", "bits", "letters", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, language string, score double, bits double, letters bigint, rejected boolean")


def document_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds of the documents that are not held out."""
    docs = read_documents(spark, base_dir)
    found = languages_of(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "bits", "rejected")
