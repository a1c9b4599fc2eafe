"""License notices in documents: exact phrases, short notices, and passages of whole license texts.

Spark joins the hashes of all runs of words of all documents to the places where known notices have the same run.
Every hit votes for a diagonal, the distance between its place in the document and that in the notice. Words
put in or left out move the rest of a notice to a diagonal close by, so votes are summed over neighbouring
diagonals. Where there are enough, the matching places are put in order, word pair by word pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunk_table import slices
from eventide.llm.common import numbered, read_documents
from eventide.llm.text_scan import scan, word_grams

#: Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices that name a license. Most of the words must be there, in order.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "licensed under the apache license version": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
}

#: Whole license texts; a file's name starts with its label, such as ``gpl-3.txt``.
LICENSES = Path(__file__).with_name("licenses")

#: Word pairs that must be found, in percent of those covered, and the fewest that make a passage of a license.
MATCH_PERCENT, PASSAGE_PAIRS = 70, 20

#: Words in a run, for phrases and short notices and for licenses.
SHORT_RUN, LICENSE_RUN = 2, 4

#: Diagonals up to this far apart are always summed together.
MAX_SHIFT = 4

#: Stands for the end of a document, as one more run after its last word.
END = 1

#: Words are runs of letters and digits: A to Z read as a to z, every character beyond ASCII is a letter.
AS_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a short and a long run from every word on, text after text, and how many each text has.

    A run that would pass the end of its text is 0. ``END`` follows the last word of each text.
    """
    found = scan([text.encode().translate(AS_WORDS).decode() for text in texts])
    hashes = np.zeros((len(found.words), 2), np.uint64)
    for column, size in enumerate((SHORT_RUN, LICENSE_RUN)):
        grams = word_grams(found.words, size)
        inside = found.word_text[:len(grams)] == found.word_text[size - 1:]
        hashes[:len(grams), column] = np.where(inside, grams, 0)
    sizes = 2 * np.bincount(found.word_text, minlength=len(texts))
    return np.insert(hashes.ravel(), np.cumsum(sizes), END).view(np.int64), sizes + 1


def known_notices(licenses: Path) -> list[tuple[str, str, str]]:
    """Kind, label and text of all notices, the exact phrases first."""
    return [*(("phrase", label, text) for text, label in PHRASES.items()), *(("short", label, text) for text, label in NOTICES.items()),
            *(("license", file.stem.split("-")[0], file.read_text()) for file in sorted(licenses.glob("*.txt")))]


def notice_places(spark: SparkSession, notices: list[tuple[str, str, str]]) -> DataFrame:
    """Where each notice has which run, and the fewest votes that it needs. The end of a document is notice -1."""
    rows = [(END, -1, 0, 1)]
    for notice, (kind, _, text) in enumerate(notices):
        hashes = runs([text])[0][int(kind == "license"):-1:2].tolist()
        pairs = len(hashes) - 1
        votes = {"phrase": pairs, "short": -(-pairs * MATCH_PERCENT // 100), "license": -(-PASSAGE_PAIRS // (LICENSE_RUN - 1))}[kind]
        rows += [(run, notice, place, votes) for place, run in enumerate(hashes) if run]
    return spark.createDataFrame(rows, "run bigint, notice int, place int, needed int")


def in_order(pairs: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest list of pairs in which both numbers rise."""
    ends, last, before = [], [], {}
    for pair in sorted(pairs, key=lambda p: (p[0], -p[1])):
        at = bisect_left(ends, pair[1])
        before[pair] = last[at - 1] if at else None
        ends[at:at + 1], last[at:at + 1] = [pair[1]], [pair]
    chain, pair = [], last[-1]
    while pair:
        chain.append(pair)
        pair = before[pair]
    return chain[::-1]


def passages(chain: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, float]]:
    """First pair, end, pairs found and their share, of each stretch that has enough of them from its start on."""
    start, found, missed = chain[0][0], 1, 0
    for (at, place), (next_at, next_place) in pairwise([*chain, (chain[-1][0] + 100 * len(chain), 0)]):
        gap = max(next_at - at, next_place - place) - 1
        if (100 - MATCH_PERCENT) * found < MATCH_PERCENT * (missed + gap):
            if found >= PASSAGE_PAIRS:
                yield start, at + 1, found, found / (found + missed)
            start, found, missed = next_at, 0, 0
        else:
            missed += gap
        found += 1


def verified(candidates: list[dict], notices: list[tuple[str, str, str]], n_words: int) -> list[tuple[str, bool, int, float]]:
    """Label, whether it is an exact phrase, first word, and share of the pairs found, of every notice in one document."""
    result, parts = set(), []
    for candidate in candidates:
        kind, label, text = notices[candidate["notice"]]
        if kind == "phrase":
            result.add((label, True, candidate["band"], 1.0))
            continue
        covered = range((LICENSE_RUN if kind == "license" else SHORT_RUN) - 1)
        chain = in_order({(d["diagonal"] + place + i, place + i) for d in candidate["diagonals"] for place in d["places"] for i in covered})
        if kind == "license":
            parts += [(found, start, end, label, score) for start, end, found, score in passages(chain)]
        else:
            size = len(text.split()) - 1
            if 100 * len(chain) >= MATCH_PERCENT * size:
                result.add((label, False, chain[0][0], len(chain) / size))
    # Licenses share sentences: a passage counts for the license that has most of it.
    most = np.zeros(n_words if parts else 0, np.int64)
    for found, start, end, _, _ in parts:
        np.maximum(most[start:end], found, out=most[start:end])
    result.update((label, False, start, score) for found, start, end, label, score in parts
                  if 2 * np.count_nonzero(most[start:end] > found) <= end - start)
    return sorted(result)


def license_notices(docs: DataFrame) -> DataFrame:
    """License notices of every document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of the exact phrases),
    ``first_word`` and ``last_word`` (their first and last place, else null), ``base_labels``, ``labels``
    (also those of the other notices; distinct, sorted, joined by commas) and ``score`` (the best
    match, 0 without any). Every row is judged by its own text, whatever its id. A null text counts as
    empty. An empty table gives no rows.

    Only hits are shuffled, by document, with one row for the end of each document.
    """
    notices = known_notices(LICENSES)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            hashes, sizes = runs(texts)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(hashes))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row"), lists], ["doc_id", "row", "runs"])

    # The notices are part of the program: some 30,000 places, whatever the documents.
    places = F.broadcast(notice_places(docs.sparkSession, notices))
    document = ["doc_id", "row"]
    hits = (numbered(docs.select("doc_id", "text"), "row").mapInArrow(hashed, f"doc_id {id_type}, row bigint, runs array<bigint>")
            .select(*document, F.posexplode("runs").alias("at", "run")).join(places, "run")
            .select(*document, "notice", "needed", "place", (F.shiftright("at", 1) - F.col("place")).alias("diagonal"))
            .repartition("row"))
    votes = hits.groupBy(*document, "notice", "needed", "diagonal").agg(F.collect_list("place").alias("places"))
    # Bands are twice as wide as they are apart. An exact phrase has all its votes on one diagonal.
    band = F.floor(F.col("diagonal") / MAX_SHIFT).cast("int")
    bands = F.when(F.col("notice") < len(PHRASES), F.array("diagonal")).otherwise(F.array(band, band - 1))
    merged = (votes.withColumn("band", F.explode(bands)).groupBy(*document, "notice", "needed", "band")
              .agg(F.sum(F.size("places")).alias("votes"), F.collect_list(F.struct("diagonal", "places")).alias("diagonals"))
              .where("votes >= needed"))
    is_end = F.col("notice") == -1
    candidates = merged.groupBy(*document).agg(
        F.max(F.when(is_end, F.col("band"))).cast("long").alias("n_words"),
        F.collect_list(F.when(~is_end, F.struct("notice", "band", "diagonals"))).alias("candidates"))

    names = ["n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for n_words, spans in zip(batch.column("n_words").to_pylist(), batch.column("candidates")):
                found = verified(spans.as_py(), notices, n_words) if len(spans) else []
                exact = [start for _, is_exact, start, _ in found if is_exact]
                rows.append((len(exact), min(exact, default=None), max(exact, default=None), ",".join(sorted({f[0] for f in found if f[1]})),
                             ",".join(sorted({f[0] for f in found})), max((f[3] for f in found), default=0.0)))
            columns = map(pa.array, zip(*rows), types) if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), *columns], ["doc_id", "n_words", *names])

    return candidates.select("doc_id", "n_words", "candidates").mapInArrow(
        judged, f"doc_id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")


def license_notices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of the whole corpus."""
    return license_notices(read_documents(spark, base_dir))
