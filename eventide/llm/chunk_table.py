"""Tokenizers that encode each distinct chunk of text once.

Where a tokenizer can never merge characters across a chunk's border, the ids of a text are
the ids of its chunks in order. A Python worker keeps a bounded table of the chunks it has met,
across batches and tasks, and joins their ids back by position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks of each of the two generations in a worker's table, and the longest chunk it keeps.
TABLE_CHUNKS, KEPT_LENGTH = 250_000, 64

#: Characters of text taken at a time, so that memory follows this and not the batch.
SLICE_CHARS = 250_000


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, read where the job starts and shipped to the workers with it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class RecentTable:
    """What a function returns for each string, kept for the strings used lately.

    New strings and those used again go to the young generation. Once that is full it becomes the old
    one, and what was only in the old one is forgotten, so frequent strings stay for good.
    """

    def __init__(self, compute: Callable[[list[str]], list]):
        self.compute, self.young, self.old = compute, {}, {}

    def values(self, split: list[list[str]]) -> list[list]:
        """The values of all strings of every list."""
        if len(self.young) > TABLE_CHUNKS:
            self.young, self.old = {}, self.young
        found = [list(map(self.young.get, strings)) for strings in split]
        gaps = [[i for i, value in enumerate(values) if value is None] for values in found]
        missing = {strings[i] for strings, gap in zip(split, gaps) for i in gap}
        again = {s: self.old[s] for s in missing if s in self.old}
        self.young.update(again)
        fresh = list(missing.difference(again))
        self.young.update(zip(fresh, self.compute(fresh)))
        for strings, values, gap in zip(split, found, gaps):
            for i in gap:
                values[i] = self.young[strings[i]]
        for s in fresh:
            if len(s) > KEPT_LENGTH:
                del self.young[s]
        return found


class ChunkTable:
    """Ids per chunk as little-endian unsigned 32-bit integers."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]]):
        self.split, self.known = split, RecentTable(encode)

    def ids(self, texts: list[str]) -> list[bytes]:
        return [b"".join(found) for found in self.known.values([self.split(t) for t in texts])]


def packed(ids) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def sentencepiece_model(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=1)
def sentencepiece_table(model: bytes) -> ChunkTable:
    """For models whose pieces hold the white-space mark at their start only.

    A chunk is a run of marks with what follows it. The library puts a mark before every text,
    so a chunk is encoded as the text without its first mark.
    """
    pieces = sentencepiece_model(model)
    if any(re.search("[^▁]▁", pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())):
        raise ValueError("this model has pieces that cross a white-space mark")
    marked = re.compile("▁+[^▁]*")
    mark = packed([pieces.piece_to_id("▁")])

    def split(text: str) -> list[str]:
        return marked.findall("▁" + text.replace(" ", "▁")) if text else []

    def encode(chunks: list[str]) -> list[bytes]:
        # A lone mark, at the end of a text, would be the empty text.
        return [packed(ids) if len(chunk) > 1 else mark
                for chunk, ids in zip(chunks, pieces.encode([c[1:] for c in chunks], num_threads=1))]

    return ChunkTable(split, encode)


@lru_cache(maxsize=1)
def word_bpe_table(model: bytes) -> ChunkTable:
    """For lower-casing BPE tokenizers with word ends, whose words never hold white space.

    Most texts are printable Latin letters, digits and signs. Those are cut into words here,
    so that a word is encoded once whatever its case and punctuation; chunks with other characters,
    and those that may hold a special token, go through the library whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    by_space = tokenizers.Tokenizer(tokenizer.model)
    by_space.pre_tokenizer = tokenizers.pre_tokenizers.Sequence([
        tokenizers.pre_tokenizers.Split(" ", "removed"), tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    # A word's last id, and no other, stands for a piece with the mark of word ends.
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for piece, i in tokenizer.get_vocab(with_added_tokens=False).items() if piece.endswith(tokenizer.model.end_of_word_suffix)]] = True
    word = re.compile("[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|'(?:[stmd]|re|ve|ll)|[^a-zªµºß-öø-ÿ0-9²³¹¼½¾ \n]+")
    other = re.compile("(?<![^ \n])((?:(?!<\\|)[!-~¡-ÿ])*+(?:<\\||[^ -~¡-ÿ\n])[^ \n]*)")
    plain = re.compile("[\n -~¡-ÿ]*")

    def encode_words(words: list[str]) -> list[bytes]:
        ids = np.array(by_space.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends, ids = (4 * np.flatnonzero(last[ids]) + 4).tolist(), ids.tobytes()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def encode(chunks: list[str]) -> list[bytes]:
        whole = [bool(other.match(c)) for c in chunks]
        by_word = iter(encode_words([c for c, w in zip(chunks, whole) if not w]))
        by_chunk = iter(tokenizer.encode_batch_fast([c for c, w in zip(chunks, whole) if w], add_special_tokens=False))
        return [packed(next(by_chunk).ids) if w else next(by_word) for w in whole]

    def split(text: str) -> list[str]:
        if plain.fullmatch(text) and "<|" not in text:
            return word.findall(text.lower())
        # Every second part is a chunk of other characters.
        return [s for i, part in enumerate(other.split(text)) for s in ([part] if i % 2 else word.findall(part.lower()))]

    return ChunkTable(split, encode)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches so that a slice holds about ``SLICE_CHARS`` characters or one row; null reads as empty."""
    for batch in batches:
        column = batch.column(text)
        start, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(column), 0).to_pylist()
        for i, n in enumerate(lengths):
            size += n
            if size >= SLICE_CHARS or i == len(lengths) - 1:
                part = batch.slice(start, i + 1 - start)
                yield part, [t or "" for t in part.column(text).to_pylist()]
                start, size = i + 1, 0
