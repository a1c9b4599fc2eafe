"""Personal data in text: plain and disguised e-mail addresses, IP addresses, card and phone numbers.

Plain identifiers are found in the text as it stands. Disguised ones are found after a few rewriting
steps undo look-alike letters, invisible characters, spelled-out digits and "at"/"dot" spellings.
Every step carries along where each character came from, so spans always refer to the source text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.chunk_table import slices
from eventide.llm.common import read_documents

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits without three more parts behind them are consumed too, so a long number is read once.
NUMBERS = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones, above the letters they stand for.
CYRILLIC = "АВЕКМНОРСТХаеорсухіјѕԁһ"
AS_LATIN = "ABEKMHOPCTXaeopcyxijsdh"
GREEK = "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοι"
IN_LATIN = "ABEZHIKMNOPTYXoi"
LOOKALIKES = dict(zip(CYRILLIC + GREEK, AS_LATIN + IN_LATIN))

#: Soft hyphen, zero-width characters, direction marks, word joiner, byte order mark.
INVISIBLE = "­​‌‍‎‏⁠﻿"

#: Zero to nine in English, German, French and Spanish, and the plus sign.
DIGIT_WORDS = {word: sign for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for sign, word in enumerate(words.split())} | {"plus": "+", "oh": 0}

#: Also full-width characters, and the bold, slanted and other styled letters of mathematics.
FOREIGN = re.compile(f"[{INVISIBLE}{CYRILLIC}{GREEK}！-～\U0001D400-\U0001D7FF]|(?![0-9])\\d")
WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
#: Digits, spelled or not, with nothing between them that an identifier could not hold.
DIGIT_RUN = re.compile(rf"\b(?:{WORD}|[0-9]+)\b(?:(?:[\s,.+()\[\]{{}}<>-]|\bdot\b)*+(?:{WORD}|[0-9]+)\b)+", re.IGNORECASE)
SPELLED = re.compile(rf"\b({WORD})\b(?:[ ,-]+(?=(?:{WORD}|[0-9]+)\b))?", re.IGNORECASE)
#: White space in front is only taken from its start, so that a long run is read once.
AT_SIGN = re.compile(r"(?:(?<!\s)\s+)?[(\[{<]\s*(?:at|@)\s*[)\]}>]\s*|(?<!\s)\s+at\s+(?!(?:the|this|that|an?|my|our|your)\s)(?=[a-z0-9-]+(?:\.[a-z0-9-]+)*\s*[(\[{<]?\s*\bdot\b)", re.IGNORECASE)
DOT_SIGN = re.compile(r"(?:(?<!\s)\s+)?[(\[{<]\s*(?:dot|\.)\s*[)\]}>]\s*|(?<!\s)\s+dot\s+(?=[a-z0-9])", re.IGNORECASE)
DISGUISE = re.compile(r"[(\[{<]\s*(?:at|@|dot|\.)\s*[)\]}>]|\sdot\s|\s@\s", re.IGNORECASE)
#: "at" before a plain domain is mostly prose, but not behind a name that is itself spelled with "dot".
SPELLED_NAME = re.compile(r"\b[a-z0-9_%+-]{1,64}(?:\s{1,3}dot\s{1,3}[a-z0-9_%+-]{1,64}){1,5}\s{1,3}at\s{1,3}(?=[a-z0-9-]+\.[a-z])", re.IGNORECASE)
#: Signs with spaces around them; a full stop with a space on one side only ends a sentence.
SPACED = re.compile(r"(?<=[A-Za-z0-9])\s{1,3}@\s{1,3}[A-Za-z0-9-]{1,63}(?:(?:\.|\s{1,3}\.\s{1,3})[a-z0-9-]{1,63}){1,5}\b")
#: Signs written as numbered or named characters of a web page.
ENTITY = re.compile("&(?:#0{0,4}(64|46|43|45|95);|#x0{0,4}(40|2e|2b|2d|5f);|(commat|period|plus|lowbar);)", re.IGNORECASE)
ENTITY_NAMES = {"commat": "@", "period": ".", "plus": "+", "lowbar": "_"}


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left: a domain right of an at sign, and all that can be its local part."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        free = at + 1
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all identifiers as they stand, by kind and start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in NUMBERS.finditer(text) if m[2] and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for kind, pattern, low, high in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *m.span()))
    return found


class Traced:
    """A text being rewritten, with the source range that every character stands for."""

    def __init__(self, text: str):
        self.text, self.starts = text, np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, matches: Iterable[re.Match], replace: Callable[[re.Match], str]) -> None:
        text, starts, ends, last = [], [], [], 0
        for m in matches:
            if m.end() == m.start():
                continue
            new = replace(m)
            text += [self.text[last:m.start()], new]
            starts += [self.starts[last:m.start()], np.full(len(new), self.starts[m.start()])]
            ends += [self.ends[last:m.start()], np.full(len(new), self.ends[m.end() - 1])]
            last = m.end()
        if last:
            self.text = "".join(text) + self.text[last:]
            self.starts = np.concatenate([*starts, self.starts[last:]])
            self.ends = np.concatenate([*ends, self.ends[last:]])


def plain_letter(match: re.Match) -> str:
    """The ASCII character that a look-alike stands for; nothing for an invisible one."""
    c = match[0]
    if c in INVISIBLE:
        return ""
    if "！" <= c <= "～":
        return chr(ord(c) - 0xFEE0)
    if c >= "\U0001D400":
        return unicodedata.normalize("NFKC", c)[:1]
    return LOOKALIKES.get(c) or str(unicodedata.decimal(c))


def plain_sign(match: re.Match) -> str:
    number, hexadecimal, name = match.groups()
    return chr(int(number)) if number else chr(int(hexadecimal, 16)) if hexadecimal else ENTITY_NAMES[name.lower()]


def spelled_digits(text: str) -> list[re.Match]:
    """Spelled digits that stand with others; the shortest identifier, an IP address, has four."""
    found = []
    for run in DIGIT_RUN.finditer(text):
        words = list(SPELLED.finditer(text, *run.span()))
        if len(words) + sum(map(str.isdigit, run[0])) >= 4:
            found += words
    return found


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that only show once disguises are undone, as ranges of ``text``.

    A spelled digit may belong to the number beside it or not ("port one 192 dot 168 dot 0 dot 1"), so
    the text is read both with spelled digits rewritten and without; the longer span counts. So a phone
    number takes in a spelled digit right behind it, even if that is a word of the sentence.
    """
    traced = Traced(text)
    if not text.isascii():
        traced.rewrite(FOREIGN.finditer(text), plain_letter)
    if "&" in traced.text:
        traced.rewrite(ENTITY.finditer(traced.text), plain_sign)
    readings = [traced]
    if spelled := spelled_digits(traced.text):
        readings.append(copy(traced))
        readings[1].rewrite(spelled, lambda m: str(DIGIT_WORDS[m[1].lower()]))
    found = set()
    for traced in readings:
        if DISGUISE.search(traced.text):
            traced.rewrite(SPELLED_NAME.finditer(traced.text), lambda m: re.sub(r"\s+dot\s+", ".", m[0], flags=re.IGNORECASE).split()[0] + "@")
            traced.rewrite(SPACED.finditer(traced.text), lambda m: re.sub(r"\s+", "", m[0]))
            traced.rewrite(AT_SIGN.finditer(traced.text), lambda m: "@")
            traced.rewrite(DOT_SIGN.finditer(traced.text), lambda m: ".")
        if traced.text != text:
            found |= {(kind, int(traced.starts[start]), int(traced.ends[end - 1])) for kind, start, end in plain_spans(traced.text)}
    return [span for span in found if not any(span != other and inside(span, other) for other in found)]


def inside(span: tuple[str, int, int], other: tuple[str, int, int]) -> bool:
    return span[0] == other[0] and other[1] <= span[1] and span[2] <= other[2]


def find_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and those that undoing disguises adds to them."""
    plain = plain_spans(text)
    return plain, [span for span in disguised_spans(text) if not any(inside(span, p) for p in plain)]


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end``
    (code points, end exclusive) and ``plain`` (false where a disguise was undone), by kind and
    start. A null text counts as empty and has none; repeated rows are searched each; an empty table
    gives no rows; other columns of ``docs`` are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            rows = []
            for text in texts:
                plain, added = find_spans(text)
                found = [(*s, True) for s in plain] + [(*s, False) for s in added]
                found.sort(key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
                rows.append([dict(zip(("kind", "start", "end", "plain"), s)) for s in found])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, spans array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>")


def masked(text: str) -> str:
    """The text with every span of personal data replaced by its kind, such as ``<EMAIL>``."""
    plain, added = find_spans(text)
    out, last = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in plain + added):
        if start >= last:
            out += [text[last:start], f"<{kind.upper()}>"]
        last = max(last, -end)
    return "".join(out) + text[last:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; null texts and all other columns stay as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            old = part.column("text")
            new = pa.array([masked(t) if known else None for t, known in zip(texts, old.is_valid().to_pylist())], old.type)
            yield part.set_column(part.schema.get_field_index("text"), part.schema.field("text"), new)

    return docs.mapInArrow(run, docs.schema)


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of plain identifiers, a digest of their places, and the places of all, for every document."""
    found = personal_data(read_documents(spark, base_dir))
    plain = F.filter("spans", lambda s: s["plain"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed("spans").alias("spans"))
