"""Words and n-grams of many texts at once as arrays of 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Odd 64-bit multipliers that spread their input over all bits.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * SPREAD[3]
    return x ^ (x >> np.uint64(29))


@dataclass
class Scan:
    codes: np.ndarray  # the code points of all texts, a space after each text
    text_ends: np.ndarray  # where each text's space stands
    words: np.ndarray  # one hash per word
    word_text: np.ndarray  # the text that each word is in


def scan(texts: list[str], lower: bool = False) -> Scan:
    """Cut texts at spaces, tabs and line ends (code points 9 to 13 and 32) and hash every word.

    ``lower`` reads A to Z as a to z.
    """
    codes = np.frombuffer("".join(t + " " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if lower:
        codes[(codes >= 65) & (codes <= 90)] += np.uint64(32)
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.diff(np.concatenate([[True], space]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    if not len(starts):
        return Scan(codes, text_ends, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    place = np.arange(len(codes), dtype=np.uint64)
    place[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, len(codes)))).astype(np.uint64)
    letters = mixed(codes * SPREAD[0] + place * SPREAD[1])
    letters[space] = 0
    hashes = mixed(np.add.reduceat(letters, starts) + (ends - starts).astype(np.uint64))
    return Scan(codes, text_ends, hashes, np.searchsorted(text_ends, starts))


def word_grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` words in a row, one for each start."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = mixed(total * SPREAD[2] + words[i:i + count])
    return total
