"""BagMinHash signatures of texts as multisets of word shingles.

Every shingle and every level of its weight (its count) is the source of a Poisson
process.  Levels come in intervals that double in width, each with one process
whose points carry a level, so a large weight costs no more than its logarithm.
A point falls into one of the signature's places, and each place keeps its earliest
point.  Two texts agree in a place with the probability of their weighted Jaccard
similarity: the shared part of their counts over the larger part.

Points come later the smaller a text is, so all processes stop at a time by which
the places are likely full; texts with a place left empty go on for longer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from daywatch.llm.words import WORD_BASE, chunks_of_words, mix, ranged_hashes

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row within the chunk, hash) of every run of ``size`` words, sorted by row and hash.

    A text of fewer words is one shingle; without words it has none."""
    for words in chunks_of_words(column):
        counts = np.diff(words.bounds)
        row = np.repeat(np.arange(len(counts)), counts)
        first, last = words.bounds[:-1][row], words.bounds[1:][row]
        at = np.arange(len(row))
        start = at[(at + size <= last) | (at == first)]
        hashed = ranged_hashes(words.hashes, start, np.minimum(start + size, last[start]), WORD_BASE)
        order = np.lexsort((hashed, row[start]))
        yield words.first_row, row[start][order], hashed[order]


def occurrences(row: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """For sorted shingles, how many equal ones of the same text stand before each."""
    new = np.r_[True, (row[1:] != row[:-1]) | (hashed[1:] != hashed[:-1])][: len(row)]
    at = np.arange(len(row))
    return at - np.maximum.accumulate(np.where(new, at, 0))


def _earliest(row: np.ndarray, hashed: np.ndarray, weight: np.ndarray, until: np.ndarray, places: int, rows: int) -> np.ndarray:
    """Signatures of ``rows`` texts from all points before ``until`` (by row); 0 where a place is empty."""
    found = []
    levels = int(weight.max(initial=1) - 1).bit_length()
    for k in range(levels + 1):
        low, width = (0, 1) if k == 0 else (1 << (k - 1), 1 << (k - 1))
        own = np.flatnonzero(weight > low)
        seed, at, most = mix(hashed[own] + np.uint64((k * int(GOLDEN)) % (1 << 64))), np.zeros(len(own)), until[row[own]] * width
        while len(own):
            seed = mix(seed + GOLDEN)
            at = at - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            go = at < most
            own, seed, at, most = own[go], seed[go], at[go], most[go]
            drawn = mix(seed ^ GOLDEN)
            level = low + ((drawn >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
            valid = level < weight[own]
            place = ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
            found.append((row[own[valid]] * places + place[valid], at[valid] / width, seed[valid] | np.uint64(1)))
    slot, at, seed = (np.concatenate(part) for part in zip(*found, strict=True))
    # Later writes win, so the earliest point of each place is written last.
    order = np.argsort(-at)
    out = np.zeros(rows * places, dtype=np.uint64)
    out[slot[order]] = seed[order]
    return out.reshape(rows, places)


def signatures(row: np.ndarray, hashed: np.ndarray, rows: int, places: int) -> np.ndarray:
    """(rows x places) signatures from sorted shingles; texts without shingles get zeros."""
    out = np.zeros((rows, places), dtype=np.uint64)
    if not len(row):
        return out
    rank = occurrences(row, hashed)
    last = np.r_[rank[1:] <= rank[:-1], True]
    row, hashed, weight = row[last], hashed[last], rank[last] + 1
    total = np.bincount(row, weights=weight, minlength=rows)
    until = places * (math.log(places) + 1) / np.maximum(total, 1)
    todo = np.flatnonzero(total)
    while len(todo):
        number = np.full(rows, -1)
        number[todo] = np.arange(len(todo))
        mine = number[row] >= 0
        made = _earliest(number[row[mine]], hashed[mine], weight[mine], until[todo], places, len(todo))
        out[todo] = made
        todo = todo[(made == 0).any(axis=1)]
        until[todo] *= 2
    return out


def bands(made: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` places, different from band to band."""
    out = np.empty((len(made), made.shape[1] // size), dtype=np.uint64)
    for i in range(out.shape[1]):
        mixed = np.full(len(made), np.uint64(i))
        for place in range(i * size, (i + 1) * size):
            mixed = mix(mixed * GOLDEN + made[:, place])
        out[:, i] = mixed
    return out
