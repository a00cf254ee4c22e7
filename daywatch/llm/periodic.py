"""Stretches of a text that repeat with some period, found on a grammar that compresses the text.

Only words in runs of six that a text has twice can be periodic; the stretches of
such words are compressed together.  Re-Pair makes frequent pairs of neighbours one
symbol, again and again, until each stretch is one.  Whatever repeats is then mostly
the same symbol.  A periodic stretch crosses the border between the two halves of
some symbol, so each symbol is searched once, around that border, and what is found
there holds everywhere the symbol stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from daywatch.llm.words import WORD_BASE, Words, chunks_of_words, covered, joined_words, mix, ranged_hashes, repeats_in_row, rows_of

#: Fewest words in a run.  Half of them repeat the other half or more, so runs of half as many stand twice.
LEAST_WORDS = 12
#: Border and period pairs looked at side by side.
PAIRS_AT_ONCE = 2_000_000


class Runs(NamedTuple):
    """Places of the first word, the word after the last, and the period, one value per run."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


class Symbols(NamedTuple):
    """Where the symbols of a grammar stand: first place, border between the halves, place after the last."""

    starts: np.ndarray
    borders: np.ndarray
    ends: np.ndarray


def compress(values: np.ndarray, stretch: np.ndarray) -> Symbols:
    """Pair up each stretch of ``values``, the most frequent pairs first, until it is one symbol.

    Pairs that do not touch a more frequent one are replaced in the same pass.
    A symbol is named by the hash of all that it stands for."""
    starts = np.arange(len(values))
    ends = starts + 1
    names = ranged_hashes(values, starts, ends, WORD_BASE)
    made = [(starts[:0],) * 3]
    while True:
        open_pairs = stretch[starts[1:]] == stretch[starts[:-1]]
        if not open_pairs.any():
            return Symbols(*(np.concatenate(x) for x in zip(*made, strict=True)))
        pairs = mix(names[:-1] * np.uint64(3) + mix(names[1:]))
        _, kind, count = np.unique(pairs, return_inverse=True, return_counts=True)
        # Of equally frequent pairs the one with the larger hash comes first.
        rank = np.empty(len(count), dtype=np.int64)
        rank[np.lexsort((np.arange(len(count)), count))] = np.arange(1, len(count) + 1)
        rank = np.where(open_pairs, rank[kind], 0)
        # A symbol in a row makes a row of equal pairs; every other one of them is replaced.
        head = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])
        tops = np.r_[0, rank[head], 0]
        best = (tops[1:-1] > tops[:-2]) & (tops[1:-1] > tops[2:])
        size = np.diff(np.r_[head, len(rank)])
        offset = np.arange(len(rank)) - np.repeat(head, size)
        left = np.flatnonzero(np.repeat(best, size) & (offset % 2 == 0))
        made.append((starts[left], ends[left], ends[left + 1]))
        names[left] = ranged_hashes(values, starts[left], ends[left + 1], WORD_BASE)
        ends[left] = ends[left + 1]
        stays = np.ones(len(starts), dtype=bool)
        stays[left + 1] = False
        starts, ends, names = starts[stays], ends[stays], names[stays]


def _common(values: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many values agree from ``a`` and ``b`` on, up to ``most``; backwards from the places before them if ``step`` is -1."""
    agree, size = np.zeros(len(a), dtype=np.int64), 1 << int(most.max(initial=1)).bit_length()
    while size:
        able = np.flatnonzero(agree + size <= most)
        low = np.minimum(step, 0) * size + step * agree[able]
        x, y = a[able] + low, b[able] + low
        same = ranged_hashes(values, np.r_[x, y], np.r_[x, y] + size, WORD_BASE)
        agree[able[same[: len(able)] == same[len(able) :]]] += size
        size //= 2
    return agree


def _across_borders(values: np.ndarray, symbols: Symbols) -> Iterator[tuple[np.ndarray, Runs]]:
    """(symbol, runs) that cross the border of each symbol, as far as they reach within it."""
    size = symbols.ends - symbols.starts
    four = np.r_[ranged_hashes(values, at := np.arange(max(len(values) - 3, 0)), at + 4, WORD_BASE), np.zeros(min(len(values), 3), dtype=np.uint64)]
    # The period is at most half of the symbol; on each side of the border it fits that side too.
    for after in (True, False):
        side = symbols.ends - symbols.borders if after else symbols.borders - symbols.starts
        periods = np.where(size >= LEAST_WORDS, np.minimum(side, size // 2), 0)
        upto = np.cumsum(periods)
        cuts = np.searchsorted(upto, np.arange(0, upto[-1] if len(upto) else 0, PAIRS_AT_ONCE), side="right")
        cuts = np.unique(np.r_[cuts, len(size)])
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            count = periods[low:high]
            which = np.repeat(np.arange(low, high), count)
            period = np.arange(1, len(which) + 1) - np.repeat(np.cumsum(count) - count, count)
            # This place and the one a period later are equal in every run that crosses here.
            place = symbols.borders[which] - (1 if after else period)
            earlier = np.maximum(place - 3, 0)
            alike = (four[place] == four[place + period]) | (four[earlier] == four[earlier + period])
            which, period, place = which[alike], period[alike], place[alike]
            if not len(which):
                continue
            ahead = _common(values, place, place + period, symbols.ends[which] - place - period, 1)
            back = _common(values, place, place + period, place - symbols.starts[which], -1)
            start, end = place - back, place + period + ahead
            found = (ahead > 0) & (end - start >= np.maximum(LEAST_WORDS, 2 * period))
            yield which[found], Runs(start[found], end[found], period[found])


def _first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Sorted order of rows by the keys, and of it only the first row of each value of all but the last key."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys[:-1]:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return order[new]


def runs_of(values: np.ndarray, stretch: np.ndarray) -> Runs:
    """All runs in the stretches of ``values``, by start and period.

    A run has at least two periods and ``LEAST_WORDS`` values, and ends where its smallest period does."""
    symbols = compress(values, stretch)
    names = mix(ranged_hashes(values, symbols.starts, symbols.ends, WORD_BASE) + (symbols.borders - symbols.starts).astype(np.uint64))
    _, first, kind = np.unique(names, return_index=True, return_inverse=True)
    found = list(_across_borders(values, Symbols(*(x[first] for x in symbols))))
    none = np.empty(0, dtype=np.int64)
    which = np.concatenate([none, *(x for x, _ in found)])
    starts, ends, periods = (np.concatenate([none, *(x[n] for _, x in found)]) for n in range(3))
    # Multiples of a period have the same run.
    least = _first_of_each(which, starts, ends, periods)
    which, starts, ends, periods = which[least], starts[least], ends[least], periods[least]
    # To every place of the symbol.
    places = np.argsort(kind, kind="stable")
    begin, count = np.searchsorted(kind[places], which), np.bincount(kind, minlength=1)[which] if len(kind) else none
    run = np.repeat(np.arange(len(which)), count)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    moved = symbols.starts[places[begin[run] + nth]] - symbols.starts[first[which[run]]]
    starts, ends, periods = starts[run] + moved, ends[run] + moved, periods[run]
    # What ended with its symbol may go on: of runs within each other with one period the longest stays.
    order = np.lexsort((-ends, starts, periods))
    starts, ends, periods = starts[order], ends[order], periods[order]
    reach = np.maximum.accumulate(ends + periods * (len(values) + 1))
    longest = np.r_[True, reach[1:] > reach[:-1]][: len(ends)]
    starts, ends, periods = starts[longest], ends[longest], periods[longest]
    order = np.lexsort((periods, starts))
    return Runs(starts[order], ends[order], periods[order])


def _runs_in(words: Words) -> Runs:
    """All runs in the chunk's texts, at places in the chunk."""
    rows, half = rows_of(words), LEAST_WORDS // 2
    starts = np.arange(len(words.hashes))
    starts = starts[starts + half <= words.bounds[rows + 1]]
    starts = starts[repeats_in_row(ranged_hashes(words.hashes, starts, starts + half, WORD_BASE), rows[starts])[0]]
    place = np.flatnonzero(covered(starts, starts + half, len(words.hashes)))
    stretch = np.cumsum(np.r_[0, (place[1:] != place[:-1] + 1) | (rows[place[1:]] != rows[place[:-1]])][: len(place)])
    long = (np.bincount(stretch, minlength=1) >= LEAST_WORDS)[stretch]
    place, stretch = place[long], stretch[long]
    found = runs_of(words.hashes[place], stretch)
    return Runs(place[found.starts], place[found.ends - 1] + 1, found.periods)


RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _cut(words: Words) -> pa.Array:
    runs = _runs_in(words)
    ends = np.searchsorted(runs.starts, words.bounds).astype(np.int32)
    row = np.searchsorted(words.bounds, runs.starts, side="right") - 1
    listed = pa.StructArray.from_arrays([pa.array(x) for x in (runs.starts - words.bounds[row], runs.ends - runs.starts, runs.periods)], fields=list(RUN_TYPE))
    kept = joined_words(words, ~covered(runs.starts + runs.periods, runs.ends, len(words.hashes)))
    return pa.StructArray.from_arrays([pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(ends, listed), kept.cast(pa.binary())], ["n_words", "runs", "kept"])


def periodic_runs(text: Column | str) -> Column:
    """A struct of a text's ``n_words``, its ``runs`` and what is ``kept`` if each run is cut to one period.

    Words are runs of bytes other than ASCII white space, numbered from 0.  A run
    (``start``, ``length``, ``period``) is a longest stretch of at least 12 words and
    two periods, whose words equal those one period on; ``period`` is the smallest
    such number.  Runs are listed by start, then period, and may overlap.  ``kept``
    has the remaining words, joined by blanks, as UTF-8 bytes.  Null and empty texts
    have no words and no runs."""

    @F.arrow_udf("struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,kept:binary>")
    def found(texts: pa.Array) -> pa.Array:
        parts = [_cut(words) for words in chunks_of_words(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN_TYPE)), ("kept", pa.binary())]))

    return found(text)
