"""Words of whole Arrow string columns as NumPy arrays, without Python strings.

A word is a run of bytes other than the space and the ASCII controls 9 to 13.
Its 64-bit hash is a polynomial over its bytes (modulo 2**64, with an odd base,
so that prefix sums can be shifted back), mixed at the end.  Equal words have
equal hashes everywhere; different words share one with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; the work arrays take about 50 times this.
#: Of a longer text, arrays of a few times its size are kept, mostly its words' places.
CHUNK_BYTES = (1 << 19) - 1
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """Words of the rows of one chunk, in order."""

    first_row: int
    #: ``bounds[i]:bounds[i + 1]`` are the words of the chunk's row ``i``.
    bounds: np.ndarray
    #: Byte positions in ``data`` where each word starts and ends.
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    #: Byte position where each row ends.
    row_ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: The longest powers so far of each base.
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of ``base`` and of its inverse."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) < size:
        steps = np.full(1 << max(12, (size - 1).bit_length()), base, dtype=np.uint64)
        steps[0] = 1
        up = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(base, -1, 1 << 64)
        known = _POWERS[base] = up, np.cumprod(steps, dtype=np.uint64)
    return known


def _ranged_hashes_by_block(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int, block: int) -> np.ndarray:
    """``ranged_hashes`` with prefix sums of one block of values at a time; only those at range borders are kept."""
    up, down = _powers(base, block + 1)
    places = np.concatenate([starts, ends])
    order = np.argsort(places, kind="stable")
    places, sums = places[order], np.zeros(len(places), dtype=np.uint64)
    done, scale, total = 0, 1, 0
    shifts = []
    for low in range(0, len(values), block):
        part = values[low : low + block].astype(np.uint64) + np.uint64(1)
        inner = np.cumsum(part * up[: len(part)], dtype=np.uint64) * np.uint64(scale) + np.uint64(total)
        upto = int(np.searchsorted(places, low + len(part), side="right"))
        at = places[done:upto] - low
        sums[done:upto] = np.where(at > 0, inner[at - 1], np.uint64(total))
        done, total = upto, int(inner[-1])
        shifts.append(pow(scale, -1, 1 << 64))
        scale = scale * pow(base, block, 1 << 64) % (1 << 64)
    shifts.append(pow(scale, -1, 1 << 64))
    told = np.empty(len(places), dtype=np.uint64)
    told[order] = sums
    back = np.array(shifts, dtype=np.uint64)[starts // block] * down[starts % block]
    return mix((told[len(starts) :] - told[: len(starts)]) * back)


def ranged_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int, block: int = CHUNK_BYTES) -> np.ndarray:
    """Hash of ``values[start:end]`` for each given range; equal contents hash equally.

    Besides the ranges, memory for ``block`` values is taken at most."""
    if len(values) > block:
        return _ranged_hashes_by_block(values, starts, ends, base, block)
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def row_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets from 0, bytes) of runs of rows of at most ``chunk_bytes``, or of one longer row."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        yield row, offsets[row : stop + 1] - offsets[row], data[offsets[row] : offsets[stop]]
        row = stop


def chunks_of_words(column: pa.Array, chunk_bytes: int = CHUNK_BYTES, table: np.ndarray | None = None) -> Iterator[Words]:
    """The words of all rows; null rows have none.  ``table`` replaces each byte first."""
    for row, offsets, data in row_chunks(column, chunk_bytes):
        data = data if table is None else table[data]
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
        edge = np.diff(inside)
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # A word may run over the end of a row into the next one: cut it there.
        cuts = offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        bounds = np.searchsorted(starts, offsets)
        yield Words(row, bounds, starts, ends, ranged_hashes(data, starts, ends, BYTE_BASE), data, offsets[1:])


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start word, hash) of every run of ``size`` words within one row of the chunk."""
    counts = np.diff(words.bounds)
    room = np.repeat(words.bounds[1:], counts) - np.arange(len(words.hashes))
    starts = np.flatnonzero(room >= size)
    return starts, ranged_hashes(words.hashes, starts, starts + size, WORD_BASE)


def rows_of(words: Words) -> np.ndarray:
    """The row of each word, counted from the chunk's first."""
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def repeats_in_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash whether its row has it at least twice, and whether it is not the row's first of its kind."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(BYTE_BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice, again = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:]] = twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def joined_words(words: Words, stays: np.ndarray) -> pa.Array:
    """For each row the words that stay, joined by blanks, as bytes."""
    chosen = np.flatnonzero(stays)
    rows = np.searchsorted(chosen, words.bounds)
    length = words.ends[chosen] - words.starts[chosen] + 1
    last = rows[1:][rows[1:] > rows[:-1]] - 1
    length[last] -= 1
    stops = np.cumsum(length)
    out = words.data[np.minimum(np.arange(length.sum()) + np.repeat(words.starts[chosen] - stops + length, length), len(words.data) - 1)]
    gaps = np.ones(len(chosen), dtype=bool)
    gaps[last] = False
    out[stops[gaps] - 1] = 32
    offsets = np.r_[0, stops][rows].astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def split_scripts(words: Words) -> Words:
    """The same words, but each character of three bytes or more is one: many of their scripts have no blanks."""
    wide = np.flatnonzero(words.data >= 0xE0)
    if not len(wide) or not len(words.starts):
        return words
    cuts = np.unique(np.concatenate([wide, wide + 3 + (words.data[wide] >= 0xF0)]))
    # Only cuts within a word part it.
    word = np.searchsorted(words.starts, cuts, side="right") - 1
    cuts = cuts[(word >= 0) & (cuts > words.starts[word]) & (cuts < words.ends[word])]
    starts, ends = np.sort(np.concatenate([words.starts, cuts])), np.sort(np.concatenate([words.ends, cuts]))
    bounds = np.searchsorted(starts, np.r_[0, words.row_ends])
    return words._replace(bounds=bounds, starts=starts, ends=ends, hashes=ranged_hashes(words.data, starts, ends, BYTE_BASE))
