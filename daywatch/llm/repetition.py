"""Rules for texts that repeat themselves, by how many of their characters stand in repeated n-grams and lines.

Every run of n words has a rolling hash, for several n.  A longer run can only be
repeated where a shorter one is, so each length looks just at what the one before
left over.  All texts of a batch are measured side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.llm.columns import unused_name
from daywatch.llm.words import BYTE_BASE, WORD_BASE, Words, chunks_of_words, covered, ranged_hashes, repeats_in_row, rows_of

SYMBOLS = b"#*$%&|<>"


class Limits(NamedTuple):
    """What a text may have at most; it also needs ``least_words``."""

    least_words: int = 50
    #: Share of words in runs of three that the text has at least twice, the first of each included.
    repeated_words: float = 0.5
    #: Share of characters in repeats of an earlier run of so many words.
    in_runs: tuple[tuple[int, float], ...] = tuple((size, 0.2) for size in range(5, 11))
    #: Share of characters in repeats of an earlier line.
    in_lines: float = 0.3


def _characters(words: Words) -> np.ndarray:
    """Number of characters in each word: bytes that do not continue one."""
    begun = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int32)]
    return (begun[words.ends] - begun[words.starts]).astype(np.int64)


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][bounds])


def _repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with a word that stand further up in their text too: (row, and its first and last word), and the number of rows."""
    feeds = np.flatnonzero(words.data == 10)
    row_starts = np.r_[0, words.row_ends[:-1]]
    starts, ends = np.sort(np.concatenate([row_starts, feeds + 1])), np.sort(np.concatenate([feeds, words.row_ends]))
    row = np.repeat(np.arange(len(row_starts)), np.searchsorted(feeds, words.row_ends) - np.searchsorted(feeds, row_starts) + 1)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    some = np.flatnonzero(last > first)
    again = repeats_in_row(ranged_hashes(words.data, starts[some], ends[some], BYTE_BASE), row[some])[1]
    some = some[again]
    return row[some], first[some], last[some]


def measure(words: Words, sizes: tuple[int, ...]) -> dict[str, np.ndarray]:
    """One value per row of the chunk for each column of ``repetition``."""
    n, rows, characters = len(words.hashes), rows_of(words), _characters(words)
    of_row = np.r_[0, np.cumsum(characters)]
    line_rows, first, last = _repeated_lines(words)
    symbols = np.isin(words.data, np.frombuffer(SYMBOLS, dtype=np.uint8))
    told = {
        "n_words": np.diff(words.bounds),
        "word_chars": _per_row(characters, words.bounds),
        "n_symbols": _per_row(symbols, np.r_[0, words.row_ends]),
        "n_dup_lines": np.bincount(line_rows, minlength=len(words.bounds) - 1),
        "line_chars": np.bincount(line_rows, of_row[last] - of_row[first], minlength=len(words.bounds) - 1).astype(np.int64),
    }
    left, run_chars = np.arange(n), []
    for size in (3, *sizes):
        left = left[left + size <= words.bounds[rows[left] + 1]]
        twice, again = repeats_in_row(ranged_hashes(words.hashes, left, left + size, WORD_BASE), rows[left])
        left, repeats = left[twice], left[again]
        if size == 3:
            told["n_repeat_words"] = _per_row(covered(left, left + size, n), words.bounds)
        else:
            run_chars.append(_per_row(characters * covered(repeats, repeats + size, n), words.bounds))
    return told | {"run_chars": np.stack(run_chars, axis=1) if run_chars else np.empty((len(words.bounds) - 1, 0), dtype=np.int64)}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars")


def repetition(text: Column | str, sizes: tuple[int, ...]) -> Column:
    """Counts of a text: ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` and ``line_chars`` (repeats of earlier lines, their characters), ``n_repeat_words`` (words in runs
    of three that stand there twice) and ``run_chars`` (for each of ``sizes``, which must rise from 4, characters in
    repeats of earlier runs of so many words).

    Words are runs of bytes other than ASCII white space.  Null and empty texts have 0 of everything."""

    @F.arrow_udf(f"struct<{','.join(f'{x}:long' for x in COUNTS)},run_chars:array<long>>")
    def counts(texts: pa.Array) -> pa.Array:
        parts = [measure(words, sizes) for words in chunks_of_words(texts)]
        columns = [pa.array(np.concatenate([np.empty(0, dtype=np.int64), *(x[name] for x in parts)])) for name in COUNTS]
        runs = np.concatenate([np.empty((0, len(sizes)), dtype=np.int64), *(x["run_chars"] for x in parts)])
        lists = pa.ListArray.from_arrays(np.arange(len(runs) + 1, dtype=np.int32) * len(sizes), pa.array(runs.ravel()))
        return pa.StructArray.from_arrays([*columns, lists], [*COUNTS, "run_chars"])

    return counts(text)


def judge_repetition(docs: DataFrame, *, limits: Limits = Limits(), text_col: str = "text") -> DataFrame:
    """Add the counts of ``repetition``, ``base_failed`` and ``kept``; columns of these names are replaced.

    ``base_failed``: fewer words than ``least_words``, or more in repeated runs of
    three than allowed; so null and empty texts fail.  ``kept``: no limit is broken."""
    sizes, shares = zip(*limits.in_runs, strict=True) if limits.in_runs else ((), ())
    passing = unused_name(docs, "_told")
    told = docs.withColumn(passing, repetition(text_col, sizes))
    counted = {name: F.col(f"{passing}.{name}") for name in (*COUNTS, "run_chars")}
    failed = (counted["n_words"] < limits.least_words) | (counted["n_repeat_words"] > limits.repeated_words * counted["n_words"])
    within = counted["line_chars"] <= limits.in_lines * counted["word_chars"]
    for at, share in enumerate(shares):
        within &= counted["run_chars"][at] <= share * counted["word_chars"]
    return told.withColumns(counted | {"base_failed": failed, "kept": ~failed & within}).drop(passing)
