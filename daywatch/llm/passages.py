"""Removal of long passages that repeat across documents, with suffix trees.

Only suffixes that share a long prefix can meet deep in a suffix tree, so suffixes
are dealt into groups by a prefix: the words up to the end of the smallest 16-word
hash within the passage length.  Its length varies from suffix to suffix, it
depends on the words alone, and neighbouring suffixes mostly share that hash, so
they travel as one stretch of text.  Groups that lie in one document are left out;
the others are packed into tasks of bounded memory.  A group too large for that is
dealt again by the longest prefix, all words of a passage, which leaves one row for
each passage and needs no tree.  There the tree is built level
by level: a node of depth 2n is a pair of nodes of depth n.  Two suffixes in one
node as deep as the passage length begin with the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywatch.llm.links import possible_matches
from daywatch.llm.words import WORD_BASE, Words, chunks_of_words, ranged_hashes
from daywatch.runtime import materialize

PREFIX_WORDS = 16
#: Words in the trees of one task.
TASK_WORDS = 1_000_000
#: Tasks hold at least so many groups on average, so that chance makes none much larger than others.
TASK_GROUPS = 8


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def _prefix_groups(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of suffixes with one group: (row, first suffix, last suffix, group)."""
    none = np.empty(0, dtype=np.int64)
    if len(words.hashes) < size:
        return none, none, none, none
    at = np.arange(len(words.hashes) - PREFIX_WORDS + 1)
    least = _least_of(ranged_hashes(words.hashes, at, at + PREFIX_WORDS, WORD_BASE), size - PREFIX_WORDS + 1)
    start = np.arange(len(least))
    row = np.searchsorted(words.bounds, start, side="right") - 1
    valid = start + size <= words.bounds[row + 1]
    start, row, least = start[valid], row[valid], least[valid]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (least[1:] != least[:-1])][: len(row)])
    return row[new], start[new], start[np.r_[new[1:] - 1, len(start) - 1][: len(new)]], least[new].view(np.int64)


def _groups_of(size: int):
    @F.arrow_udf("array<long>")
    def groups(texts: pa.Array) -> pa.Array:
        rows, found = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for words in chunks_of_words(texts):
            row, _, _, group = _prefix_groups(words, size)
            rows.append(row + words.first_row)
            found.append(group)
        ends = np.searchsorted(np.concatenate(rows), np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.concatenate(found)))

    return groups


def _stretches(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["prefixes"]
            for words in chunks_of_words(batch["text"]):
                row, first, last, group = _prefix_groups(words, size)
                sets = [np.asarray(wanted[i + words.first_row].values) for i in range(len(words.bounds) - 1)]
                edges = np.searchsorted(row, np.arange(len(words.bounds)))
                chosen = [np.isin(group[a:b], x) for a, b, x in zip(edges[:-1], edges[1:], sets, strict=True)]
                keep = np.flatnonzero(np.concatenate(chosen))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch["id"].to_numpy()[row[keep] + words.first_row],
                        "start": first[keep] - words.bounds[row[keep]],
                        "prefix": group[keep],
                        "words": pa.array([words.hashes[a : b + size].tobytes() for a, b in zip(first[keep], last[keep], strict=True)], pa.binary()),
                    }
                )

    return cut


def deep_nodes(words: np.ndarray, depth: int) -> np.ndarray:
    """For every suffix the number of its node at ``depth``; the last ``depth - 1`` have none."""
    node, length = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while length < depth:
        step = min(length, depth - length)
        pair = node[:-step] * (int(node.max()) + 1) + node[step:]
        node, length = np.unique(pair, return_inverse=True)[1].astype(np.int64), length + step
    return node


def _first_holders(size: int):
    """For every stretch, runs of its suffixes with the smallest document that holds their passage."""

    def build(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table["words"]]
        lengths = np.array([len(x) for x in parts])
        starts = np.cumsum(lengths) - lengths
        node = deep_nodes(np.concatenate(parts), size)
        # Suffixes that would run from one stretch into the next are none.
        counts = lengths - size + 1
        stretch = np.repeat(np.arange(len(parts)), counts)
        offset = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
        node, holder = node[starts[stretch] + offset], table["first"].to_numpy()[stretch]
        least = np.full(int(node.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, node, holder)
        least = least[node]
        new = np.flatnonzero(np.r_[True, (stretch[1:] != stretch[:-1]) | (least[1:] != least[:-1])])
        end = np.r_[new[1:] - 1, len(stretch) - 1]
        content = table["content"].to_numpy()[stretch[new]]
        return pa.table({"content": content, "from": offset[new], "to": offset[end] + size, "holder": least[new]})

    return build


def _whole_prefixes(size: int):
    """Every suffix of the stretches, with the hash of its first ``size`` words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, first, text in zip(batch["content"].to_pylist(), batch["first"].to_pylist(), batch["words"], strict=True):
                words = np.frombuffer(text.as_buffer(), dtype=np.uint64)
                at = np.arange(len(words) - size + 1)
                passage = ranged_hashes(words, at, at + size, WORD_BASE).view(np.int64)
                yield pa.RecordBatch.from_pydict({"content": np.full(len(at), content), "from": at, "first": np.full(len(at), first), "passage": passage})

    return cut


def _holders_in_large_groups(stretches: DataFrame, size: int) -> DataFrame:
    """What ``_first_holders`` tells, with no more than one passage at a time in memory."""
    suffixes = materialize(stretches.select("content", "first", "words").mapInArrow(_whole_prefixes(size), "content long, from long, first long, passage long"))
    least = suffixes.groupBy("passage").agg(F.min("first").alias("holder"))
    told = suffixes.join(least, "passage")
    # Neighbours with one holder are one run.
    run = F.col("from") - F.row_number().over(Window.partitionBy("content", "holder").orderBy("from"))
    runs = told.withColumn("run", run).groupBy("content", "holder", "run").agg(F.min("from").alias("from"), (F.max("from") + size).alias("to"))
    return runs.select("content", "from", "to", "holder")


def _without(size: int):
    """Texts without the words in ``runs``, or without any if they are a ``copy`` of at least ``size`` words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in chunks_of_words(batch["text"]):
                kept, gone = [], []
                for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                    stays = np.ones(b - a, dtype=bool)
                    if batch["copy"][i + words.first_row].as_py() and b - a >= size:
                        stays[:] = False
                    for run in batch["runs"][i + words.first_row].as_py() or ():
                        stays[run["from"] : run["to"]] = False
                    gone.append(int((~stays).sum()))
                    chosen = a + np.flatnonzero(stays)
                    # Copy the chosen words with one byte after each, which becomes a blank.
                    length = words.ends[chosen] - words.starts[chosen] + 1
                    source = np.arange(length.sum()) + np.repeat(words.starts[chosen] - np.cumsum(length) + length, length)
                    out = words.data[np.minimum(source, len(words.data) - 1)]
                    out[np.cumsum(length) - 1] = 32
                    kept.append(out[:-1].tobytes())
                ids = batch["id"].slice(words.first_row, len(kept))
                yield pa.RecordBatch.from_pydict({"id": ids, "n_words": np.diff(words.bounds), "n_removed": pa.array(gone, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return cut


def drop_repeated_passages(docs: DataFrame, *, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept) of every document.

    A word goes if it lies in a run of ``size`` words that also stands in a
    document with a smaller id.  Words are runs of bytes other than ASCII white
    space; the kept ones are joined by blanks, as UTF-8 bytes.  Null texts have no
    words.  ``id`` must be a whole number without repeats; ``size`` at least 16.

    Equal texts are compared once: of a text that an earlier document has too,
    every word goes if there are ``size`` of them."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = materialize(docs.select("id", F.md5(F.col("text").cast("binary")).alias("digest"), _groups_of(size)("text").alias("prefixes")))
    firsts = known.groupBy("digest").agg(F.min("id").alias("first"))
    copies = known.select("id", "digest").join(firsts, "digest").where("id != first").select("id")
    held = known.join(firsts, F.col("id") == F.col("first"), "left_semi").select("id", F.explode("prefixes").alias("prefix"))
    shared = held.groupBy("prefix").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("prefix")
    wanted = materialize(held.join(shared, "prefix").groupBy("id").agg(F.collect_set("prefix").alias("prefixes")))
    stretches = materialize(possible_matches(docs, "id", wanted).join(wanted, "id").select("id", "text", "prefixes").mapInArrow(_stretches(size), "id long, start long, prefix long, words binary").withColumn("content", F.xxhash64("prefix", "words")))
    # A stretch that many documents have is one in the trees.
    distinct = materialize(stretches.groupBy("prefix", "content").agg(F.min("id").alias("first"), F.first("words").alias("words")))
    sizes = distinct.groupBy("prefix").agg(F.sum(F.length("words") / 8).alias("n"))
    large = materialize(sizes.where(F.col("n") > TASK_WORDS / TASK_GROUPS).select("prefix"))
    small = distinct.join(F.broadcast(large), "prefix", "left_anti")
    total = small.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    tasks = small.groupBy(F.pmod("prefix", F.lit(int(total // TASK_WORDS) + 1)).alias("task"))
    holders = tasks.applyInArrow(_first_holders(size), "content long, from long, to long, holder long")
    holders = holders.union(_holders_in_large_groups(distinct.join(F.broadcast(large), "prefix", "left_semi"), size))
    found = stretches.select("id", "start", "content").join(holders, "content").where(F.col("holder") < F.col("id"))
    runs = found.groupBy("id").agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("runs"))
    told = docs.join(runs, "id", "left").join(copies.withColumn("copy", F.lit(True)), "id", "left")
    return told.select("id", "text", "runs", "copy").mapInArrow(_without(size), "id long, n_words long, n_removed long, kept binary").withColumnRenamed("id", id_col)
