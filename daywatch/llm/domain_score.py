"""Scores documents by how much better a model of a target domain predicts them than one of the whole corpus.

Both models tell the chance of each symbol after the one before it, from counts of
pairs.  They share one vocabulary: the frequent words, and pairs of bytes that spell
all other words, so that no text has unknown parts.  Counts of pairs are smoothed by
the chances of single symbols.  Those of the corpus are scaled to the size of the
target, which makes the models match.  The score is the difference of their mean
losses for a symbol (cross-entropy difference).

The vocabulary is small by construction.  The pairs grow with the corpus and stay a
distributed table; only the most frequent ones are sent to every task, and these are
few by construction too.

A document is scored by what all others have: its own pairs are taken off the counts.
So a pair that the corpus has once helps no document, and need not be kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.llm.columns import unused_name
from daywatch.llm.words import CHUNK_BYTES, chunks_of_words, rows_of, split_scripts
from daywatch.runtime import stored

#: Capitals become small letters and punctuation blanks; digits and bytes of other letters stay.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32
PLAIN[ord("A") : ord("Z") + 1] += 32

#: Symbol 0 stands between texts.  Words that make up more than one in ``SPELLED`` of all follow, which are fewer than that, then pairs of bytes.
SPELLED = 1 << 16
SYMBOL_BITS = 17
SYMBOLS = 1 << SYMBOL_BITS
#: A count of a single symbol has this added to it, where pairs have the symbol before.
SINGLE = 1 << (2 * SYMBOL_BITS)
#: Pairs that make up more than one in so many of all are sent to every task.
FREQUENT = 1 << 18
#: Different keys that a task holds to sum their counts before they are shuffled.
HELD_KEYS = 1 << 20


class DomainModel(NamedTuple):
    """Counts of a corpus, and among them those of the target."""

    #: Hashes of the frequent words, in order.
    words: np.ndarray
    #: How often each symbol occurs in the target, and in the corpus scaled to the target's size.
    target: np.ndarray
    background: np.ndarray
    #: What corpus counts are multiplied by.
    scale: float
    #: Frequent pairs in order, with their counts in the target and in the corpus.
    pairs: np.ndarray
    pair_counts: np.ndarray
    #: The other pairs that the corpus has twice or more: ``pair``, ``target``, ``every``; tasks go without.
    rare: DataFrame | None
    #: Which ids are the target's: ``slot``, and a bit in ``bits`` for each of 64 neighbouring ids; tasks go without.
    members: DataFrame | None
    #: Weight of single symbols against pairs.
    prior: float

    def chances(self) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each single symbol in the target and in the corpus, times the prior weight."""
        size = max(int((self.background > 0).sum()), 1)
        return tuple(self.prior * (side + 1) / (side.sum() + size) for side in (self.target, self.background))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[new], np.add.reduceat(counts[order], new) if len(new) else counts


def _occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and how often each is there."""
    keys = np.sort(keys)
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[new], np.diff(np.r_[new, len(keys)])


def _tallies(parts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, counts) of all parts, summed over as many as fit."""
    held = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
    for part in parts:
        held.append(_occurrences(part))
        if sum(len(keys) for keys, _ in held) > HELD_KEYS:
            held = [_summed(*map(np.concatenate, zip(*held, strict=True)))]
            if len(held[0][0]) > HELD_KEYS // 2:
                yield held.pop()
    if held:
        yield _summed(*map(np.concatenate, zip(*held, strict=True)))


def _words(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES):
    return map(split_scripts, chunks_of_words(texts, chunk_bytes, PLAIN))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, counts in _tallies(words.hashes.view(np.int64) for batch in batches for words in _words(batch["text"])):
        yield pa.RecordBatch.from_pydict({"word": keys, "n": counts})


def _pairs(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, pair) of all neighbouring symbols.  Each text with words is a ring that symbol 0 closes, so every symbol is first and second in one pair."""
    for words in _words(texts):
        if not len(words.starts):
            continue
        at = np.searchsorted(vocabulary, words.hashes)
        known = np.r_[vocabulary, np.uint64(0)][at] == words.hashes
        known &= at < len(vocabulary)
        pieces = np.where(known, 1, (words.ends - words.starts + 1) // 2)
        word = np.repeat(np.arange(len(pieces)), pieces)
        byte = words.starts[word] + 2 * (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        after = np.where(byte + 1 < words.ends[word], words.data[np.minimum(byte + 1, len(words.data) - 1)], 0)
        symbol = np.where(known[word], at[word] + 1, SPELLED + words.data[byte].astype(np.int64) * 256 + after)
        row = rows_of(words)[word]
        heads = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        symbol, row = np.insert(symbol, heads, 0), np.insert(row, heads, row[heads])
        following = np.r_[symbol[1:], 0]
        yield row + words.first_row, (symbol << SYMBOL_BITS) | following


def _pair_counts(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = np.zeros((2, SYMBOLS), dtype=np.int64)

        def parts() -> Iterator[np.ndarray]:
            for batch in batches:
                chosen = batch["chosen"].to_numpy(zero_copy_only=False).astype(np.int64)
                for row, pair in _pairs(batch["text"], vocabulary):
                    side = chosen[row]
                    single.ravel()[:] += np.bincount(side * SYMBOLS + (pair & (SYMBOLS - 1)), minlength=2 * SYMBOLS)
                    yield pair * 2 + side

        for keys, counts in _tallies(parts()):
            yield pa.RecordBatch.from_pydict({"pair": keys >> 1, "every": counts, "target": counts * (keys & 1)})
        seen = np.flatnonzero(single.any(axis=0))
        yield pa.RecordBatch.from_pydict({"pair": SINGLE + seen, "every": single[:, seen].sum(axis=0), "target": single[1, seen]})

    return count


def _slot(id_col: str) -> tuple[Column, Column]:
    """The slot of an id, and its bit there.  Ids without large gaps take little room this way."""
    id_ = F.col(id_col).cast("long")
    return F.shiftright(id_, 6), F.call_function("shiftleft", F.lit(1).cast("long"), id_.bitwiseAND(63).cast("int"))


def fit_domain(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", prior: float = 100.0) -> DomainModel:
    """Count all documents, and among them those of the target, whose ids are in the column ``id_col`` of ``target``.

    Null texts count as empty; repeated and unknown ids in ``target`` do no harm.  A
    symbol that was seen ``prior`` times is predicted half by what follows it and half
    by how frequent single symbols are."""
    slot, bit = _slot(id_col)
    members = stored(target.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    words = stored(rows.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent = words.where(F.col("n") > total / SPELLED).select("word").toArrow()
    vocabulary = np.sort(frequent["word"].to_numpy().view(np.uint64))

    slot, bit = _slot("id")
    rows = rows.join(members, slot == F.col("slot"), "left").select("text", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False)).alias("chosen"))
    counted = rows.mapInArrow(_pair_counts(vocabulary), "pair long, every long, target long")
    counted = stored(counted.groupBy("pair").agg(F.sum("every").alias("every"), F.sum("target").alias("target")).where(F.col("every") > F.when(F.col("pair") < SINGLE, 1).otherwise(0)))
    single = counted.where(F.col("pair") >= SINGLE).toArrow()
    sides = np.zeros((2, SYMBOLS))
    for side, name in zip(sides, ("target", "every"), strict=True):
        side[single["pair"].to_numpy() - SINGLE] = single[name].to_numpy()
    target, every = sides
    scale = target.sum() / max(every.sum(), 1)

    least = every.sum() / FREQUENT
    pairs = counted.where(F.col("pair") < SINGLE)
    top = pairs.where(F.col("every") > least).orderBy("pair").toArrow()
    counts = np.stack([top["target"].to_numpy(), top["every"].to_numpy()])
    return DomainModel(vocabulary, target, every * scale, scale, top["pair"].to_numpy(), counts, pairs.where(F.col("every") <= least), members, prior)


def _gain(log2: Callable, n, count, chance):
    """Bits saved on ``n`` symbols by a pair that other documents have ``count`` times."""
    return n * log2(1 + count / chance)


def _found(model: DomainModel, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each pair among the frequent ones, and whether it is one."""
    at = np.searchsorted(model.pairs, pair)
    return at, np.r_[model.pairs, -1][at] == pair


def _document_pairs(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, pair, count) of the different pairs of each text, in order."""
    for row, pair in _pairs(texts, vocabulary):
        first = row[0]
        keys, n = _occurrences(((row - first) << (2 * SYMBOL_BITS)) | pair)
        yield (keys >> (2 * SYMBOL_BITS)) + first, keys & (SINGLE - 1), n


def _rare_pairs(model: DomainModel):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, pair, n in _document_pairs(batch["text"], model.words):
                rare = np.flatnonzero(~_found(model, pair)[1])
                yield pa.RecordBatch.from_pydict({"id": batch["id"].take(pa.array(row[rare])), "pair": pair[rare], "own": n[rare]})

    return cut


def _known_losses(model: DomainModel):
    """Bits of each text as if no other document had its rare pairs, and its number of symbols.

    ``inside`` and ``outside`` are those of the target's model if the text is part of the target or not."""

    @F.arrow_udf("struct<background double, inside double, outside double, n long>")
    def losses(texts: pa.Array) -> pa.Array:
        bits, size = np.zeros((3, len(texts))), np.zeros(len(texts))
        in_target, in_corpus = model.chances()
        for row, pair, n in _document_pairs(texts, model.words):
            before, after = pair >> SYMBOL_BITS, pair & (SYMBOLS - 1)
            new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (before[1:] != before[:-1])])
            own = np.repeat(np.add.reduceat(n, new), np.diff(np.r_[new, len(n)]))
            at, known = _found(model, pair)
            target, every = model.pair_counts[:, at[known]]
            sides = (model.background, every * model.scale, in_corpus, model.scale), (model.target, target, in_target, 1), (model.target, target, in_target, 0)
            for told, (whole, count, chance, share) in zip(bits, sides, strict=True):
                # What a text outside the target would have taken off may be more than there is.
                lost = n * (np.log2(np.maximum(whole[before] - own * share, 0) + model.prior) - np.log2(chance[after]))
                lost[known] -= _gain(np.log2, n[known], np.maximum(count - n[known] * share, 0), chance[after[known]])
                told += np.bincount(row, lost, minlength=len(texts))
            size += np.bincount(row, n, minlength=len(texts))
        return pa.StructArray.from_arrays([*map(pa.array, bits), pa.array(size.astype(np.int64))], ["background", "inside", "outside", "n"])

    return losses


def score_domain(docs: DataFrame, model: DomainModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``target_loss``, ``background_loss`` (mean bits of a symbol) and ``score``, their difference: the higher, the closer to the target.

    ``docs`` are documents that the model was fitted on.  Columns of the added names
    are replaced.  Texts without words get 0 in all three.  ``id`` must be a whole
    number without repeats.  Whether a document is part of the target is looked up
    once its losses are known, so texts are not shuffled for it."""
    sent = model._replace(rare=None, members=None)
    chances = model.chances()
    seen = np.flatnonzero(model.background > 0)
    single = docs.sparkSession.createDataFrame(pa.table({"after": seen, "in_target": chances[0][seen], "in_corpus": chances[1][seen]}))
    known = model.rare.withColumn("after", F.col("pair").bitwiseAND(SYMBOLS - 1)).join(F.broadcast(single), "after")

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    met = rows.mapInArrow(_rare_pairs(sent), "id long, pair long, own long").join(known, "pair")
    own = F.col("own")
    saved = {
        "background": _gain(F.log2, own, (F.col("every") - own) * model.scale, F.col("in_corpus")),
        "inside": _gain(F.log2, own, F.greatest(F.col("target") - own, F.lit(0)), F.col("in_target")),
        "outside": _gain(F.log2, own, F.col("target"), F.col("in_target")),
    }
    key, place, bits, gain, losses = (unused_name(docs, name) for name in ("_id", "_slot", "_bits", "_gain", "_losses"))
    gains = met.groupBy(F.col("id").alias(key)).agg(F.struct(*(F.sum(of).alias(side) for side, of in saved.items())).alias(gain))

    told = docs.withColumn(losses, _known_losses(sent)(F.col(text_col)))
    slot, bit = _slot(id_col)
    told = told.join(gains, F.col(id_col).cast("long") == F.col(key), "left").join(model.members.toDF(place, bits), slot == F.col(place), "left")
    background, inside, outside = ((F.col(f"{losses}.{side}") - F.coalesce(f"{gain}.{side}", F.lit(0.0))) / F.greatest(F.col(f"{losses}.n"), F.lit(1)) for side in saved)
    target = F.when(F.col(bits).bitwiseAND(bit) != 0, inside).otherwise(outside)
    return told.withColumns({"target_loss": target, "background_loss": background, "score": background - target}).drop(key, place, bits, gain, losses)
