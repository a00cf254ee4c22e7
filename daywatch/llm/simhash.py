"""SimHashes of short texts, and the buckets in which near texts meet.

A bit of a SimHash is the sign of a sum over a text's features, each added or taken
away at random.  Near texts agree in most bits, but any block of many bits mostly
has a changed one.  Bits whose sums are far from zero are the last to change, so a
block here is only the number and the sign of its surest bit.  Buckets are named by
a few such blocks; plain bits tell which texts of a bucket are worth comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daywatch.llm.words import mix

#: Sums of a text; the last ones give plain bits, the others blocks of so many, of which each key has JOINED.
SUMS, PLAIN_BITS, BLOCK, JOINED = 1024, 64, 64, 3
BLOCK_KEYS = (SUMS - PLAIN_BITS) // BLOCK // JOINED
#: Texts meet only in a size class, which is this factor wide and lies differently for each key.
SIZE_FACTOR = 1.28
#: Different bits, of 64, up to which two texts are compared.  Few different texts have so few.
MOST_DIFFERENT = 20
#: Larger buckets are handed on whole; in others, members without a near one are left out first.
LARGE_BUCKET = 64


def _signs(size: int) -> np.ndarray:
    """A square matrix of signs with orthogonal rows."""
    signs = np.ones((1, 1), dtype=np.float32)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs


_SIGNS = _signs(32)


def simhashes(text: np.ndarray, feature: np.ndarray, weight: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(64 plain bits, BLOCK_KEYS names of a few blocks) of ``size`` texts; features are given as (text, hash, weight)."""
    slot = (feature >> np.uint64(64 - 10)).astype(np.int64)
    sums = np.bincount(text * SUMS + slot, np.where(feature & np.uint64(1), weight, -weight), minlength=size * SUMS).astype(np.float32)
    # All sums of signed features: they are rows of a matrix of signs, which is a product of two small ones.
    sums = (_SIGNS @ (sums.reshape(-1, 32) @ _SIGNS).reshape(size, 32, 32)).reshape(size, SUMS)
    blocks = np.ascontiguousarray(sums[:, :-PLAIN_BITS]).reshape(-1, BLOCK)
    sure = np.abs(blocks).argmax(axis=1)
    sure = (2 * sure + (blocks[np.arange(len(blocks)), sure] > 0)).reshape(size, BLOCK_KEYS, JOINED)
    plain = np.packbits(sums[:, -PLAIN_BITS:] > 0, axis=1).view(np.int64)[:, 0]
    return plain, (sure[:, :, 0] << 14) | (sure[:, :, 1] << 7) | sure[:, :, 2]


def bucket_names(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """32-bit names of the texts' buckets, made of their keys (one text a row) and size classes."""
    classes = np.log(np.maximum(sizes, 1))[:, None] / np.log(SIZE_FACTOR) + np.arange(keys.shape[1]) / keys.shape[1]
    return (mix(keys.astype(np.uint64) * np.uint64(256) + classes.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def different_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.bitwise_xor(a, b).view(np.uint64))


def _clumps(bucket: np.ndarray, ids: np.ndarray, check: np.ndarray) -> pa.RecordBatch:
    """The members of each bucket that share most bits with another one, in clumps that hang together; buckets stand together.

    A clump is named by its members, so that it has the same name in every bucket.  The
    first half of the name tells one member, which clumps of nearly the same members mostly share."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    large = np.repeat(sizes > LARGE_BUCKET, sizes)
    clump = np.where(large, np.repeat(starts, sizes), np.arange(len(bucket)))
    # Each member is compared with the next one, then the next but one, and so on.
    first, last, pairs = np.flatnonzero(~large), np.repeat(starts + sizes, sizes), [np.empty((2, 0), dtype=np.int64)]
    for step in range(1, LARGE_BUCKET):
        first = first[first + step < last[first]]
        if not len(first):
            break
        near = first[different_bits(check[first], check[first + step]) <= MOST_DIFFERENT]
        pairs.append(np.stack([near, near + step]))
    a, b = np.concatenate(pairs, axis=1)
    while (clump[a] != clump[b]).any():
        least = np.minimum(clump[a], clump[b])
        np.minimum.at(clump, a, least)
        np.minimum.at(clump, b, least)
    large[a] = large[b] = True
    some = np.flatnonzero(large)
    some = some[np.argsort(clump[some], kind="stable")]
    cuts = np.flatnonzero(np.r_[True, clump[some][1:] != clump[some][:-1]])[: len(some)]
    members = mix(ids[some].view(np.uint64))
    names = np.zeros(0, dtype=np.uint64)
    if len(some):
        names = np.minimum.reduceat(members, cuts) >> np.uint64(32) << np.uint64(32) | np.add.reduceat(members, cuts) >> np.uint64(32)
    names = np.repeat(names, np.diff(np.r_[cuts, len(some)])).view(np.int64)
    return pa.RecordBatch.from_pydict({"bucket": names, "id": ids[some], "bits": check[some]})


def _in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clumps of a partition whose rows are sorted by bucket; the last bucket of a batch waits for the next one."""
    waiting: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        rows = tuple(batch[name].to_numpy() for name in ("bucket", "id", "check"))
        if not len(rows[0]):
            continue
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        if cut or waiting and waiting[-1][0][-1] != rows[0][0]:
            waiting.append(tuple(x[:cut] for x in rows))
            yield _clumps(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
            waiting = []
        waiting.append(tuple(x[cut:] for x in rows))
    if waiting:
        yield _clumps(*(np.concatenate(x) for x in zip(*waiting, strict=True)))


def near_members(texts: DataFrame, keys: int) -> DataFrame:
    """(bucket, id, bits): texts to compare with the others of their bucket; ``texts`` has ``id`` (once each), ``bits`` and ``key0`` to ``key<keys - 1>``.

    Any two texts that share a key and most bits also share one of these buckets."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(keys):
                yield pa.RecordBatch.from_pydict({"bucket": batch[f"key{n}"].to_numpy().astype(np.int64) * keys + n, "id": batch["id"], "check": batch["bits"]})

    dealt = texts.mapInArrow(entries, "bucket long, id long, check long").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(_in_buckets, "bucket long, id long, bits long").distinct()
