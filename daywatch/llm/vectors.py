"""Exact search for the largest inner products, with a KD-tree per shard.

Vectors are dealt into shards of bounded size.  Each shard becomes one tree:
median splits on the widest component, and the tight bounding box of every node.
Queries are searched in blocks.  A box bounds the inner product of a query with
everything in it, so nodes are opened best first, and a node whose bound is below
a query's kth best score is skipped.  Each block first searches one shard; the kth
scores found there are passed on to the search of all others.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywatch.runtime import materialize

SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 8_192, 512, 512
NO_SCORE, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _small(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the narrowest type."""
    most = int(np.abs(values).max(initial=0))
    return values.astype(next(t for t in (np.int16, np.int32, np.int64) if most <= np.iinfo(t).max))


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **{name: _small(values) for name, values in arrays.items()})
    return out.getvalue()


def _unpack(packed: pa.BinaryScalar) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(packed.as_py())) as arrays:
        return {name: arrays[name].astype(np.int64) for name in arrays}


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(1, sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def build_tree(ids: np.ndarray, points: np.ndarray) -> dict[str, np.ndarray]:
    """Nodes as (start, end, first child or -1) over reordered rows; children lie side by side."""
    order, nodes, at = np.argsort(ids, kind="stable"), [[0, len(ids), -1]], 0
    while at < len(nodes):
        start, end, _ = nodes[at]
        if end - start > LEAF_ROWS:
            own = order[start:end]
            widest = np.ptp(points[own], axis=0).argmax()
            middle = (end - start) // 2
            order[start:end] = own[np.argpartition(points[own, widest], middle)]
            nodes[at][2] = len(nodes)
            nodes += [[start, start + middle, -1], [start + middle, end, -1]]
        at += 1
    low = np.array([points[order[a:b]].min(axis=0) for a, b, _ in nodes])
    high = np.array([points[order[a:b]].max(axis=0) for a, b, _ in nodes])
    return {"nodes": np.array(nodes), "low": low, "high": high, "ids": ids[order], "points": points[order]}


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every sum stays below 2**53, else in integers."""
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1] < 2.0**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _keep_best(k: int, *found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query, score, id) of each query: high scores first, then small ids."""
    query, score, ids = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    first = np.searchsorted(query, query)
    top = np.arange(len(query)) - first < k
    return query[top], score[top], ids[top]


def search_tree(tree: dict[str, np.ndarray], ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, score, id) of up to k best points for each query, leaving out the query itself.

    ``least`` are scores that k other points are already known to reach."""
    width = max(queries.shape[1], tree["points"].shape[1])

    def wide(x: np.ndarray) -> np.ndarray:
        return np.pad(x, ((0, 0), (0, width - x.shape[1])))

    queries, low, high, points = wide(queries), wide(tree["low"]), wide(tree["high"]), wide(tree["points"])
    # The largest product with a box takes its upper side where the query is positive, else its lower one.
    bounds = _products(np.maximum(queries, 0), high) + _products(np.minimum(queries, 0), low)
    kth, kth_id = least.copy(), np.full(len(ids), NO_ID)
    empty = np.empty(0, dtype=np.int64)
    best = (empty, empty, empty)
    heap = [(-int(bounds[:, 0].max(initial=0)), 0)]
    while heap:
        _, node = heapq.heappop(heap)
        open_for = np.flatnonzero(bounds[:, node] >= kth)
        start, end, child = tree["nodes"][node]
        if not len(open_for):
            continue
        if child >= 0:
            for x in (child, child + 1):
                heapq.heappush(heap, (-int(bounds[open_for, x].max()), int(x)))
            continue
        scores, near = _products(queries[open_for], points[start:end]), tree["ids"][start:end]
        limit = kth[open_for, None]
        better = (scores > limit) | ((scores == limit) & (near < kth_id[open_for, None]))
        better &= near != ids[open_for, None]
        row, column = np.nonzero(better)
        best = _keep_best(k, best, (open_for[row], scores[row, column], near[column]))
        ends = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
        last = np.searchsorted(best[0], ends, side="right") - 1
        kth[ends], kth_id[ends] = best[1][last], best[2][last]
    return best


def _packed(vectors: DataFrame, key: str, make: Callable, kind: str) -> DataFrame:
    """One row per value of ``key``, each of which has a bounded number of vectors."""

    def pack(table: pa.Table) -> pa.Table:
        ids, points = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks())
        return pa.table({key: table[key][:1], kind: pa.array([_pack(**make(ids, points))], pa.binary())})

    return vectors.select(key, "id", "vector").groupBy(key).applyInArrow(pack, f"{key} long, {kind} binary")


def _sorted_block(ids: np.ndarray, points: np.ndarray) -> dict[str, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    return {"ids": ids[order], "points": points[order]}


def _search(pairs: DataFrame, k: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, packed, least in zip(batch["tree"], batch["queries"], batch["least"], strict=True):
                block = _unpack(packed)
                kth = np.full(len(block["ids"]), NO_SCORE)
                for known in least.as_py() or ():
                    kth[block["ids"] == known["query_id"]] = known["score"]
                row, score, ids = search_tree(_unpack(tree), block["ids"], block["points"], kth, k)
                yield pa.RecordBatch.from_pydict({"query_id": block["ids"][row], "vec_id": ids, "score": score})

    return pairs.select("tree", "queries", "least").mapInArrow(found, "query_id long, vec_id long, score long")


def whole_vectors(vectors: DataFrame, scale: int, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector``: every component x as floor(scale * x), without vectors that are null or hold null, NaN or infinite components."""
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(id_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))


def top_products(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` points (all, if fewer) of the largest inner product, ties going to the smaller id.

    Both inputs have ``id`` and ``vector`` (whole numbers; shorter vectors count
    as ending in zeros).  A point with the query's own id takes no part.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; without points or
    queries, no rows."""

    def dealt(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("long")

    shards = -(-points.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_ROWS) or 1
    trees = materialize(_packed(points.withColumn("shard", dealt("id", shards)), "shard", build_tree, "tree"))
    asked = materialize(_packed(queries.withColumn("block", dealt("id", blocks)), "block", _sorted_block, "queries"))
    # Every shard meets every block.  A block is sent to each of them, which is far more than the blocks' own size and must not be broadcast.
    trees, home = trees.hint("merge"), F.col("block") % shards
    known = "array<struct<query_id:long,score:long>>"
    first = materialize(_search(asked.withColumns({"shard": home, "least": F.lit(None).cast(known)}).join(trees, "shard"), k))
    kth = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") == k)
    least = kth.groupBy(dealt("query_id", blocks).alias("block")).agg(F.collect_list(F.struct("query_id", "score")).alias("least"))
    others = asked.join(least, "block", "left").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))).where(F.col("shard") != home)
    found = first.unionByName(_search(others.join(trees, "shard"), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
