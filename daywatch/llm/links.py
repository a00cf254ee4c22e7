"""Connected groups from links between pairs, and bounded tasks for comparing a bucket's members."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywatch.runtime import materialize


#: Ids are told apart only by one of so many slots when rows are filtered before a join.
SLOTS = 1 << 20


def possible_matches(rows: DataFrame, id_col: str, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose id may be in the column ``id`` of ``wanted``, or surely is not (``how="left_anti"``).

    This spares most other rows a shuffle when few are wanted.  What is sent to every
    task are at most ``SLOTS`` numbers, however many ids are wanted; a join on the
    ids themselves must follow."""
    slots = wanted.select(F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(SLOTS)).alias("_slot")).distinct()
    return rows.join(F.broadcast(slots), F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(SLOTS)) == slots["_slot"], how)


#: Links handled by one task.
TASK_LINKS = 500_000


def _fingerprint(links: DataFrame) -> tuple[int, int | None]:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (columns ``a`` and ``b``), the group being its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones, on its
    smallest neighbour.  Links become stars around the smallest nodes in a number
    of rounds that grows with the logarithm of a group's size.  Only the smallest
    neighbour is gathered per node, so a node may have any number of links."""
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before, (size, _) = None, _fingerprint(links)
    while True:
        # Few links fit one task, which then needs no shuffle.
        links = links.coalesce(1 + size // TASK_LINKS)
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.where("a > m").select("a", F.col("m").alias("b"))
        )
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        links = materialize(small.where("a > b").distinct())
        after = _fingerprint(links)
        if after == before:
            break
        before, size = after, after[0]
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return nodes.union(links.select("b", "b").distinct())


def shared_buckets(entries: DataFrame) -> DataFrame:
    """(bucket, id) of the buckets that several ids share; of buckets with the same ids, one is kept.

    ``entries`` has ``bucket`` and ``id``, each pair once."""
    shared = entries.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1").drop("n")
    shared = materialize(shared)
    same = [F.count("*"), F.bit_xor(F.xxhash64("id")), F.bit_xor(F.xxhash64("id", F.lit(1)))]
    sizes = shared.groupBy("bucket").agg(F.struct(*same).alias("members"))
    return shared.join(sizes.groupBy("members").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket")


def in_blocks(members: DataFrame, weight: str, most: int) -> DataFrame:
    """Deal each bucket's members into tasks of about ``most`` in total weight.

    Adds ``part`` (the task within the bucket) and ``whole``.  A small bucket is one
    task, and ``whole``.  A larger one is cut into blocks, with one task for every
    two of them, so that any two members meet in some task."""
    total = members.groupBy("bucket").agg(F.ceil(2 * F.sum(weight) / most).cast("int").alias("blocks"))
    dealt = members.join(total, "bucket").withColumn("whole", F.col("blocks") <= 2).withColumn("blocks", F.when(F.col("whole"), 1).otherwise(F.col("blocks")))
    dealt = dealt.withColumn("side", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pair = F.struct(F.least("side", "other"), F.greatest("side", "other"))
    return dealt.withColumn("other", other).withColumn("part", F.xxhash64(pair)).drop("other", "blocks", "side")


def in_calls(members: DataFrame, weight: str, most: int) -> DataFrame:
    """Members dealt by ``in_blocks``, with the ``call`` that compares them.

    Many small buckets share a call from Spark, which costs more than comparing
    them; the calls grow in number with the total weight.  Small buckets whose names
    have the same first half meet in one call."""
    total = members.agg(F.sum(weight)).first()[0] or 0
    calls = max(int(4 * total // most), 8 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shared = F.when(F.col("whole"), F.pmod(F.xxhash64(F.shiftright("bucket", 32)), F.lit(calls))).otherwise(F.xxhash64("bucket", "part"))
    return in_blocks(members, weight, most).withColumn("call", shared).drop("whole", weight)


def by_bucket(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The members of a call with those of a bucket, or of two blocks of a large one, together, and where each of these starts or the last one ends."""
    keys = np.stack([table["bucket"].to_numpy(), table["part"].to_numpy()])
    order = np.lexsort(keys)
    table, keys = table.drop_columns(["call", "bucket", "part"]).take(order).combine_chunks(), keys[:, order]
    return table, np.r_[0, 1 + np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)), len(order)]


def links_in_buckets(members: DataFrame, weight: str, most: int, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links (a, b) between members of the same bucket (columns ``bucket``, ``id``, ``weight`` and those compared).

    ``compare`` gets the members of one bucket, or of two blocks of a large one, and
    returns rows of two linked ids."""

    def each(table: pa.Table) -> pa.Table:
        table, cuts = by_bucket(table)
        found = [compare(table.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b - a > 1]
        links = np.concatenate([np.empty((0, 2), dtype=np.int64), *found])
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return in_calls(members, weight, most).groupBy("call").applyInArrow(each, "a long, b long")


def linked_pairs(ids: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs of ids that connect all members that are alike, directly or through others.

    ``alike(i, others)`` tells which of the others are like member i.  Members
    already connected are not compared again."""
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        if not len(others):
            continue
        for j in others[alike(i, others)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return ids[np.array(links, dtype=np.int64).reshape(-1, 2)]
