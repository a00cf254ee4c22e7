"""A hash tree over a dataset, kept as an append-only log, with a proof for every row.

Rows of one tree stand in the order of their ids.  Every two neighbours become one
node, level by level; one left over at the end is hashed alone.  Builders take
aligned runs of rows and write each node once its part of the tree is complete.  A
node's place in such a log follows from the number of rows before its last one, so
the siblings that prove a row are read without any links between nodes.  The tops
of the builders' runs are the rows of the next tier, until one is left per tree;
the tops of the trees, ordered by name, make a last tree in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from daywatch.runtime import stored

#: Length of a digest in hex text.
HEX = 64


class Manifest(NamedTuple):
    """``rows`` with the columns ``tree``, ``place`` and ``size`` (of the tree), and the logs of the tiers above them, lowest first."""

    rows: DataFrame
    tiers: list[DataFrame]
    #: The same for the tree of trees, whose ``name`` is the tree's.
    trees: Manifest | None
    #: Levels of a builder's part of a tree.
    levels: int


def fields_digest(*fields: Column | str) -> Column:
    """SHA-256 in hex of a row's fields, each as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)).cast("binary"), 256)


def _digest(*nodes: bytes) -> bytes:
    return sha256(b"".join(nodes)).hexdigest().encode()


def log_place(level: int, place: int, size: int) -> int:
    """Where the log of ``size`` rows has the ``place``-th node of a level.

    Before the last row under that node, the log has one node for each row and one for every pair made so far."""
    last = min((place + 1) << level, size) - 1
    return 2 * last - last.bit_count() + level


def append_nodes(rows: list[bytes], levels: int) -> list[bytes]:
    """The log of all nodes up to ``levels``, in the order in which they are complete."""
    log = []
    for n, row in enumerate(rows):
        log.append(row)
        for level in range(levels):
            place = n >> level
            if place % 2:
                log.append(_digest(log[log_place(level, place - 1, len(rows))], log[-1]))
            elif n == len(rows) - 1:
                log.append(_digest(log[-1]))
            else:
                break
    return log


def siblings(part: dict, place: int, levels: int) -> list[str]:
    """For each level above a row of a builder's part the sibling there, after ``<`` or ``>`` for its side; empty where there is none."""
    steps, rows, log = [], part["rows"], part["log"]
    for level in range(min(levels, (part["size"] - 1).bit_length())):
        other = (place >> level) ^ 1
        if other << level < rows:
            at = HEX * log_place(level, other, rows)
            steps.append("<>"[other % 2] + log[at : at + HEX].decode())
        else:
            steps.append("")
    return steps


def fold(digest: str, steps: list[str]) -> str:
    """The top of the tree that follows from a row's digest and its siblings."""
    for step in steps:
        digest = sha256((step[1:] + digest if step[:1] == "<" else digest + step[1:]).encode()).hexdigest()
    return digest


def _builder(levels: int):
    def append(part: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        log = append_nodes([x.encode() for x in part["digest"].to_pylist()], min(levels, (part["size"][0].as_py() - 1).bit_length()))
        told = part.slice(0, 1).select(["tree", "block", "size"])
        return told.append_column("rows", pa.array([len(part)])).append_column("log", pa.array([b"".join(log)], pa.binary())).append_column("top", pa.array([log[-1].decode()]))

    return append


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (with a column ``tree``) with each row's ``place`` in its tree and the tree's ``size``; no task gets a whole tree."""

    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, n = None, 0
        for batch in batches:
            places = []
            for name in batch["tree"].to_pylist():
                n, tree = (n + 1 if n and name == tree else 1), name
                places.append(n - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], [*batch.schema.names, "place"])

    # Stored first, so that finding the ranges does not hash all rows again.
    ranges = stored(rows).repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("part", F.spark_partition_id())
    counted = stored(ranges.mapInArrow(count_up, StructType([*ranges.schema.fields]).add("place", LongType())))
    sizes = counted.groupBy("tree", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    sizes = stored(sizes.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), before.alias("_before"), F.sum("n").over(whole).alias("size")))
    told = counted.join(sizes, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
    return told.withColumn("place", F.col("place") + F.col("_before")).drop("part", "_tree", "_part", "_before")


def _build(rows: DataFrame, order: list[str], levels: int) -> tuple[DataFrame, list[DataFrame]]:
    rows = _numbered(rows, order)
    tiers, level = [], rows.select("tree", "place", "size", "digest")
    tree_type = rows.schema["tree"].dataType.simpleString()
    while True:
        parts = level.withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block")
        tier = stored(parts.applyInArrow(_builder(levels), f"tree {tree_type}, block long, size long, rows long, log binary, top string"))
        tiers.append(tier)
        if (tier.agg(F.max("size")).first()[0] or 0) <= 1 << levels:
            return rows, tiers
        level = tier.select("tree", F.col("block").alias("place"), F.shiftright(F.col("size") + ((1 << levels) - 1), levels).alias("size"), F.col("top").alias("digest"))


def build_manifest(rows: DataFrame, *, tree_col: str, id_col: str, digest_col: str, levels: int = 12) -> Manifest:
    """Write the log of a hash tree for each value of ``tree_col`` (null is one), and of the tree above them.

    Rows are ordered by id, nulls first, then by digest.  Their other columns are kept, so that
    proofs come with them; leave out large ones.  A task holds ``2**levels`` rows of a tree."""
    others = [x for x in rows.columns if x not in (tree_col, id_col, digest_col)]
    kept = F.struct(*others) if others else F.lit(None).cast("string")
    named = rows.select(F.col(tree_col).alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), kept.alias("kept"))
    numbered, tiers = _build(named, ["id", "digest"], levels)
    tops = tiers[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    return Manifest(numbered, tiers, Manifest(*_build(tops, ["name"], levels), None, levels), levels)


def _ways_up(manifest: Manifest, above: DataFrame) -> DataFrame:
    """Each part of the lowest tier with the siblings above it; ``above`` has those of each tree's top (``name``, ``top_steps``, ``root``)."""
    ways, tiers = None, manifest.tiers
    for tier in reversed(tiers):
        if ways is None:
            ways = tier.join(above, F.col("tree").eqNullSafe(F.col("name"))).withColumn("subroot", F.col("top")).drop("name")
        else:
            joined = (F.col("tree").eqNullSafe(F.col("_tree"))) & (F.col("block") == F.col("place"))
            ways = tier.join(ways.withColumnRenamed("tree", "_tree"), joined).drop("_tree", "place")
        if tier is not tiers[0]:
            ways = ways.mapInArrow(_each_place(manifest.levels), f"tree {tier.schema['tree'].dataType.simpleString()}, place long, top_steps array<string>, root string, subroot string")
    return ways


def _each_place(levels: int):
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                n = part["rows"]
                columns = {
                    "tree": pa.array([part["tree"]] * n, batch.schema.field("tree").type),
                    "place": pa.array([(part["block"] << levels) + i for i in range(n)], pa.int64()),
                    "top_steps": pa.array([siblings(part, i, levels) + part["top_steps"] for i in range(n)], pa.list_(pa.string())),
                    "root": pa.array([part["root"]] * n, pa.string()),
                    "subroot": pa.array([part["subroot"]] * n, pa.string()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return tell


def _prover(levels: int):
    def prove(rows: pa.Table, parts: pa.Table) -> pa.Table:
        (part,) = parts.to_pylist()
        proofs, folded = [], []
        for place, claimed in zip(rows["place"].to_pylist(), rows["claimed"].to_pylist(), strict=True):
            steps = siblings(part, place - (part["block"] << levels), levels) + part["top_steps"]
            proofs.append(sha256("".join(x[1:] for x in steps).encode()).hexdigest())
            folded.append(fold(claimed, steps))
        told = {"subroot": [part["subroot"]] * len(rows), "root": [part["root"]] * len(rows), "proof_sha256": proofs, "folded_root": folded}
        rows = rows.drop_columns(["place", "size", "block", "claimed"])
        for name, values in told.items():
            rows = rows.append_column(name, pa.array(values, pa.string()))
        return rows

    return prove


def prove_rows(manifest: Manifest, claimed: Column | str = "digest") -> DataFrame:
    """(tree, id, digest, kept, subroot, root, proof_sha256, folded_root, verified) of every row.

    ``kept`` is a struct of the columns that came with the row, and ``claimed`` the
    digest to check, by default the row's own; a null one counts as empty text.
    ``folded_root`` follows from it and the siblings in the log, which
    ``proof_sha256`` digests from the row upwards; ``verified`` tells if it is the root."""
    trees = manifest.trees
    top = trees.tiers[-1].select(F.col("tree").alias("name"), F.array().cast("array<string>").alias("top_steps"), F.col("top").alias("root"))
    ways = _ways_up(trees, top).drop("subroot").withColumn("subroot", F.lit(""))
    ways = ways.mapInArrow(_each_place(manifest.levels), "tree int, place long, top_steps array<string>, root string, subroot string").drop("tree", "subroot")
    above = trees.rows.select("name", "place").join(ways, "place").drop("place")
    parts = _ways_up(manifest, above).select("tree", "block", "size", "rows", "log", "top_steps", "root", "subroot")
    rows = manifest.rows.withColumn("claimed", F.coalesce(claimed, F.lit(""))).withColumn("block", F.shiftright("place", manifest.levels))
    schema = rows.drop("place", "size", "block", "claimed").schema
    for name in ("subroot", "root", "proof_sha256", "folded_root"):
        schema = schema.add(name, "string")
    told = rows.groupBy("tree", "block").cogroup(parts.groupBy("tree", "block")).applyInArrow(_prover(manifest.levels), schema)
    return told.withColumn("verified", F.col("folded_root") == F.col("root"))
