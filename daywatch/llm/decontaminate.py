"""Benchmark passages in documents, found with spaced seeds.

A seed is a hash of a few words at fixed distances; the words between them may
differ.  Seeds of all benchmark positions are joined with those of all document
positions.  A hit says how a passage would lie in a document; all words of the
two are then compared in that position, so that replaced words are tolerated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.runtime import materialize

#: Distances of the words in a seed; the words left out may be replaced.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7))
#: For items of fewer than SPAN words: wherever one word of five to seven is replaced, one of these fits beside it.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
LEAST_WORDS = 5
SPAN = 1 + max(max(mask) for mask in MASKS)
#: Benchmark seeds sent to every task at once; larger benchmarks take several passes.
PASS_SEEDS = 1_000_000


def normal_words(text: Column | str) -> Column:
    """Runs of letters and digits in lower case; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(rows: DataFrame, *keep: str, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """(``keep``, at, seed): one row for each mask at each position of ``words``."""
    last = min(map(max, masks))
    hashed = rows.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("h")).where(F.size("h") > last)
    # Positions near the end lack words of longer masks; null takes their place.
    at = F.sequence(F.lit(0), F.size("h") - 1 - last)
    seeds = F.transform(at, lambda i: F.array(*[F.xxhash64(F.lit(n), *[F.get("h", i + step) for step in mask]) for n, mask in enumerate(masks)]))
    return hashed.select(*keep, F.posexplode(F.flatten(seeds)).alias("at", "seed")).withColumn("at", F.expr(f"at div {len(masks)}").cast("int"))


def find_passages(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, matched_words, item_words) of every document and benchmark item it holds.

    An item is held if, somewhere in the document, at least ``least`` of its words
    stand in their places.  Case and punctuation do not count.  Items of fewer than
    five words are too short to tell a copy from chance and are never found; nor is
    anything in null or empty texts.  Repeated ids are treated as one document."""
    items = benchmark.select(F.col(item_col).alias("_item"), normal_words(item_text_col).alias("words")).where(F.size("words") > 0)
    items = materialize(items.dropDuplicates())
    short = items.where(F.size("words").between(LEAST_WORDS, SPAN - 1))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))

    def hits(items: DataFrame, masks: tuple[tuple[int, ...], ...]) -> list[DataFrame]:
        seeds = materialize(_seeds(items, "_item", masks=masks).withColumnRenamed("at", "_item_at"))
        passes = -(-seeds.count() // PASS_SEEDS) or 1
        places = _seeds(texts.select("_id", normal_words("_text").alias("words")), "_id", masks=masks)
        parts = [seeds.where(F.pmod("seed", F.lit(passes)) == part) for part in range(passes)]
        return [places.join(F.broadcast(mine), "seed").select("_id", "_item", (F.col("at") - F.col("_item_at")).alias("_start")) for mine in parts]

    every = hits(items.where(F.size("words") >= LEAST_WORDS), MASKS) + (hits(short, SHORT_MASKS) if short.take(1) else [])
    found = materialize(reduce(DataFrame.union, every).distinct())
    item = items.withColumnRenamed("words", "_item_words")
    read = texts.join(found, "_id").join(item, "_item").withColumn("words", normal_words("_text"))
    # Where an item would begin before the document, only its later words can match.
    beside = F.expr("slice(words, greatest(_start, 0) + 1, greatest(size(_item_words) + least(_start, 0), 0))")
    own = F.expr("slice(_item_words, greatest(-_start, 0) + 1, size(_item_words))")
    same = F.aggregate(F.zip_with(beside, own, lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0))), F.lit(0), lambda n, one: n + one)
    return (
        read.select("_id", "_item", same.alias("matched_words"), F.size("_item_words").alias("item_words"))
        .where(F.col("matched_words") >= F.ceil(F.col("item_words") * least))
        .groupBy(F.col("_id").alias(id_col), F.col("_item").alias(item_col))
        .agg(F.max("matched_words").alias("matched_words"), F.max("item_words").alias("item_words"))
    )


def without_passages(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark item; rows with a null id are kept."""
    return docs.join(find_passages(docs, benchmark, id_col=id_col, **options).select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
