"""Near-duplicate documents by weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.llm.bagminhash import GOLDEN, bands, occurrences, shingles, signatures
from daywatch.llm.links import connected_groups, linked_pairs, links_in_buckets, possible_matches, shared_buckets
from daywatch.llm.words import mix
from daywatch.runtime import materialize

#: 20 bands of 5 places miss a pair of similarity 0.8 with a chance of 0.0004.
BANDS, BAND_PLACES = 20, 5
#: Shingles compared in one task, 8 bytes each.
TASK_SHINGLES = 2_000_000


def _band_hashes(size: int):
    @F.arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        out = np.zeros((len(texts), BANDS), dtype=np.int64)
        some = np.zeros(len(texts), dtype=np.int64)
        for first, row, shingle in shingles(texts, size):
            rows = int(row.max(initial=-1)) + 1
            out[first : first + rows] = bands(signatures(row, shingle, rows, BANDS * BAND_PLACES), BAND_PLACES).view(np.int64)
            some[first : first + rows] = np.bincount(row, minlength=rows) > 0
        # Texts without words are in no bucket.
        return pa.ListArray.from_arrays(np.r_[0, np.cumsum(some * BANDS)].astype(np.int32), pa.array(out[some > 0].ravel()))

    return hashed


def _shingle_sets(size: int):
    """Multisets as sorted sets: the nth equal shingle of a text is an element of its own."""

    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        out = [b""] * len(texts)
        for first, row, shingle in shingles(texts, size):
            element = mix(shingle + occurrences(row, shingle).astype(np.uint64) * GOLDEN)
            element = element[np.lexsort((element, row))]
            bounds = np.searchsorted(row, np.arange(int(row.max(initial=-1)) + 2))
            for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                out[first + i] = element[start:end].tobytes()
        return pa.array(out, pa.binary())

    return sets


def _links_within(least: float):
    def compare(table: pa.Table) -> np.ndarray:
        ids = table["id"].to_numpy()
        sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table["elements"]]
        sizes = np.array([len(x) for x in sets])
        together, starts = np.concatenate(sets), np.r_[0, np.cumsum(sizes)]

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            # Sizes alone rule out pairs whose smaller set is too small a part of the larger one.
            near = np.minimum(sizes[others], sizes[i]) >= least * np.maximum(sizes[others], sizes[i])
            chosen = others[near]
            if len(chosen):
                member = np.repeat(np.arange(len(chosen)), sizes[chosen])
                at = np.arange(len(member)) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen]) + starts[chosen][member]
                element = together[at]
                found = sets[i][np.minimum(np.searchsorted(sets[i], element), sizes[i] - 1)] == element
                common = np.bincount(member[found], minlength=len(chosen))
                near[near] = common >= least * (sizes[chosen] + sizes[i] - common)
            return near

        return linked_pairs(ids, alike)

    return compare


def near_duplicate_classes(docs: DataFrame, *, least: float = 0.8, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id) of every document; the class is its smallest id.

    Documents belong together if their texts are equal, or if the multisets of
    their runs of ``shingle`` words (parted by ASCII white space) have a weighted
    Jaccard similarity of at least ``least``, directly or through others.  Empty
    texts are equal to each other and nothing else; a null text is equal to none.
    ``id`` must be a whole number without repeats."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = materialize(docs.select("id", F.coalesce(F.md5(F.col("text").cast("binary")), F.concat(F.lit("null "), F.col("id"))).alias("digest"), _band_hashes(shingle)("text").alias("bands")))
    # Equal texts are one document from here on.
    firsts = materialize(known.groupBy("digest").agg(F.min("id").alias("first")))
    single = known.join(firsts, F.col("id") == F.col("first"), "left_semi")
    members = materialize(shared_buckets(single.select("id", F.explode("bands").alias("bucket"))))
    texts = possible_matches(docs, "id", members).join(members.select("id").distinct(), "id", "left_semi")
    sets = texts.select("id", _shingle_sets(shingle)("text").alias("elements"))
    sized = materialize(members.join(sets, "id").withColumn("weight", F.length("elements") / 8))
    groups = connected_groups(links_in_buckets(sized, "weight", TASK_SHINGLES, _links_within(least))).withColumnRenamed("node", "first")
    classes = firsts.join(groups, "first", "left").select("digest", F.coalesce("group", "first").alias("class_id"))
    return known.select("id", "digest").join(classes, "digest").select(F.col("id").alias(id_col), "class_id")


def one_of_each_class(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The document with the smallest id of each class of near duplicates."""
    classes = near_duplicate_classes(docs, id_col=id_col, **options)
    return docs.join(classes.where(F.col(id_col) == F.col("class_id")), id_col, "left_semi")
