"""Language identification with string kernels.

Two texts are alike as far as they contain the same byte n-grams (a blended
spectrum of several lengths, presence only):

    k(x, z) = |G(x) & G(z)| / sqrt(|G(x)| |G(z)|)

One-versus-rest kernel ridge regression is fitted in the Nystrom space of a few
landmark texts.  As the kernel is an inner product of presence vectors, landmarks
and regression weights fold into one matrix (n-gram buckets x languages), and a
batch of texts is scored by one product with it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywatch.llm.words import row_chunks

BUCKET_BITS = 15
LENGTHS = (2, 3, 4)
#: Texts whose presence vectors are held at once: 64 x 32,768 buckets are 2 MB, and 8 MB as they are scored.
BATCH = 64
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    #: (buckets x languages); scores are ``presence @ weights / sqrt(presence.sum())``.
    weights: np.ndarray


def presence(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row of 0 and 1 per text: which buckets of hashed n-grams it contains.

    ASCII capitals count as small letters; n-grams do not cross from text to text."""
    found = np.zeros((len(offsets) - 1, 1 << BUCKET_BITS), dtype=np.uint8)
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    row = np.repeat(np.arange(len(found)), np.diff(offsets))
    gram = low
    for n in range(2, max(LENGTHS) + 1):
        if len(low) < n:
            break
        gram = gram[:-1] * np.uint32(256) + low[n - 1 :]
        if n in LENGTHS:
            bucket = (gram * np.uint32(2654435761) + np.uint32(n * 40503)) * np.uint32(2246822519) >> np.uint32(32 - BUCKET_BITS)
            inside = row[: len(bucket)] == row[n - 1 :]
            found[row[: len(bucket)][inside], bucket[inside]] = 1
    return found


def _batches(texts: pa.Array):
    """(first row, presence vectors) of all rows; null texts have no n-grams."""
    for first in range(0, len(texts), BATCH):
        for row, offsets, data in row_chunks(texts.slice(first, BATCH)):
            yield first + row, presence(offsets, data)


def _sample(labelled: DataFrame, id_col: str, text_col: str, label_col: str, per_language: int) -> DataFrame:
    """At most ``per_language`` texts of each language, chosen by a hash of the id, as packed presence vectors."""
    key = F.xxhash64(F.col(id_col).cast("string"))
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy(key, id_col))
    chosen = labelled.where(F.col(label_col).isNotNull()).select(id_col, label_col).withColumn("_rank", rank).where(F.col("_rank") <= per_language)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([bits.tobytes() for _, found in _batches(texts) for bits in np.packbits(found, axis=1)], pa.binary())

    # The bound on the sample also bounds what is broadcast here.
    chosen = F.broadcast(chosen.select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"), "_rank"))
    return labelled.select(id_col, text_col).join(chosen, F.col(id_col) == F.col("_id")).select("label", "_rank", packed(text_col).alias("bits"))


def fit_languages(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", per_language: int = 600, landmarks: int = 60, ridge: float = 1e-4) -> LanguageModel:
    """Learn from at most ``per_language`` labelled texts per language, ``landmarks`` of which span the Nystrom space.

    Rows without a label are left out; texts are read whole.  Without any
    labelled text the model knows no language and every text is undetermined."""
    rows = sorted(_sample(labelled, id_col, text_col, label_col, per_language).collect(), key=lambda r: (r["label"], r["_rank"]))
    if not rows:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), dtype=np.float32))
    languages = sorted({r["label"] for r in rows})
    grams = np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in rows), dtype=np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
    grams /= np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
    target = np.array([[r["label"] == x for x in languages] for r in rows], dtype=np.float64)
    # Of each language, the texts of the lowest sampling ranks are landmarks.
    order = {x: 0 for x in languages}
    marks = []
    for i, r in enumerate(rows):
        if order[r["label"]] < landmarks:
            marks.append(i)
            order[r["label"]] += 1
    to_marks = (grams @ grams[marks].T).astype(np.float64)
    among = to_marks[marks]
    system = to_marks.T @ to_marks + ridge * len(rows) * among + 1e-8 * np.eye(len(marks))
    return LanguageModel(languages, (grams[marks].T @ np.linalg.solve(system, to_marks.T @ target)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing columns of these names.

    Null texts and texts without a letter are ``und`` with score 0.  Equal
    scores go to the language that comes first in the alphabet."""
    languages, weights = model

    @F.arrow_udf("struct<lang:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for first, found in _batches(texts) if languages else ():
            size = np.sqrt(np.maximum(found.sum(axis=1, dtype=np.int64), 1))
            value = found.astype(np.float32) @ weights / size[:, None]
            top = value.argmax(axis=1)
            scores[first : first + len(found)] = np.clip(value.max(axis=1), 0, 1)
            names[first : first + len(found)] = [languages[i] for i in top]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_best", best(text_col))
        .withColumns({"lang_pred": F.when(lettered, F.col("_best.lang")).otherwise(UNDETERMINED), "score": F.when(lettered, F.col("_best.score")).otherwise(0.0)})
        .drop("_best")
    )
