"""Corpus jobs over a folder of parquet tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.llm import archive, bpe, decontaminate, domain_score, language, lines, near_duplicates, passages, quality, repetition, vectors
from daywatch.sources.tables import read_table


def _remainder(column: str, divisor: int):
    """Splits rows into repeatable parts: CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and what they decode to, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", bpe.decode(bpe.encode("text"), keep=True).alias("coded"))
    return coded.select(
        "doc_id",
        (F.length("coded.tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _remainder("doc_id", 4) == 2
    model = language.fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 5) == 0
    model = quality.fit_rules(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = quality.score_rules(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar embeddings of every twentieth one, by exact integer inner products."""
    points = vectors.whole_vectors(read_table(spark, data_dir, "embeddings"), 64)
    return vectors.top_products(points, points.where(F.col("id") % 20 == 0), 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into compressed web archives and report the records read back from them."""
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    records = archive.read_archives(spark, archive.write_archives(pages))
    return records.select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document goes as repeated passages of 50 words, and a digest of the rest."""
    cut = passages.drop_repeated_passages(read_table(spark, data_dir, "documents"), size=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item's words found in place."""
    return decontaminate.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that stand earlier in the corpus."""
    cut = lines.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "lines", "removed_lines", "text")


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer every document is to those labelled good than to the corpus as a whole."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return domain_score.score_domain(docs, domain_score.fit_domain(docs, good)).select("doc_id", "score", "target_loss", "background_loss")


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it may stay."""
    told = repetition.judge_repetition(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return told.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
