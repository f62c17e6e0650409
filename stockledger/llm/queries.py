"""Corpus queries over a folder of tables, each ``(spark, data_dir) -> DataFrame``.

``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) are Parquet
data sets below ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import decontaminate, exact_dedup, language_id, page_text, quality, repeated_spans, sharding, similar_sets, subwords, toxicity, web_archive
from stockledger.session import new_run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """Fold of a document, fixed by its id, that keeps test rows out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 1 of 3 is held out."""
    labels = table(spark, data_dir, "labels").where(fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score_toxicity(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out."""
    labels = table(spark, data_dir, "labels").where(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; fold 1 of 3 is held out."""
    docs = table(spark, data_dir, "documents")
    found = language_id.identify_language(docs, docs.where(fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontaminate.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, of 40 with equal numbers of rows, and its place there."""
    return sharding.uniform_shards(table(spark, data_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Subword ids of every document, drawn with merge dropout."""
    return subwords.encode_texts(table(spark, data_dir, "documents"), subwords.load_model(model_path))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_sets.linked_sets(table(spark, data_dir, "documents"), percent=90, width=3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_pages(table(spark, data_dir, "pages"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that repeat."""
    return repeated_spans.remove_repeats(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a web archive and read it back through the archive's index."""
    pages, folder = table(spark, data_dir, "pages"), new_run_dir(spark, "web_archive")
    web_archive.write_archive(pages, folder)
    captures = web_archive.find_captures(spark, folder, pages)
    id_type = pages.schema["page_id"].dataType
    return web_archive.read_captures(captures, folder).select(
        F.col("page_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )
