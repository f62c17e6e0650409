"""From raw documents to training tokens, stage by stage.

``run(spark, data_dir)`` reads ``documents`` and drops toxic texts, exact
copies, near copies and texts that hold benchmark items, then encodes the rest.
Every stage is written as Parquet and read again by the next one, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm import decontaminate, exact_dedup, similar_sets, subwords, toxicity
from stockledger.llm.queries import table
from stockledger.session import cut_lineage, new_run_dir


# Tells rows apart while the stages run, whatever their ``doc_id`` is.
ROW_KEY = "corpus_row_key"


def without(docs: DataFrame, find_dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents, all columns, but for the rows whose key is found as ``doc_id``.

    Rows that have no keys yet get some for this stage, stored so that every
    read of them sees the same ones.
    """
    keyed = docs if ROW_KEY in docs.columns else cut_lineage(with_row_keys(docs))
    dropped = find_dropped(keyed).select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return keyed.join(dropped, ROW_KEY, "left_anti").select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Documents with a key for each row, which holds once they are written."""
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts, with a key for each row."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return with_row_keys(toxicity.drop_toxic(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return without(docs, lambda keyed: exact_dedup.exact_duplicates(keyed, id_col=ROW_KEY).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group linked by four fifths of their five-word shingles."""
    return without(docs, lambda keyed: similar_sets.linked_sets(keyed, id_col=ROW_KEY).where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = table(spark, data_dir, "benchmark")
    return without(docs, lambda keyed: decontaminate.contained_items(keyed, items, doc_id=ROW_KEY))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Subword ids of every document that is left, without the row keys."""
    return subwords.encode_texts(docs, subwords.load_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir`` and return the encoded ones."""
    folder = new_run_dir(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
