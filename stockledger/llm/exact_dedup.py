"""Exact duplicates of whole texts, found without trusting a digest alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.session import checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 8,
    digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256),
) -> DataFrame:
    """Group texts that are equal after white space is normalised.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id of
    the group), ``group_size``, ``kept`` and ``text_sha256``.

    Every stage groups by digest *and* content.  Map tasks first combine their
    own copies, then each digest's rows meet in ``salts`` separate groups, and
    only the winners of those meet globally.  A text that fills a third of the
    corpus therefore sends one row per map task.  Should two contents ever
    share a digest, their rows are matched by content instead.

    Null and empty texts are equal to each other.  Rows repeated with one id
    all stay when that id is the smallest.  A null id never wins over another;
    a group of null ids only has a null ``keep_id`` and keeps its rows.
    Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    by_content = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("digest", "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    groups = by_content.select("digest", "keep_id", "group_size").checkpoint()
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    members = rows.select("doc_id", "digest")
    if shared.isEmpty():
        found = members.join(groups, "digest")
    else:
        clashing = rows.join(shared, "digest", "left_semi").join(by_content, ["digest", "content"])
        found = (
            members.join(shared, "digest", "left_anti")
            .join(groups, "digest")
            .unionByName(clashing.select("doc_id", "digest", "keep_id", "group_size"))
        )
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
