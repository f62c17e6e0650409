"""Language of a text by prediction by partial matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.ngram_model import each_text
from stockledger.llm.toxicity import LOWER

# Labelled texts of each language that the context trees are built from, about.
FIT_DOCS = 3000
UNKNOWN = "und"


@dataclass
class ContextTrees:
    """Code lengths of every symbol after every context, for each language.

    ``symbol_of`` maps bytes to the symbols seen in training.  ``node_of``
    maps three symbols to the deepest context that any tree holds, and
    ``bits[node, symbol]`` has one code length a language.
    """

    languages: list[str]
    symbol_of: np.ndarray
    node_of: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray) -> np.ndarray:
        """Bits that each language's tree takes to encode the text."""
        s = self.symbol_of[np.concatenate([[32, 32, 32], data])]
        return self.bits[self.node_of[s[:-3], s[1:-2], s[2:-1]], s[3:]].sum(axis=0, dtype=np.float64)


def escape_step(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Symbol probabilities of contexts, given those of their shorter contexts.

    A context seen n times with t different symbols escapes to the shorter one
    with probability t / (n + t).  One never seen passes on at no cost.
    """
    n, kinds = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
    known = np.where(counts > 0, counts, kinds * shorter) / np.maximum(n + kinds, 1)
    return np.where(n > 0, known, shorter)


def build_trees(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> ContextTrees:
    """Trees of depth three from counted runs of four bytes, packed as integers."""
    columns = [(grams >> shift) & 255 for shift in (24, 16, 8, 0)]
    used = np.unique(np.concatenate([*columns, [32]]))
    size = len(used) + 1
    symbol_of = np.full(256, size - 1)
    symbol_of[used] = np.arange(len(used))
    a, b, c, d = (symbol_of[x] for x in columns)
    contexts, row = np.unique((a * size + b) * size + c, return_inverse=True)
    tables = []
    for k in range(len(languages)):
        own = language == k
        deep = np.zeros((len(contexts), size))
        np.add.at(deep, (row[own], d[own]), counts[own])
        two = np.zeros((size * size, size))
        np.add.at(two, (b[own] * size + c[own], d[own]), counts[own])
        one = two.reshape(size, size, size).sum(axis=0)
        p = escape_step(one.sum(axis=0), np.full(size, 1 / size))
        p = escape_step(one, p[None, :])
        p = escape_step(two, np.tile(p, (size, 1)))
        deep = escape_step(deep, p[contexts % (size * size)])
        tables.append(-np.log2(np.concatenate([p, deep])))
    node_of = np.tile(np.arange(size * size), size)
    node_of[contexts] = size * size + np.arange(len(contexts))
    return ContextTrees(
        languages, symbol_of, node_of.reshape(size, size, size).astype(np.int32), np.stack(tables, -1).astype(np.float32)
    )


def fit_languages(labelled: DataFrame, fit_docs: int = FIT_DOCS) -> ContextTrees | None:
    """Context trees of every language in ``text, lang``.

    Of each language, texts are taken by a hash at the rate that gives about
    ``fit_docs`` of them.  Runs of four bytes are counted where the texts are.
    """
    labelled = labelled.where("lang is not null").select("text", "lang")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return None
    rate = F.create_map(*(F.lit(x) for k in languages for x in (k, fit_docs / totals[k])))
    chance = F.pmod(F.xxhash64("text", F.lit("fit")), F.lit(1_000_003)) / 1_000_003

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            found: dict[str, list[np.ndarray]] = {}
            for lang, data in zip(names, each_text(batch.column("text")), strict=True):
                t = LOWER[np.concatenate([[32, 32, 32], data]).astype(np.uint8)].astype(np.int64)
                found.setdefault(lang, []).append(t[:-3] << 24 | t[1:-2] << 16 | t[2:-1] << 8 | t[3:])
            for lang, grams in found.items():
                keys, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)], ["lang", "gram", "n"])

    rows = (
        labelled.where(chance < rate[F.col("lang")])
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    index = {lang: k for k, lang in enumerate(languages)}
    language = np.array([index[x] for x in rows["lang"].to_pylist()], int)
    return build_trees(languages, language, rows["gram"].to_numpy(), rows["n"].to_numpy())


def identify_language(docs: DataFrame, labelled: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """Predict the language of every whole text from labelled ones.

    ``docs`` has ``doc_id`` and ``text``, ``labelled`` has ``text`` and
    ``lang``.  Each language's context tree gives the length of the text's
    exact code under frozen statistics, and the shortest code wins.  Returns
    ``doc_id``, ``lang_pred`` and ``score``, the winner's share of probability.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when nothing is labelled.  Of equal codes the first language by
    name wins.  Repeated rows get equal results.  Other columns are ignored.
    """
    trees = fit_languages(labelled, fit_docs)
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if trees is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    symbol_of = trees.symbol_of[LOWER]
    trees.symbol_of = symbol_of

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([trees.code_lengths(t) for t in each_text(batch.column("text"))]).reshape(-1, len(trees.languages))
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            known = np.array(batch.column("has_letter").to_pylist(), bool)
            names = [trees.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0), pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
