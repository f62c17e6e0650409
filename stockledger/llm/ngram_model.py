"""Linear models over hashed byte n-grams, fitted small and applied to all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.llm.textbatch import SpanHasher, runs, text_slices

HASH_BITS = 20


class NgramFeatures:
    """Distinct hashed byte n-grams of a text.

    One more code tells how often a word follows itself, which short n-grams
    can't show.
    Of equal n-grams only the last one finds its own position in the scratch
    table, which spares a sort.
    """

    dtype = np.int32

    def __init__(self, widths: tuple[int, ...]) -> None:
        self.widths = widths
        self.seen = np.zeros(1 << HASH_BITS, np.int32)
        self.hashed = SpanHasher()

    def __reduce__(self) -> tuple:
        return NgramFeatures, (self.widths,)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        hashed = []
        for width in self.widths:
            code = np.full(max(len(data) - width + 1, 0), width, np.uint32)
            for k in range(width):
                code = (code ^ data[k : k + len(code)]) * np.uint32(0x9E3779B1)
                code ^= code >> np.uint32(15)
            hashed.append(code >> np.uint32(32 - HASH_BITS))
        codes = np.concatenate(hashed)
        places = np.arange(len(codes), dtype=np.int32)
        self.seen[codes] = places
        distinct = codes[self.seen[codes] == places]
        words = self.hashed(data, *runs(data > 32))
        doubled = 100 * np.count_nonzero(words[1:] == words[:-1]) // max(len(words), 1)
        return np.append(distinct, np.uint32(int(doubled).bit_length())).astype(self.dtype)


@dataclass
class TextModel:
    """Score of a text: a logistic curve over a margin of its features."""

    features: Callable[[np.ndarray], np.ndarray]
    margin: Callable[[np.ndarray], float]
    slope: float = 1.0
    offset: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = [self.margin(self.features(t)) for t in each_text(texts)]
        return logistic(self.slope * np.array(margins, float) + self.offset)


def constant_model(features: Callable[[np.ndarray], np.ndarray], positive: np.ndarray) -> TextModel:
    """The same score for every text, for a sample that lacks one of the classes."""
    share = (positive.sum() + 1) / (len(positive) + 2)
    return TextModel(features, lambda _: 0.0, 0.0, float(np.log(share / (1 - share))))


def each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of every text; null is empty."""
    for _, _, data, offsets in text_slices(texts):
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            yield data[start:stop]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_curve(margins: np.ndarray, positive: np.ndarray, log_prior_shift: float) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt's method).

    Softened targets keep the curve finite when the classes are separable.
    ``log_prior_shift`` corrects for classes sampled at different rates.
    """
    n1, n0 = positive.sum(), (~positive).sum()
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    scale = max(float(margins.std()), 1e-9)
    design = np.stack([margins / scale, np.ones(len(margins))])
    beta = np.array([0.0, np.log((n1 + 1) / (n0 + 1))])

    def loss(b: np.ndarray) -> float:
        z = b @ design
        return float((np.logaddexp(0, z) - target * z).sum() + 5e-4 * b[0] ** 2)

    for _ in range(50):
        p = logistic(beta @ design)
        hessian = (design * (p * (1 - p))) @ design.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design @ (p - target) + 1e-3 * beta * [1, 0])
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
    return beta[0] / scale, beta[1] + log_prior_shift


@dataclass
class LabelledSample:
    """Distinct features of a bounded sample, with the class shares of all labels."""

    codes: list[np.ndarray]
    positive: np.ndarray
    log_prior_shift: float


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    features: Callable[[np.ndarray], np.ndarray],
    per_class: tuple[int, int],
) -> LabelledSample:
    """Features of at most ``per_class`` labelled texts with label 0 and label 1.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label``.  Rows
    are taken in the order of a hash of their id.  The sample is bounded by its
    parameter, so its ids are broadcast and its features come to the driver.
    """
    labels = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    picked = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class[k]) for k in (0, 1)]
    totals = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t).tobytes() for t in each_text(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "found"])

    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("label", "text")
    rows = sample.mapInArrow(extract, "label int, found binary").toArrow()
    positive = np.array(rows["label"].to_pylist(), int) == 1
    codes = [np.frombuffer(x.as_py(), features.dtype) for x in rows["found"]]
    n1, n0 = int(positive.sum()), int((~positive).sum())
    shift = np.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1)) - np.log((n1 + 1) / (n0 + 1))
    return LabelledSample(codes, positive, float(shift))


def add_scores(docs: DataFrame, model: TextModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Append the model's score of every whole text to all columns of ``docs``."""
    if score_col in docs.columns:
        raise ValueError(f"the table already has a column {score_col!r}; name another one for the score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(text_col)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))
