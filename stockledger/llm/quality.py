"""Text quality: naive Bayes features with a support vector machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.ngram_model import (
    HASH_BITS, NgramFeatures, TextModel, add_scores, constant_model, fit_curve, labelled_sample,
)

WIDTHS = (1, 3)
# Texts of label 0 and label 1 that the model is fitted on, at most.
FIT_DOCS = (3000, 5000)


def dual_coordinate_descent(
    codes: list[np.ndarray], values: np.ndarray, signs: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 5
) -> np.ndarray:
    """Weights of a linear hinge-loss model, one dual variable at a time.

    Row k has value ``values[code]`` at each of its codes, divided by the
    square root of their number.
    """
    weights, duals, rng = np.zeros_like(values), np.zeros(len(codes)), np.random.default_rng(seed)
    rows = [values[c] / np.sqrt(max(len(c), 1)) for c in codes]
    norms = np.array([float(x @ x) for x in rows])
    for _ in range(passes):
        for k in rng.permutation(len(codes)):
            if norms[k] == 0:
                continue
            slack = signs[k] * float(weights[codes[k]] @ rows[k]) - 1
            dual = min(max(duals[k] - slack / norms[k], 0.0), cost)
            if dual != duals[k]:
                weights[codes[k]] += (dual - duals[k]) * signs[k] * rows[k]
                duals[k] = dual
    return weights


def document_counts(codes: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """In how many of the chosen texts each n-gram occurs."""
    counts = np.zeros(1 << HASH_BITS)
    for k in np.flatnonzero(chosen):
        counts[codes[k]] += 1
    return counts


def fit_quality(docs: DataFrame, labels: DataFrame, fit_docs: tuple[int, int] = FIT_DOCS) -> TextModel:
    """Fit on at most ``fit_docs`` labelled texts (``doc_id, label``) of each class.

    N-gram indicators are scaled by the log ratio of their smoothed class
    counts.  A fifth of the sample is kept back to turn margins into
    probabilities.  With one class or none, every text gets the same score.
    """
    features = NgramFeatures(WIDTHS)
    sample = labelled_sample(docs, labels, features, fit_docs)
    positive, fold = sample.positive, np.arange(len(sample.positive)) % 5 == 0
    if len(set(positive[~fold].tolist())) < 2:
        return constant_model(features, positive)
    high, low = (document_counts(sample.codes, c & ~fold) + 1 for c in (positive, ~positive))
    ratio = np.log(high / high.sum()) - np.log(low / low.sum())
    fitted = np.flatnonzero(~fold)
    weights = ratio * dual_coordinate_descent(
        [sample.codes[k] for k in fitted], ratio, np.where(positive[fitted], 1.0, -1.0)
    )
    weights = weights.astype(np.float32)
    model = TextModel(features, lambda codes: float(weights[codes].sum()) / np.sqrt(max(len(codes), 1)))
    margins = np.array([model.margin(sample.codes[k]) for k in np.flatnonzero(fold)])
    model.slope, model.offset = fit_curve(margins, positive[fold], sample.log_prior_shift)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every text for quality; labels say which texts are good (1) or bad (0).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``.  Returns ``doc_id``, ``score`` (0 to 1) and ``predicted``, which
    is 1 from the threshold on.  Null and empty texts have no n-grams and get
    the score of a zero margin.  Repeated rows get equal scores.  Other columns are ignored.
    """
    scored = add_scores(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
