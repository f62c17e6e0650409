"""Toxicity of text that may be disguised by digits, symbols, gaps or stretching."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.ngram_model import TextModel, add_scores, constant_model, fit_curve, labelled_sample
from stockledger.llm.textbatch import SpanHasher, runs, text_slices

# Letters that a digit or symbol may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
# Of these, marks that may also be punctuation at a word's end.
MARKS = "!|+"
# What may part the letters of a word that is written with gaps.
GAPS = " .*_-"
# Least number of single characters in a row that are read across their gaps.
SPACED_LETTERS = 3
# Most gap characters between two of them.
GAP_LENGTH = 2
# Log probability that a letter written twice is a stretched one.
STRETCHED = -8.0

# Symbol classes of the character model: a to z are 1 to 26, bytes of other
# alphabets 27, everything else 0.
CLASSES = 28
CLASS_OF = np.zeros(256, np.int64)
CLASS_OF[ord("a") : ord("z") + 1] = CLASS_OF[ord("A") : ord("Z") + 1] = np.arange(1, 27)
CLASS_OF[128:] = 27
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_LETTER = (CLASS_OF > 0) & (CLASS_OF < 27)
IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in STANDS_FOR])
IS_GAP = np.isin(np.arange(256), [ord(c) for c in GAPS])
IS_WORD = (CLASS_OF > 0) | IS_SYMBOL | np.isin(np.arange(256), [ord(c) for c in "0123456789"])

# Texts of label 0 and label 1 that the scorer is fitted on, at most.
FIT_DOCS = (12000, 4000)
# Least log ratio of a word's shares in toxic and clean texts.
LEAST_RATIO = 4.0


def character_model(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of a letter after the three before it, from all texts.

    Counts of four letters are summed in every task and then by key, at most
    28**4 rows however large the corpus.  Each order backs off to the next
    shorter one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES**4, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                c = CLASS_OF[data]
                key = ((c[:-3] * CLASSES + c[1:-2]) * CLASSES + c[2:-1]) * CLASSES + c[3:]
                within = np.ones(len(key), bool)
                for k in (1, 2, 3):  # four letters that span two texts
                    ends = offsets[1:-1] - k
                    within[ends[(ends >= 0) & (ends < len(key))]] = False
                counts += np.bincount(key[within], minlength=len(counts))
        keys = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts[keys])], ["key", "n"])

    rows = texts.select(text_col).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CLASSES**4)
    counts[rows["key"].to_numpy()] = rows["n"].to_numpy()
    counts = counts.reshape([CLASSES] * 4)
    probability = np.full(CLASSES, 1 / CLASSES)
    for order in range(4):
        seen = counts.sum(axis=tuple(range(3 - order)))
        probability = (seen + 2 * probability) / (seen.sum(axis=-1, keepdims=True) + 2)
    return np.log(probability).astype(np.float32)


def readings(run: str, last: bool) -> list[tuple[str, float]]:
    """What a run of one character may stand for, each with its log probability."""
    char, length = run[0], len(run)
    if char in GAPS:
        return [("", 0.0), (" ", 0.0)]
    letters = STANDS_FOR.get(char, char)
    found = [(c, STRETCHED if length == 2 else 0.0) for c in letters]
    if length > 1:
        found += [(c + d, 0.0) for c in letters for d in letters]
    if last and char in MARKS:
        found.append((run, 0.0))
    return found


class Restorer:
    """Reads disguised words as the likeliest letters under a character model."""

    def __init__(self, log_probability: np.ndarray) -> None:
        self.log_probability = log_probability
        self.flat = memoryview(np.ascontiguousarray(log_probability).ravel())
        self.decode = lru_cache(100_000)(self._decode)

    def __reduce__(self) -> tuple:
        return Restorer, (self.log_probability,)

    def _decode(self, word: str) -> str:
        """Viterbi path through the lattice of possible letters.

        A stand-in may be each of its letters, a stretched letter may be one or
        two, a mark at the end may be punctuation, and a gap may be a word break
        or nothing.  A state is the last three letters.
        """
        lattice = [readings(run[0], run.end() == len(word)) for run in re.finditer(r"(.)\1*", word, re.DOTALL)]
        states: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for options in [*lattice, [(" ", 0.0)]]:
            following: dict[int, tuple[float, tuple]] = {}
            for state, (score, path) in states.items():
                for option, cost in options:
                    at, total = state, score + cost
                    for char in option:
                        place = at * CLASSES + (ord(char) - 96 if "a" <= char <= "z" else 0)
                        total += self.flat[place]
                        at = place % CLASSES**3
                    if at not in following or total > following[at][0]:
                        following[at] = (total, (path, option))
            states = following
        path, found = max(states.values(), key=lambda s: s[0])[1][0], []
        while path:
            path, option = path
            found.append(option)
        return "".join(reversed(found))

    def coded_words(self, lower: np.ndarray) -> list[tuple[int, int]]:
        """Words with a stand-in beside a letter, or with a letter repeated where that is unlikely."""
        letter, symbol = IS_LETTER[lower], IS_SYMBOL[lower]
        sign = np.flatnonzero(symbol[:-1] & letter[1:] | letter[:-1] & symbol[1:])
        twice = np.flatnonzero(letter[3:] & (lower[3:] == lower[2:-1])) + 3
        c = CLASS_OF[lower]
        unlikely = self.log_probability[c[twice - 3], c[twice - 2], c[twice - 1], c[twice]] < STRETCHED
        sign = np.concatenate([sign, twice[unlikely | (lower[twice - 2] == lower[twice])]])
        if len(sign) == 0:
            return []
        starts, ends = runs(letter | symbol)
        chosen = np.unique(np.searchsorted(starts, sign, side="right") - 1)
        return list(zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True))

    def spaced_words(self, lower: np.ndarray) -> list[tuple[int, int]]:
        """Rows of single letters or stand-ins with a short gap between each two."""
        word = IS_WORD[lower]
        single = np.flatnonzero(~word[:-2] & (IS_LETTER | IS_SYMBOL)[lower[1:-1]] & ~word[2:]) + 1
        if len(single) < SPACED_LETTERS:
            return []
        gaps = np.cumsum(IS_GAP[lower])
        between = np.diff(single) - 1
        linked = (between <= GAP_LENGTH) & (np.diff(gaps[single]) == between)
        rows = [(int(single[a]), int(single[b]) + 1) for a, b in zip(*runs(linked), strict=True) if b - a + 1 >= SPACED_LETTERS]
        return [(a, b) for a, b in rows if IS_LETTER[lower[a:b]].any()]

    def restore(self, text: str) -> str:
        """Lower-case text with every disguised word replaced."""
        return self(np.frombuffer(text.encode(), np.uint8)).tobytes().decode()[1:-1]

    def __call__(self, data: np.ndarray) -> np.ndarray:
        """Restored bytes of one text, between two spaces.

        Most texts hold no sign of a disguise and are only lower-cased.
        """
        lower = LOWER[np.concatenate([[32], data, [32]]).astype(np.uint8)]
        if len(data) < 2:
            return lower
        spans = sorted(self.coded_words(lower) + self.spaced_words(lower))
        if not spans:
            return lower
        raw, parts, done = lower.tobytes(), [], 0
        for start, end in spans:
            parts += [raw[done:start], self.decode(raw[start:end].decode()).encode()]
            done = end
        return np.frombuffer(b"".join([*parts, raw[done:]]), np.uint8)


class RestoredWords:
    """Hashes of the distinct words of a restored text."""

    dtype = np.uint64

    def __init__(self, restorer: Restorer) -> None:
        self.restorer = restorer
        self.hashed = SpanHasher()

    def __reduce__(self) -> tuple:
        return RestoredWords, (self.restorer,)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        data = self.restorer(data)
        return np.unique(self.hashed(data, *runs(CLASS_OF[data] > 0)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, restorer: Restorer, fit_docs: tuple[int, int] = FIT_DOCS
) -> TextModel:
    """Fit on at most ``fit_docs`` labelled texts (``doc_id, label``) of each class.

    Only words about fifty times as frequent in toxic texts, and more often
    there than chance allows over all words tested, have a weight: the log
    ratio of their class shares.  Long
    clean texts thus gather no score, and an insult in a long text still counts.
    """
    features = RestoredWords(restorer)
    sample = labelled_sample(docs, labels, features, fit_docs)
    toxic = sample.positive
    if len(set(toxic.tolist())) < 2:
        return constant_model(features, toxic)
    words, word = np.unique(np.concatenate(sample.codes), return_inverse=True)
    in_toxic = np.repeat(toxic, [len(c) for c in sample.codes])
    bad, clean = (np.bincount(word[x], minlength=len(words)) for x in (in_toxic, ~in_toxic))
    share, both = toxic.mean(), bad + clean
    surprise = bad * np.log(np.maximum(bad, 1) / (both * share)) + clean * np.log(
        np.maximum(clean, 1) / (both * (1 - share))
    )
    ratio = np.log((bad + 0.5) / toxic.sum()) - np.log((clean + 0.5) / (~toxic).sum())
    telling = (ratio > LEAST_RATIO) & (bad > both * share) & (surprise > np.log(20 * max(len(words), 1)))
    if not telling.any():
        return constant_model(features, toxic)
    known, weight = words[telling], ratio[telling]

    def margin(found: np.ndarray) -> float:
        place = np.minimum(np.searchsorted(known, found), len(known) - 1)
        return float(weight[place][known[place] == found].sum())

    model = TextModel(features, margin)
    model.slope, model.offset = fit_curve(np.array([margin(c) for c in sample.codes]), toxic, sample.log_prior_shift)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every text for toxicity; labels say which texts are toxic (1) or not (0).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``.  Disguised words are first restored by a Viterbi search under a
    character model of all the texts.  Returns ``doc_id``, ``score`` (0 to 1)
    and ``predicted``, which is 1 from the threshold on.  Null and empty texts
    hold nothing toxic and get the lowest score.  Repeated rows get equal
    scores.  Other columns are ignored.
    """
    model = fit_toxicity(docs, labels, Restorer(character_model(docs)))
    scored = add_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below the threshold."""
    score_col = next(c for k in range(len(docs.columns) + 1) if (c := f"toxicity_{k}") not in docs.columns)
    model = fit_toxicity(docs, labels, Restorer(character_model(docs)))
    return add_scores(docs, model, score_col=score_col).where(F.col(score_col) < threshold).drop(score_col)
