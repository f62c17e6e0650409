"""Stretches of text that repeat the same words again and again."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.textbatch import text_slices

# A run has at least so many words and repeats its period so many times.
LEAST_WORDS = 24
LEAST_REPEATS = 3
# Factors of this length find every period up to it; longer periods have longer factors.
FIRST_FACTOR = 8
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run in a sequence of word numbers.

    Factors are named by doubling: two of equal length have one name when
    their halves do.  Only positions whose factor occurs again go on to the
    next length.  Where a factor of length L has its next occurrence within a
    window of 2 L words, the distance is a period, and neighbouring positions
    with the same distance form one run.  Lengths from the period to less than
    twice the period find each run whole, so the larger half of the distances
    at each length gives every run once.
    """
    names = words.astype(np.int64)
    at, length, found = np.arange(len(words)), 1, [np.zeros((0, 3), np.int64)]
    while len(at := at[at + length < len(names)]):
        first, second = names[at], names[at + length]
        both = (first >= 0) & (second >= 0)
        at, key = at[both], (first * (names.max() + 1) + second)[both]
        order = np.argsort(key, kind="stable")
        key, place = key[order], at[order]
        new = np.diff(key, prepend=-1) != 0
        again = ~new[1:]
        repeated = ~(new & np.append(new[1:], True))
        names = np.full(len(words), -1, np.int64)
        names[place[repeated]] = np.cumsum(new)[repeated]
        at, length = np.flatnonzero(names >= 0), 2 * length
        if length < FIRST_FACTOR:
            continue
        distance = np.diff(place)
        near = again & (distance <= length) & ((distance > length // 2) | (length == FIRST_FACTOR))
        steps = np.zeros(len(words) + 1, np.int64)
        steps[place[:-1][near]] = distance[near]
        edges = np.flatnonzero(np.diff(steps, prepend=0))
        starts, ends = edges[:-1], edges[1:]
        starts, ends = starts[inside := steps[starts] > 0], ends[inside]
        period = steps[starts]
        size = ends - 1 + period + length - starts
        long = size >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.stack([starts, size, period], axis=1)[long])
    runs = np.concatenate(found)
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def first_periods_only(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """Words that no run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats; of equal ones, the first by start and period."""
    stronger = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    return F.aggregate(runs, F.get(runs, F.lit(0)), stronger)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find periodic runs of words in every text and keep one period of each.

    Words are parted by ASCII white space and numbered from 0.  A run is a
    stretch of at least 24 words and three periods in which words one smallest
    period apart are equal, and that no neighbouring word continues.  Returns
    ``doc_id``, ``runs`` (start, length and period, by start and then period)
    and ``collapsed``, the other words and the first period of every run,
    joined by single spaces.

    A null text counts as empty; a text without words has no runs and an empty
    ``collapsed``.  Every row is treated alone, repeated ones too.  Texts of any
    length are taken whole: time grows with n log n at worst.  Other columns
    are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column("text")):
                whole = data.tobytes()
                texts = [whole[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                number: defaultdict[bytes | int, int] = defaultdict(count().__next__)
                numbers: list[int] = []
                firsts, long = [], [k for k, words in enumerate(texts) if len(words) >= LEAST_WORDS]
                for k in long:
                    firsts.append(len(numbers))
                    numbers += map(number.__getitem__, texts[k])
                    numbers.append(number[k])  # a mark that occurs once, so that nothing repeats across texts
                runs = periodic_runs(np.array(numbers, np.int64))
                owner = np.searchsorted(firsts, runs[:, 0], side="right") - 1
                runs[:, 0] -= np.array(firsts, np.int64)[owner]
                holder = np.array(long, np.int64)[owner]
                ends = np.searchsorted(holder, np.arange(len(texts) + 1))
                for k in np.unique(holder).tolist():
                    texts[k] = first_periods_only(texts[k], runs[ends[k] : ends[k + 1]])
                fields = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, stop - start),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
                        pa.array([b" ".join(words) for words in texts], pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(collapse, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")
