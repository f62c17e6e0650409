"""Uniformly random shards of exact size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.session import checkpoint_dir

# Largest slice of a shard that one task sorts.
SLICE_ROWS = 1_000_000
# What Stirling's formula leaves of log(n!), for n from 0 (unused) to 15.
STIRLING_REST = np.array([0.0] + [math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi) for n in range(1, 16)])


def even_sizes(total: int, parts: int) -> np.ndarray:
    """Sizes that add up to total and differ by one at most."""
    return total // parts + (np.arange(parts) < total % parts).astype(np.int64)


def log_binomial(x: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log probability of ``x`` successes in ``n`` trials, by its distance from the mean.

    Factorials of large numbers never come up, so it stays precise for trillions.
    """

    def rest(k: np.ndarray) -> np.ndarray:
        large = np.maximum(k, 16.0)
        return np.where(k < 16, STIRLING_REST[np.minimum(k, 15).astype(np.int64)], (1 / 12 - (1 / 360 - 1 / (1260 * large**2)) / large**2) / large)

    def deviance(k: np.ndarray, mean: np.ndarray) -> np.ndarray:
        off = (k - mean) / mean
        return mean * ((1 + off) * np.log1p(off) - off)

    inner = (x > 0) & (x < n)
    k, m = np.where(inner, x, 1.0), np.where(inner, n, 2.0)
    spread = 0.5 * np.log(2 * np.pi * k * (1 - k / m))
    inside = rest(m) - rest(k) - rest(m - k) - deviance(k, m * p) - deviance(m - k, m * (1 - p)) - spread
    return np.where(inner, inside, np.where(x > 0, n * np.log(p), n * np.log1p(-p)))


def draw_first(first: np.ndarray, second: np.ndarray, taken: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """How many of ``taken`` balls are of the first of two colours, for many urns at once.

    Rejection under a flat top with exponential tails, which covers every
    log-concave distribution, needs some four rounds at any size.
    """
    drawn = np.maximum(0, taken - second)
    todo = np.flatnonzero(drawn < np.minimum(first, taken))
    a, b, t = (x[todo].astype(np.float64) for x in (first, second, taken))
    low, high, p = np.maximum(0, t - b), np.minimum(a, t), t / (a + b)
    log_mass = lambda x, k: log_binomial(x, a[k], p[k]) + log_binomial(t[k] - x, b[k], p[k]) - log_binomial(t[k], a[k] + b[k], p[k])
    mode = np.clip(np.floor((t + 1) * ((a + 1) / (a + b + 2))), low, high)
    peak = log_mass(mode, slice(None))
    top = np.exp(peak)
    width = 1 + top / 2
    left = np.arange(len(todo))
    while len(left):
        w, height = width[left], top[left]
        u, v, accept = rng.random((3, len(left)))
        far = np.where(u * (1 + w) <= w, v * w, w - np.log1p(-v))
        x = mode[left] + np.rint(far / height) * rng.choice((-1, 1), len(left))
        fits = (x >= low[left]) & (x <= high[left])
        ratio = np.exp(log_mass(np.where(fits, x, mode[left]), left) - peak[left])
        done = fits & (accept * np.minimum(1, np.exp(w - far)) <= ratio)
        drawn[todo[left[done]]] = x[done].astype(np.int64)
        left = left[~done]
    return drawn


def draw_counts(colors: np.ndarray, taken: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each colour are among ``taken`` balls drawn without return.

    The colours are halved again and again, and each half's share is drawn exactly.
    """
    levels = [np.pad(colors, (0, (1 << (len(colors) - 1).bit_length()) - len(colors)))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    drawn = np.array([taken], np.int64)
    for level in levels[-2::-1]:
        first, second = level.reshape(-1, 2).T
        share = draw_first(first, second, drawn, rng)
        drawn = np.stack([share, drawn - share], axis=1).ravel()
    return drawn[: len(colors)]


def matrix_row(part: int, part_rows: np.ndarray, slices: np.ndarray, seed: int) -> np.ndarray:
    """Rows that one partition sends to each slice.

    The communication matrix has the partition sizes and the slice sizes as
    its margins.  It is drawn by halving the partitions; each half's share is
    seeded by its bounds, so every task finds its own row alone, and a task
    that runs again finds the same row.
    """
    ends = np.concatenate([[0], np.cumsum(part_rows)])
    low, high, left = 0, len(part_rows), slices.astype(np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        first = draw_counts(left, int(ends[middle] - ends[low]), np.random.default_rng([seed, low, high]))
        low, high, left = (low, middle, first) if part < middle else (middle, high, left - first)
    return left


def uniform_shards(
    docs: DataFrame, shards: int = 40, seed: int = 17, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal rows into shards whose sizes differ by one row at most.

    Every assignment with those sizes is equally likely.  Returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard from 0 without gaps.

    Each partition learns how many of its rows go to every slice of a shard,
    deals them in random order, and the slices are shuffled again after the
    exchange.  A slice has at most ``SLICE_ROWS`` rows, so neither a shard nor
    a frequent text is ever sorted by one task.  Only ids, sizes and checksums
    move.

    A null text counts as empty, repeated rows and null ids are dealt like any
    other row, and an empty table gives an empty result.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).checkpoint()  # fixes the partitions that the matrix is drawn for
    rows = rows.withColumn("part", F.spark_partition_id())
    counted = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
    part_rows = np.array([counted.get(k, 0) for k in range(max(counted, default=-1) + 1)], np.int64)
    total = int(part_rows.sum())
    per_shard = max(1, -(-total // (shards * SLICE_ROWS)))
    shard_rows = even_sizes(total, shards)
    slices = np.concatenate([even_sizes(int(n), per_shard) for n in shard_rows])
    starts = np.concatenate([np.concatenate([[0], np.cumsum(s)[:-1]]) for s in slices.reshape(shards, per_shard)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, done, rng = None, 0, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if order is None:
                part = batch.column("part")[0].as_py()
                rng = np.random.default_rng([seed, part])
                order = rng.permutation(np.repeat(np.arange(len(slices)), matrix_row(part, part_rows, slices, seed)))
            slice_no = order[done : done + batch.num_rows]
            done += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "size", "text_crc32")),
                    pa.array(slice_no // per_shard, pa.int32()),
                    pa.array(slice_no % per_shard, pa.int32()),
                    pa.array(starts[slice_no], pa.int64()),
                    pa.array(rng.integers(0, 2**62, batch.num_rows), pa.int64()),
                ],
                ["doc_id", "size", "text_crc32", "shard", "slice", "start", "draw"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    dealt = rows.mapInArrow(
        deal, f"doc_id {id_type}, size long, text_crc32 long, shard int, slice int, start long, draw long"
    )
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("draw", "doc_id", "text_crc32"))
    return dealt.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + place - 1).alias("slot"))
