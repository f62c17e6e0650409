"""Documents whose sets of word shingles are nearly equal, found exactly."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.components import connected_components
from stockledger.llm.hot_keys import broadcast_small
from stockledger.llm.ngram_model import each_text
from stockledger.llm.textbatch import SpanHasher, mix, runs
from stockledger.llm.toxicity import LOWER
from stockledger.session import checkpoint_dir

IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# The largest set of a size band over the smallest.
BAND_GROWTH = 1.25
# Signatures worth spending to keep two sets of a band from sharing a key for nothing.
SHARED_KEY_COST = 3e4
BAND_KEY = np.uint64(0xE7037ED1A0B428DB)


def shingle_set(data: np.ndarray, width: int, hashed: SpanHasher) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    Letters A to Z are lower-cased and words are parted by ASCII white space.
    A text of fewer words is one shingle; one without words has none.
    """
    data = LOWER[data]
    words = hashed(data, *runs(~IS_SPACE[data]))
    if len(words) == 0:
        return words
    n = min(width, len(words))
    shingles = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        shingles = mix((shingles ^ words[k : k + len(shingles)]) * np.uint64(0xD6E8FEB86659FD93))
    return np.unique(shingles)


def band_starts(limit: int) -> tuple[int, ...]:
    """Smallest sizes of the bands, up to the limit."""
    starts = [1]
    while starts[-1] <= limit:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
    return tuple(starts)


def spare_counts(most: int) -> list[int]:
    """Numbers of spare segments to choose from: all small ones, then some eight for each doubling."""
    found = [0]
    while found[-1] < most:
        found.append(found[-1] + max(1, found[-1] // 8))
    return found


def share_short(tokens: int, segments: int, groups: int, spare: int) -> float:
    """Estimated share of sets of this size that have more unsigned segments than spare ones."""
    if groups:  # all tokens of a segment may lie in the group that is left out
        unsigned = groups * (1 - (groups - 1) / groups / segments) ** tokens - (groups - 1) * (1 - 1 / segments) ** tokens
    else:
        unsigned = (1 - 1 / segments) ** tokens + tokens / segments * (1 - 1 / segments) ** (tokens - 1)
    mean = segments * max(unsigned, 1e-300)
    logs = np.log(np.maximum(np.arange(spare + 1), 1)).cumsum()
    return max(0.0, 1 - float(np.exp(np.arange(spare + 1) * math.log(mean) - mean - logs).sum()))


def allocation(largest: int, percent: int) -> tuple[int, int, int]:
    """Segments for a band, groups in each (0: single tokens, below: see last), and spare segments.

    Two sets of at most ``largest`` tokens that reach the similarity differ in
    h tokens at most, so among h // 2 + 1 segments one differs by one token or
    none.  A signature leaves out one group of a segment's tokens, or one token.
    More groups make it tell more but cost more of them.  Where a segment has
    nothing left to sign, a spare one stands in.  Small sets that differ in one or
    two tokens at most need no segments: so many tokens of the whole set are
    left out, and their number stands, negative, for the groups.

    Sets short of spare segments share keys with all their like, so the cost of
    this grows with the square of their share.
    """
    h = 2 * largest * (100 - percent) // (100 + percent)
    if h == 0:
        return 1, 1, 0
    least = max(2, int(largest * percent / 100 / BAND_GROWTH))
    choices = [(1 + largest + (largest * (largest - 1) // 2 if h == 2 else 0), 1, -h, 0)] if h <= 2 else []
    for groups in (0, 2, 3, 4):
        for spare in spare_counts(h // 2 + 3):
            segments = h // 2 + 1 + spare
            count = segments * groups if groups else largest + segments
            choices.append((count + SHARED_KEY_COST * share_short(least, segments, groups, spare) ** 2, segments, groups, spare))
    return min(choices)[1:]


def sums_without(values: np.ndarray, most: int) -> np.ndarray:
    """Sums of all values, and of all but one or, if ``most`` is 2, but two; some value always stays."""
    total = values.sum()
    found = [np.array([total])]
    if len(values) > 1:
        found.append(total - values)
    if most == 2 and len(values) > 2:
        first, second = np.triu_indices(len(values), 1)
        found.append(total - values[first] - values[second])
    return np.concatenate(found)


def signatures(tokens: np.ndarray, percent: int, allocate: Callable[[int, int], tuple[int, int, int]] = allocation) -> np.ndarray:
    """Keys of which two sets that reach the similarity share at least one."""
    size, found = len(tokens), []
    if size == 0:
        return tokens
    starts = band_starts(1 << (2 * size).bit_length())
    band = int(np.searchsorted(starts, size, side="right")) - 1
    place, values = tokens >> np.uint64(20), mix(tokens ^ np.uint64(0xA0761D6478BD642F))
    while starts[band] * percent <= size * 100:  # the next band holds larger partners
        segments, groups, spare = allocate(starts[band + 1] - 1, percent)
        if groups < 0:
            found.append(mix(sums_without(values, -groups) + mix(np.array([band + 1], np.uint64))))
            band += 1
            continue
        cells = segments * max(groups, 1)
        cell = (place % np.uint64(cells)).astype(np.uint16 if cells < 1 << 16 else np.int64)
        order = np.argsort(cell, kind="stable")
        counts = np.bincount(cell, minlength=cells)
        filled = np.flatnonzero(counts)
        sums = np.zeros(cells, np.uint64)
        sums[filled] = np.add.reduceat(values[order], np.cumsum(counts)[filled] - counts[filled])
        salt = mix((np.arange(cells, dtype=np.uint64) << np.uint64(12)) + np.uint64(band + 1))
        if groups > 1:
            by_segment, held = sums.reshape(segments, groups), counts.reshape(segments, groups)
            rest = (by_segment.sum(axis=1, keepdims=True) - by_segment).ravel()
            left = held.sum(axis=1, keepdims=True) - held
            found.append(mix(rest + salt)[left.ravel() > 0])
            empty = np.flatnonzero((left == 0).any(axis=1))
        else:
            found.append(mix(sums + salt)[filled])
            empty = np.flatnonzero(counts < 2)
            if groups == 0:
                several = counts[cell] > 1
                found.append(mix(sums[cell] - values + salt[cell])[several])
        if groups != 1 and len(empty) > spare:
            found.append(mix(empty.astype(np.uint64) + np.array([band + 1], np.uint64) * BAND_KEY))
        band += 1
    return np.unique(np.concatenate(found))


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Parities of the number of tokens at each of at least as many places as there are tokens.

    Every token in which two sets differ changes one bit, so sets differ in at
    least as many tokens as their sketches do in bits.  The number of places is
    a power of two; combining a sketch's halves gives the one of half the size.
    """
    places = 1 << max(9, (max(len(tokens), 1) - 1).bit_length())
    odd = np.bincount((mix(tokens ^ BAND_KEY) & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_reach(a: str, b: str, percent: int) -> Column:
    """Whether two sets' sizes and sketches leave room for the similarity."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    sketches = F.col(f"{a}.sketch"), F.col(f"{b}.sketch")
    words = F.least(*map(F.size, sketches))
    differ = lambda x, y: x.bitwiseXOR(y)

    def folded(bits: Column) -> Column:
        halves = F.zip_with(F.slice(bits, F.lit(1), words), F.slice(bits, words + 1, words), differ)
        return F.when(F.size(bits) > words, halves).otherwise(bits)

    apart = F.zip_with(*map(folded, sketches), lambda x, y: F.bit_count(differ(x, y)))
    bits = F.aggregate(apart, F.lit(0), lambda total, n: total + n)
    # Sets of sizes this close have sketches of equal size, or one of twice the other.
    close = F.least(*sizes) * 100 >= F.greatest(*sizes) * percent
    return close & F.when(close, bits * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent))


def linked_sets(
    docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that are linked by near-equal shingle sets.

    Two documents link when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Tokens are hashed into segments whose number depends on the size band, so
    that every linked pair shares a signature.  Equal sets are one class with
    one representative.  Each signature first pairs its sets with one centre.
    Pairs that share a signature but no component yet are then compared as
    well, so no link is lost, while a large group of near copies costs about
    one comparison for each member and centre.  Pairs whose sketches already
    differ in too many bits are passed over before their sets are fetched.

    Null, empty and blank texts have an empty set and link with nothing.
    Repeated rows link when their set isn't empty.  Rows with a null id are
    left out.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = SpanHasher()
        for batch in batches:
            sets = [shingle_set(t, width, hashed) for t in each_text(batch.column("text"))]
            keys = [[int(x.sum()), int(mix(x ^ BAND_KEY).sum())] for x in sets]
            sketches = [sketch(x) for x in sets]
            ends = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in sets], pa.int64()),
                    *(pa.array(np.array([k[i] for k in keys], np.uint64).view(np.int64)) for i in (0, 1)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*sketches, np.zeros(0, np.int64)]))),
                ],
                ["doc_id", "n_shingles", "key_1", "key_2", "sketch"],
            )

    schema = f"doc_id {id_type}, n_shingles long, key_1 long, key_2 long, sketch array<long>"
    described = texts.mapInArrow(describe, schema).checkpoint()
    set_key = ["n_shingles", "key_1", "key_2"]
    classes = (
        described.where("n_shingles > 0").groupBy(set_key).agg(F.min("doc_id").alias("rep"), F.min("sketch").alias("sketch")).checkpoint()
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, allocate = SpanHasher(), lru_cache(maxsize=None)(allocation)
        for batch in batches:
            for rep, text in zip(batch.column("doc_id"), each_text(batch.column("text")), strict=True):
                found = signatures(shingle_set(text, width, hashed), percent, allocate).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(rep, len(found)), pa.array(found)], ["rep", "signature"])

    # One text of each class is signed.  Where few texts are left out, all others stay where they are.
    reps = classes.select(F.col("rep").alias("doc_id"))
    others = described.where("n_shingles > 0").select("doc_id").join(reps, "doc_id", "left_anti").distinct().checkpoint()
    few = broadcast_small(others)
    chosen = texts.join(reps, "doc_id", "left_semi") if few is others else texts.join(few, "doc_id", "left_anti")
    by_id = Window.partitionBy("signature").orderBy("rep")
    buckets = (
        chosen.mapInArrow(sign, f"rep {id_type}, signature long")
        .withColumn("centre", F.first("rep").over(by_id))
        .withColumn("other", F.coalesce(F.lag("rep").over(by_id), F.lead("rep").over(by_id)))
        .where("other is not null")
        .drop("other")
        .checkpoint()
    )

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = SpanHasher()
        for batch in batches:
            sets = [shingle_set(t, width, hashed).tobytes() for t in each_text(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["rep", "tokens"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
        sets = (
            texts.join(broadcast_small(ids), "doc_id", "left_semi")
            .mapInArrow(shingle_sets, f"rep {id_type}, tokens binary")
            .dropDuplicates(["rep"])
            .checkpoint()
        )
        left, right = (sets.select(F.col("rep").alias(k), F.col("tokens").alias(v)) for k, v in (("a", "x"), ("b", "y")))
        joined = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
        return joined.mapInArrow(similar, f"a {id_type}, b {id_type}")

    sketched = classes.select("rep", "n_shingles", "sketch")
    to_centre = (
        buckets.where("rep <> centre").select(F.col("centre").alias("a"), F.col("rep").alias("b")).distinct()
        .join(sketched.alias("l"), F.col("a") == F.col("l.rep"))
        .join(sketched.alias("r"), F.col("b") == F.col("r.rep"))
        .where(may_reach("l", "r", percent))
        .select("a", "b")
    )
    links = verify(to_centre).checkpoint()
    found = connected_components(links)
    labelled = buckets.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "signature", "rep", "centre", F.coalesce("component", "rep").alias("component")
    )
    span = labelled.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = labelled.join(span.where("low <> high").select("signature"), "signature").join(sketched, "rep")
    left, right = apart.alias("l"), apart.alias("r")
    across = (
        left.join(right, (F.col("l.signature") == F.col("r.signature")) & (F.col("l.component") != F.col("r.component"))
                  & (F.col("l.rep") < F.col("r.rep")) & (F.col("l.rep") != F.col("l.centre")) & may_reach("l", "r", percent))
        .select(F.col("l.rep").alias("a"), F.col("r.rep").alias("b"))
        .distinct()
    )
    more = verify(across).checkpoint()
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))
    by_set = classes.select(*set_key, "rep").join(found.withColumnRenamed("node", "rep"), "rep", "left")
    return described.select("doc_id", *set_key).join(by_set, set_key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id")
    )
