"""Wrappers of web hosts: what their pages share, inferred by aligning them.

A wrapper has an entry for every place, that is a nesting of containers, with
its parts in page order.  A part is a fixed text, an inner place, or a slot for
text that varies.  Two pages, or two wrappers, are aligned place by place.
Parts that both have are matched in order.  What one of them lacks becomes
optional, and a text that few pages share dissolves into a slot.

Aligned entries are again entries, so every task aligns its own pages, and the
results are merged in stages of bounded groups.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts as [key, pages, company]: a fixed text lists keys of texts that it stands
# with; an inner place and a slot (key 0) have no company.
Parts = list[list]
SLOT = 0
# Least pages that a fixed text stands on, each with another longest text, so copies count once.
FIXED_PAGES = 4
# A text on less than one in so many pages varies.
RARE = 8
# Partial wrappers that are merged at once.
FAN_IN = 64


def matches(left: Parts, right: Parts) -> list[tuple[int, int]]:
    """Longest run of equal parts that stand in the same order on both sides, as pairs of places."""
    where: dict[int, list[int]] = {}
    for i, part in enumerate(left):
        where.setdefault(part[0], []).append(i)
    used: Counter[int] = Counter()
    tails: list[int] = []  # for every length, the smallest left place that ends such a run
    ends: list[tuple] = []  # the run itself, as (pair, run before)
    for j, (key, *_) in enumerate(right):
        if key == SLOT or used[key] >= len(where.get(key, ())):
            continue
        i = where[key][used[key]]
        used[key] += 1
        n = bisect_left(tails, i)
        run = ((i, j), ends[n - 1] if n else None)
        tails[n:], ends[n:] = [i, *tails[n + 1 :]], [run, *ends[n + 1 :]]
    run, found = ends[-1] if ends else None, []
    while run:
        found.append(run[0])
        run = run[1]
    return found[::-1]


def settle(parts: Parts, pages: int, varies: Callable[[list], bool]) -> Parts:
    """Turn texts that vary into slots, and neighbouring slots into one."""
    settled: Parts = []
    for key, count, company in parts:
        if company is not None and varies([key, count, company]):
            key, company = SLOT, None
        if key == SLOT and settled and settled[-1][0] == SLOT:
            settled[-1][1] = min(pages, settled[-1][1] + count)
        else:
            settled.append([key, count, company])
    return settled


def align(left: Parts, right: Parts, pages: int) -> Parts:
    """One place of two wrappers as one; ``pages`` is the number of pages behind both."""
    merged, i, j = [], 0, 0
    for a, b in matches(left, right):
        merged += left[i:a] + right[j:b]
        key, count, company = left[a]
        if company is not None:
            company = sorted({*company, *right[b][2]})[:FIXED_PAGES]
        merged.append([key, count + right[b][1], company])
        i, j = a + 1, b + 1
    return settle(merged + left[i:] + right[j:], pages, lambda part: part[1] * RARE < pages)


def boilerplate(parts: Parts, pages: int) -> list[int]:
    """Fixed texts of a place that stand before or after all that varies there.

    Fixed texts in between, such as headings that all recipes of a host have,
    belong to the article.
    """
    parts = settle(parts, pages, lambda part: len(part[2]) < FIXED_PAGES)
    varying = [k for k, (_, count, company) in enumerate(parts) if company is None and 2 * count >= pages]
    first, last = (varying[0], varying[-1]) if varying else (len(parts), -1)
    return [key for k, (key, count, company) in enumerate(parts) if company is not None and 2 * count > pages and not first < k < last]


def fixed_texts(pages: DataFrame, parts_of: Callable[[str], dict[int, Parts]]) -> DataFrame:
    """Fixed texts around the articles of every host (``host``, ``fixed``), from all rows of ``host, html``.

    ``parts_of`` gives the parts of a page at each of its places.
    """
    schema = "host string, place long, lot int, pages long, parts string"

    def merged(rows: Iterator[tuple]) -> pa.RecordBatch:
        entries: dict[tuple, tuple[int, Parts]] = {}
        for *key, count, parts in rows:
            known, found = entries.get(tuple(key), (0, []))
            entries[tuple(key)] = known + count, align(found, parts, known + count) if known else parts
        out = [(*key, total, json.dumps(parts)) for key, (total, parts) in entries.items()]
        types = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string())
        columns = zip(*out, strict=True) if out else ((),) * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["host", "place", "lot", "pages", "parts"])

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield merged(
            (host, place, 0, 1, parts)
            for batch in batches
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True)
            for place, parts in parts_of(html.as_py()).items()
        )

    def align_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("host", "place", "lot", "pages", "parts")
        yield merged(
            (*key, json.loads(parts)) for batch in batches for *key, parts in zip(*(batch.column(c).to_pylist() for c in columns), strict=True)
        )

    def find_fixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [boilerplate(json.loads(p), n) for p, n in zip(batch.column("parts").to_pylist(), batch.column("pages").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.list_(pa.int64()))], ["host", "texts"])

    entries = pages.select("host", "html").mapInArrow(align_pages, schema).withColumn("lot", F.spark_partition_id()).checkpoint()
    lots = entries.agg(F.max("lot")).first()[0] or 0
    while lots:
        lots //= FAN_IN
        entries = entries.withColumn("lot", (F.col("lot") / FAN_IN).cast("int")).repartition("host", "place", "lot").mapInArrow(align_entries, schema)
    fixed = entries.mapInArrow(find_fixed, "host string, texts array<long>").select("host", F.explode("texts").alias("text"))
    return fixed.groupBy("host").agg(F.collect_set("text").alias("fixed"))
