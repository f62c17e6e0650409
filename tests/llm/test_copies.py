"""Copies, near copies, repeated spans and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger.llm import decontaminate, exact_dedup, repeated_spans, similar_sets

SCHEMA = "doc_id long, text string, score double, n string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts: copies, near copies, shared passages, repetition and odd rows."""
    rng = random.Random(7)
    words = [f"w{k}é" if k % 9 == 0 else f"w{k}" for k in range(400)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    base, passage, out = draw(120), " ".join(draw(60)), []
    for _ in range(25):
        near = list(base)
        for _ in range(rng.randrange(3)):
            near[rng.randrange(len(near))] = rng.choice(words)
        out.append(" ".join(near))
    out += [" ".join(draw(20)) + " " + passage + " " + " ".join(draw(rng.randrange(30))) for _ in range(12)]
    out += [" ".join(draw(n)) for n in (1, 2, 3, 5, 10, 14, 19, 4000)]
    out += ["Und " * 300, "und\tund  und", "", None, None, " \n ", "a  b", "a b", "a\n\tb", "A B"]
    return list(enumerate(out))


def frame(spark, rows):
    return spark.createDataFrame([(k, t, 0.5, "x") for k, t in rows], SCHEMA)


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text).cast("string")])
def test_exact_copies_even_when_digests_clash(spark, texts, digest):
    extra = {"digest": digest} if digest else {}
    found = exact_dedup.exact_duplicates(frame(spark, texts), **extra).collect()
    groups: dict[str, list[int]] = {}
    for k, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    expected = {k: (ids[0], len(ids), k == ids[0]) for ids in groups.values() for k in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5)])
def test_near_copies_lose_no_link(spark, texts, percent, width):
    sets = {}
    for k, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[k] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    component = {k: k for k in sets}
    linked = [
        (a, b) for a in sets for b in sets
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while lower := [(a, b) for a, b in linked if component[b] < component[a]]:
        for a, b in lower:
            component[a] = min(component[a], component[b])
    found = similar_sets.linked_sets(frame(spark, texts), percent, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), component[k]) for k in sets}


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_repeated_spans_by_brute_force(spark, texts, group_rows):
    data = {k: (t or "").encode() for k, t in texts}
    seen: dict[bytes, int] = {}
    for d in data.values():
        for p in range(len(d) - 199):
            seen[d[p : p + 200]] = seen.get(d[p : p + 200], 0) + 1
    expected = {}
    for k, d in data.items():
        covered = {q for p in range(len(d) - 199) if seen[d[p : p + 200]] > 1 for q in range(p, p + 200)}
        spans = sum(q - 1 not in covered for q in covered)
        kept = bytes(c for q, c in enumerate(d) if q not in covered)
        expected[k] = (len(d), len(covered), spans, hashlib.sha256(kept).hexdigest())
    found = repeated_spans.remove_repeats(frame(spark, texts), group_rows=group_rows).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_deep_shallow_sorting():
    rng = random.Random(3)
    texts = {bytes(rng.choice(b"ab") for _ in range(rng.choice((0, 7, 16, 40, 90)))) for _ in range(300)}
    assert repeated_spans.deep_shallow(list(texts)) == sorted(texts)


def test_benchmark_items_inside_long_documents(spark, texts):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = [*texts, (100, "x " * 3000 + item.upper().replace(" ", ", ") + " y" * 3000), (101, item.replace("twelve", "12")),
            (102, item.replace("six", "6")), (103, "yes no"), (104, "well yes no well")]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "Yes, no!")], "item_id long, text string")
    found = decontaminate.contained_items(frame(spark, docs), items).collect()
    assert {(r.doc_id, r.item_id): r.n_shared for r in found} == {(100, 1): 8, (101, 1): 7, (103, 4): 1, (104, 4): 1}


def test_benchmark_items_equal_brute_force(spark):
    """Made-up texts over few words, so that short and long items occur by chance."""
    rng = random.Random(11)
    draw = lambda n: " ".join(rng.choice("abcdef") for _ in range(n))
    docs = [(k, draw(rng.choice([0, 1, 3, 6, 40, 400]))) for k in range(60)] + [(60, "他说今天天气很好，我们去公园吧"), (61, None)]
    items = [(k, draw(1 + k % 9)) for k in range(40)] + [(40, "今天天气很好"), (41, "公园"), (42, "明天"), (43, None)]

    def cut(text, width):
        found = re.findall(r"[a-z]+|[\u4e00-\u9fff]", text or "")
        return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)}, len(found)

    expected = {}
    for item, text in items:
        width = min(5, cut(text, 1)[1])
        for doc, body in docs if width else []:
            parts = cut(text, width)[0]
            shared = len(parts & cut(body, width)[0])
            if shared * 100 >= 80 * len(parts):
                expected[doc, item] = shared
    found = decontaminate.contained_items(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.n_shared for r in found} == expected and len(found) == len(expected)
    assert {(60, 40), (60, 41)} <= set(expected)


def test_empty_tables(spark):
    empty = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        exact_dedup.exact_duplicates(empty), similar_sets.linked_sets(empty), repeated_spans.remove_repeats(empty),
        decontaminate.contained_items(empty, items),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    compared = 0
    for _ in range(1500):
        x = np.unique(rng.integers(0, 2**63, int(np.exp(rng.uniform(0, 6.5))) + 1).astype(np.uint64))
        changed = int(rng.integers(0, 2 * len(x) * (100 - percent) // (100 + percent) + 1))
        added = rng.integers(0, 2**63, changed - changed // 2).astype(np.uint64)
        y = np.unique(np.concatenate([x[changed // 2 :], added]))
        both = len(np.intersect1d(x, y))
        if both and 100 * both >= percent * (len(x) + len(y) - both):
            compared += 1
            assert len(np.intersect1d(similar_sets.signatures(x, percent), similar_sets.signatures(y, percent)))
            bits = sum(int(v).bit_count() for v in (similar_sets.sketch(x) ^ similar_sets.sketch(y)).view(np.uint64))
            assert bits <= len(x) + len(y) - 2 * both
    assert compared > 500


@pytest.mark.parametrize(("sizes", "share"), [((3, 8), 0.0), ((8, 20), 1e-4), ((20, 60), 1e-5)])
def test_short_different_sets_share_few_signatures(sizes, share):
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 2**63, int(rng.integers(*sizes))).astype(np.uint64)) for _ in range(3000)]
    keys = np.concatenate([similar_sets.signatures(x, 80) for x in sets])
    _, held = np.unique(keys, return_counts=True)
    assert (held * (held - 1) / 2).sum() <= share * len(sets) * (len(sets) - 1) / 2


def test_signatures_of_a_very_long_text_are_quick():
    rng = np.random.default_rng(6)
    x = np.unique(rng.integers(0, 2**63, 300_000).astype(np.uint64))
    assert len(similar_sets.signatures(x, 80)) < 2 * len(x)
    assert similar_sets.allocation(300_000, 80)[0] > 30_000
