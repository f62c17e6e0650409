"""Web archives, periodic runs and Merkle proofs against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockledger.llm import merkle, web_archive
from stockledger.llm.hot_keys import attach_groups
from stockledger.llm.periodic_runs import collapse_runs, periodic_runs, strongest_run
from stockledger.session import new_run_dir


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal run, by trying all periods at all places."""
    out = []
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for k, equal in enumerate(same):
            if not equal:
                length = k - start + period
                part = words[start : start + length]
                smaller = any(part[p:] == part[:-p] for p in range(1, period))
                if length >= max(24, 3 * period) and not smaller:
                    out.append((start, length, period))
                start = k + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def periodic_words(rng: random.Random) -> list[int]:
    """Made-up word numbers in which some stretches repeat."""
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(180))]
    for _ in range(rng.randrange(4)):
        if len(words) > 30:
            period, start = rng.randrange(1, len(words) // 3), rng.randrange(len(words))
            for k in range(start + period, min(len(words), start + period * rng.randrange(2, 8))):
                words[k] = words[k - period]
    return words


def test_every_run_is_found_once():
    rng = random.Random(3)
    for _ in range(600):
        words = periodic_words(rng)
        assert [tuple(r) for r in periodic_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_runs_collapse_to_their_first_period(spark):
    rng = random.Random(4)
    texts = [" ".join(f"é{w}" for w in periodic_words(rng)) for _ in range(60)]
    texts += [None, "", " \n\t", "a " * 23, "a " * 24, "a b " * 30, "x y " * 40_000]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in collapse_runs(rows).withColumn("best", strongest_run(F.col("runs"))).collect()}
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 80_000, 2)] if len(words) == 80_000 else plain_runs(words)
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in found[k].runs] == runs
        assert found[k].collapsed.encode() == b" ".join(w for n, w in enumerate(words) if n not in dropped)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        assert best == (found[k].best and tuple(found[k].best))
    assert collapse_runs(rows.limit(0)).count() == 0


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> str:
    while len(leaves) > 1:
        leaves = [digest(leaves[k : k + 16]) for k in range(0, len(leaves), 16)]
    return leaves[0]


@pytest.mark.parametrize("leaves", [1, 2, 15, 16, 17, 255, 256])
def test_log_positions_follow_from_subtree_sizes(leaves):
    nodes = [digest([str(k)]) for k in range(leaves)]
    height = 0 if leaves == 1 else 1 if leaves <= 16 else 2
    log = merkle.append_log(nodes, height)
    for level in range(height + 1):
        assert [log[merkle.log_position(level, k, leaves, height)] for k in range(len(nodes))] == nodes
        nodes = [digest(nodes[k : k + 16]) for k in range(0, len(nodes), 16)]


def test_every_proof_leads_to_the_root(spark):
    sizes = {"big": 4500, None: 257, "é": 17, "": 1, "b": 16}
    rows = [(k, source, None if k % 7 == 0 else f"T{k}", "x") for source, n in sizes.items() for k in range(n)]
    rows += [(None, "b", "no id", "x"), (3, "b", "T3", "x")]  # a null id and a repeated row
    random.Random(5).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string")
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("text"))
    copy = merkle.leaf_digest(F.col("doc_id"), F.lower("text"))
    folded = merkle.folded_root(F.col("presented"), F.col("steps"))
    found = merkle.prove_rows(docs, leaf, presented=copy).withColumn("folded", folded).collect()

    field = lambda v: "-" if v is None else f"{len(str(v))}:{v}"
    trees: dict[str | None, list[tuple]] = {}
    for k, source, text, _ in rows:
        trees.setdefault(source, []).append((k is not None, k or 0, digest([field(k), field(text)])))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [plain_tree([leaf for *_, leaf in sorted(trees[s])]) for s in order]
    assert len(found) == len(rows)
    assert {r.root for r in found} == {plain_tree(subroots)} and {r.subroot for r in found} == set(subroots)
    assert sorted(r.leaf for r in found) == sorted(leaf for t in trees.values() for *_, leaf in t)
    assert all((r.folded == r.root) == (r.presented == r.leaf) for r in found)
    assert {r.presented == r.leaf for r in found} == {True, False}
    assert merkle.prove_rows(docs.limit(0), leaf).count() == 0


def test_archive_gives_every_page_back(spark):
    """Made-up pages: copies, small and empty ones, odd and frequent addresses."""
    rng = random.Random(6)
    long = ["é" * 500, "<p>\r\n\r\n" * 200, "x" * 999, "x" * 1000]
    pages = [(k, f"http://h{rng.randrange(30)}.example.com/{rng.randrange(9)}?q", rng.choice([*long, str(k) * 400])) for k in range(1500)]
    pages += [(2000 + k, "https://Hot.example.org:81/", "hot" * 400) for k in range(1200)]
    pages += [(4000, None, None), (4001, "", ""), (4002, "no address\n", "a"), (4003, "http://user@[::1/é \t", "x" * 1000)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, file string").repartition(5)
    folder = new_run_dir(spark, "archive_test")
    web_archive.write_archive(table, folder)
    found = web_archive.read_captures(web_archive.find_captures(spark, folder, table), folder).collect()

    latest: dict[str, int] = {}
    for k, _, html in pages:
        latest[html or ""] = k
    assert len(found) == len(pages)
    by_id = {int(r.page_id): r for r in found}
    for k, url, html in pages:
        data, row = (html or "").encode(), by_id[k]
        refers_to = latest[html or ""] if len(data) >= 1000 and latest[html or ""] != k else None
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if refers_to is None else ("revisit", str(refers_to)))
        assert row.payload == (data if refers_to is None else None)
    some = spark.createDataFrame([("http://HOT.example.org:81/",), ("http://none.example.org/",)], "url string")
    assert web_archive.find_captures(spark, folder, some).count() == 1200

    empty = new_run_dir(spark, "archive_test")
    web_archive.write_archive(table.limit(0), empty)
    assert web_archive.read_captures(web_archive.find_captures(spark, empty, table), empty).count() == 0


def test_groups_reach_their_rows(spark):
    """A group with most rows, small ones and rows without a key."""
    rows = spark.range(5000).selectExpr("id", "case when id % 3 > 0 then 'hot' when id % 2 = 0 then 'k' || id end as name", "'x' as value")
    groups = rows.where("name is not null").groupBy("name").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    found = attach_groups(rows, groups, "name", "n", "last").collect()
    assert len(found) == 5000
    assert all(r["last"] == (4999 if r.name == "hot" else r.id if r.name else None) for r in found)
