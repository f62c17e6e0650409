"""Scores, languages, subwords, shards, pages and the pipeline."""

from __future__ import annotations

import math
import os
import subprocess
import sys
import time

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from stockledger.llm import language_id, page_text, quality, queries, sharding, subwords, toxicity, wrappers
from tests.conftest import data_root

ODD = [(1, ""), (2, None), (3, "  "), (4, "ok ✓ 漢字 ▁ \t!"), (4, "ok ✓ 漢字 ▁ \t!"), (None, "word " * 9000)]


@pytest.fixture(scope="module")
def folder() -> str:
    return f"{data_root()}/sf0.1"


def test_held_out_scores(spark, folder):
    labels = queries.table(spark, folder, "labels")
    for scores, label, recall in (
        (queries.toxicity_scores(spark, folder), "toxic", 0.7), (queries.quality_scores(spark, folder), "quality", 0.95),
    ):
        rows = scores.join(labels, "doc_id").where("held_out").groupBy(F.col(label).alias("label"), "predicted").count().collect()
        n = {(r.label, r.predicted): r["count"] for r in rows}
        assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > recall
        assert n.get((0, 1), 0) / (n[0, 0] + n.get((0, 1), 0)) < 0.05


def test_held_out_languages(spark, folder):
    docs = queries.table(spark, folder, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_disguised_words_are_restored(spark, folder):
    restorer = toxicity.Restorer(toxicity.character_model(queries.table(spark, folder, "documents")))
    # Insults disguised for this test.
    assert restorer.restore("You 1d10t, l0ser! m0r0n w0r7hle$$ stuuuupid i d i o t") == "you idiot, loser! moron worthless stupid idiot"
    assert restorer.restore("the rest stays, 100% & $$$") == "the rest stays, 100% & $$$"
    assert restorer.restore("you are a s t u p i d person, s t u p i d i d i o t") == "you are a stupid person, stupid idiot"
    assert restorer.restore("a s  t  u  p  i  d person") == restorer.restore("a s t u p i d person")
    assert restorer.restore("the s-h-e left") == "the she left"
    assert restorer.restore("worthle$$ idio+ iiddiioott, idiot! loser!") == "worthless idiot idiot, idiot! loser!"


@pytest.mark.parametrize("labelled", [[], [(4, 1)], [(1, 0), (4, 1), (9, None)]])
def test_odd_rows_are_scored(spark, labelled):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame(labelled, "doc_id long, label int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert all(0 <= r.score <= 1 for r in score(docs, labels).collect())
    named = docs.withColumn("toxicity_0", F.lit(1))
    assert toxicity.drop_toxic(named, labels).columns == named.columns
    langs = language_id.identify_language(docs, docs.withColumn("lang", F.lit("en")).where("doc_id = 4")).collect()
    assert {r.doc_id: r.lang_pred for r in langs} == {1: "und", 2: "und", 3: "und", 4: "en", None: "en"}


def test_subwords_decode_without_loss(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = subwords.load_model(path), SentencePieceProcessor(model_file=path)
    texts = ["Hello  world, this is\na test.", "naïve ✓ 漢字 x\t\ty", "Unbelievable, isn't it?"]
    tokens, counts = subwords.Encoder(model, 0.0, 1).encode(texts, np.zeros(3, np.uint64))
    assert tokens.tolist() == [k for t in texts for k in library.encode(t)]
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    encoded = subwords.encode_texts(docs, model, dropout=0.5, seed=1)
    assert all(r.lossless for r in encoded.collect())
    decoded = subwords.decode_texts(encoded, model).collect()
    assert sorted(r.text for r in decoded) == sorted(t or "" for _, t in ODD)
    again, other = (subwords.encode_texts(docs, model, 0.5, seed).agg(F.sum("n_tokens")).first()[0] for seed in (1, 2))
    assert again == encoded.agg(F.sum("n_tokens")).first()[0] != other


def test_every_occurrence_of_a_word_is_drawn_anew():
    model = subwords.load_model()
    encoder = subwords.Encoder(model, 0.1, 1)
    tokens, counts = encoder.encode(["a " * 9999 + "a", "unbelievable " * 3000], np.arange(2, dtype=np.uint64))
    single = tokens[: counts[0]]  # " a" is made by a single merge
    assert 0.08 < np.mean(np.bincount(single)[single] < 5000) / 2 < 0.12
    words = "".join(f"|{model.piece_bytes[k].decode()}" for k in tokens[counts[0] :]).split("| ")
    assert len(set(words)) > 20


def test_shards_are_exact_and_gapless(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 30)
    docs = spark.range(0, 1003, 1, 7).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.uniform_shards(docs, shards=10).collect()
    slots = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(10)}
    assert sorted({len(s) for s in slots.values()}) == [100, 101]
    assert all(s == list(range(len(s))) for s in slots.values())
    assert {r["size"] for r in rows} == {18}
    assert sharding.uniform_shards(docs.limit(0)).count() == 0


def test_large_populations_keep_their_totals():
    drawn = sharding.draw_counts(np.array([10**9, 3 * 10**9, 0, 5]), 10**9, np.random.default_rng(1))
    assert drawn.sum() == 10**9 and (drawn >= 0).all()


def test_main_text_of_pages(spark):
    # A made-up page with the parts that must go.
    page = (
        "<html><head><title>t</title></head><body><header><h1>Site</h1></header><div class='cookie-notice'>We use</div>"
        "<main><article class=post><header><h1>Title &amp; more</h1></header><p>One <b>two</b>\n three<br>four {}</p>"
        "<form><p>sign up</p></form><p>a < b &lt;c&gt;</p></article><section id=comments><p>nice!</p></section></main>"
        "<aside>side</aside><script>var x = '</p>';</script><footer>end</footer></body></html>"
    )
    rows = [(k, "https://a.example/x", page.format(k)) for k in range(3)] + [(8, None, None), (9, "", "")]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts == {k: f"Title & more\n\nOne two three four {k}\n\na < b <c>" for k in range(3)} | {8: "", 9: ""}


def page_texts(spark, pages: list[str]) -> list[str]:
    """Main texts of pages of one host, in order."""
    rows = [(k, "https://a.example/x", page) for k, page in enumerate(pages)]
    found = page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize("outer", ["article", "div"])
def test_nested_parts_keep_the_whole_article(spark, outer):
    page = f"<body><{outer}><h1>Title {{0}}</h1><p>lead {{0}}</p><section><p>{'long {0} ' * 50}</p></section></{outer}></body>"
    texts = page_texts(spark, [page.format(k) for k in range(3)])
    assert texts == [f"Title {k}\n\nlead {k}\n\n{(f'long {k} ' * 50).strip()}" for k in range(3)]


@pytest.mark.parametrize(
    "around",
    [
        "<div class='content with-sidebar'>{}</div>", "<article class='post no-comments'>{}</article>",
        "<article class='post category-social'>{}</article>", "<article class='social'>{}</article>",
        "<div class='page sidebar'><article>{}</article></div>", "<form id=aspnetForm><div>{}</div></form>",
        "<div class='layout sidebar-right'>{}</div>",
    ],
)
def test_names_of_the_layout_keep_the_article(around):
    page = "<body><nav>Home</nav>" + around.format("<p>All of it.</p><div class='related-posts'>More</div>") + "<div class=comments>Nice</div></body>"
    assert [text for _, text in page_text.text_blocks(page)] == ["All of it."]


def test_fixed_texts_of_all_pages_fall_away(spark):
    # Made-up pages: a common template, a rarer one with its article beside main, and copies of one article.
    usual = "<main><p>Story {0} of the day</p><p>All rights are ours</p></main>"
    rarer = "<main><p>Hello reader</p></main><div class=story><p>Story {0} of the rarer kind</p><p>Printed in Ulm</p></div>"
    texts = page_texts(spark, [usual.format(k) for k in range(40)] + [rarer.format(k) for k in range(40, 46)])
    assert texts[:40] == [f"Story {k} of the day" for k in range(40)]
    assert [t.replace("Hello reader\n\n", "") for t in texts[40:]] == [f"Story {k} of the rarer kind" for k in range(40, 46)]
    assert page_texts(spark, ["<p>One long article</p><p>in two parts</p>"] * 9) == ["One long article\n\nin two parts"] * 9


def test_pipeline_keeps_clean_documents(spark):
    small = f"{data_root()}/sf0.001"
    encoded = corpus_pipeline.run(spark, small)
    docs = queries.table(spark, small, "documents")
    assert 0.8 * docs.count() < encoded.count() < docs.count()
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, small)
    assert kept.columns == docs.columns


def test_stages_tell_rows_apart_without_ids(spark):
    small = f"{data_root()}/sf0.001"
    item = queries.table(spark, small, "benchmark").first().text
    clean = " ".join(f"word{k}" for k in range(60))
    near = clean.replace("word59", "other")
    rows = [(1, "twice"), (1, "twice"), (None, "no id"), (None, "no id"), (None, clean), (None, near), (2, item), (2, "clean"), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, small)
    left = sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert left == [(0, "no id"), (0, clean), (1, "twice"), (2, "clean")]


def test_headings_that_all_articles_share_stay(spark):
    # Made-up recipes of one site, whose template has a fixed text around them.
    recipe = "<h1>Soup {0}</h1><section><h2>Ingredients</h2><p>{0} leeks</p></section><h2>Method</h2><p>Boil for {0} minutes</p>"
    want = [f"Soup {k}\n\nIngredients\n\n{k} leeks\n\nMethod\n\nBoil for {k} minutes" for k in range(12)]
    for around in ("<article>{}</article>", "<main><article>{}</article><p>Cook with us</p></main>", "<div><p>Cook with us</p>{}<p>Bon appetit</p></div>"):
        assert page_texts(spark, [around.replace("{}", recipe).format(k) for k in range(12)]) == want, around


def longest_common(a: list[int], b: list[int]) -> int:
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_alignment_matches_as_many_parts_as_possible():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a, b = (rng.permutation(np.arange(1, 12))[: rng.integers(0, 11)].tolist() for _ in range(2))
        pairs = wrappers.matches(*([[k, 1, []] for k in side] for side in (a, b)))
        assert len(pairs) == longest_common(a, b) and all(a[i] == b[j] for i, j in pairs)
        assert pairs == sorted(pairs) and len({j for _, j in pairs}) == len(pairs) == len({i for i, _ in pairs})


def test_deep_pages_take_linear_time():
    page = "<div class=sidebar>x" * 40_000 + "<article>" + "<div>y" * 40_000
    start = time.process_time()
    assert page_text.main_text(page, {1}).count("y") == 40_000
    assert len(page_text.page_parts(page)) >= 1 and time.process_time() - start < 20


def test_pages_are_read_without_the_package_on_executors():
    found = cloudpickle.dumps((page_text.main_text, page_text.page_parts, wrappers.align))
    code = "import pickle, sys; f = pickle.load(sys.stdin.buffer); print(f[0]('<p class=a>Hi</p>', {1}), len(f[1]('<p>x')))"
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=found, capture_output=True, cwd="/", env=clean, check=True)
    assert done.stdout.split() == [b"Hi", b"1"]


@pytest.mark.parametrize(("first", "second", "taken"), [(5, 7, 6), (1, 900, 450), (300, 500, 77), (40, 2, 41), (3000, 3000, 2999)])
def test_draws_follow_their_law(first, second, taken):
    n = 200_000
    urns = [np.full(n, x) for x in (first, second, taken)]
    drawn = np.bincount(sharding.draw_first(*urns, np.random.default_rng(3)), minlength=taken + 1)
    log_choose = lambda a, b: math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1)
    possible = range(max(0, taken - second), min(first, taken) + 1)
    want = {k: n * math.exp(log_choose(first, k) + log_choose(second, taken - k) - log_choose(first + second, taken)) for k in possible}
    assert drawn.sum() == sum(drawn[k] for k in possible) == n
    common = [k for k in possible if want[k] >= 10]
    chi = sum((drawn[k] - want[k]) ** 2 / want[k] for k in common)
    assert chi < len(common) + 5 * math.sqrt(2 * len(common)) + 5


def test_draws_from_trillions_have_the_right_spread():
    colors = np.full(1000, 4 * 10**9)
    drawn = sharding.draw_counts(colors, 10**12, np.random.default_rng(4))
    assert drawn.sum() == 10**12 and len(drawn) == 1000
    # Taking a quarter without return leaves three quarters of the variance.
    variance = 10**12 * (1 / 1000) * (999 / 1000) * (3 / 4)
    assert 0.85 < np.mean((drawn - 10**9.0) ** 2) / variance < 1.15


def test_long_words_are_merged_alike_and_in_little_time():
    encoder = subwords.Encoder(subwords.load_model(), 0.1, 1)
    rng = np.random.default_rng(2)
    words = [" " + "".join(rng.choice(list("etaonishr✓"), n)) for n in (201, 3, 700, 250, 12, 1500)]
    symbols = encoder.symbol_of[np.array([ord(c) for w in words for c in w])]
    lengths, keys = np.array([len(w) for w in words]), np.arange(6, dtype=np.uint64) * np.uint64(2**61 + 12345)
    for dropped in (None, keys):
        for one, other in zip(encoder.merge_words(symbols, lengths, dropped), encoder.merge_short(symbols, lengths, dropped), strict=True):
            assert one.tolist() == other.tolist()
    text = "".join(rng.choice(list("etaonishr"), 300_000))
    start = time.process_time()
    tokens, counts = encoder.encode([text], np.zeros(1, np.uint64))
    assert encoder.decode(tokens, counts) == [text.encode()] and time.process_time() - start < 60
