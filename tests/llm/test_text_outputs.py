"""Packing, token store, extraction, URL filter and scoring on small built tables."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

pytest.importorskip("limnos.llm")
from tokenizers import Tokenizer

from limnos.llm import extraction, packing, scoring, token_store, urls
from limnos.llm.tokens import WordCache, tokenizer_path


def _docs(spark, texts):
    odd = [(None, "no id"), (901, None), (902, ""), (904, "twice"), (904, "twice")]
    return spark.createDataFrame([*texts.items(), *odd], "doc_id long, text string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_equals_the_tokenizer(name, monkeypatch):
    monkeypatch.setattr("limnos.llm.tokens._MAX_WORDS", 500)  # so that words leave the cache and come back
    r = random.Random(5)
    texts = ["", " ", "a  b", "a   b ", "x \n y", " \t a", "don't <|endoftext|> stop\0 it", "É é  ñ", "a" * 300]
    texts += ["".join(r.choices("ab'1 .\n\té ", k=r.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(r.choices("aB_½.,\n '\u0301\u3000Σ", k=r.randint(1, 90))) for _ in range(3000)]
    plain = Tokenizer.from_file(tokenizer_path(name))
    cache = WordCache(tokenizer_path(name))
    got = [ids for i in range(0, len(texts), 100) for ids in cache.encode(pa.array(texts[i : i + 100], pa.string()))]
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_plan_uses_every_piece_once_and_little_more_than_the_least():
    counts = np.random.default_rng(1).integers(0, 40, 257)
    counts[0] = 0
    plan = packing.plan(counts)
    used = np.zeros_like(counts)
    for lengths, times in plan:
        assert sum(lengths) <= 256
        np.add.at(used, list(lengths), times)
    assert (used == counts).all()
    # No plan needs fewer than the volume asks for, nor fewer than there are pieces over half a sequence.
    least = max(math.ceil((counts * np.arange(257)).sum() / 256), counts[129:].sum())
    assert sum(times for _, times in plan) <= 1.01 * least


def test_packed_pieces_fill_sequences_without_gaps(spark):
    docs = _docs(spark, {i: "word " * (i * 37 % 500) for i in range(80)} | {99: "long text " * 1500})
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 99)
    assert [p[0] for p in pieces] == list(range(len(pieces))) and all(p[2] == 2048 for p in pieces[1:])
    assert sum(r.doc_id == 904 for r in rows) == 2 and sum(r.length for r in rows if r.doc_id == 901) == 1
    assert packing.pack_documents(docs.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_elias_fano_round_trip():
    for high in (0, 1, 50, 100000):
        values = np.cumsum(np.random.default_rng(high).integers(0, high + 1, 1500))
        code = token_store.EliasFano.encode(values)
        assert (code.values(len(values)) == values).all()
        assert [code.select(i) for i in range(len(values))] == values.tolist()


def test_token_store_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_IDS", 500)
    texts = {i: f"Text number {i} " * (i % 9) for i in range(300, 0, -1)}
    docs, path = _docs(spark, texts), tokenizer_path("word_bpe_49k.json")
    token_store.write_tokens(docs, str(tmp_path / "store"), path, end_id=2)
    rows = sorted(token_store.read_tokens(spark, str(tmp_path / "store"), with_ids=True).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(path), 0
    texts |= {None: "no id", 901: None, 902: "", 904: "twice"}
    assert [r.doc_id for r in rows] == [None, *range(1, 301), 901, 902, 904, 904]
    for r in rows:
        ids = [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.ids_crc32 == zlib.crc32(r.ids)
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    token_store.write_tokens(docs.limit(0), str(tmp_path / "none"), path, end_id=2)
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_main_text_of_a_page(spark):
    # A page made up for the test.
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>'
        '<div class="cookie-notice">We use cookies</div><div id="content"><h1>Big  news</h1><p><b>First</b> part,<br>with &eacute; &amp; more words in it.'
        '<p>Second part has a <a href=x>link</a> too.</p><div class="ad">Buy now</div></div><aside class="sidebar"><p>Other stories</p></aside>'
        '<section class="comments"><div class="comment"><p>I liked it, thanks a lot.</p></div></section><footer>Copyright</footer></body></html>'
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>cut <b"), (4, "u", "<p>cut <b")], "page_id long, url string, html string")
    model = extraction.train(spark, pages=800)
    rows = extraction.extract(pages, model).collect()
    text = {r.page_id: r.text for r in rows}
    assert text[1] == "Big news\n\nFirst part, with é & more words in it.\n\nSecond part has a link too."
    assert text[2] == text[3] == "" and len(rows) == 5 and rows[0].n_chars == len(text[1])


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<span>", "", "</head><body>", "<noscript><p>off</p></noscript><body>"])
def test_a_head_without_end_tag_ends_where_the_page_starts(start):
    tree = extraction._Tree(f"<html><head><meta charset=utf-8>\n<title>t</title>\n{start}First words<p>More words")
    assert extraction.main_text(tree, np.ones(len(tree.tags), bool)) == "First words\n\nMore words"


def test_choice_never_keeps_below_a_dropped_element():
    r = np.random.default_rng(2)
    parents = [-1, *(int(r.integers(0, i)) for i in range(1, 60))]
    keep = extraction.choose(parents, r.normal(0, 3, 60))
    assert all(keep[parents[i]] for i in range(1, 60) if keep[i])


def test_url_rules_and_templates(spark):
    rows = [(i, f"https://Shop.example.com/de/{i}") for i in range(40)] + [(100 + i, f"http://a.example.net/bad/{i}?x") for i in range(40)]
    rows += [(1, None), (2, "no scheme"), (3, "http://x.org?q=/de/"), (4, "http://example.org/es/1#top"), (5, "http://www.example.org/en/12"), (6, "http://a.example.net/good/7")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    # Rules made up for the test: most of a.example.net/bad is listed, the rest follows.
    listed = tuple(urls.Rule("block", "example.net", f"/bad/{i}") for i in range(1, 4)) + (urls.Rule("allow", "example.net", "/good/1"),)
    out = {(r.page_id, r.host): r for r in urls.judge_urls(pages, urls.RULES + listed).collect()}
    assert out[7, "shop.example.com"].rule == "com/de/" and out[7, "shop.example.com"].verdict == "block"
    assert out[1, ""].path == "" and out[1, ""].verdict == "allow" and out[2, ""].rule is None
    assert out[3, "x.org"].path == "" and out[3, "x.org"].rule is None
    assert out[4, "example.org"].rule == "example.org/es/" and out[5, "www.example.org"].rule == "example.org/en/1"
    assert out[109, "a.example.net"].rule is None and out[109, "a.example.net"].verdict == "block"
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_labels_of_one_branch_do_not_block_its_neighbours(spark):
    rows = [f"https://shop.example.com/{tongue}/{i}" for tongue, n in (("de", 40), ("en", 30), ("es", 2)) for i in range(n)]
    out = urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")).collect()
    assert {(r.path[:4], r.verdict) for r in out} == {("/de/", "block"), ("/en/", "allow"), ("/es/", "allow")}


def test_scores_hold_exact_counts_and_beat_them_on_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_KNOWN", 5)
    r, tongues = random.Random(4), [[f"{a}{b}{c}{end}" for a in "bdk" for b in "aeiou" for c in "lnr"] for end in ("on", "ig", "us")]
    texts = {i: " ".join(r.choices(tongues[i % 3], k=150)).capitalize() for i in range(150)}
    docs = _docs(spark, texts)
    rows = scoring.score(docs, F.col("doc_id") % 5 == 2).collect()
    texts |= {None: "no id", 901: None, 902: "", 904: "twice"}
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in texts.items()}
    held = lambda i: i is not None and i % 5 == 2
    counts = Counter(t for r in rows if not held(r.doc_id) for t in tokens[r.doc_id])
    total = sum(counts.values())
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held(row.doc_id), len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), abs=1e-6)
    unseen = [r for r in rows if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert scoring.score(docs.limit(0), F.lit(False)).count() == 0


def test_scores_tell_words_of_one_ending_apart_by_their_context(spark):
    r = random.Random(6)
    pairs = [(f"{a}{b}lon", f"{b}{a}ron") for a in "bdfgkmpt" for b in ("ae", "ei", "io", "ou", "ua", "ai", "eo", "iu")]
    docs = _docs(spark, {i: " ".join(word for pair in r.choices(pairs, k=100) for word in pair) for i in range(200)})
    unseen = [x for x in scoring.score(docs, F.col("doc_id") % 5 == 2).collect() if x.held_out and x.n_tokens > 1]
    # Every second word follows from the one before it.
    assert sum(x.score for x in unseen) > 0.8 * sum(x.base_score for x in unseen)


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 700])
def test_word_probabilities_sum_to_one_in_every_context(n):
    r = np.random.default_rng(n)
    classes = scoring.Classes.over(1 / (1 + r.permutation(n)))
    weights = r.normal(size=(64, scoring.WIDTH)).astype(np.float32)
    for context in r.integers(0, 1 << 60, (5, 3, 1)).astype(np.uint64):
        logs = scoring._log_probabilities(classes, weights, np.repeat(context, n, axis=1), np.arange(n))
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_long_texts_are_encoded_in_smaller_runs():
    texts = pa.array(["a" * n for n in (3, 3, 4, 1, 25, 0, 9, 2)])
    assert list(packing.text_slices(texts, 10)) == [(0, 3), (3, 1), (4, 1), (5, 2), (7, 1)]
    assert list(packing.text_slices(texts.slice(4, 0), 10)) == []
