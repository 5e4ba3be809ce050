"""Corpus operators against brute-force versions on small tables.

All texts, keys and pages are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadflow.llm import (boilerplate, contamination, credentials, kneser_ney, language, packing, sharding, simhash,
                          site_tree, sketch, words)

DOCS = "doc_id long, text string, lang string, source string, fp string, row long"


def docs(spark, texts, langs=None, sources=None):
    """Documents with two extra columns whose names operators use inside."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i, "s"), "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a very long one, a repeated row and a row without id."""
    rng = random.Random(3)
    df = docs(spark, [None, "", " \n\t ", "word", sentence(rng, 30), sentence(rng, 60_000), "Ünïcode 😀 text\r\n\r\nmore"])
    return df.union(df.where("doc_id = 4")).union(df.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))


def test_every_operator_takes_odd_and_empty_tables(spark, odd):
    items = docs(spark, ["a b c d e"]).select(F.col("doc_id").alias("item_id"), "text")
    model = language.fit(odd)
    runs = {
        "secrets": (credentials.find_secrets, 9), "near": (simhash.near_duplicates, 9),
        "boilerplate": (boilerplate.drop_boilerplate, 9), "sketch": (sketch.fingerprints, 9),
        "language": (lambda d: language.identify(d, model), 9), "leaks": (lambda d: contamination.find_leaks(d, items), 0),
        "scores": (lambda d: kneser_ney.score_documents(d, F.lit(True)), 9), "pack": (packing.pack_documents, None),
        "shard": (lambda d: sharding.shard(d.select("doc_id", F.length("text").alias("n"), "row"), ["n"], "n", 4), 9),
        "pages": (lambda d: site_tree.extract_main_text(d, "doc_id", "source", "text"), 9),
    }
    for name, (run, rows) in runs.items():
        assert run(odd.limit(0)).count() == 0, name
        found = run(odd).collect()
        assert len(found) == rows or rows is None, name


def spans_of(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate((
            ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "")
                  if len(m[group]) >= least]
    return ",".join(s[2] for s in sorted(found))


def test_secrets_have_the_same_spans_as_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["token: ", "SECRET='", "api_key=", "apikey", " ", "é😀", "AKIA", "ABCDEFGHIJKLMNOPQ", "0123456789abcdef",
             "a" * 13, "passwd", " = ", "\"", "x.y-z_", "\n", "ſecret=abcdefgh "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(400)]
    got = credentials.find_secrets(docs(spark, texts)).select("doc_id", credentials.digest(F.col("found")).alias("s"))
    assert {r.doc_id: r.s for r in got.collect()} == {i: spans_of(t) for i, t in enumerate(texts)}


def test_copied_examples_are_told_from_live_secrets(spark):
    example, live = "Example0Example0Example0Example0", "q7RkT2mZ9xWv4LpN8sYb3HcD6"
    texts = [f"use {example} here"] * 4 + [f"key {live} end", "password = hunter2hunter2"]
    got = {r.doc_id: r for r in credentials.find_secrets(docs(spark, texts, sources=dict(enumerate("abcdef")))).collect()}
    assert not got[0].spans and [s.kind for s in got[4].spans] == ["loose"]
    assert (got[5].live, got[5].examples, got[0].most_repositories) == (1, 0, 4)


def plain_simhash(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [sentence(rng, rng.choice([1, 2, 5, 40])) for _ in range(150)] + ["", None, "A b C", "a B c"]
    for t in texts[:60]:
        words = t.split() * 12
        texts += [" ".join(words), " ".join(words[:-1] + ["new"])]
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < len(set(prints))


@pytest.mark.parametrize("parts", [2, 4])
def test_links_miss_no_pair_of_clustered_fingerprints(spark, parts):
    rng = random.Random(parts)
    centres = [rng.getrandbits(63) for _ in range(5)]
    fps = sorted({c ^ sum(1 << rng.randrange(63) for _ in range(rng.randrange(4))) for c in centres for _ in range(60)})
    fps = [f - (1 << 64) if f >= 1 << 63 else f for f in fps]
    found = simhash.links_within(spark.createDataFrame([(f,) for f in fps], "fp long"), 3, parts)
    near = {(a, b) for a in fps for b in fps if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 3}
    assert {tuple(r) for r in found.collect()} == near


def test_thresholds_are_the_cheapest():
    rng = np.random.default_rng(0)
    costs = rng.random((50, 3, 5))
    costs[:, :, 0] = 0
    got = simhash.allocate(costs, 1)
    for row, chosen in zip(costs, got):
        options = [(a, b, 1 - a - b) for a in range(-1, 4) for b in range(-1, 4) if -1 <= 1 - a - b <= 3]
        price = lambda t: sum(row[p, x + 1] for p, x in enumerate(t))
        assert chosen.sum() == 1 and price(chosen) == pytest.approx(min(map(price, options)))


def plain_kneser_ney(train, texts, order):
    """Direct formulas: probability of a word after earlier ones, and scores of whole texts."""
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["</s>"]

    def runs(text):
        padded = ["</s>"] * (order - 1) + tokens(text)
        return [tuple(padded[i:i + order]) for i in range(len(padded) - order + 1)]

    own = {order: Counter(r for t in train for r in runs(t))}
    raw = {k: Counter() for k in range(1, order)}
    for k in range(order - 1, 0, -1):
        for run, n in own[order].items():
            raw[k][run[-k:]] += n
        own[k] = Counter(run[1:] for run in own[k + 1])
        if k > 1:
            own[k].update({run: raw[k][run] - n for run, n in own[k].items() if run[0] == "</s>"})
    d = {k: kneser_ney.discounts(*(sum(n == i for n in own[k].values()) for i in (1, 2, 3, 4))) for k in own}
    after = defaultdict(list)
    for k in own:
        for run, n in own[k].items():
            after[run[:-1]].append(n)

    def p(*run):
        lower = p(*run[1:]) if len(run) > 1 else 1 / (len(own[1]) + 1)
        follow, n, dk = after[run[:-1]], own[len(run)][run], d[len(run)]
        return (n - dk[min(n, 3)] + sum(dk[min(m, 3)] for m in follow) * lower) / sum(follow) if follow else lower

    return [sum(math.log10(p(*r)) for r in runs(t)) for t in texts], p, {w: n for (w,), n in raw[1].items()}


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_direct_formulas(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", 5000)
    rng = random.Random(9)
    texts = [sentence(rng, rng.randrange(60), 80) for _ in range(120)] + [None, "", "never seen words", "the " * 700]
    table = docs(spark, texts).repartition(3)
    got = {r.doc_id: r for r in kneser_ney.score_documents(table, F.col("doc_id") % 4 != 0, order=order).collect()}
    scores, p, count = plain_kneser_ney([t for i, t in enumerate(texts) if i % 4], texts, order)
    total, types = sum(count.values()), len(count)
    for i, t in enumerate(texts):
        words = (t or "").split() + ["</s>"]
        assert got[i].score == pytest.approx(scores[i])
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in count for w in words))
        assert got[i].base_score == pytest.approx(
            sum(math.log10((count.get(w, 0) + 0.1) / (total + 0.1 * (types + 1))) for w in words))
    for v in ("w1", "</s>", "unseen"):  # all words and one unseen take all the probability
        assert sum(p(*["</s>"] * (order - 2), v, w) for w in [*count, "another"]) == pytest.approx(1)


def test_no_word_loses_its_count_among_many_runs(spark):
    texts = [" ".join(f"w{i}" for i in range(n, n + 20_000)) for n in range(0, 400_000, 20_000)]
    scored = kneser_ney.score_documents(docs(spark, texts).repartition(2), F.lit(True)).collect()
    assert all(r.n_known == r.n_tokens == 20_001 for r in scored)
    ends, one = math.log10((20 + 0.1) / (400_020 + 0.1 * 400_002)), math.log10(1.1 / (400_020 + 0.1 * 400_002))
    assert all(r.base_score == pytest.approx(20_000 * one + ends, rel=1e-12) for r in scored)


def test_language_model_takes_little_room(spark, tmp_path):
    """The model and the runs sent to build it stay below twice the texts, though most runs of three words are new."""
    rng = random.Random(4)
    texts = [" ".join(f"word{int(200_000 ** rng.random())}" for _ in range(2000)) for _ in range(600)]
    table = docs(spark, texts).repartition(2)
    model = kneser_ney.train(table, str(tmp_path))
    sent = table.select("text").mapInArrow(
        partial(kneser_ney._run_task, folder=model.folder, order=3, shards=model.shards), kneser_ney.COUNTED)
    sent = sent.agg(F.sum(F.octet_length("entries") + F.octet_length("counts") + F.octet_length("large"))).first()[0]
    assert sum(f.stat().st_size for f in tmp_path.iterdir()) + sent < 2 * sum(map(len, texts))


def test_words_hashed_at_once_are_those_of_split_words():
    texts = [b"One two\tTWO", None, b"", b"two", b" \x0b ", "größer\x1f\u00a0 x".encode(), b"y" * 300 + b" " + b"Y" * 300,
             b"eight888 eight8889 eight888\x00", b"end"]
    hashes, sizes = words.hash_words(texts)
    expected = [w for t in texts for w in words.split_words(t)]
    assert list(sizes) == [len(words.split_words(t)) for t in texts]
    assert len(dict(zip(expected, hashes))) == len(set(hashes.tolist())) == len(set(zip(expected, hashes.tolist())))
    many, _ = words.hash_words([" ".join(f"a{i:08d}bcd w{i}" for i in range(1_000_000)).encode()])
    assert len(np.unique(many & kneser_ney.WORD_MASK)) == 2_000_000


def test_packing_gives_back_every_document(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = [sentence(rng, rng.choice([0, 3, 50, 900])) for _ in range(60)] + [None, "<|endoftext|> a  b\n\n c", "😀é" * 50]
    pieces = packing.pack_documents(docs(spark, texts), capacity=256, group_pieces=40).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, rows in pieces.groupby("doc_id"):
        rows = rows.sort_values("start")
        ids = np.frombuffer(b"".join(rows["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert rows["start"].tolist() == [0, *rows["length"].cumsum()[:-1]] and set(rows["doc_tokens"]) == {len(ids)}
    assert pieces["doc_id"].nunique() == len(texts)
    full = 0
    for _, rows in pieces.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 256
        full += rows["length"].sum() == 256
    groups = (pieces["sequence_id"] // (1 << 32)).nunique()
    assert groups > 1 and pieces["sequence_id"].nunique() - full <= min(groups, 4)  # one for each group


def test_one_long_document_is_packed_in_several_groups(spark):
    pieces = packing.pack_documents(docs(spark, ["a b c d " * 5000]), capacity=64, group_pieces=50).toPandas()
    assert (pieces["sequence_id"] // (1 << 32)).nunique() > 2
    assert pieces["length"].sum() == pieces["doc_tokens"].iloc[0]


def test_special_tokens_keep_their_id():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.token_ids("end <|endoftext|> next", vocabulary).tolist() == [437, 220, 50256, 1306]


def test_a_million_spaces_are_encoded():
    from tokenizers import Tokenizer

    folder, text = os.environ["TOKENIZER_DIR"], f"a{' ' * 1_100_000}b <|endoftext|>"
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text, os.path.join(folder, "byte_bpe_50k.tiktoken")).tolist() == whole


def test_packing_keeps_large_ids_beside_missing_ones(spark):
    ids = [(1 << 60) + 1, None, (1 << 60) + 3]
    table = spark.createDataFrame([(i, "some text") for i in ids], "doc_id long, text string")
    assert {r.doc_id for r in packing.pack_documents(table).collect()} == set(ids)


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(4)
    sizes, room = [rng.randrange(1, 100) for _ in range(300)], [100] * 300
    tree = packing.FirstFit(300, 100)
    for size in sizes:
        first = next(i for i, r in enumerate(room) if r >= size)
        room[first] -= size
        assert tree.place(size) == first


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["eau", "oux", "ment", "é"]}
    langs = [rng.choice(sorted(syllables)) for _ in range(300)]
    texts = [" ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(rng.randrange(1, 40))) for x in langs]
    table = docs(spark, texts, dict(enumerate(langs)))
    model = language.fit(table.where("doc_id % 3 != 1"))
    got = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert all(got[i].lang_pred == langs[i] and not got[i].rejected for i in range(1, 300, 3))
    noise = {r.doc_id: r for r in language.identify(docs(spark, [None, "123 !?", "Жщ " * 20]), model).collect()}
    assert noise[0].lang_pred == noise[1].lang_pred == "und" and all(r.rejected for r in noise.values())


def test_copies_of_a_text_leave_the_language_sample_whole(spark):
    rng = random.Random(7)
    table = docs(spark, [sentence(rng, 20) for _ in range(40)], {i: "ab"[i % 2] for i in range(40)})
    copies = table.withColumn("row", F.explode(F.sequence(F.lit(1), F.lit(5000))))
    once, often = language.fit(table), language.fit(copies)
    assert often.langs == once.langs and np.array_equal(often.vectors, once.vectors)


def test_leaks_are_found_verbatim_and_edited(spark):
    rng = random.Random(8)
    items = [" ".join(f"q{rng.randrange(3000)}" for _ in range(40)) for _ in range(20)] + ["too short", None]
    filler = lambda n: sentence(rng, n)
    edited = items[3].split()
    for i in (7, 15, 23, 31):
        edited[i] = "changed"
    del edited[20]
    texts = [filler(200), f"{filler(90)} {items[1].upper()} {filler(30)}", f"{filler(5)} {' '.join(edited)}", items[5],
             " ".join(items[6].split()[:9]) + filler(50), f"{items[7]} {filler(900)} {items[8]}"] + [items[9]] * 50
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.find_leaks(docs(spark, texts), table).collect()}
    assert set(got) == {(1, 1), (2, 3), (3, 5), (5, 7), (5, 8), *((i, 9) for i in range(6, 56))}
    assert (got[1, 1].first_word, got[1, 1].end_word, got[1, 1].similarity) == (90, 130, 1.0)
    assert 0.6 <= got[2, 3].similarity < 1


def test_alignment_equals_the_full_table():
    rng = random.Random(11)
    for _ in range(100):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 15))] for _ in range(2))
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            h[i + 1, j + 1] = max(0, h[i, j] + (1 if a[i] == b[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        score, first, end = contamination.align(np.array(a), np.array(b))
        assert score == h.max() and (not score or 0 <= first < end <= len(b))


def test_boilerplate_is_relative_to_the_site(spark):
    texts = [f"Menu\nown {i}\n\n  Menu \nend {i}" for i in range(20)] + ["Menu\nkeep"] + [f"own {i}" for i in range(30)]
    sources = {i: "a" if i < 20 else "b" for i in range(51)} | {20: None}
    got = {r.doc_id: r for r in boilerplate.drop_boilerplate(docs(spark, texts, sources=sources)).collect()}
    assert (got[3].text, got[3].dropped_lines, got[3].fp) == ("own 3\n\nend 3", 2, "x")
    assert got[20].text == "Menu\nkeep" and got[25].text == texts[25]


def test_sketches_estimate_overlap(spark):
    rng = random.Random(12)
    words = [f"u{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    row = docs(spark, [a]).withColumn("b", F.lit(b)).select(
        sketch.bottom_k(F.col("text"), 256).alias("a"), sketch.bottom_k(F.col("b"), 256).alias("b"),
        sketch.bottom_k(F.concat_ws(" ", "text", "b"), 256).alias("both")).select(
        sketch.resemblance(F.col("a"), F.col("b"), 256), sketch.containment(F.col("a"), F.col("b"), 256),
        sketch.distinct_shingles(F.col("a"), 256), sketch.distinct_shingles(sketch.merge(F.col("a"), F.col("b"), 256), 256),
        sketch.resemblance(sketch.merge(F.col("a"), F.col("b"), 256), F.col("both"), 256)).first()
    assert row[0] == pytest.approx(1 / 3, abs=0.12) and row[1] == pytest.approx(0.5, abs=0.15)
    assert row[2] == pytest.approx(1996, rel=0.25) and row[3] == pytest.approx(2996, rel=0.25) and row[4] > 0.95


def page(i, body, menu="Home News"):
    return f"<html><head><title>t</title><script>a<b</script></head><body><div id=top>{menu}</div>{body}<div class=x1>Made by us</div>"


def test_repeated_branches_are_cut_and_articles_kept(spark):
    rows = [(i, f"http://site.example/{i}", page(i, f"<div class=story><h1>Title {i}</h1><p>A &amp; b<br>{i}<p>Same</div>"))
            for i in range(40)]
    rows += [(99, "http://other.example", "<body><nav>Menu</nav><article><header><h1>T</h1></header><p>x &lt; y "
              "<b>bold<div class=comments>Me too</div></article><footer>f</footer><form>q</form><!-- c -->"), (100, None, None)]
    got = {r.page_id: r.text for r in site_tree.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[7] == "Title 7\n\nA & b 7\n\nSame"
    assert got[99] == "T\n\nx < y bold" and got[100] == ""


@pytest.mark.parametrize("wrapper", [
    '<div style="overflow:hidden">', '<div aria-hidden="false">', '<div class="has-sidebar">', "<form id=aspnetForm>"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_a_wrapper_that_looks_like_a_frame_keeps_its_article(wrapper, inner):
    html = f"<body>{wrapper}<nav>Menu</nav><{inner}><p>A long story</{inner}><div hidden>No</div><div class=sidebar>Ad</div>"
    assert site_tree.main_text(html, set()) == "A long story"


@pytest.mark.parametrize("name", ["post category-social", "tag-cookies", "comments-open", "post share-enabled"])
def test_an_article_is_not_cut_for_its_topics(name):
    assert site_tree.main_text(f"<body><article class='{name}'><p>Story</article><div class={name}></div>", set()) == "Story"
    assert site_tree.main_text("<body><article><p>Story</article><article class='comment odd'><p>Me too</article>", set()) == "Story"


def test_a_named_wrapper_keeps_its_article():
    html = "<div class='layout sidebar'><main><p>Story<div class=comments>Me too</div></main><p>Links</div>"
    assert site_tree.main_text(html, set()) == "Story"


def test_the_tree_alone_tells_menus_from_articles(spark):
    def html(site, i):
        return (f"<body><nav><a>Home of {site}</a></nav><div class=box><div class=ad>Buy {site}</div>"
                f"<article><p>Same start<p>Story {i} of {site}</article></div><div class=comments>Reader {i}</div>")

    # two large sites, a site of one page, and a site that holds one page many times
    rows = [(f"{site}-{i}", f"https://{site}.example/{i}", html(site, i)) for site in ("a", "b") for i in range(20)]
    rows += [("c-0", "https://c.example/0", html("c", 0))] + [("d-1", "https://d.example/1", html("d", 1))] * 30
    pages = spark.createDataFrame(rows, "page_id string, url string, html string")
    got = {r.page_id: r.text for r in site_tree.extract_main_text(pages, by_name=False).collect()}
    assert got["a-3"] == "Same start\n\nStory 3 of a\n\nReader 3" and got["c-0"] == "Same start\n\nStory 0 of c\n\nReader 0"
    assert got["d-1"] == "Same start\n\nStory 1 of d\n\nReader 1"
    named = {r.page_id: r.text for r in site_tree.extract_main_text(pages).collect()}
    assert all(named[i] == f"Same start\n\nStory {i[2:]} of {i[0]}" for i in named) and len(named) == 42


def test_shards_are_equal_in_bytes_and_keep_equal_rows_together(spark):
    rng = random.Random(13)
    rows = [(i, rng.randrange(1, 400), rng.randrange(50)) for i in range(3000)] + [(i, 100, 60) for i in range(3000, 4500)]
    table = spark.createDataFrame(rows, "doc_id long, size long, kind long")
    got = sharding.shard(table, ["size", "kind"], "size", 6, rows_per_bucket=100).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert sorted(got["doc_id"]) == list(range(4500)) and list(sizes.index) == list(range(6))
    assert sizes.max() - sizes.min() < 0.03 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert (got.groupby(["size", "kind"])["shard"].nunique() > 1).sum() <= 5


def test_model_size_follows_texts_not_partitions(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", 2000)
    table = docs(spark, [sentence(random.Random(i), 50) for i in range(64)])
    shards = []
    for parts in (2, 16):
        folder = tmp_path / str(parts)
        folder.mkdir()
        shards.append(kneser_ney.train(table.repartition(parts), str(folder)).shards)
    assert shards[0] == shards[1] > 1


def test_secrets_of_one_text_are_found_in_linear_time(spark):
    # made-up credentials
    text = " ".join(f"token={i:06d}x deadbeef{i:024x}" for i in range(40_000))
    started = time.monotonic()
    row = credentials.find_secrets(docs(spark, [text])).select(
        F.size("spans").alias("n"), credentials.digest(F.slice("spans", 79_999, 2)).alias("last")).first()
    assert row.n == 80_000 and row["last"] == f"assign:{len(text) - 46}:{len(text) - 33},hex:{len(text) - 32}:{len(text)}"
    assert time.monotonic() - started < 30


def test_a_value_in_very_many_repositories_is_an_example(spark):
    # made-up credentials of a single owner
    texts = ["password=copied-everywhere"] * 5 + ["password=only-here"]
    got = credentials.find_secrets(docs(spark, texts), everywhere=5).orderBy("doc_id").collect()
    assert [(r.live, r.examples) for r in got] == [(0, 1)] * 5 + [(1, 0)]
