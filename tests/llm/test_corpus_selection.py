"""Phrases, vector clusters and address filters against brute-force versions.

All texts, vectors and addresses are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.llm import centroids, collocations, url_filter

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, most, least, longest):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LETTERS)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(own[i:i + n]) for i in range(len(own) - n + 1))
    out = {}
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i:i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                 if a >= f[p[i:i + n]]}
        rated = []
        for p, a in found.items():
            if p not in inner:
                score, cut = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out |= {(lang, i): (p.decode(), -a, left, right, words[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rated)[:most], 1)}
    return out


# few hash bits make different phrases share a fingerprint
@pytest.mark.parametrize("hash_bits", [64, 7])
def test_collocations_equal_a_plain_count(spark, hash_bits):
    rng = random.Random(5)
    words = ["New", "york", "é😀", "the", "a", "a", "of", "City\t", "x\x1cy", "\u00a0", "new york city of the", "b\r\n", "."]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", ", ", ": ", "\x0b"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", "de", None, ""])) for _ in range(150)]
    rows += [(None, "en"), ("", None), (" .,\n", "fr"), ("many copies of one text " * 3, "en")] + [("a b c d e f", "en")] * 30
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, found long, phrase string")
    got = {(r["lang"], r["rank"]): tuple(r)[2:] for r in
           collocations.collocations(table, 40, 6, 5, table_bits=12, hash_bits=hash_bits).collect()}
    assert got == plain_collocations(rows, 40, 6, 5) and len(got) > 60


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    a, left, right, n = 3 * 10**11 + 7, 4 * 10**12 + 1, 5 * 10**12 + 3, 9 * 10**14 + 11
    counts = spark.createDataFrame([("en", "", n), ("en", "x", left), ("en", "y", right), ("en", "x y", a)],
                                   "lang string, phrase string, found long")
    assert collocations.score_phrases(counts).first()["score"] == 1000 * a * n // (left * right)


def test_no_text_gives_no_phrase(spark):
    table = spark.createDataFrame([(None, "en"), ("", None)], "text string, lang string")
    assert collocations.collocations(table).count() == 0 and collocations.collocations(table.limit(0)).count() == 0


def test_the_search_finds_the_nearest_centroid_and_skips_most():
    rng = np.random.default_rng(1)
    groups = rng.integers(-60, 60, (200, 8)) + rng.integers(-300, 300, (200, 1))
    x = groups[rng.integers(0, 200, 3000)] + rng.integers(-3, 4, (3000, 8))
    groups[7] = groups[150]  # ties go to the smaller number
    most = centroids.largest_component(8)
    x[0], x[1] = most, -most
    own, distance, compared = centroids.nearest(x, groups)
    every = ((x[:, None, :] - groups[None]) ** 2).sum(2)
    assert (own == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared < 0.1 * every.size


def test_clusters_equal_plain_rounds_on_odd_vectors(spark):
    from hashlib import sha256
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1, 0, 1]) + rng.gauss(0, 0.2) for _ in range(4)], "x") for i in range(300)]
    odd = [(900, None, "x"), (901, [1.0], "x"), (902, [1.0, None, 1.0, 1.0], "x"), (903, [float("nan")] * 4, "x"),
           (904, [float("inf")] * 4, "x"), (905, [], "x")]
    table = spark.createDataFrame(rows + odd + [rows[0]], "vec_id long, embedding array<double>, cluster string").repartition(5)
    x = np.floor(np.array([r[1] for r in rows + [rows[0]]]) * 64).astype(int)
    ids = [r[0] for r in rows] + [0]
    c = x[sorted(range(len(ids)), key=lambda i: sha256(f"1:{ids[i]}".encode()).hexdigest())[:5]]
    for _ in range(3):
        own = ((x[:, None] - c[None]) ** 2).sum(2).argmin(1)
        c = np.array([x[own == i].sum(0) // (own == i).sum() if (own == i).any() else c[i] for i in range(5)])
    d = ((x[:, None] - c[None]) ** 2).sum(2)
    got = centroids.fit(table, 5, 4)
    assert (got == c).all()
    found = centroids.with_inertia(centroids.assign(table, got)).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == sorted(
        zip(ids, d.argmin(1).tolist(), d.min(1).tolist()))
    assert {r["inertia"] for r in found} == {d.min(1).sum()}
    assert all(r["cluster_inertia"] == d.min(1)[d.argmin(1) == r["cluster"]].sum() for r in found)
    assert centroids.assign(table, centroids.fit(table.limit(0))).count() == 0


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_addresses_and_rules(spark):
    cases = {
        "http://A.Example.COM/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/"),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/"),
        "x://y://z/a": ("y:", "//z/a", None), "http://com": ("com", "", None), "ftp:com/": ("", "", None),
        "http://telecom/a": ("telecom", "/a", None), "http://ÉX.net/es/\nq#": ("Éx.net", "/es/\nq", "net/es/"),
        "http://x.com?/": ("x.com", "", None), "": ("", "", None), None: ("", "", None), "http://x.com/#": ("x.com", "/", "com/"),
    }
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge(table, RULES).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(len(cases))] == list(cases.values())
    verdicts = dict((p, v) for v, p in RULES)
    assert all(r["verdict"] == verdicts[r["rule"]] for r in got.values() if r["rule"])
    assert {r["verdict"] for r in url_filter.judge(table, []).collect()} == {"allow"}
    assert url_filter.judge(table.limit(0), RULES).count() == 0


def test_the_model_tells_unseen_addresses_apart(spark):
    rng = random.Random(8)

    def address(good):
        words = ["news", "garden", "library", "school", "museum"] if good else ["casino", "pills", "bets", "spam", "win"]
        return f"{rng.choice(words)}-{rng.choice(words)}{rng.randrange(99)}.{{}}/{rng.choice(words)}/{rng.randrange(999)}"

    rows = [(i, good := i % 4 > 0, "http://" + address(good).format("com" if good else "net")) for i in range(1200)]
    rows += [(i, good := i % 2 > 0, "http://" + address(good).format("org")) for i in range(1200, 1600)]
    table = spark.createDataFrame([(i, u) for i, _, u in rows], "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge(table, [("allow", "com/"), ("block", "net/")]).collect()}
    unseen = [(got[i]["verdict"] == "allow") == good for i, good, _ in rows[1200:]]
    assert all(got[i]["rule"] is None for i in range(1200, 1600)) and np.mean(unseen) > 0.95


def test_address_probabilities_equal_a_plain_version():
    learned = [b"abab", b"abba", b"b", b"", b"abcabcabc", b"xyz"]
    after = defaultdict(Counter)
    for text in learned:
        marked = b"\xfe" + text + b"\xff"
        for i in range(1, len(marked)):
            for k in range(min(i, 3) + 1):
                after[marked[i - k:i]][marked[i]] += 1

    def plain(text):
        marked, total = b"\xfe" + text + b"\xff", 0.0
        for i in range(1, len(marked)):
            p = 1 / 256
            for k in range(min(i, 3) + 1):
                found = after[marked[i - k:i]]
                if found.total() >= 2:
                    p = (found[marked[i]] + len(found) * p) / (found.total() + len(found))
            total += np.log(p)
        return total

    texts = [b"abab", b"", b"abcab", b"q", "é/x".encode()]
    got = url_filter.MarkovModel.learn(learned, 3).log_likelihood(url_filter._Symbols(texts))
    assert np.allclose(got, [plain(t) for t in texts])
