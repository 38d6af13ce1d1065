"""Collocations, vector clusters and URL verdicts against plain versions, on small tables made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from storepulse.llm import centroids, collocations, hosts, jobs

RULES = jobs.SITE_RULES


# --- collocations ---------------------------------------------------------------------------

def plain_collocations(docs, min_count, inside_percent, top):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    often = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    out = []
    for (lang, words), a in often.items():
        if any(l == lang and len(w) > len(words) and 100 * b >= inside_percent * a
               and any(w[i:i + len(words)] == words for i in range(len(w))) for (l, w), b in often.items()):
            continue
        score, k = min((1000000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words)))
        out.append((lang, score, a, " ".join(words), counts[lang, words[:k]], counts[lang, words[k:]], totals[lang]))
    ranked = []
    for lang in {r[0] for r in out}:
        rows = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[1], -r[2], r[3].encode()))[:top]
        ranked += [(lang, i + 1, r[3], r[2], r[4], r[5], r[6], r[1]) for i, r in enumerate(rows)]
    return sorted(ranked)


@pytest.mark.parametrize("block_words", [50, 1_000_000])
def test_collocations_match_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(collocations, "RANGE_ENTRIES", 100)
    rng = random.Random(3)
    words = ["New", "York", "city", "is", "été", "a b", "x\x00", "ß", "DE", "big "]
    texts = [" ".join(rng.choices(words, [5, 5, 4, 3, 2, 2, 1, 1, 1, 1], k=rng.randrange(40)))
             + rng.choice([".", "\n", " ;", "\tend"]) + rng.choice(["new york city", "", "New\t York"]) for _ in range(60)]
    docs = [(rng.choice(["en", "fr", None]), t) for t in texts] + [("en", texts[0])] * 40
    docs += [("en", None), ("en", ""), (None, " . "), ("one", "word"), ("long", "on and on " * 9000), ("long", "z" * 70_000)]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, word string")
    found = collocations.find_collocations(table, 5, 50, 30)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(docs, 5, 50, 30)


def test_no_collocations(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations.find_collocations(spark.createDataFrame([("en", "too short")], "lang string, text string")).count() == 0


@pytest.mark.parametrize("bits", [1, 5, 21, 22, 40])
def test_packed_words_come_back(bits):
    packing = collocations.Packing(bits, 3)
    words = np.random.RandomState(1).randint(0, 1 << bits, (3, 2000)).astype(np.uint64)
    ranges, places = packing.pack(*words)
    assert len(set(zip(ranges.tolist(), places.tolist()))) == len(set(zip(*words.tolist())))
    back = [packing.unpack(int(r), places[i:i + 1]) for i, r in enumerate(ranges)]
    assert np.array_equal(np.array(back)[:, :, 0].T, words)


def test_filter_keeps_places_and_counts():
    places = np.unique(np.random.RandomState(2).randint(0, 1 << 50, 3000).astype(np.uint64))
    places = np.concatenate([np.arange(700, dtype=np.uint64), places])  # one crowded quotient
    counts = np.random.RandomState(3).choice([1, 2, 254, 255, 256, 1 << 40], len(places))
    back = collocations.read_filter(*collocations.write_filter(places, counts, 50), 50)
    assert np.array_equal(back[0], places) and np.array_equal(back[1], counts)


# --- clusters ---------------------------------------------------------------------------------

def plain_clusters(rows, k, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]

    def digest(i):
        return hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    centers = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centers[j] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    sums = Counter()
    for _, d, j in found:
        sums[j] += d
    return sorted(((i, j, d, sums[j], sum(sums.values()), hashlib.sha256(",".join(map(str, centers[j])).encode()).hexdigest())
                   for i, d, j in found), key=repr)


@pytest.mark.parametrize("scale", [1.0, 3e6])
def test_clusters_match_brute_force(spark, scale):
    rng = random.Random(5)
    rows = [(i, [float(np.float32(rng.gauss(i % 4, 0.3) * scale)) for _ in range(6)]) for i in range(120)]
    rows += [rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1]), (900, None), (901, []), (902, [1.0] * 5),
             (903, [1.0] * 5 + [None]), (904, [math.nan] * 6), (905, [math.inf] + [0.0] * 5)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int")
    found = centroids.cluster_vectors(table, 5, 3, 6)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_clusters(rows, 5, 3, 6)


def test_few_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    huge = [(1, [3e38] * 64), (2, [-3e38] * 64), (3, [0.0] * 64)]
    assert {r.vec_id: r.distance for r in centroids.cluster_vectors(spark.createDataFrame(huge, schema)).collect()} == {1: 0, 2: 0, 3: 0}


# --- urls ---------------------------------------------------------------------------------------

URLS = [(1, "http://www.example.org/en/12"), (2, "HTTPS://Example.ORG/es/1?x=/"), (3, "http://example.org"), (4, None),
        (5, "no scheme/x"), (6, "http://a.example.org/en/2#://b.com/de/"), (7, "https://shop.com/de/1"), (8, "https://shop.com/fr"),
        (9, "https://notexample.org/es/"), (10, "://x.com/fr/?q"), (11, ""), (12, "http://é.com/DE/"), (12, "http://é.com/DE/")]


def test_rules_decide_first(spark):
    table = spark.createDataFrame([(*u, "x") for u in URLS], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in hosts.judge_urls(table, RULES).collect()}
    assert found[1] == ("www.example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("example.org", "/es/1", "example.org/es/", "block")
    assert found[3] == ("example.org", "", None, "allow") and found[4] == found[5] == found[11] == ("", "", None, "allow")
    assert found[6] == ("a.example.org", "/en/2", "org/", "allow")
    assert found[7] == ("shop.com", "/de/1", "com/de/", "block") and found[8][2] is None
    assert found[9] == ("notexample.org", "/es/", "org/", "allow") and found[10] == ("x.com", "/fr/", "com/fr/", "allow")
    assert found[12][:3] == ("é.com", "/DE/", None)
    assert hosts.judge_urls(table, RULES).count() == len(URLS)
    assert hosts.judge_urls(table.limit(0), RULES).count() == 0


def test_reputation_comes_from_host_then_domain(spark):
    rows = [(f"{'bad' if d < 5 else 'good'}{d}.com", d < 5) for d in range(10) for _ in range(60)]
    rows += [(f"m.{host}", None) for host in ("bad1.com", "good7.com", "new.com")] + [("www.bad2.com", False)] * 80
    rows += [("10.0.0.1:80", True), ("shop.co.uk", None)]
    found = {r.host: r for r in hosts.host_reputations(spark.createDataFrame(rows, "host string, blocked boolean")).collect()}
    assert found["bad1.com"].low > 0.8 and found["good7.com"].share < 0.2
    assert found["m.bad1.com"].share > 0.6 > found["m.new.com"].share > found["m.good7.com"].share
    assert found["www.bad2.com"].share < 0.2 and found["shop.co.uk"].low < 0.5
