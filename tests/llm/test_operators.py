"""Each operator on small tables made up for the test, odd rows included, against a plain version of it."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import zlib

import pytest
import tiktoken

from storepulse.llm import (bpe, decontaminate, extract, fingerprint, hashtree, language, nearcopies, quality,
                            samples, toxicity, warc)
from storepulse.session import new_run_dir
from pyspark.sql import functions as F

# Columns that clash with names the operators use themselves.
DOCS = "doc_id long, text string, score double, n int, key string, first string, place int, label string"
PAGES = "page_id long, url string, html string, payload string, digest string"
PLAIN = "the quick brown fox jumps over a lazy dog while seven wizards mix strange potions near old stone bridges".split()


def frame(spark, rows, schema=DOCS):
    width = len(schema.split(","))
    return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(PLAIN) + rng.choice(["", "", "s", "ing", "er"]) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "%%% 12 ---"), (5, prose(5, 60)), (6, prose(5, 60)), (7, "word"),
       (8, "é" * 3000), (9, prose(9, 60_000)), (5, prose(5, 60))]


# --- archives ---------------------------------------------------------------------------

def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/\r\nX: y", None), (4, "u", ""),
             (5, "u", "P*M\x18" + "x" * 300_000), (6, "u", "<p>é</p>"), (6, "u", "<p>é</p>"), (None, "u", "lone")]
    folder = new_run_dir(spark, "test-warc")
    warc.write_archives(frame(spark, pages, PAGES), folder, min_revisit_bytes=1)
    found = warc.read_archives(spark, folder).collect()
    assert len(found) == len(pages)
    keeper = {"<p>é</p>": 6}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = next(r for r in found if r.page_id == page_id)
        assert (r.payload_bytes, r.payload_digest) == (
            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        first = keeper.get(html, page_id)
        assert (r.record_type, r.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload


def test_archive_starts_with_its_dictionary(spark):
    folder = new_run_dir(spark, "test-warc")
    warc.write_archives(frame(spark, [(i, "u", prose(i, 400)) for i in range(300)], PAGES), folder)
    content = bytes(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).first().content)
    assert int.from_bytes(content[:4], "little") == warc.DICTIONARY_MAGIC and int.from_bytes(content[4:8], "little") > 0
    assert warc.read_archives(spark, folder).count() == 300


@pytest.mark.parametrize("limits", [{"archive_bytes": 20_000}, {}])
def test_archives_are_of_limited_size(spark, monkeypatch, limits):
    monkeypatch.setattr(warc, "ARCHIVE_FRAMES", 60)
    folder, pages = new_run_dir(spark, "test-warc"), [(i, "u", prose(i, 1000)) for i in range(200)]
    warc.write_archives(frame(spark, pages, PAGES).coalesce(1), folder, **limits)
    sizes = [r.length for r in spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("length").collect()]
    assert len(sizes) >= (15 if limits else 4) and max(sizes) < (90_000 if limits else 1 << 20)
    assert {r.page_id: bytes(r.payload).decode() for r in warc.read_archives(spark, folder).collect()} == {i: t for i, _, t in pages}


def test_no_pages(spark):
    folder = new_run_dir(spark, "test-warc")
    warc.write_archives(frame(spark, [], PAGES), folder)
    assert warc.read_archives(spark, folder).count() == 0


# --- benchmark passages -------------------------------------------------------------------

def plain_hits(text, items, window):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = [word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in [text, *[i[1] for i in items]]]
    hit, owners = set(), set()
    for (item_id, _), item in zip(items, words[1:]):
        for part in {tuple(item[i:i + window]) for i in range(max(1, len(item) - window + 1))} if item else ():
            for i in range(len(words[0]) - len(part) + 1):
                if tuple(words[0][i:i + len(part)]) == part:
                    hit |= set(range(i, i + len(part)))
                    owners |= {str(item_id)} - {"None"}
    return len(words[0]), hit, sorted(owners)


def test_passages_match_brute_force(spark):
    long = prose(4, 400)
    items = [(1, prose(1, 30)), (2, "Short  item, only"), (3, None), (4, "..."), (5, prose(1, 30)), (10, prose(3, 12)), (11, long),
             (12, "no no " * 20), (None, prose(12, 14)), (13, prose(13, 9))]
    docs = ODD[:8] + [(i, " ".join(long.split()[i:i + 8 + i % 5])) for i in range(100, 112)] + [(30, long + " " + long), (31, "no " * 50),
                      (32, prose(12, 14)), (33, "x " + prose(13, 9)), (34, prose(13, 8))] + [(20, "x " + prose(1, 30).upper() + " y"), (21, "a SHORT-item;only b"), (22, prose(3, 11)),
                      (23, "short item " + prose(3, 12) + "s"), (24, "ünshort item only")]
    table = frame(spark, items, "item_id long, text string, hits string")
    found = decontaminate.find_passages(frame(spark, docs), table, 10).collect()
    assert len(found) == len(docs)
    for doc_id, text in docs:
        r = next(r for r in found if r.doc_id == doc_id)
        n, hit, owners = plain_hits(text, items, 10)
        assert (r.n_words, sorted(hit), r.item_ids) == (
            n, [w for h in r.hits for w in range(h.first_word, h.last_word + 1)], owners)
        for h in r.hits:
            assert len(decontaminate.normalised(text[h.start:h.end]).split()) == h.last_word - h.first_word + 1
    held = frame(spark, docs).where(decontaminate.holds_passage(table, F.col("text"), 10))
    assert {r.doc_id for r in held.collect()} == {r.doc_id for r in found if r.hits}


@pytest.mark.parametrize("space", ["\u00a0", "\u3000", "\u2028", "\u0085"])
def test_wide_spaces_are_part_of_a_word(spark, space):
    items = [(1, f"quoi{space}? " + prose(1, 12)), (2, f"one{space}two three"), (3, prose(3, 10))]
    docs = [(1, "x " + items[0][1] + " y"), (2, f"a{space}b, one{space}two three"), (3, "one two three"),
            (4, f"a{space}b c{space}{space}d {space} " + prose(3, 10))]
    table = frame(spark, items, "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_passages(frame(spark, docs), table).collect()}
    for doc_id, text in docs:
        n, hit, owners = plain_hits(text, items, 10)
        r = found[doc_id]
        assert (r.n_words, [w for h in r.hits for w in range(h.first_word, h.last_word + 1)], r.item_ids) == (
            n, sorted(hit), owners)
    assert [found[i].item_ids for i in (1, 2, 3, 4)] == [["1"], ["2"], [], ["3"]]
    assert text[found[4].hits[0].start:found[4].hits[0].end] == prose(3, 10)


def test_no_items(spark):
    none = frame(spark, [], "item_id long, text string")
    assert all(not r.hits for r in decontaminate.find_passages(frame(spark, ODD), none).collect())


# --- tokens ---------------------------------------------------------------------------------

def test_tokens_equal_the_rank_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    docs = ODD + [(30, "naïve 🙂🙂  <|endoftext|> it's　ok\r\n")]
    encoded = bpe.encode_documents(frame(spark, docs), bpe.read_ranks(path))
    texts = dict(docs)
    for r in encoded.collect():
        assert r.ids == plain.encode_ordinary(texts[r.doc_id] or "") and len(r.starts) == len(r.ends) == len(r.ids)
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, bpe.read_ranks(path)).collect()} == {
        i: t or "" for i, t in docs}
    coder = bpe.load(bpe.read_ranks(path))
    halves = coder.encode("🙂")
    assert len(halves) == 1 or "�" in coder.decode(halves[:1])


def test_ids_alone_take_less_than_half_the_time_of_offsets():
    coder = bpe.load(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    # Made-up words, so that few of them are single tokens.
    texts = [" ".join(f"word{i * k % 9973} größe{k}" for k in range(400)) for i in range(1, 201)]
    coder.encode_with_offsets("builds the coder")
    start = time.process_time()
    ids = [coder.encode(t) for t in texts]
    middle = time.process_time()
    assert ids == [coder.encode_with_offsets(t)[0] for t in texts]
    assert middle - start < (time.process_time() - middle) / 2


def test_very_long_gaps_are_encoded():
    coder = bpe.load(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    text = "a" + " " * 1_200_000 + "b"
    assert coder.decode(coder.encode(text)) == text


# --- shards ---------------------------------------------------------------------------------

def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = ODD + [(100 + i, f"text {i}") for i in range(4000)] + [(None, "no id")]
    rows = hashtree.shard_documents(frame(spark, docs)).collect()
    assert len(rows) == len(docs)
    slots: dict = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 40 < sum(r.grown_shard == 40 for r in rows) < 170
    texts = dict(docs)
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)


def test_weights_move_rows_only_where_they_change(spark):
    before = [[[(0, 1.0), (1, 1.0)], [(2, 1.0)]], [[(3, 1.0), (4, 0.0)]]]
    after = [[[(0, 1.0), (1, 3.0)], [(2, 1.0)]], [[(3, 1.0), (4, 0.0)]]]
    ids = spark.range(8000).withColumnRenamed("id", "doc_id")
    rows = hashtree.with_shard(hashtree.with_shard(ids, "doc_id", before, "a"), "doc_id", after, "b").collect()
    assert not any(r.a == 4 or r.b == 4 for r in rows)
    assert abs(sum(r.a == 3 for r in rows) / 8000 - 0.25) < 0.03 and abs(sum(r.b == 1 for r in rows) / 8000 - 0.5) < 0.04
    assert not any(r.a != r.b and r.b == 3 for r in rows)  # the other region only loses


# --- fingerprints ---------------------------------------------------------------------------

def test_fingerprints_and_edits(spark):
    docs = sorted([(i, t) for i, t in ODD[:8]] + [(50 + i, " ".join(f"w{(i * 37 + k * k) % 900}" for k in range(120)))
                                                 for i in range(150)], reverse=True)
    rows = {r.doc_id: r for r in fingerprint.fingerprint_with_edits(frame(spark, docs)).collect()}
    for k, (doc_id, text) in enumerate(docs):
        text, after = text or "", docs[(k + 1) % len(docs)][1] or ""
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        r = rows[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == 1 or edited != text
    assert rows[5].fingerprint == rows[6].fingerprint != rows[50].fingerprint
    long = [r for i, r in rows.items() if i > 50]
    assert sum(r.near_edited for r in long) / len(long) > 0.25 > 0.1 > sum(r.near_next for r in long) / len(long)
    assert fingerprint.fingerprint_with_edits(frame(spark, [])).count() == 0
    assert fingerprint.fingerprint_with_edits(frame(spark, [(1, "alone again")])).first().n_chars == 11


# --- page text --------------------------------------------------------------------------------

PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><ul class="menu"><li><a href=/a>Home</a>
<li><a href="/b">About us</a></ul><article><h2>A title &amp; more</h2><script>var t="</p>";</script><p>First   paragraph
with words and <a href=x>a link</a> &#8212; yes.<p>Second one, <b>bold</b>.</article><!-- <p>no</p> --><form>Name <input></form>
<div class="comments"><p>I think that this is a great article, thank you very much.</p></div><footer>(c)</footer>"""


def test_page_text(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>"), (5, "u", "<script>never closed <p>x</p>"),
             (6, "u", "<article>" + "<p>line of words</p>" * 5000), (7, "u", "<" * 3000)]
    rows = {r.page_id: r for r in extract.extract_pages(frame(spark, pages, PAGES)).collect()}
    assert rows[1].text == "A title & more\n\nFirst paragraph with words and a link — yes.\n\nSecond one, bold."
    assert [rows[i].text for i in (2, 3, 4, 5)] == [""] * 4 and rows[6].text.count("line of words") == 5000
    assert all(r.n_chars == len(r.text) for r in rows.values())


@pytest.mark.parametrize("around", ["<body class='single no-sidebar'>{}</body>", "<body><div class='has-sidebar'>{}</div>",
                                    "<body><form action=/>{}</form>"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_wrappers_do_not_hide_the_article(around, element):
    paragraphs = [prose(i, 50) for i in range(4)]
    page = f"<nav><a href=/>Home</a></nav><{element}>{''.join(f'<p>{p}</p>' for p in paragraphs)}</{element}>"
    comments = "<div class='comments'><p>Thank you very much.</p></div>"
    assert extract.main_text(around.format(page + comments)) == "\n\n".join(paragraphs)


@pytest.mark.parametrize("piece", ["<div>", "<div class=menu>", "</", "</b", "<script ", "<!", "<p></div>", "<article><nav>", "<a href='"])
def test_broken_pages_take_linear_time(piece):
    start = time.monotonic()
    extract.main_text("<p>one</p>" + piece * 100_000 + "<p>two")
    assert time.monotonic() - start < 20


# --- languages ----------------------------------------------------------------------------------

WORDS = {"aa": "kalo mitaru senoka palimo tukare", "bb": "schwer grund flucht brechen strumpf"}


def test_language_mixture(spark):
    rng = random.Random(3)
    text = {k: lambda n, w=v.split(): " ".join(rng.choice(w) for _ in range(n)) for k, v in WORDS.items()}
    rows = [(lang, text[lang](40)) for lang in WORDS for _ in range(20)] + [(None, "x"), ("aa", None)]
    model = language.fit(frame(spark, rows, "lang string, text string, grp string, code int"))
    docs = [(1, text["aa"](50)), (2, text["bb"](50)), (3, text["aa"](30) + " " + text["bb"](70)), (4, None), (5, "12 !"),
            (6, "½ ² 🙂"), (7, text["aa"](60) + " schwer")]
    found = {r.doc_id: r for r in language.identify(frame(spark, docs), model).collect()}
    assert [found[i].main for i in range(1, 8)] == ["aa", "bb", "bb", "und", "und", "und", "aa"]
    assert abs(found[3].languages["bb"] - 0.7) < 0.05 and found[4].share == 0 and len(found[1].languages) == 1
    nothing = language.fit(frame(spark, [], "lang string, text string"))
    assert language.identify(frame(spark, docs), nothing).where("main <> 'und'").count() == 0


# --- near copies ----------------------------------------------------------------------------------

def plain_components(docs):
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_copies_match_brute_force(spark):
    rng = random.Random(11)
    docs, passage = list(ODD), prose(77, 60)
    for group in range(25):
        base = [f"{rng.choice(PLAIN)}{rng.randrange(300)}" for _ in range(rng.choice([3, 4, 5, 8, 9, 10, 13, 40, 150]))]
        for _ in range(rng.choice([1, 2, 3, 14])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10_000)}"
            docs.append((100 + len(docs), " ".join(copy)))
    docs += [(1000 + i, passage + " " + " ".join(f"own{i}x{k}" for k in range(10 + i))) for i in range(30)]
    rows = nearcopies.link_near_copies(frame(spark, docs)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_components(docs)
    assert len(rows) == len(docs)
    assert nearcopies.link_near_copies(frame(spark, [])).count() == 0


def test_equal_rows_and_versions_of_a_document(spark):
    a, b, c = prose(1, 40), prose(2, 40), prose(3, 40)
    docs = [(3, a)] * 4 + [(5, a), (5, b), (7, b + " end"), (8, c), (8, c), (9, ""), (9, c), (10, None), (10, "")]
    rows = sorted((r.doc_id, r.component_id) for r in nearcopies.link_near_copies(frame(spark, docs)).collect())
    assert rows == [(3, 3)] * 4 + [(5, 3)] * 2 + [(7, 3)] + [(8, 8)] * 2 + [(9, 8)] * 2 + [(10, 10)] * 2


def test_documents_without_an_id(spark):
    a, b, c = prose(1, 40), prose(2, 40), prose(3, 40)
    docs = [(5, a), (None, a), (None, a + " end"), (None, b), (None, b), (None, c), (None, None), (8, "")]
    rows = [(r.doc_id, r.n_shingles, r.component_id) for r in nearcopies.link_near_copies(frame(spark, docs)).collect()]
    assert sorted(rows, key=repr) == sorted([(5, 36, 5), (None, 36, 5), (None, 37, 5), (None, 36, None), (None, 36, None), (None, 36, None),
                                             (None, 0, None), (8, 0, 8)], key=repr)


def test_documents_with_a_common_template_are_not_compared(spark, monkeypatch):
    compared, real = [], nearcopies._linked

    def linked(pairs, *args):
        compared.append(pairs.distinct().count())
        return real(pairs, *args)

    monkeypatch.setattr(nearcopies, "_linked", linked)
    template = prose(5, 174)
    docs = [(i, f"{template} " + " ".join(f"own{i}x{k}" for k in range(30))) for i in range(400)]
    docs += [(1000 + i, docs[i][1] + " end") for i in range(5)]
    rows = {r.doc_id: r.component_id for r in nearcopies.link_near_copies(frame(spark, docs)).collect()}
    assert all(rows[i] == (i - 1000 if i >= 1000 else i) for i in rows) and len(rows) == 405
    assert sum(compared) <= 2 * len(docs)


# --- learned scores ---------------------------------------------------------------------------------

def test_quality_on_held_out_texts(spark):
    def junk(seed, n):
        return " ".join(w + "%%%$$"[:3 + i % 3] for i, w in enumerate(prose(seed, n).split()))

    docs = [(i, prose(i, 80) if i % 2 else junk(i, 80)) for i in range(1000, 1400)]
    table = frame(spark, docs + ODD)
    labels = spark.createDataFrame([(i, i % 2, 0) for i, _ in docs[:300]] + [(None, 1, 0), (1001, None, 0)],
                                   "doc_id long, label int, n int")
    model = quality.fit(table, labels)
    scores = {r.doc_id: r.q for r in table.select("doc_id", quality.score(model, F.col("text")).alias("q")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == i % 2 for i, _ in docs[300:]) >= 98
    untaught = quality.fit(table, labels.limit(0))
    assert table.where(quality.score(untaught, F.col("text")) == 0.5).count() == len(docs) + len(ODD)


def test_labelled_texts_are_whole(spark):
    docs = [(i, prose(i, 30)) for i in range(20)] + [(20, "x " * 200_000 + "end"), (21, None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(22)], "doc_id long, label int")
    rows = samples.labelled_texts(frame(spark, docs), labels, 100)
    assert sorted(rows) == sorted((i % 2, t) for i, t in docs[:21])
    fewer = samples.labelled_texts(frame(spark, docs), labels, 100, 1000)
    assert set(fewer) < set(rows) and all(0 < sum(len(t) for q, t in fewer if q == label) <= 1000 for label in (0, 1))


def test_toxicity_sees_through_disguise(spark):
    # Insults are made up.
    docs = [(i, prose(i, 50) + (f" you {['grumblo', 'snidfark', 'wubblort'][i % 3]} " if i % 4 == 0 else " ") + prose(-i, 20))
            for i in range(1000, 1600)]
    hidden = ["gr0mblo", "GRUMBLO!!", "g r u m b l o", "gruuuumblo", "sn1df4rk", "s.n.i.d.f.a.r.k", "wubbl0rt,",
              "he is a g r u m b l o", "s n i d f a r k g r u m b l o", "6rum810", "5n1df4rk", "wu88l0r7", "ggrruummbblloo",
              "t h e q u i c k b r o w n f o x j u m p s o v e r a l a z y d o g y o u g r u m b l o"]
    tests = [(i, f"{prose(i, 20)} {word} {prose(i + 50, 20)}") for i, word in enumerate(hidden[1:], 1)]
    table = frame(spark, docs + ODD[:8] + [(9000 + i, t) for i, t in tests])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in docs[:500]], "doc_id long, label int")
    model = toxicity.fit(table, labels)
    scores = {r.doc_id: r.q for r in table.select("doc_id", toxicity.score(model, F.col("text")).alias("q")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i, _ in docs[500:])
    assert [w for i, w in enumerate(hidden[1:], 1) if scores[9000 + i] < 0.5] == []
    assert all(scores[i] < 0.5 for i in range(1, 9))
    assert toxicity.fit(table.limit(0), labels).terms == {}


def test_accents_tell_toxic_words_from_others(spark):
    # The insults are made up.
    docs = [(i, prose(i, 50) + f" {['grémblo', 'gremblo', 'snidfark', 'calm'][i % 4]} " + prose(-i, 20)) for i in range(1000, 1600)]
    tests = {9001: "GRÉMBLO!", 9002: "grémblo", 9003: "grééémblo", 9004: "g r é m b l o", 9005: "snïdfárk",
             9006: "gremblo", 9007: "gremmblo", 9008: "g r e m b l o"}
    table = frame(spark, docs + [(i, f"{prose(i, 20)} {word} {prose(i + 50, 20)}") for i, word in tests.items()])
    labels = spark.createDataFrame([(i, int(i % 4 in (0, 2))) for i, _ in docs], "doc_id long, label int")
    scored = table.select("doc_id", toxicity.score(toxicity.fit(table, labels), F.col("text")).alias("q"))
    assert {r.doc_id for r in scored.where("q >= 0.5 AND doc_id > 9000").collect()} == {9001, 9002, 9003, 9004, 9005}
