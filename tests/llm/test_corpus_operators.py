"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from martlet.llm import domain_scores, languages, mixing, near_duplicates, neighbour_graph, packing, repeated_text, spots, token_store, web_text
from martlet.llm.common import word_tokenizer
from martlet.llm.components import components
from martlet.llm.suffixes import suffix_array
from martlet.llm.words import WordEncoder
from martlet.plans.workspace import run_folder

DOCS = "doc_id long, text string, source string, row string"


def invented(count: int, seed: int = 3) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, nulls, blanks and repeated rows.

    The column ``row`` clashes with a name the operators use themselves.
    """
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeiou") for _ in range(rng.randint(2, 7))) for _ in range(400)] + ["the", "of", "and", "is"] * 20
    passage = " ".join(rng.choices(vocabulary, k=60))
    rows: list[tuple] = []
    for i in range(count):
        words = rng.choices(vocabulary, k=rng.choice((1, 2, 5, 40, 120, 300)))
        text = " ".join(words)
        if i % 7 == 0 and rows:
            text = rows[rng.randrange(len(rows))][1]
        elif i % 7 == 1 and rows and (old := rows[rng.randrange(len(rows))][1]):
            copy = old.split(" ")
            copy[len(copy) // 2] = "changed"
            text = " ".join(copy)
        elif i % 7 == 2:
            text = f"{' '.join(words[:3])} {passage} {' '.join(words[3:])} é€"
        rows.append((i * 3, text, f"s{i % 4}" if i % 11 else None, "x"))
    return [*rows, (None, "a key that is missing", "s1", None), (9001, None, "s2", "y"), (9002, "", None, None), (9003, " \n ", "s3", ""), rows[5], rows[5]]


@pytest.fixture(scope="module")
def rows():
    return invented(120)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def encoded(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(word_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_token_store_round_trip(spark, docs, rows):
    path = run_folder(spark, "store")
    token_store.write_store(docs, path, word_tokenizer(), end_id=2)
    got = sorted(((-1 if r.doc_id is None else r.doc_id), r.copy, r.start, r.n_tokens, r.ids_crc32) for r in token_store.store_digest(spark, path).collect())
    want, before, seen = [], 0, {}
    for key, text in sorted(((-1 if r[0] is None else r[0]), r[1] or "") for r in rows):
        ids = [*encoded(text), 2]
        want.append((key, seen.get(key, 0), before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        seen[key] = seen.get(key, 0) + 1
        before += len(ids)
    assert got == want
    by_key = {r[0]: r[1] for r in rows}
    assert token_store.read_documents(spark, path, [30, 9001, 31]) == {30: [*encoded(by_key[30]), 2], 9001: [2]}


def test_words_have_the_ids_that_whole_texts_have():
    rng = random.Random(1)
    # Made-up strings of special tokens in any case, marks, digits, combining and non-Latin characters.
    parts = ["a", "B", "É", "İ", "Σ", "1", "'s", "don't", ",", "!!", "%%%", "<|", "|>", "<|endoftext|>", "<|ENDOFTEXT|>", "€", "\u0301", "한", "中", " ", "\t", "\xa0", "\x00", "ǅ", "😀", "ﬁ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(5000)]
    from tokenizers import Tokenizer

    whole, encoder = Tokenizer.from_file(word_tokenizer()), WordEncoder(word_tokenizer(), max_words=500)
    for start in range(0, len(texts), 100):
        some = texts[start:start + 100]
        assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode([t.encode() for t in some])] == [
            whole.encode(t, add_special_tokens=False).ids for t in some]


def test_packing_keeps_every_id_once(docs, rows):
    pieces = packing.pack(docs, word_tokenizer(), end_id=1, capacity=128, open_windows=4, merged_at_once=2).collect()
    texts, places = {}, {}
    for p in pieces:
        assert len(p.ids) == 2 * p.length
        texts.setdefault(p.doc_id, []).append((p.start, p.ids))
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for at in places.values():
        at.sort()
        assert [o for o, _ in at] == [sum(n for _, n in at[:i]) for i in range(len(at))] and sum(n for _, n in at) <= 128
    for key, text, *_ in rows:
        if key != rows[5][0]:
            ids = b"".join(x for _, x in sorted(texts[key]))
            assert np.frombuffer(ids, "<u2").tolist() == [*encoded(text), 1]
    total = sum(p.length for p in pieces)
    assert len(places) * 128 < total * 1.15


def test_mix_meets_targets(docs, rows):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix(docs).collect()), key=str)
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r.size
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (3, 1, 2, 3, 1)))
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], level * weights[s]) for s in sizes) < 1.5 * sum(sizes.values()) else (low, level)
    for s in sizes:
        assert target[s] == pytest.approx(min(2 * sizes[s], low * weights[s]), rel=1e-6)
        assert abs(taken[s] - target[s]) <= 0.05 * target[s]


def test_mix_passes_over_a_document_that_does_not_fit(spark):
    # Each source wants half its words, and one document has four in ten of them.
    rows = [(1000 * s + i, "w " * (400 if i == 0 else 10), f"s{s:02}") for s in range(40) for i in range(61)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,), share=0.5)
    missed = {r.source: abs(r.taken - r.target) / r.target for r in mixed.groupBy("source").agg({"taken": "sum", "target": "max"}).toDF("source", "taken", "target").collect()}
    assert len(missed) == 40 and max(missed.values()) <= 0.02, (max(missed.values()), sum(missed.values()) / 40)


@pytest.mark.parametrize(("block", "shingles"), [(1000, 400_000), (5, 300)])
def test_near_duplicates_match_all_pairs(docs, rows, monkeypatch, block, shingles):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, words=3, percent=85).collect()}
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    component = {k: k for k in sets}
    known = [k for k in sets if k is not None and sets[k]]
    changed = True
    while changed:
        changed = False
        for a in known:
            for b in known:
                if component[a] < component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    assert got == {(k, len(s), component[k]) for k, s in sets.items()}


def test_near_duplicates_link_both_cuts_of_a_text(spark):
    # Of 100 runs of five words, each cut text keeps 80; the full text has the largest id.
    rows = []
    for i in range(150):
        words = [f"w{i}x{j}" for j in range(104)]
        rows += [(3 * i, " ".join(words[20:])), (3 * i + 1, " ".join(words[:84])), (3 * i + 2, " ".join(words))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    lost = [r.doc_id for r in found if r.component_id != r.doc_id // 3 * 3]
    assert len(found) == 450 and not lost, len(lost)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (102, 101)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100), (102, 100)}


def test_suffix_array_of_random_strings():
    rng = random.Random(5)
    for _ in range(500):
        text = bytes(rng.choices(b"abc"[:rng.randint(1, 3)], k=rng.randint(0, 40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("most_compared", [20_000, 1])
def test_repeated_text_matches_window_counts(docs, rows, most_compared):
    got = sorted(map(str, (tuple(r) for r in repeated_text.removal_digest(repeated_text.remove_repeats(docs, 200, most_compared)).collect())))
    texts = [(r[1] or "").encode() for r in rows]
    windows: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - 199):
            windows[t[i:i + 200]] = windows.get(t[i:i + 200], 0) + 1
    want = []
    for row, t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if windows[t[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append(str((row[0], len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest())))
    assert got == sorted(want)


def test_spot_fingerprints(spark, docs, rows):
    got = spots.edited_likeness(docs).collect()
    assert len(got) == len(rows)
    order = sorted({(r[0], r[1] or "") for r in rows if r[0] is not None})
    texts = dict(order)
    following = dict(zip([k for k, _ in order], [t for _, t in order[1:]]))
    by_text: dict[str, set] = {}
    for r in got:
        if r.doc_id in following:
            text, quarter = texts[r.doc_id], len(texts[r.doc_id]) // 4
            edited = text[:len(text) - quarter] + following[r.doc_id][:quarter]
            assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.n_chars == len(text)
            by_text.setdefault(text, set()).add(r.fingerprint)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert all(len(f) == 1 for f in by_text.values())


def test_spot_matches_equal_brute_force(spark, docs):
    from pyspark.sql import functions as F

    sets = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", spots.spot_set(F.col("text")).alias("spots"))
    known = {r.doc_id: set(r.spots) for r in sets.collect() if r.spots}
    got = {(r.query_id, r.doc_id) for r in spots.matches(sets.where("doc_id % 2 = 0"), sets, 0.7).collect()}
    assert got == {(a, b) for a in known for b in known if a % 2 == 0 and len(known[a] & known[b]) >= 0.7 * len(known[a] | known[b])}


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(30, 16))[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    points[::9] = points[0]  # a very common vector
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, 2.0]), (5004, [None] * 16)]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbour_graph.search(table.where("vec_id % 50 = 0"), table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 3000, 50):
        apart = np.sqrt(np.square(points.astype(float) - points[q].astype(float)).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(3000), apart)) if i != q][:10]
        assert all(s == pytest.approx(apart[i]) for s, i in got[q])
        hits += len(set(want) & {i for _, i in got[q]})
    assert set(got) == set(range(0, 3000, 50)) and hits >= 0.9 * 600


def test_nearest_vectors_in_many_tight_groups(spark):
    rng = np.random.default_rng(4)
    points = (np.repeat(rng.normal(size=(400, 16)), 32, axis=0) + 0.01 * rng.normal(size=(12800, 16))).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    # Every second query is not among the rows, so no node has its vector.
    asked, rows = table.where("vec_id % 32 = 0"), table.where("vec_id % 64 != 0")
    got = {(r.query_id, r.vec_id) for r in neighbour_graph.search(asked, rows).collect()}
    hits = {True: 0, False: 0}
    for q in range(0, 12800, 32):
        apart = np.square(points - points[q]).sum(axis=1)
        apart[::64] = apart[q] = np.inf
        hits[q % 64 == 0] += sum((q, int(i)) in got for i in np.argsort(apart)[:10])
    assert min(hits.values()) >= 0.97 * 2000, hits


def test_languages_of_unseen_texts(spark):
    words = {"en": "the of and was that with his from they have", "de": "der die und nicht ein ist mit auch sich werden", "fr": "le les des est une dans pour que avec sont", "es": "el los una por con para del las como pero"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i in range(400) for lang in [("en", "de", "fr", "es")[i % 4]]]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 + 3", None), (None, "der und", "de")], "doc_id long, text string, lang string")
    model = languages.train(table.where("doc_id < 200 OR doc_id IS NULL"))
    got = {r.doc_id: (r.lang_pred, r.lang) for r in languages.identify(table, model).collect()}
    assert sum(got[i][0] == got[i][1] for i in range(200, 400)) >= 195
    assert got[900][0] == got[901][0] == "und"
    assert languages.identify(table, languages.train(table.limit(0))).where("lang_pred != 'und'").count() == 0


def test_documents_without_labels_stay(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 + 3", None), (4, "été", None), (5, "слово", None), (6, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, table, "").collect()} == {1, 4, 5}


def test_quality_scores_part_good_from_bad(spark):
    rng = random.Random(1)
    good, bad = "the house of a man and his dog in town".split(), "buy ### now *** click free $$$ win".split()
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=30))) for i in range(200)] + [(500, None), (501, "")]
    scored = domain_scores.score(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long"))
    got = {r.doc_id: r.score for r in scored.collect()}
    assert max(got[i] for i in range(101, 200, 2)) < min(got[i] for i in range(100, 200, 2)) and got[500] == got[501] == 0


@pytest.mark.parametrize(("block", "shard"), [(10**6, 10**7), (300, 2000)])
def test_scores_match_counts_of_the_other_documents(docs, rows, spark, monkeypatch, block, shard):
    monkeypatch.setattr(domain_scores, "SHARD_GRAMS", shard)
    chosen = {r[0] for r in rows if r[0] is not None and r[0] % 2}
    texts = [(r[0], (r[1] or "").lower().split()) for r in rows]
    pairs = [(key, Counter(zip(["", *w], [*w, ""])) if w else Counter(), Counter([*w, ""]) if w else Counter()) for key, w in texts]

    def summed(keep) -> tuple[Counter, Counter]:
        return tuple(sum((p[i] for p in pairs if keep(p[0])), Counter()) for i in (1, 2))

    target, everywhere = summed(lambda k: k in chosen), summed(lambda k: True)
    size, scale = target[1].total(), target[1].total() / everywhere[1].total()
    want = []
    for key, own_pairs, own_words in pairs:
        loss = []
        for (two, one), counted, by in ((target, key in chosen, 1), (everywhere, 1, scale)):
            total = 0.0
            for (a, b), n in own_pairs.items():
                pair, before, word = (by * (all_ - counted * own) for all_, own in ((two[a, b], own_pairs[a, b]), (one[a], own_words[a]), (one[b], own_words[b])))
                total += n * domain_scores.losses(np.array([pair]), before, word, size, len(everywhere[1]))[0]
            loss.append(total / max(own_words.total() - 1, 1))
        want.append((-1 if key is None else key, max(own_words.total() - 1, 0), loss[0] - loss[1]))
    scored = domain_scores.score(docs, spark.createDataFrame([(k,) for k in chosen], "doc_id long"), block_words=block)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.score) for r in scored.collect())
    assert [g[:2] for g in got] == [w[:2] for w in sorted(want)]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in sorted(want)], abs=0.01)


def test_page_texts(spark):
    def page(body: str) -> str:
        return f"<html><head><title>t</title><script>var a='</p><p>no';</script></head><body><div>Home | News</div>{body}<p>Terms apply</p></body></html>"

    rows = [
        (1, "http://a.example/x/1", page("<p>First &amp; <b>b</b>old\n text</p><div class='comments'><p>nice</p></div>")),
        (2, "http://a.example/x/2", page("<p>Second</p><form><p>Name</p></form>")),
        (3, "http://b.example/", "<article><h1>T</h1><p>Alone<p>here</article><footer>f</footer>"), (4, None, None), (5, "http://a.example/x/3", ""),
    ]
    got = {r.page_id: r.text for r in web_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "First & bold text", 2: "Second", 3: "T\nAlone\nhere", 4: "", 5: ""}


@pytest.mark.parametrize(("page", "want"), [
    ('<main class="content no-sidebar"><p>Kept</p></main>', ["Kept"]),
    ('<article class="header"><h2 id="related-work">Related work</h2><p>Kept</p></article>', ["Related work", "Kept"]),
    ('<div class="sidebar"><p>Kept</p><main><p>too</p></main></div>', ["Kept", "too"]),
    ('<p class="notice">Gone<p>Kept<ul><li class="ad">Gone<li>too</ul>', ["Kept", "too"]),
    ('<article>Kept</article><div id="comments"><article>Gone</article></div><div class="ad"><div>Gone</div></div>after', ["Kept", "after"]),
    ('<head><meta charset="utf-8"><body><form><article>Kept</article></form><form>Gone</form>', ["Kept"]),
])
def test_page_parts_dropped_by_name(page, want):
    assert [line for line, _ in web_text.blocks(page)] == want


def test_short_articles_in_a_large_template(spark):
    menu, story = "".join(f"<div>Menu entry number {i}</div>" for i in range(40)), "<div>A story that two pages tell</div>" * 30
    bodies = ["<div>One</div>", "<div>Two</div>", story, story, "<div>Three</div>"]
    rows = [(i, f"http://a.example/{i}", f"<body>{menu}{body}<div>Terms</div></body>") for i, body in enumerate(bodies)]
    got = {r.page_id: r.text for r in web_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    told = "\n".join(["A story that two pages tell"] * 30)
    assert got == {0: "One", 1: "Two", 2: told, 3: told, 4: "Three"}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    path = run_folder(spark, "empty")
    token_store.write_store(empty, path, word_tokenizer(), end_id=2)
    frames = [
        token_store.store_digest(spark, path), packing.pack(empty, word_tokenizer(), end_id=1), mixing.mix(empty), near_duplicates.near_duplicates(empty),
        repeated_text.remove_repeats(empty), spots.edited_likeness(empty), domain_scores.score(empty, empty.select("doc_id")),
        web_text.extract(spark.createDataFrame([], "page_id long, url string, html string")),
        neighbour_graph.search(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)
