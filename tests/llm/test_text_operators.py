"""The text operators against plain brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import (
    exact_dedup,
    fingerprints,
    graph,
    html_extraction,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    queries,
    substring_dedup,
    toxicity,
    unigram_pieces,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Invented texts: copies, edited copies, a shared passage, and odd rows.
_random = random.Random(5)
_words = ["".join(_random.choices("aeioulmnrst", k=_random.randint(2, 8))) for _ in range(400)]


def _text(n: int) -> str:
    return " ".join(_random.choices(_words, k=n))


PASSAGE, LONG = _text(70), _text(300)
TEXTS = [
    LONG,
    LONG,
    LONG.replace(" ", "\n", 3),
    " ".join([*LONG.split()[:-4], "quite", "other", "words", "here"]),
    _text(40) + " " + PASSAGE + " " + _text(30),
    PASSAGE + "\n" + _text(60),
    _text(20) + "\t" + PASSAGE,
    None,
    "",
    "",
    " \n\t ",
    "one",
    "One",
    "🙂 é ▁ İ ß 中文 'tis 42,5%",
    "ab ab ab " * 200,
    "ab ab ab " * 201,
    _text(9000),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_words long, text_sha256 string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i + 1, t, None if i % 5 == 0 else "xx", None if i % 4 == 0 else f"s{i % 3}", None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


BY_ID = {3 * i + 1: t for i, t in enumerate(TEXTS)}


def test_repeated_passages(documents, nothing):
    first: dict[tuple, int] = {}
    for doc_id, text in BY_ID.items():
        words = _split(text)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i : i + 50]), doc_id)
    for row in substring_dedup.remove_repeated_passages(documents).collect():
        words = _split(BY_ID[row.doc_id])
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < row.doc_id for j in range(i, i + 50)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row.n_words, row.n_removed, row.text) == (len(words), len(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("half", [True, False])
def test_exact_duplicates(documents, nothing, half):
    old, new = (documents.where("doc_id < 20"), documents.where("doc_id >= 20")) if half else (nothing, documents)
    groups = defaultdict(list)
    for doc_id, text in BY_ID.items():
        groups[text or ""].append(doc_id)
    rows = exact_dedup.duplicate_groups(old, new).collect()
    assert len(rows) == len(BY_ID)
    for row in rows:
        same = groups[BY_ID[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))


def test_filter_finds_every_key_and_few_others():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 30_000).astype(np.uint64)
    fuse = exact_dedup.build_filter(np.unique(keys[:20_000]))
    assert exact_dedup.may_contain(fuse, keys[:20_000]).all()
    assert exact_dedup.may_contain(fuse, keys[20_000:]).mean() < 0.02
    assert exact_dedup.may_contain(exact_dedup.build_filter(keys[:1]), keys[:1]).all()


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates(spark, documents, nothing, words):
    # A dense group: copies of one text with several random edits each.
    copies = []
    for i in range(40):
        edited = LONG.split()
        for at in _random.sample(range(300), _random.randint(0, 12)):
            edited[at] = "edit" + str(_random.randint(0, 9))
        copies.append((1000 + i, " ".join(edited), None, None, None, None))
    sets = {}
    for doc_id, text in {**BY_ID, **{c[0]: c[1] for c in copies}}.items():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in _split(text)]
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = near_dedup.near_duplicate_groups(documents.union(spark.createDataFrame(copies, SCHEMA)), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    if words == 5:
        assert near_dedup.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("chunk", [7, 1_000_000])
def test_components(spark, chunk):
    # A long chain in random order, a star, a ring, repeated links and a link of an item with itself.
    chain = _random.sample(range(100, 200), 60)
    links = [*zip(chain, chain[1:], strict=False), *((50, i) for i in range(51, 80)), (1, 2), (2, 3), (3, 1), (3, 1), (9, 9)]
    _random.shuffle(links)
    found = graph.components(spark.createDataFrame(links, "a long, b long").repartition(5), chunk).collect()
    expected = {i: min(chain) for i in chain} | {i: 50 for i in range(51, 80)} | {2: 1, 3: 1}
    assert sorted(found) == sorted((i, c) for i, c in expected.items() if i != c)


def test_packing_keeps_every_token_once(documents, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(documents, path).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text in BY_ID.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == doc_id]
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert list(own.start) == list(own.length.cumsum() - own.length)
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == c for s, n, c in zip(own.start, own.length, own.ids_crc32, strict=True))
    sizes = pieces.groupby("sequence_id").length.sum()
    assert all(n & (n - 1) == 0 and n <= 2048 for n in sizes)
    assert packing.pack(nothing, path).count() == 0


def test_packing_holds_target_shares():
    from collections import deque

    queues = {"a": deque((i, np.zeros(700, np.uint32)) for i in range(90)), "b": deque((i, np.zeros(90, np.uint32)) for i in range(250))}
    pieces = packing.pack_lane(queues, {"a": 0.75, "b": 0.25}, {}, 2048)
    early = [p for p in pieces if p[5] < 20]
    assert abs(sum(len(p[3]) for p in early if p[1] == "a") / (20 * 2048) - 0.75) < 0.03


def test_packing_carries_all_credit_to_the_next_lane(spark, monkeypatch):
    # Invented documents: the first of two lanes has nearly none of source a, so the second starts with many windows of it.
    lanes = defaultdict(list)
    for row in spark.range(400).select("id", F.expr("pmod(xxhash64(id), 2)").alias("lane")).collect():
        lanes[row.lane].append(row.id)
    sources = [*zip(lanes[0], "a" + "b" * 40, strict=False), *zip(lanes[1], "a" * 40 + "b" * 20, strict=False)]
    rows = [(i, source, LONG) for i, source in sources]
    monkeypatch.setattr(packing, "LANE_CHARS", len(rows) * (len(LONG) + 1) // 2 + 1)
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, source string, text string"), os.path.join(TOKENIZERS, "word_bpe_49k.json")).toPandas()
    assert set(pieces.sequence_id // 2**32) == {0, 1}
    assert set(pieces[pieces.sequence_id.between(2**32, 2**32 + 3)].source) == {"a"}


def test_pieces_round_trip_and_best_score(documents):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rows = unigram_pieces.decode(unigram_pieces.encode(documents, model), model).collect()
    assert {r.doc_id: r.text for r in rows} == BY_ID
    toy = unigram_pieces.Pieces(["a", "ab", "b", "ba", "bab"], [-1.0, -1.5, -1.2, -2.5, -2.4], [0, 1, 2, 3, 4], list(range(10, 266)))

    def best(word: str) -> float:
        return 0.0 if not word else max(s + best(word[len(t) :]) for t, s in zip(toy.texts, toy.scores, strict=True) if word.startswith(t))

    words = ["a", "abab", "babab", "bbaab", "abba"]
    for word, ids in zip(words, unigram_pieces.best_cuts([w.encode() for w in words], toy), strict=True):
        assert "".join(toy.texts[i] for i in ids) == word
        assert sum(toy.scores[i] for i in ids) == pytest.approx(best(word))


def test_fingerprints(documents, nothing):
    rows = documents.select("doc_id", "text", fingerprints.sketch(F.col("text")).alias("sketch"))
    other = rows.where("doc_id = 1").select(F.col("sketch").alias("other"))
    found = rows.crossJoin(F.broadcast(other)).select("doc_id", "sketch", fingerprints.resemblance(F.col("sketch"), F.col("other")).alias("like"))
    like = {r.doc_id: r.like for r in found.collect()}
    assert like[1] == like[4] == like[7] == 1 and like[10] > 0.8 and like[22] == 0
    following = fingerprints.with_next(documents.withColumn("part", F.lit("x")), {"text": F.col("text")}, 4).collect()
    ids = sorted(BY_ID)
    assert {r.doc_id: r.next_text for r in following} == {a: BY_ID[b] for a, b in zip(ids, ids[1:] + ids[:1], strict=True)}
    assert fingerprints.with_next(nothing, {"text": F.col("text")}, 4).count() == 0
    assert [r.next_text for r in fingerprints.with_next(documents.where("doc_id = 1"), {"text": F.col("text")}, 4).collect()] == [BY_ID[1]]


def test_fingerprints_of_texts_and_their_edits(spark, scratch):
    rows = [(9, "A text that ends the table, with ünï ☃ and 😀 marks."), (1, None), (2, "short"), (5, LONG), (6, ""), (7, PASSAGE), (8, PASSAGE.upper())]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, scratch).collect()}
    texts = {i: text or "" for i, text in sorted(rows)}

    def hashes(text):
        return {text[i:i + 16] for i in range(0, len(text), 16)}

    def likeness(a, b):
        return len(a & b) / len(a | b) if a | b else 1.0

    ids = list(texts)
    assert list(found.keys() ^ texts.keys()) == []
    for here, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, row = texts[here], found[here]
        moved = len(text) // 4
        edited = text[:len(text) - moved] + texts[after][:moved]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own = hashes(row.fingerprint)
        assert row.near_edited == pytest.approx(likeness(own, hashes(row.edited_fingerprint)))
        assert row.near_next == pytest.approx(likeness(own, hashes(found[after].fingerprint)))


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = [(i, w) for i, w in enumerate(sorted(set(_words))[:60])] + [(100, " "), (101, None)]
    found = {r.doc_id: r.sketch for r in spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", fingerprints.sketch(F.col("text")).alias("sketch")).collect()}
    assert found.pop(100) == found.pop(101) == []
    assert all(len(s) == 1 for s in found.values()) and len({s[0] for s in found.values()}) == 60


def test_lines(spark, nothing):
    # Invented lines; the second document edits one word of the first's long line.
    line = _text(400)
    edited = " ".join(w if i != 200 else "edited" for i, w in enumerate(line.split()))
    rows = [(1, f"{line}\nshort one\n--"), (2, f"{edited}\nOwn text of the second."), (3, "Short   ONE!\n--\nlast"), (4, None), (5, "")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in found}
    assert kept == {1: (3, 0, rows[0][1]), 2: (2, 1, "Own text of the second."), 3: (3, 1, "--\nlast"), 4: (0, 0, None), 5: (1, 0, "")}
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_edited_lines_are_found(spark):
    # Invented lines of 1 to 40 words, each followed by a copy with random words changed, and short ones with another ending.
    pairs = [("Subscribe to our newsletter", "Subscribe to our newsletters"), ("Contact us", "Contacts us"), ("Share", "Shade")]
    while len(pairs) < 300:
        line = _text(_random.randint(1, 40))
        words = line.split()
        for at in _random.sample(range(len(words)), -(-len(words) // _random.randint(4, 20))):
            words[at] = _random.choice(_words)
        if line != " ".join(words) and line_dedup.are_similar(line, " ".join(words)):
            pairs.append((line, " ".join(words)))
    rows = [(2 * i + j, text) for i, pair in enumerate(pairs) for j, text in enumerate(pair)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id % 2 = 1")
    assert found.where("doc_id in (1, 3, 5) and n_removed = 1").count() == 3
    assert found.where("n_removed = 1").count() >= 0.99 * len(pairs)


def test_edit_similarity():
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    for _ in range(300):
        a, b = ("".join(_random.choices("abc", k=_random.randint(0, 12))) for _ in range(2))
        assert line_dedup.edit_similarity(a, b) == pytest.approx(1 - distance(a, b) / max(len(a), len(b), 1))
        assert line_dedup.are_similar(a, b) == (line_dedup.edit_similarity(a, b) >= line_dedup.SIMILARITY)


def test_pairs_measured_together_are_measured_right(monkeypatch):
    # Made-up lines around the edges of 64-bit words, with up to half of their characters edited.
    pairs = [("", ""), ("", "a"), ("a", "")]
    for size in [1, 5, 63, 64, 65, 128, 129] * 60:
        a = "".join(_random.choices("abcdeé中😀 ", k=size))
        b = list(a)
        for _ in range(_random.randint(0, size // 2)):
            at = _random.randrange(len(b))
            b[at:at + _random.randint(0, 1)] = _random.choice(["", "x", "中"])
            b = b or ["x"]
        pairs.append((a, "".join(b)) if _random.random() < 0.5 else ("".join(b), a))
    wanted = [line_dedup.edit_similarity(a, b) >= line_dedup.SIMILARITY for a, b in pairs]
    assert 50 < sum(wanted) < len(pairs) - 50
    for most in (line_dedup.MOST_PLACES, 100):
        monkeypatch.setattr(line_dedup, "MOST_PLACES", most)
        assert line_dedup.similar_pairs(*map(list, zip(*pairs, strict=True))).tolist() == wanted


def test_articles(spark):
    # Invented pages of one host, with frames around the article.
    def page(i: int, body: str) -> str:
        menu = "".join(f"<li><a href='/{j}'>topic {i}{j}</a>" for j in range(5))
        frame = f"<header>Site</header><nav><ul>{menu}</ul></nav><div class='cookie-notice'>We use cookies</div>"
        return f"<html><head><title>T</title></head><body>{frame}{body}<section id=comments><p>I disagree {i}</p></section><footer>&copy; {i}</footer>"

    bodies = {
        1: ("<article><h1>A &amp; B</h1><p>first\n  one<p>with <b>bold</b> text<br>here</article>", "A & B\nfirst one\nwith bold text here"),
        2: ("<article><h1>C</h1><ul><li>x<li>y</ul><aside>buy</aside><script>var a='<p>';</script></article>", "C\nx\ny"),
        3: ("<article></article>", ""),
    }
    rows = [(i, "http://a.example/x", page(i, b)) for i, (b, _) in bodies.items()] + [(4, None, None), (5, "no url", ""), (6, "http://b.example", "<p>only <i>text</i>")]
    found = {r.page_id: r.text for r in html_extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: t for i, (_, t) in bodies.items()} | {4: "", 5: "", 6: "only text"}


def _articles(spark, pages: list[str]) -> list[str]:
    rows = [(i, "http://a.example/x", html) for i, html in enumerate(pages)]
    return [r.text for r in html_extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_every_template_of_a_host_has_articles(spark):
    # Invented pages: two kinds of article elements, and two kinds of plain containers.
    long, short = [_text(80) for _ in range(3)], [_text(20) for _ in range(2)]
    for kinds in (("article class='post category-news'", "article class='post category-sport'"), ("div class='x1'", "div class='x2'")):
        pages = [f"<{kind}><h1>{t[:9]}</h1><p>{t}</p></{kind.split()[0]}>" for kind, texts in zip(kinds, (long, short), strict=True) for t in texts]
        assert _articles(spark, pages) == [f"{t[:9].strip()}\n{t}" for t in long + short]


def test_constant_parts_are_no_article(spark):
    # Invented pages with the same notice inside every article; the last two are one page under two addresses.
    texts = [_text(30) for _ in range(3)]
    pages = [f"<article><div class='c7'><p>Same on</p><p>all pages</p></div><p>{t}</p></article>" for t in texts]
    same = "<article class='other'><p>Only here</p></article>"
    assert _articles(spark, [*pages, same, same]) == [*texts, "Only here", "Only here"]


def test_articles_keep_headings_and_titles(spark):
    # Invented pages: every article ends with the same heading, its title stands in a header of its own, and no head ends.
    texts = [_text(30) for _ in range(3)]
    pages = [f"<head><title>T</title><body><article><div class='entry-header'><h1>{t[:9]}</h1></div><p>{t}</p><h2>Conclusion</h2><p>{t[::-1]}</p></article>" for t in texts]
    assert _articles(spark, pages) == [f"{t[:9].strip()}\n{t}\nConclusion\n{' '.join(t[::-1].split())}" for t in texts]


def test_deep_pages_and_random_classes(spark):
    # Invented pages with thousands of nested elements, and with a class of their own each.
    deep = "<div>" * 3000 + "<p>far down</p>" + "</div>" * 3000 + "<p>after</p>"
    assert _articles(spark, [deep]) == ["far down\nafter"]
    texts = [_text(30) for _ in range(400)]
    pages = ["".join(f"<div class='{''.join(_random.choices('abcdefgh', k=9))}'><p>{part}</p></div>" for part in (t, t[::-1].strip())) for t in texts]
    assert _articles(spark, pages) == [f"{t}\n{t[::-1].strip()}" for t in texts]
    rows = spark.createDataFrame([("h", p) for p in pages], "host string, html string")
    assert html_extraction.infer_wrappers(rows).agg(F.max(F.length("wrapper"))).first()[0] < 60_000


def test_wrappers_turn_differences_into_options_groups_and_slots():
    pages = ["<h1>a</h1><p>same</p>", "<h1>b</h1><p>same</p><h2>x</h2><p>y</p>", "<p>same</p>"]
    first, *others = (html_extraction.wrapper_of(html_extraction.parse(p)) for p in pages)
    for other in others:
        first = html_extraction.align(first, other)
    parts = {p["key"]: p for p in first["parts"]}
    assert parts["h1"]["optional"] and parts["h1"]["slot"] and parts["p"]["repeated"] and parts["h2"]["optional"] and first["group"]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")


def test_languages_of_held_out_documents(corpus, documents, nothing):
    profiles = language_id.learn_profiles(corpus.where("doc_id % 5 != 0"))
    found = language_id.identify(corpus.where("doc_id % 5 = 0"), profiles).join(corpus.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.doc_id: r for r in language_id.identify(documents, profiles).collect()}
    assert {odd[i].lang_pred for i in (22, 25, 28, 31)} == {"und"} and all(0 <= r.score <= 1 for r in odd.values())
    assert [language_id.gram_counts(t) is None for t in ("\U0001f600\U0001f389", "\U00010400", "\U0001f600 a")] == [True, False, False]
    assert language_id.learn_profiles(nothing) == {} and language_id.identify(documents, {}).where("lang_pred != 'und'").isEmpty()


def test_toxicity_of_held_out_documents(spark, corpus, documents, nothing):
    labels = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/labels.parquet")
    labelled = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/documents.parquet").join(labels, "doc_id")
    model = toxicity.fit(labelled.where("doc_id % 5 != 0"))
    found = toxicity.score(labelled.where("doc_id % 5 = 0"), model).join(labels, "doc_id")
    right = found.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    assert dict(right)[0] > 0.97 and dict(right)[1] > 0.8
    assert toxicity.score(documents, model).where("score between 0 and 1").count() == len(BY_ID)
    assert toxicity.score(documents, toxicity.fit(nothing.withColumn("toxic", F.lit(0)))).where("predicted = 1").isEmpty()


def test_one_long_word_takes_little_memory():
    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    vocabulary = unigram_pieces.load_pieces(model)
    words = ["".join(_random.choices("abcdeé中", k=_random.randint(2, 9))) for _ in range(5000)]
    texts, known = [" ".join(words), "x" * 30_000 + " " + words[0], ""], {}
    tracemalloc.start()
    found = unigram_pieces.encode_texts(texts, vocabulary, known)
    assert tracemalloc.get_traced_memory()[1] < 400_000_000
    tracemalloc.stop()
    assert max(map(len, known)) <= unigram_pieces.LONGEST_KEPT
    stands_for = unigram_pieces.piece_bytes(vocabulary)
    assert [b"".join(stands_for[i] for i in ids.tolist()).decode() for ids in found] == [" " + t for t in texts]
