"""Mined phrases against plain counting, on texts made up for the tests and on the small tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cohortlens.llm import phrase_mining
from cohortlens.llm.phrase_mining import mine_phrases
from tests.conftest import sf

SCHEMA = "doc_id long, text string, lang string, phrase string, x long"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int, share: int, best: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        gone = {part for p, a in f.items() if len(p) == 3 and a >= least for part in (p[:2], p[1:]) if 100 * a >= share * f[part]}
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and phrase not in gone:
                score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("best", [2000, 40])
def test_phrases_equal_plain_counts(spark, best):
    rng = random.Random(4)
    words = ["New", "york", "new", "Ünal", "中文", "a", "of", "the", "cat's", " x", "🙂"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(rng.choice([0, 1, 2, 3, 80]))) for _ in range(300)]
    rows = [(i, t, rng.choice(["en", "de", None]), "clash", 1) for i, t in enumerate([*texts, None, "", " ", "x y " * 5000, texts[0], texts[0]])]
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), least=5, best=best)
    assert sorted(map(tuple, found.collect())) == plain_phrases([(r[2], r[1]) for r in rows], 5, 50, best)
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_phrases_of_the_odd_documents(spark):
    documents = spark.read.parquet(sf("odd/documents.parquet"))
    rows = [(r.lang, r.text) for r in documents.select("lang", "text").collect()]
    assert sorted(map(tuple, mine_phrases(documents).collect())) == plain_phrases(rows, 10, 50, 2000)


def test_large_counts_score_exactly(spark):
    row = spark.sql("SELECT 3000000000001L AS a, 3000000000002L AS l, 3000000000003L AS r").selectExpr(phrase_mining._scored("a", "l", "r") + " AS s").first()
    assert row.s == 10**6 * 3000000000001**2 // (3000000000002 * 3000000000003) == 999999


def test_counts_do_not_depend_on_how_many_edges_a_task_holds(monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdef,", k=60)).encode() for _ in range(50)]
    batches = [pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([t])], names=["lang", "text"]) for t in texts]

    def counted(edges: int, step: int) -> Counter:
        monkeypatch.setattr(phrase_mining, "EDGES", edges)
        rows = [r for b in phrase_mining._edges(iter(batches)) for r in zip(*b.to_pydict().values(), strict=True)]
        rows.sort()
        parts = [pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows[k : k + step]]) for i in range(4)], names=list("xyzn")) for k in range(0, len(rows), step)]
        found = Counter()
        for batch in phrase_mining._flows(3)(iter(parts)):
            for x, y, z, n in zip(*batch.to_pydict().values(), strict=True):
                found[x, y, z] += n
        return found

    monkeypatch.setattr(phrase_mining, "TEXT_BYTES", 100)
    assert counted(10**6, 10**6) == counted(40, 7)
