"""The stages from documents to packed sequences, on documents made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_text string, id long"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeiounrstlm", k=rng.randint(3, 7))) for _ in range(500)]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage, long = text(60), text(200)
    texts = {1: long, 2: long, 3: f"{long} and more", 4: f"{text(30)} {passage}", 5: f"{passage} {text(40)}", 6: passage, 7: None, 8: "", 9: "12 34 !", 10: text(3000)}
    texts |= {i: text(50) for i in range(11, 40)}
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "clash", 0) for i, t in texts.items()]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = stage(spark, docs, str(folder)).checkpoint()
    return texts, found


def test_each_stage_drops_what_it_names_and_keeps_the_rest(stages):
    texts, found = stages
    kept = [{r.doc_id for r in docs.collect()} for docs in found.values()]
    everything = set(texts)
    assert kept[0] == everything - {7, 8, 9}
    assert kept[1] == kept[0] - {1}
    assert kept[1] - kept[2] in ({2}, {3})
    assert kept[3] == kept[2] - {6}
    assert kept[4] == kept[3]
    for docs in list(found.values())[:4]:
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]


def test_passages_are_cut_and_lengths_follow(stages):
    texts, found = stages
    rows = {r.doc_id: r for r in found["repeated passages"].collect()}
    assert rows[5].text == " ".join(texts[5].split()[60:]) and rows[4].text == texts[4]
    assert all(r.n_chars == len(r.text) and r.kept_text == "clash" for r in rows.values())


def test_sequences_hold_all_tokens(stages):
    _, found = stages
    pieces, filled = defaultdict(list), defaultdict(int)
    for r in found["packing"].collect():
        assert len(r.ids) == r.length and zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)) == r.ids_crc32
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens, r.ids[-1]))
        filled[r.sequence_id] += r.length
    for parts in pieces.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) == parts[0][2] and parts[-1][3] == 1
    assert all(n == 2048 or n & (n - 1) == 0 for n in filled.values())
