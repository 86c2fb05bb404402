"""The trie of conversation prefixes against a plain one, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cohortlens.llm import conversation_trie
from cohortlens.llm.conversation_trie import prefix_trie

SCHEMA = "turn long, conv_id long, role string, text string, depth string, node long"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node: tuple) -> list[tuple]:
        found = [node]
        for other in found:
            found.extend(children[other])
        return found

    rows = set()
    for node, ids in members.items():
        subtree = below(node)
        saved = sum((len(members[s]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", s[-1][1])) for s in subtree if s)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        leaves = sum(not children[s] for s in subtree)
        rows.add((ids[0], len(node), parent, len(ids), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chats with few different turns, so that many start alike; some have no turns."""
    rng = random.Random(seed)
    texts = ["hello there", "", "one\ttwo  three", "é 中文 x"]
    return {7 * i - 20: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 2, 3, 9]))] for i in range(n)}


def check(spark, conversations: dict) -> None:
    rows = [(k * 2, c, role or None, text or None, "clash", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(conversations)


def test_many_blocks(spark):
    check(spark, made_up(400, 3))


def test_one_conversation_and_copies_in_every_block(spark):
    check(spark, {5: [("user", "hello")]})
    check(spark, {5: []})
    check(spark, dict.fromkeys(range(90, 130), [("user", "the same"), ("assistant", "in all")]))


def test_long_and_deep(spark):
    deep = [("user", f"turn {i}") for i in range(1500)]
    check(spark, {1: deep[:800], 2: deep[:900], 3: [*deep[:700], ("user", "word " * 30_000)], 4: deep[:800]})


def test_rows_that_repeat_or_lack_values(spark):
    rows = [(None, 1, "user", "b", "", 0), (0, 1, "user", "a", "", 0), (0, 1, "user", "a", "", 0), (3, None, "user", "lost", "", 0)]
    found = {r.depth: (r.n_convs, r.saved_tokens) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (1, 0), 3: (1, 0)}
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", [1, 5, 60])
def test_blocks_of_any_size_join(size):
    """Nodes that a single block holds are final but for its two edges."""
    import numpy as np

    turns = np.array([[i % 3, 0, 1] for i in range(size)])
    batch = conversation_trie.block_nodes(np.arange(size), np.sort(turns, axis=0), np.ones(size, np.int64), 0)
    assert sum(n for n, side, depth in zip(batch["n_convs"].to_pylist(), batch["side"].to_pylist(), batch["depth"].to_pylist(), strict=True) if depth == 1) == size
