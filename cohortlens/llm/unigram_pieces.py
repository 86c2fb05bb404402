"""Encoding of texts into scored pieces, and back, without loss.

A text becomes its words, each led by a marker for the space before it. A word is cut where the sum of
the pieces' log scores is greatest (Viterbi). Pieces are looked up in a double-array trie. Characters
outside the vocabulary become one piece per byte. All words of a batch that were not seen before take
each step of the search together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Words kept per task before the memory is started afresh.
MOST_WORDS = 1_000_000
#: Longer words are encoded anew each time, so that the memory is bounded in bytes too.
LONGEST_KEPT = 100
#: Words times bytes of the longest one that are searched at once, each taking some 24 bytes of memory.
MOST_CELLS = 4_000_000
_WORST = -1e18


@dataclass
class Pieces:
    """A vocabulary: text pieces with log scores, and the ids of the 256 byte pieces."""

    texts: list[str]
    scores: list[float]
    ids: list[int]
    bytes: list[int]

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Base, check and piece number of every state."""
        return _double_array([t.encode() for t in self.texts])


def _double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trie over byte strings: the child of state s by byte b is base[s] + b, if check there is s."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    words = [keys[i] for i in order]
    size = 1 << max(10, (3 * sum(map(len, keys)) + 512).bit_length())
    taken, base, check, piece = bytearray(size), [0] * size, [-1] * size, [-1] * size
    taken[0], check[0] = 1, 0
    todo, low = [(0, 0, len(words), 0)], 1
    while todo:
        state, begin, end, depth = todo.pop()
        if begin < end and len(words[begin]) == depth:
            piece[state] = order[begin]
            begin += 1
        starts = [i for i in range(begin, end) if i == begin or words[i][depth] != words[i - 1][depth]]
        if not starts:
            continue
        letters = [words[i][depth] for i in starts]
        low = taken.index(0, low)
        free = max(low, letters[0] + 1)
        while any(taken[free - letters[0] + b] for b in letters):
            free = taken.index(0, free + 1)
        base[state] = free - letters[0]
        for b, i, j in zip(letters, starts, [*starts[1:], end], strict=True):
            child = base[state] + b
            taken[child], check[child] = 1, state
            todo.append((child, i, j, depth + 1))
    return np.array(base, np.int32), np.array(check, np.int32), np.array(piece, np.int32)


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model. Pieces ranked by merges get the log score of their rank under Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    texts, scores, ids, single = [], [], [], [0] * 256
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(text[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or MARK in text[1:]):
            texts.append(text)
            scores.append(model.get_score(i))
            ids.append(i)
    ranked = -np.array(scores)
    if len(ranked) and (ranked == np.round(ranked)).all():
        scores = (-np.log(ranked.clip(0, len(ranked)) + 10)).tolist()
    return Pieces(texts, scores, ids, single)


def best_cuts(words: list[bytes], vocabulary: Pieces) -> list[list[int]]:
    """Piece ids of the highest-scoring segmentation of every word, given as UTF-8.

    Single bytes are possible everywhere at a score far below all pieces, so a word is always covered.
    Of equal scores the cut with the longer last piece wins.
    """
    if not words:
        return []
    base, check, piece = vocabulary.trie
    scores, ids = np.array([*vocabulary.scores, 0.0]), np.array([*vocabulary.ids, 0])
    fallback = min(vocabulary.scores, default=0.0) - 20
    lengths = np.array([len(w) for w in words])
    by_length = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max())
    data = np.zeros((len(words), longest + 1), np.int64)
    for row, i in enumerate(by_length):
        data[row, : lengths[i]] = np.frombuffer(words[i], np.uint8)
    lengths = lengths[by_length]
    best = np.full((len(words), longest + 1), _WORST)
    best[:, 0] = 0
    cut, used = np.zeros((len(words), longest + 1), np.int32), np.full((len(words), longest + 1), -1, np.int32)
    for start in range(longest):
        rows = np.arange(np.searchsorted(-lengths, -start))
        value = best[rows, start] + fallback
        better = value > best[rows, start + 1]
        best[rows[better], start + 1], cut[rows[better], start + 1], used[rows[better], start + 1] = value[better], start, -1
        state, end = np.zeros(len(rows), np.int64), start
        while len(rows):
            step = base[state] + data[rows, end]
            on = (end < lengths[rows]) & (check[step] == state)
            rows, state, end = rows[on], step[on], end + 1
            if not len(rows):
                break
            found = piece[state]
            value = np.where(found >= 0, best[rows, start] + scores[found], _WORST)
            better = value > best[rows, end]
            hit = rows[better]
            best[hit, end], cut[hit, end], used[hit, end] = value[better], start, found[better]
    result: list[list[int]] = [[] for _ in words]
    for row, i in enumerate(by_length.tolist()):
        at, out = int(lengths[row]), []
        while at:
            out.append(vocabulary.bytes[data[row, at - 1]] if used[row, at] < 0 else int(ids[used[row, at]]))
            at = int(cut[row, at])
        result[i] = out[::-1]
    return result


def _alike_in_length(words: list[str]) -> Iterator[list[str]]:
    """Cut words, sorted by length, into parts that MOST_CELLS allows; a longer word is a part of its own."""
    first = 0
    for i, word in enumerate(words):
        if i > first and (i - first + 1) * (len(word.encode()) + 4) > MOST_CELLS:
            yield words[first:i]
            first = i
    if words:
        yield words[first:]


def encode_texts(texts: list[str], vocabulary: Pieces, known: dict[str, bytes]) -> list[np.ndarray]:
    """Piece ids of each text; `known` remembers the ids of words between calls."""
    if len(known) > MOST_WORDS:
        known.clear()
    split = [t.split(" ") for t in texts]
    new = sorted({w for words in split for w in words if w not in known}, key=len)
    for part in _alike_in_length(new):
        for word, ids in zip(part, best_cuts([(MARK + w).encode() for w in part], vocabulary), strict=True):
            if MARK in word:
                # A marker that the text itself holds must not read as a space: it is written as bytes.
                first, *rest = word.split(MARK)
                mark = [vocabulary.bytes[b] for b in MARK.encode()]
                ids = best_cuts([(MARK + first).encode()], vocabulary)[0]
                for ending in best_cuts([r.encode() for r in rest], vocabulary):
                    ids += mark + ending
            known[word] = np.array(ids, np.int32).tobytes()
    encoded = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]
    for word in reversed(new):
        if len(word) <= LONGEST_KEPT:
            break
        del known[word]
    return encoded


def piece_bytes(vocabulary: Pieces) -> dict[int, bytes]:
    """What each piece id stands for in a decoded text."""
    texts = {i: t.replace(MARK, " ").encode() for t, i in zip(vocabulary.texts, vocabulary.ids, strict=True)}
    return {i: bytes([b]) for b, i in enumerate(vocabulary.bytes)} | texts


_vocabularies: dict[str, tuple[Pieces, dict[int, bytes], dict[str, bytes]]] = {}


def _vocabulary(path: str) -> tuple[Pieces, dict[int, bytes], dict[str, bytes]]:
    if path not in _vocabularies:
        pieces = load_pieces(path)
        _vocabularies[path] = pieces, piece_bytes(pieces), {}
    return _vocabularies[path]


def encode(documents: DataFrame, model: str) -> DataFrame:
    """Piece ids of every whole text: doc_id, piece_ids.

    `model` is a SentencePiece file that every executor can open. A null text stays null; an empty text
    is the lone marker. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _, known = _vocabulary(model)
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = part.column(1).to_pylist()
                ids = encode_texts([t or "" for t in texts], pieces, known)
                column = pa.array([None if t is None else x for t, x in zip(texts, ids, strict=True)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), column], names=["doc_id", "piece_ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, piece_ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add the text that the piece ids stand for: doc_id, piece_ids, text; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _vocabulary(model)[1]
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = [None if x is None else b"".join(map(table.__getitem__, x)).decode("utf-8", "replace")[1:] for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["doc_id", "piece_ids", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, piece_ids array<int>, text string")
