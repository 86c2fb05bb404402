"""Packing of tokenized documents into fixed windows with a controlled mixture of sources.

Documents are dealt into lanes of bounded size by a hash of their id, and every lane is packed in one
task. Each source has a queue and a credit. A window adds every source's target share to its credit;
the sources take turns, each spending its credit on tokens of its next documents, and what a window
leaves unspent or overspent is carried to the next. A lane starts with the credits that the lanes
before it left open, so that the mixture also holds across lanes.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tokens import word_encoder

#: Characters of text in a lane, on average.
LANE_CHARS = 4_000_000
#: Fewest tokens a source adds at its turn, unless its document or the window ends.
QUANTUM = 512
END = 1
_PIECES = "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def window_sizes(tokens: int, window: int) -> list[int]:
    """Full windows, then falling powers of two for the rest, so that nothing is padded."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]


def pack_lane(queues: dict[str, deque], shares: dict[str, float], owed: dict[str, float], window: int) -> list[tuple]:
    """Fill windows from queues of (doc_id, ids): doc_id, source, start, ids, tokens of the document, window, offset."""
    credit = {s: owed.get(s, 0.0) for s in queues}
    turns, at = deque(sorted(queues)), dict.fromkeys(queues, 0)
    pieces = []
    for number, size in enumerate(window_sizes(sum(len(ids) for q in queues.values() for _, ids in q), window)):
        for s in turns:
            credit[s] += shares.get(s, 0.0) * size
        filled = 0
        while filled < size:
            source = next((s for s in turns if credit[s] >= QUANTUM), None) or max(turns, key=credit.__getitem__)
            turns.remove(source)
            turns.append(source)
            allowed = max(QUANTUM, int(credit[source]))
            while allowed > 0 and filled < size and queues[source]:
                doc_id, ids = queues[source][0]
                start = at[source]
                taken = min(allowed, size - filled, len(ids) - start)
                pieces.append((doc_id, source, start, ids[start : start + taken], len(ids), number, filled))
                filled, allowed, credit[source], at[source] = filled + taken, allowed - taken, credit[source] - taken, start + taken
                if at[source] == len(ids):
                    queues[source].popleft()
                    at[source] = 0
            if not queues[source]:
                turns.remove(source)
    return pieces


def pack(documents: DataFrame, tokenizer: str, window: int = 2048, targets: dict[str, float] | None = None, with_ids: bool = False) -> DataFrame:
    """Pack every token of every document, with an end token (id 1) after each, into windows.

    `targets` gives each source's share of the tokens; by default the shares of the corpus, so that all
    sources last equally long. Returns one row per piece of a document: doc_id, source, start, length,
    ids_crc32, doc_tokens, sequence_id, offset, and `with_ids` the token ids themselves. A null text is only an end token, a null source is a
    source named by the empty string. Other columns are ignored. `tokenizer` is a file that every executor can open.
    """
    source, size = F.coalesce("source", F.lit("")).alias("source"), F.length(F.coalesce("text", F.lit(""))) + F.lit(1)
    sizes = documents.groupBy(source).agg(F.sum(size).alias("chars"))
    total = sizes.agg(F.sum("chars")).first()[0] or 0
    lanes = 1 + total // LANE_CHARS
    lane = F.pmod(F.xxhash64("doc_id"), F.lit(lanes)).alias("lane")
    dealt = documents.select(lane, "doc_id", source, "text")
    held = dealt.groupBy("lane", "source").agg(F.sum(size).alias("chars"))
    lane_totals = held.groupBy("lane").agg(F.sum("chars").alias("lane_chars"))
    if targets is None:
        shares = sizes.select("source", (F.col("chars") / F.lit(max(total, 1))).alias("share"))
    else:
        shares = documents.sparkSession.createDataFrame([(s, float(x)) for s, x in targets.items()], "source string, share double")
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        held.join(lane_totals, "lane")
        .join(shares, "source", "left")
        .na.fill(0.0, ["share"])
        .withColumn("owed", F.coalesce(F.sum(F.col("share") * F.col("lane_chars") - F.col("chars")).over(before), F.lit(0.0)))
        .select("lane", "source", "share", "owed", "lane_chars")
        .toDF("lane", "source", "share", "owed", "lane_chars")
    )

    def fill(key: tuple, rows: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        encoder, queues, tokens = word_encoder(tokenizer), {}, 0
        rows = rows.sort_values("doc_id", kind="stable")
        for doc_id, name, text in zip(rows["doc_id"], rows["source"], rows["text"], strict=True):
            ids = np.append(encoder.encode(text), np.uint32(END)).astype("<u4")
            queues.setdefault(name, deque()).append((doc_id, ids))
            tokens += len(ids)
        per_char = tokens / max(start["lane_chars"].max(), 1) if len(start) else 0
        owed = dict(zip(start["source"], start["owed"] * per_char, strict=True))
        pieces = pack_lane(queues, dict(zip(start["source"], start["share"], strict=True)), owed, window)
        out = [(d, s, a, len(ids), zlib.crc32(ids.tobytes()), n, (int(key[0]) << 32) + w, o) for d, s, a, ids, n, w, o in pieces]
        frame = pd.DataFrame(out, columns=[c.split()[0] for c in _PIECES.split(", ")])
        return frame.assign(ids=[p[3].astype(np.int32) for p in pieces]) if with_ids else frame

    schema = f"{_PIECES}, ids array<int>" if with_ids else _PIECES
    return dealt.groupBy("lane").cogroup(opening.groupBy("lane")).applyInPandas(fill, schema)
