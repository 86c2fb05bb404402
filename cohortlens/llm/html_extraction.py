"""Main text of web pages by wrappers inferred from the pages of each host.

A wrapper is a regular expression over a host's tags and texts without alternatives. It starts as the
token stream of one page and is aligned with one page after the other: a tag that some pages lack
becomes optional, tags that come again become a repeated group, and texts that differ become a slot.
Parts with the same text on different pages are the host's frame. The article of a page is what varies in its
article element, or in the part with most of its text.

Tags that repeat out of order become one repeated group of optional members, (a? b? ...)+, so each tag
occurs once among its siblings and a wrapper stays small however many pages it has seen.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!?\[?(?:doctype|cdata)[^>]*>|<(script|style|noscript|template|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_BLOCKS = set(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html iframe legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag of the key's kind ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_INSIDE_P = {"button", "iframe"}
_EMPTY = {"hr"}
#: Tags, and words in class, id or role, that mark the frame of a page.
_FRAME_TAGS = {"aside", "button", "dialog", "footer", "form", "header", "iframe", "menu", "nav"}
_FRAME_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies reply respond"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that tell the heading of an article from the header of a page.
_ARTICLE_WORDS = {"article", "articlebody", "entry", "post", "story"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Deeper elements become siblings at this depth, as browsers do it.
DEEPEST = 200
#: Different parts of an element in a wrapper; beyond it, parts are told apart by tag and frame words alone.
MOST_PARTS = 100
#: Hosts whose wrappers a task holds before it passes them on.
MOST_HOSTS = 2_000
#: Share of a part's text in links from which it is a menu.
LINKS = 0.7


class Node:
    """An element of a page: its key (tag and marks), texts and elements in order, characters in links, and a checksum of all text."""

    __slots__ = ("key", "tag", "items", "links", "text")

    def __init__(self, tag: str, marks: str) -> None:
        words = sorted({w for m in _MARKS.findall(marks) for w in re.findall(r"[a-z]+", m.lower())}) if marks.strip() else []
        self.tag, self.key = tag, " ".join([tag, *words])
        self.items: list[Node | str] = []
        self.links = self.text = 0


def parse(html: str) -> Node:
    """The block elements of a page. Inline tags are dropped, so the text of a block is one run."""
    root = Node("html", "")
    stack, text, link = [root], [], False

    def flush() -> None:
        run = " ".join(unescape("".join(text)).split())
        text.clear()
        if run:
            stack[-1].items.append(run)

    for match in _TOKEN.finditer(html):
        closing, tag, marks, data = match.group(2, 3, 4, 5)
        if data:
            text.append(data)
            if link:
                stack[-1].links += len(data.strip())
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            link = not closing
        elif tag == "br":
            text.append(" ")
        elif tag in _BLOCKS:
            flush()
            open_tags = [n.tag for n in stack]
            if closing:
                if tag in open_tags[1:]:
                    del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            elif tag not in ("html", "body"):
                if stack[-1].tag == "p" and tag not in _INSIDE_P:
                    stack.pop()
                while len(stack) > 1 and stack[-1].tag in _ENDS.get(tag, ()):
                    stack.pop()
                if len(stack) >= DEEPEST:
                    stack.pop()
                node = Node(tag, marks)
                stack[-1].items.append(node)
                if tag not in _EMPTY:
                    stack.append(node)
    flush()
    _sum_up(root)
    return root


def _sum_up(node: Node) -> int:
    for item in node.items:
        data = item.encode("utf-8", "replace") if isinstance(item, str) else _sum_up(item).to_bytes(4, "big")
        node.text = zlib.crc32(data, node.text)
    return node.text


def wrapper_of(node: Node, page: int | None = None) -> dict:
    """The wrapper of a single element of a page, given by its checksum: every text a constant, every repetition folded."""
    page = node.text if page is None else page
    found = {"key": node.key, "optional": False, "repeated": False, "group": False, "text": node.text, "slot": False, "page": page, "several": False}
    found |= {"chars": 0, "links": node.links, "parts": []}
    for item in node.items:
        if isinstance(item, str):
            found["chars"] += len(item)
            continue
        part = wrapper_of(item, page)
        keys = [p["key"] for p in found["parts"]]
        if part["key"] in keys:
            at = keys.index(part["key"])
            found["group"] |= at < len(keys) - 1
            found["parts"][at] = align(found["parts"][at], part) | {"repeated": True}
        else:
            found["parts"].append(part)
    return found


def align(a: dict, b: dict) -> dict:
    """The least general wrapper that covers both: differences become slots, options and repeated groups."""
    left, right = [p["key"] for p in a["parts"]], [p["key"] for p in b["parts"]]
    common = [k for k in left if k in right]
    other = {p["key"]: p for p in b["parts"]}
    parts, rest = [], list(b["parts"])
    for part in a["parts"]:
        if part["key"] in other:
            while rest and rest[0]["key"] != part["key"] and any(r["key"] == part["key"] for r in rest):
                first = rest.pop(0)
                if first["key"] not in left:
                    parts.append(first | {"optional": True})
            rest = [r for r in rest if r["key"] != part["key"]]
            parts.append(align(part, other[part["key"]]))
        else:
            parts.append(part | {"optional": True})
    parts += [r | {"optional": True} for r in rest if r["key"] not in left]
    if len(parts) > MOST_PARTS:
        merged: dict[str, dict] = {}
        for part in parts:
            part |= {"key": _general(part["key"])}
            merged[part["key"]] = align(merged[part["key"]], part) | {"repeated": True} if part["key"] in merged else part
        parts = list(merged.values())
    return {
        "key": a["key"],
        "optional": a["optional"] or b["optional"],
        "repeated": a["repeated"] or b["repeated"],
        "group": a["group"] or b["group"] or common != [k for k in right if k in left],
        "text": a["text"],
        "slot": a["slot"] or b["slot"] or a["text"] != b["text"],
        "page": a["page"],
        "several": a["several"] or b["several"] or a["page"] != b["page"],
        "chars": a["chars"] + b["chars"],
        "links": a["links"] + b["links"],
        "parts": parts,
    }


def _general(key: str) -> str:
    """A key without the words that say nothing about frame or article."""
    tag, *words = key.split(" ")
    return " ".join([tag, *(w for w in words if w in _FRAME_WORDS or w in _ARTICLE_WORDS)])


def _part_of(item: Node, parts: dict[str, dict]) -> dict | None:
    return parts.get(item.key) or parts.get(_general(item.key))


def _is_frame(key: str) -> bool:
    tag, *words = key.split(" ")
    found = _FRAME_WORDS.intersection(words)
    return tag in _FRAME_TAGS or bool(found - {"header"} if _ARTICLE_WORDS.intersection(words) else found)


def mark_frame(part: dict) -> tuple[int, int]:
    """Mark frame, menus and constant parts of a wrapper; returns characters, and those in links, without the frame."""
    part["frame"] = _is_frame(part["key"])
    part["constant"] = part["several"] and not part["slot"]
    sizes = [mark_frame(p) for p in part["parts"]]
    chars, links = part["chars"] + sum(s[0] for s in sizes), part["links"] + sum(s[1] for s in sizes)
    if part["key"].split(" ")[0] in ("ul", "ol", "div", "section", "table") and chars and links > LINKS * chars:
        part["frame"] = True
    return (0, 0) if part["frame"] else (chars, links)


def _article_part(page: Node, wrapper: dict) -> dict:
    """The part of the wrapper that holds the article of this page.

    Of the page's article and main elements the largest article with text wins. Without any, the search goes
    down from the page as long as one part holds most of its text.
    """
    sizes: dict[int, int] = {}
    named: dict[int, dict] = {}

    def measure(node: Node, part: dict) -> int:
        parts = {p["key"]: p for p in part["parts"]}
        chars = 0
        for item in node.items:
            if isinstance(item, str):
                chars += len(item)
            elif (inner := _part_of(item, parts)) and not inner["frame"]:
                chars += measure(item, inner)
        sizes[id(part)] = sizes.get(id(part), 0) + chars
        if part["key"].split(" ")[0] in ("article", "main") or "articlebody" in part["key"]:
            named[id(part)] = part
        return 0 if part["constant"] and id(part) not in named else chars

    measure(page, wrapper)
    if named:
        return max(named.values(), key=lambda p: (sizes[id(p)] > 0, p["key"].startswith("article"), sizes[id(p)]))
    chosen = wrapper
    while inner := [p for p in chosen["parts"] if p["parts"] and id(p) in sizes and not p["constant"]]:
        top = max(inner, key=lambda p: sizes[id(p)])
        if top["repeated"] or sizes[id(top)] <= 0.7 * sizes[id(chosen)]:
            break
        chosen = top
    return chosen


def article_text(page: Node, wrapper: dict) -> str:
    """The texts of a page's article that are not constant on its host, one line a block; all, if none varies.

    A constant heading stays if it introduces a block that varies.
    """
    article = _article_part(page, wrapper)

    def walk(node: Node, part: dict, inside: bool, constants: bool) -> Iterator[str]:
        inside = inside or part is article
        parts = {p["key"]: p for p in part["parts"]}
        found = [None if isinstance(item, str) else _part_of(item, parts) for item in node.items]
        varies = [isinstance(item, str) or bool(p) and not p["frame"] and not p["constant"] for item, p in zip(node.items, found, strict=True)]
        for i, (item, inner) in enumerate(zip(node.items, found, strict=True)):
            if isinstance(item, str):
                if inside:
                    yield item
            elif inner and not inner["frame"] and (constants or varies[i] or (item.tag in _HEADINGS and any(varies[i + 1 : i + 2]))):
                yield from walk(item, inner, inside, constants)

    return "\n".join(list(walk(page, wrapper, False, False)) or walk(page, wrapper, False, True))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host from all its pages (host, html): host, wrapper.

    Every task first aligns the pages it reads, so only one small wrapper per task and host is moved;
    those of a large host are merged in two steps.
    """

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict] = {}
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                page = wrapper_of(parse(html.as_py() or ""))
                held[host] = align(held[host], page) if host in held else page
            if len(held) > MOST_HOSTS:
                yield pa.RecordBatch.from_arrays([pa.array(list(held)), pa.array([json.dumps(w) for w in held.values()])], names=["host", "wrapper"])
                held = {}
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(list(held)), pa.array([json.dumps(w) for w in held.values()])], names=["host", "wrapper"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged = None
        for wrapper in map(json.loads, rows["wrapper"].sort_values()):
            merged = wrapper if merged is None else align(merged, wrapper)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(merged)]})

    parts = pages.select("host", "html").mapInArrow(induce, "host string, wrapper string")
    parts = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(100))).applyInPandas(merge, "host string, wrapper string")
    return parts.groupBy("host").applyInPandas(merge, "host string, wrapper string")


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text.

    White space inside a block is one space, blocks are joined by a line feed. A null or empty page, or
    one without article, has an empty text. Pages without a host in their url share one wrapper. Other
    columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][^:/?#]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", host.alias("host"), "html")
    wrappers = infer_wrappers(rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, wrapper = None, None
        for batch in batches:
            texts = []
            for html, found in zip(batch.column(2), batch.column(3).to_pylist(), strict=True):
                if found != last:
                    last, wrapper = found, json.loads(found)
                    mark_frame(wrapper)
                texts.append(article_text(parse(html.as_py() or ""), wrapper))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return rows.join(wrappers, "host").select("page_id", "url", "html", "wrapper").mapInArrow(extract, "page_id long, url string, text string")
