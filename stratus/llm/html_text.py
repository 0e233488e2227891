"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read into blocks of text.  Each block has evidence for or against
being content: the elements around it, their class names, how much of it is
links, how long it is.  The evidence is the capacity of its edge to one of two
terminals.  Blocks that follow each other, and blocks under one parent, are tied
by smoothness edges.  The minimum cut is the labelling that contradicts the
least evidence and ties.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_NAME_PART = re.compile(r"[a-z]+")

#: Elements within a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp "
                   "rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
SILENT = frozenset("script style noscript template iframe object svg math canvas audio video head title "
                   "select textarea button".split())
#: Elements whose content is read up to their end tag, whatever it looks like.
RAW = frozenset("script style textarea title iframe".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog fieldset".split())
CONTENT = frozenset("article main".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pager pagination popup promo promotion recommended related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: A start tag of these closes an open one of the same group.
_CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_SCOPES = frozenset("ul ol table div section article main nav aside footer header form blockquote body".split())


class Element(NamedTuple):
    tag: str
    number: int
    evidence: float
    silent: bool
    in_content: bool


class Block(NamedTuple):
    text: str
    parent: int
    evidence: float


def _opened(tag: str, attributes: str, parent: Element, number: int) -> Element:
    evidence, inside = parent.evidence, parent.in_content
    values = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = set()
    if tag not in ("html", "body"):
        for part in "class", "id", "role":
            words = _NAME_PART.findall(values.get(part, "").lower())
            if not {"has", "with", "no"} & set(words):
                names.update(words)
    # An article is content whatever its subject: its names may speak of notices or
    # comments.  Within other content, they tell reader comments and teasers.
    named = tag not in CONTENT or inside or parent.evidence < 0
    if tag in CONTENT or "main" in names and not inside:
        evidence, inside = evidence + 4, True
    if tag in BOILERPLATE or named and names & BOILERPLATE_NAMES \
            or (tag == "header" or "header" in names) and not inside:
        evidence -= 12
    silent = parent.silent or tag in SILENT or "hidden" in values or bool(_NOT_SHOWN.search(values.get("style", "")))
    return Element(tag, number, evidence, silent, inside)


def blocks(html: str) -> list[Block]:
    """Text blocks in page order, with character references decoded and white
    space collapsed; empty ones are left out."""
    stack = [Element("", 0, 0.0, False, False)]
    found: list[Block] = []
    text: list[str] = []
    linked = at = number = 0

    def close() -> None:
        nonlocal linked
        if text:
            line = " ".join(unescape("".join(text)).split())
            if line:
                holder = next(e for e in reversed(stack) if e.tag not in INLINE)
                length = len(line)
                own = min(length, 200) / 100 - 4 * min(1.0, linked / length) - 0.5
                found.append(Block(line, holder.number, holder.evidence + own))
            text.clear()
        linked = 0

    def take(piece: str) -> None:
        nonlocal linked
        if piece and not stack[-1].silent:
            text.append(piece)
            if any(e.tag == "a" for e in stack[-3:]):
                linked += len(piece.strip())

    # No tag ends after the last ">", however many seem to begin there.
    last = html.rfind(">") + 1
    comment = html.find("<!--", last)
    if comment >= 0:
        html = html[:comment]
    while tag := _TAG.search(html, at, last):
        take(html[at:tag.start()])
        at = tag.end()
        if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            at = len(html)  # a comment that is never closed
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            close()
        elif name == "br":
            take(" ")
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == name:
                    del stack[depth:]
                    break
                if name in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        if name in VOID:
            continue
        if name in _CLOSES:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in _CLOSES[name]:
                    del stack[depth:]
                    break
                if stack[depth].tag in _SCOPES:
                    break
        number += 1
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name == "body":  # a head that was never closed ends here
            del stack[1:]
        stack.append(_opened(name, tag[3], stack[-1], number))
    take(html[at:])
    close()
    return found


def ties(page: list[Block]) -> dict[tuple[int, int], float]:
    """Smoothness edges: neighbours in the page, and neighbours under a parent."""
    edges: dict[tuple[int, int], float] = {}
    latest: dict[int, int] = {}
    for i, block in enumerate(page):
        if i:
            edges[i - 1, i] = 0.5
        before = latest.get(block.parent)
        if before is not None:
            edges[before, i] = edges.get((before, i), 0.0) + 0.5
        latest[block.parent] = i
    return edges


def minimum_cut(evidence: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """For each node, whether it is on the side of positive evidence.

    A node whose evidence outweighs all its ties keeps its side in some minimum
    cut, so it is settled first and passes its ties on as evidence.  Augmenting
    paths through the rest give the maximum flow, and so the cut.
    """
    value, near = list(evidence), [{} for _ in evidence]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    side: list[bool | None] = [None] * len(value)
    open_ = deque(range(len(value)))
    while open_:
        node = open_.popleft()
        if side[node] is None and abs(value[node]) >= sum(near[node].values()):
            side[node] = value[node] > 0
            for other, weight in near[node].items():
                value[other] += weight if side[node] else -weight
                del near[other][node]
                open_.append(other)
            near[node] = {}
    rest = [i for i, s in enumerate(side) if s is None]
    while rest:
        # Breadth first from nodes with evidence left for content to one against.
        came = {i: -1 for i in rest if value[i] > 1e-12}
        queue, sink = deque(came), None
        while queue:
            node = queue.popleft()
            if value[node] < -1e-12:
                sink = node
                break
            for other, room in near[node].items():
                if room > 1e-12 and other not in came:
                    came[other] = node
                    queue.append(other)
        if sink is None:
            for i in rest:
                side[i] = i in came
            break
        path = [sink]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min(value[path[-1]], -value[sink], *(near[a][b] for b, a in zip(path, path[1:])))
        value[path[-1]] -= flow
        value[sink] += flow
        for b, a in zip(path, path[1:]):
            near[a][b] -= flow
            near[b][a] += flow
    return [bool(s) for s in side]


def main_text(html: str) -> str:
    """Content blocks of a page, joined by line feeds."""
    page = blocks(html)
    keep = minimum_cut([b.evidence for b in page], ties(page))
    return "\n".join(block.text for block, kept in zip(page, keep) if kept)


def extract(html: Column) -> Column:
    """Main text of a column of whole pages; NULL gives an empty text."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py() or "") for p in pages), pa.string())

    return texts(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages``, with its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
