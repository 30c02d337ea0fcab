"""Main text of web pages by minimum cut.

A page's text blocks are the nodes of a small network. A classifier of tags,
class names, length and link share turns each block into two terminal
capacities, one towards content and one towards boilerplate. Blocks that follow
each other, and blocks in the same element, are joined by edges, so a short
paragraph between two long ones stays with them. The minimum cut then labels
all blocks of the page at once.

A class name such as "sidebar" speaks against an element the more, the less of
the page's text it holds: on an element around the whole page it is about the
layout. An article or main element inside starts afresh. On a page without such
an element, plain text counts as content unless links or names speak against it.

Null and empty pages, and pages without content, give an empty text. A tag or
comment that the end of the page cuts off is dropped. Rows that repeat an id
are extracted on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartlake.llm.tables import read

#: Elements whose text belongs to the line around them; all others start a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text.
SILENT = frozenset("script style noscript template svg math head title iframe object canvas select textarea button".split())
BOILERPLATE = frozenset("nav footer aside menu dialog".split())
#: Elements that count like a name below, as some pages stand in one form.
FORMS = frozenset(("form", "fieldset"))
MAIN = frozenset(("article", "main"))
#: Words in class, id and role that name parts around the main text.
NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disclaimer discussion footer form login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted promotion related reply replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that, before such a name, make it a topic or feature of the page: "category-social", "with-sidebar".
ABOUT = frozenset("category has no tag topic with without".split())
SURE, NAMED, IN_MAIN, FOLLOWS, SIBLING = 1000, 60, 20, 2, 1
#: Capacity towards content on pages without a main element; it outweighs all edges of a block, so that
#: plain text stays, however short, unless links or names speak against it.
PLAIN = 2 * FOLLOWS + 2 * SIBLING

_NAME = re.compile(r"[a-z]+")
_CUT_TAG = re.compile(r"<(?:[a-zA-Z/!?][^<>]*)?\Z")


class _Block(NamedTuple):
    text: str
    boiler: bool
    named: int
    main: bool
    linked: int
    parent: int


def _is_named(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether class, id or role name a part around the main text."""
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in value.lower().split():
                parts = _NAME.findall(name)
                if not NAMES.isdisjoint(parts) and parts[0] not in ABOUT:
                    return True
    return False


class _Blocks(HTMLParser):
    """Collects text blocks with what their surroundings say about them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool, int, bool]] = []  # tag, boilerplate, innermost named element, inside the main element
        self.around = [0]  # for each named element the one around it; 0 is none
        self.blocks: list[_Block] = []
        self.text: list[str] = []
        self.linked = self.silent = self.links = self.parent = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            boiler, named, main = self.stack[-1][1:] if self.stack else (False, 0, False)
            self.blocks.append(_Block(text, boiler, named, main, self.linked, self.parent))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.flush()
        if tag in VOID:
            return
        boiler, named, main = self.stack[-1][1:] if self.stack else (False, 0, False)
        if tag in MAIN:
            boiler, named = boiler and tag != "main", 0
        boiler = boiler or tag in BOILERPLATE or (tag == "header" and not main)
        if tag in FORMS or (tag not in ("html", "body") and _is_named(attrs)):
            self.around.append(named)
            named = len(self.around) - 1
        if tag not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6"):
            self.parent += 1
        self.silent += tag in SILENT
        self.stack.append((tag, boiler, named, main or tag in MAIN))

    def handle_startendtag(self, tag, attrs):
        if tag in INLINE:
            self.text.append(" " if tag == "br" else "")
        elif tag in VOID:
            self.flush()
        else:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.flush()
        if any(e[0] == tag for e in self.stack):
            while True:
                last = self.stack.pop()[0]
                self.silent -= last in SILENT
                if last not in ("p", "li"):
                    self.parent += 1
                if last == tag:
                    break

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def name_costs(blocks: list[_Block], around: list[int]) -> list[int]:
    """For each named element the capacity towards boilerplate: the share of the page's text outside it."""
    inside = [0] * len(around)
    for block in blocks:
        if not block.boiler:
            inside[block.named] += len(block.text)
    for element in range(len(around) - 1, 0, -1):  # inner elements come after those around them
        inside[around[element]] += inside[element]
    total = sum(len(b.text) for b in blocks if not b.boiler)
    return [0, *(NAMED * (total - n) // max(total, 1) for n in inside[1:])]


def costs(block: _Block, name_cost: int, has_main: bool) -> tuple[int, int]:
    """Capacities towards content and towards boilerplate."""
    if block.boiler:
        return 0, SURE
    size = len(block.text)
    content = 3 + min(size // 20, 12)
    if block.main and not name_cost:
        return SURE, 0 if 2 * block.linked < size else content
    if block.main:
        return content + IN_MAIN, name_cost + 12 * block.linked // size
    if has_main:
        return content, 4 + 12 * block.linked // size + IN_MAIN + name_cost
    return PLAIN + content, 2 + 24 * block.linked // size + name_cost


def min_cut(capacities: list[tuple[int, int]], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each node stays on the content side of a minimum cut.

    Rounds of shortest augmenting paths: each round numbers the nodes by their
    distance from free capacity towards content and fills all paths along rising
    numbers. Edges are thin, so paths are short and rounds are few.
    """
    content = [c - min(c, b) for c, b in capacities]
    boilerplate = [b - min(c, b) for c, b in capacities]
    out: list[list[int]] = [[] for _ in capacities]
    to, room = [], []
    for a, b, c in edges:  # an edge and its way back are neighbours in the lists
        for start, end in ((a, b), (b, a)):
            out[start].append(len(to))
            to.append(end)
            room.append(c)
    while True:
        queue = [k for k, c in enumerate(content) if c]
        sources, distance, found = len(queue), [-1] * len(out), False
        for node in queue:
            distance[node] = 0
        for node in queue:
            found = found or boilerplate[node] > 0
            for edge in out[node]:
                if room[edge] and distance[to[edge]] < 0:
                    distance[to[edge]] = distance[node] + 1
                    queue.append(to[edge])
        if not found:
            return [d >= 0 for d in distance]
        tried = [0] * len(out)
        for source in queue[:sources]:
            node, path = source, []
            while content[source]:
                if boilerplate[node]:
                    flow = min([content[source], boilerplate[node], *(room[edge] for edge in path)])
                    content[source] -= flow
                    boilerplate[node] -= flow
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    node, path = source, []
                elif tried[node] < len(out[node]):
                    edge = out[node][tried[node]]
                    if room[edge] and distance[to[edge]] == distance[node] + 1:
                        path.append(edge)
                        node = to[edge]
                    else:
                        tried[node] += 1
                elif path:
                    node = to[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """Content blocks of a page, one to a line."""
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser.flush()
    blocks = parser.blocks
    has_main = any(b.main for b in blocks)
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, FOLLOWS))
        if block.parent in last:
            edges.append((last[block.parent], k, SIBLING))
        last[block.parent] = k
    named = name_costs(blocks, parser.around)
    keep = min_cut([costs(b, named[b.named], has_main) for b in blocks], edges)
    return "\n".join(b.text for b, k in zip(blocks, keep, strict=True) if k)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.as_py()) for h in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and ``n_chars`` of every page."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract(read(spark, folder, "pages"))
