"""The main text of web pages, by a graphical model over the page's tree.

Every element is content or not.  The model is a tree: each element's own
signs (tag, words of its class and id, how much of its text is links) speak
for one of the two, and potentials between parent and child make neighbours
agree.  Sum-product messages, first up and then down, give the exact
probability of content for every element.  The potentials are counted on
labelled pages.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.labelled_pages import LABEL, PAGES

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("script style noscript template head title svg math iframe object select button textarea option datalist canvas audio video".split())
#: Elements whose content runs to their end tag without markup.
RAW = frozenset("script style textarea title iframe noscript".split())
#: Elements that are part of a line; every other one is a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: An open element that a new one of these closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Blocks that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*+))*+)>", re.S)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Characters outside links that tell a label, a remark, a paragraph and a longer text apart.
PROSE = (25, 60, 250)
_LABEL = re.compile(rf'\b{LABEL}="([01])"')


@dataclass
class Element:
    tag: str
    attributes: str
    parent: int
    text: int = 0
    links: int = 0


@dataclass
class Page:
    """Elements in page order, and runs of text as (element, text, ends a block)."""

    elements: list[Element] = field(default_factory=lambda: [Element("", "", -1)])
    runs: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """The tree of a page, with the usual repairs for missing end tags."""
    page, now, at = Page(), 0, 0
    elements, runs = page.elements, page.runs
    size = len(source)
    while at < size:
        found = _TAG.search(source, at)
        end = found.start() if found else size
        if end > at:
            runs.append((now, source[at:end]))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            up = now
            while up > 0 and elements[up].tag != tag:
                up = elements[up].parent
            if up > 0:
                now = elements[up].parent
            continue
        closed = CLOSES.get(tag, frozenset()) | ({"p"} if tag in ENDS_P else frozenset())
        up = now
        while closed and up > 0 and (elements[up].tag in INLINE or elements[up].tag in closed):
            if elements[up].tag in closed:
                now = elements[up].parent
            up = elements[up].parent
        elements.append(Element(tag, found[3], now))
        if tag in VOID or found[3].endswith("/"):
            runs.append((len(elements) - 1, ""))
            continue
        now = len(elements) - 1
        if tag in RAW:
            stop = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = stop.end() if stop else size
            now = elements[now].parent
    return page


def signs(page: Page) -> list[list[str]]:
    """What speaks for or against each element being content."""
    elements = page.elements
    for i, text in page.runs:
        elements[i].text += len(text.strip())
    for e in reversed(elements[1:]):  # children come after their parents
        if e.tag == "a":
            e.links = e.text
        elements[e.parent].text += e.text
        elements[e.parent].links += e.links
    out = []
    for e in elements:
        names = " ".join("".join(m) for m in _NAME.findall(e.attributes))
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
        share = "many" if e.links > 0.5 * e.text > 0 else "few"
        prose = f"prose {bisect(PROSE, e.text - e.links)}"
        above = elements[e.parent].tag if e.parent >= 0 else ""
        out.append([f"tag {e.tag}", f"{e.tag} in {above}", f"links {share}", *([prose] if e.tag not in INLINE else []), *[f"name {w}" for w in sorted(words)]])
    return out


#: How often a word of a class or id counts: authors choose them to say what a part is.
NAMES = 1.5


class Model:
    """Log potentials: ``own`` of each sign, ``pair[parent, child]``, ``root``."""

    def __init__(self, pages: Iterable[str]):
        seen, totals, pairs = [Counter(), Counter()], [0, 0], np.ones((2, 2))
        for source in pages:
            page = parse(source)
            labels = [0]
            for e in page.elements[1:]:
                said = _LABEL.search(e.attributes)
                labels.append(int(said[1]) if said else labels[e.parent])
                pairs[labels[e.parent], labels[-1]] += 1
            for label, own in zip(labels, signs(page)):
                totals[label] += 1
                seen[label].update(own)
        self.own = {s: np.log([(seen[c][s] + 0.25) / (totals[c] + 0.5) for c in (0, 1)]) for s in seen[0] | seen[1]}
        self.own |= {s: NAMES * v for s, v in self.own.items() if s.startswith("name ")}
        self.pair = np.log(pairs / pairs.sum(1, keepdims=True))
        self.root = np.log([0.99, 0.01])

    def content(self, page: Page) -> np.ndarray:
        """The probability of content for each element, by sum-product on the tree."""
        elements = page.elements
        own = [[0.0, 0.0] for _ in elements]
        for mine, said in zip(own, signs(page)):
            for s in said:
                if s in self.own:
                    a, b = self.own[s]
                    mine[0] += a
                    mine[1] += b
        own = np.array(own)
        own[0] += self.root
        up = np.zeros_like(own)
        for i in range(len(elements) - 1, 0, -1):  # children come after their parents
            up[i] = np.logaddexp(self.pair[:, 0] + own[i, 0], self.pair[:, 1] + own[i, 1])
            own[elements[i].parent] += up[i]
        belief = own
        for i in range(1, len(elements)):
            parent = belief[elements[i].parent] - up[i]
            belief[i] += np.logaddexp(self.pair[0] + parent[0], self.pair[1] + parent[1])
            belief[i] -= belief[i].max()
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -700, 700)))


@cache
def trained() -> Model:
    return Model(PAGES)


def _blocks(page: Page, content: np.ndarray) -> Iterator[str]:
    """Texts of content, cut where a block starts or ends."""
    elements = page.elements
    hidden, block = [False], [0]
    for i, e in enumerate(elements[1:], 1):
        hidden.append(hidden[e.parent] or e.tag in HIDDEN)
        block.append(block[e.parent] if e.tag in INLINE else i)
    now, parts = -1, []
    for i, text in page.runs:
        if block[i] != now:
            yield "".join(parts)
            now, parts = block[i], []
        if elements[i].tag == "br":
            text = " "
        if content[i] > 0.5 and not hidden[i]:
            parts.append(text)
    yield "".join(parts)


def extract(source: str | None, model: Model | None = None) -> str:
    """The main text of a page: its blocks in page order, one to a line.

    Character references are decoded and white space inside a block is one
    space.  A null, empty or contentless page gives an empty text.
    """
    if not source:
        return ""
    page = parse(source)
    lines = (" ".join(html.unescape(b).split()) for b in _blocks(page, (model or trained()).content(page)))
    return "\n".join(line for line in lines if line)


def main_text(source: Column) -> Column:
    """:func:`extract` for a column of pages."""

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(run, "string")(source)
