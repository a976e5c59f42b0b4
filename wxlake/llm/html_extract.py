"""Extracts the main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to
the elements around it, less with each step up.  The points of an element are
cut by the share of its text that is links.  The element with the most points
holds the article.  If it lies in a ``main`` element, all of that is taken, else the
``article`` around it; others beside that are other articles.  Without either all text
beside the best one and beside the elements around it stays too, unless much of it
is links.  Menus, adverts, forms and the like are left out by tag, role, class or id
before scoring, but no form, class, id or role leaves out the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_MARKUP = re.compile(
    r"""(?is)<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|title|iframe|select|svg)\b[^>]*+(?:(?<=/)>|>.*?(?:</\1[^>]*+>|\Z)|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |</?[a-z][^>]*+(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?""")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
_LEFT_OUT = frozenset("head nav menu header footer aside button dialog object video audio canvas".split())
# Names (in a class, an id or a role) of what is added to a page, and of parts of its layout.
_ADDED = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies disqus gdpr newsletter "
    "replies reply signup sponsor sponsored subscribe subscription".split()
)
_LAYOUT = frozenset(
    "alert banner complementary contentinfo footer form header masthead menu modal nav navbar navigation notice notices popup promo promotion "
    "recommended related search share sharing sidebar skip social toolbar widget".split()
)
# Words that may stand beside those in a name; ``section-header`` and ``no-sidebar`` mean something else.
_AROUND = frozenset("container global site wrap wrapper".split())
_BESIDE = _AROUND | frozenset("area bar block body bottom box button buttons left link links list main placeholder posts primary right secondary slot top unit".split())
_DISCUSSION = frozenset("comment comments replies reply".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Element:
    tag: str
    parent: Element | None
    left_out: bool = False
    in_link: bool = False
    marks: frozenset[str] = frozenset()
    points: float = 0.0
    length: int = 0
    linked: int = 0
    children: list[Element] = field(default_factory=list)

    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.length, 1))


def _attributes(text: str) -> dict[str, str]:
    """Values by name in lower case; the first of a name holds."""
    return {name.lower(): value.strip("\"'") for name, value in reversed(_ATTRIBUTE.findall(text))}


def _is_left_out(tag: str, values: dict[str, str]) -> bool:
    if tag in ("body", "html", "article", "main"):
        return False
    return tag in _LEFT_OUT or "hidden" in values or values.get("aria-hidden", "").lower() == "true"


def _marks(tag: str, values: dict[str, str]) -> frozenset[str]:
    """Words by which a whole class, id or role says that the element is no part of an article."""
    found: set[str] = {"form"} if tag == "form" else set()
    if tag in ("body", "html"):
        return frozenset()
    for name in " ".join(values.get(kind, "") for kind in ("class", "id", "role")).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        marks = words & (_ADDED | _LAYOUT)
        if words - marks <= (_AROUND if "header" in marks else _BESIDE):
            found |= marks
    if tag in ("article", "main"):
        found &= _DISCUSSION
    elif tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
        found.discard("header")
    return frozenset(found)


def _parse(page: str) -> tuple[list[Element], list[tuple[Element, int, str]]]:
    """All elements in page order, and every piece of text with its element and block number."""
    root = Element("", None)
    elements, pieces, stack, opened = [root], [], [root], Counter()
    block = at = 0

    def close(tags: set[str], until: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                for element in stack[depth:]:
                    opened[element.tag] -= 1
                del stack[depth:]
                return
            if stack[depth].tag in until:
                return

    def add(text: str) -> None:
        if text and not stack[-1].left_out:
            pieces.append((stack[-1], block, text))

    for markup in _MARKUP.finditer(page):
        add(page[at : markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            block += 1
        if markup[2]:
            if opened[tag] > 0:
                close({tag})
            continue
        if tag in ("br", "td", "th"):
            add(" ")
        if tag in _BLOCKS and opened["p"] > 0:
            close({"p"}, frozenset(("td", "th", "li", "div", "table")))
        if tag in _CLOSED_BY and any(opened[t] > 0 for t in _CLOSED_BY[tag]):
            close(_CLOSED_BY[tag], frozenset(("ul", "ol", "dl", "table")))
        if tag in _VOID:
            continue
        above = stack[-1]
        values = _attributes(markup[4]) if markup[4] else {}
        element = Element(tag, above, above.left_out or _is_left_out(tag, values), above.in_link or tag == "a", _marks(tag, values) if values or tag == "form" else frozenset())
        above.children.append(element)
        elements.append(element)
        if not (markup[4] or "").endswith("/") or tag in _BLOCKS:
            stack.append(element)
            opened[tag] += 1
    add(page[at:])
    return elements, pieces


def _holder(element: Element) -> Element:
    """The block element around a piece of text."""
    while element.parent and element.tag not in _BLOCKS:
        element = element.parent
    return element


def _points(text: str) -> float:
    """What a paragraph earns; short lines earn nothing."""
    return 1 + text.count(",") + min(len(text) / 100, 3) if len(text) >= 25 else 0.0


def _leave_out_marked(elements: list[Element], blocks: dict[int, list[tuple[Element, str]]]) -> None:
    """Leaves out marked elements, except those that hold the article.

    Those are the elements around the longest ``article`` or ``main``.  On pages
    without one, a part of the layout stays if it has most of the points of all
    paragraphs but the additions', and an addition if there is no other text.
    """
    texts = [(_holder(parts[0][0]), " ".join("".join(t for _, t in parts).split())) for parts in blocks.values()]
    for names, weigh, most in ((_ADDED, len, 1.0), (_LAYOUT, _points, 0.5)):
        if not any(e.marks & names for e in elements):
            continue
        length, weight = Counter(), Counter()
        for holder, text in texts:
            if not holder.left_out:
                length[id(holder)] += len(text)
                weight[id(holder)] += weigh(text)
        for element in reversed(elements[1:]):
            length[id(element.parent)] += length[id(element)]
            weight[id(element.parent)] += weight[id(element)]
        around = max((e for e in elements if e.tag in ("article", "main") and not e.marks and not e.left_out), key=lambda e: length[id(e)], default=None)
        if around and length[id(around)]:
            spared = set()
            while around:
                spared.add(id(around))
                around = around.parent
        else:
            enough = most * weight[id(elements[0])]
            spared = {id(e) for e in elements if weight[id(e)] >= enough > 0}
        for element in elements[1:]:  # parents come first
            element.left_out |= element.parent.left_out or (bool(element.marks & names) and id(element) not in spared)


def main_text(page: str) -> str:
    """The article of a page: blocks with single spaces, joined by an empty line."""
    elements, pieces = _parse(page)
    blocks: dict[int, list[tuple[Element, str]]] = {}
    for element, block, text in pieces:
        blocks.setdefault(block, []).append((element, unescape(text)))
    _leave_out_marked(elements, blocks)
    blocks = {block: left for block, parts in blocks.items() if (left := [p for p in parts if not p[0].left_out])}
    for parts in blocks.values():
        text = " ".join("".join(t for _, t in parts).split())
        for element, piece in parts:
            n = len(piece.strip())
            element.length += n
            element.linked += n * element.in_link
        if points := _points(text):
            holder, part = _holder(parts[0][0]), 1.0
            above = holder.parent if holder.tag in ("p", "pre", "li", "blockquote") and holder.parent else holder
            for _ in range(4):
                above.points += points * part
                part /= 2
                if above.parent is None:
                    break
                above = above.parent
    for element in reversed(elements[1:]):
        element.parent.length += element.length
        element.parent.linked += element.linked

    best = max(elements, key=Element.score)
    whole = [e for e in elements if e.tag in ("article", "main") and not e.left_out and e.length]
    if best.points == 0 and whole:
        best = max(whole, key=lambda e: e.length)
    above, wider = best, []
    while above:
        if above.tag in ("article", "main"):
            wider.append(above)
        above = above.parent
    best = next((e for e in wider if e.tag == "main"), wider[0] if wider else best)
    kept, beside = {id(best)}, set()
    around, inner = set(), best
    while inner.parent and best.tag not in ("article", "main"):
        for other in inner.parent.children:
            if other is not inner and other.tag in _BLOCKS and other.length and (other.linked < 0.25 * other.length or other.score() >= max(5, best.score() / 5)):
                kept.add(id(other))
        inner = inner.parent
        around.add(id(inner))
    for block, parts in blocks.items() if around else ():  # text that stands in no element of its own
        if id(_holder(parts[0][0])) in around:
            lengths = [(len(piece.strip()), element.in_link) for element, piece in parts]
            if sum(n for n, in_link in lengths if in_link) < 0.25 * sum(n for n, _ in lengths):
                beside.add(block)
    for element in elements:  # parents come first
        if element.parent and id(element.parent) in kept:
            kept.add(id(element))
    found = (" ".join("".join(t for e, t in parts if block in beside or id(e) in kept).split()) for block, parts in blocks.items())
    return "\n\n".join(text for text in found if text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    Character references are decoded and white space inside a block becomes one
    space.  Null and empty pages, and pages without text, give an empty text.
    Broken markup is read as browsers do where that matters: open elements end
    with the page or with their parents, and half a tag at the end is dropped.
    Repeated rows and null ids stay; other columns are ignored.
    """

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [main_text(page or "") for page in part["html"].to_pylist()]
            yield pa.record_batch(
                [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(read, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")
