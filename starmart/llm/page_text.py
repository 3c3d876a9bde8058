"""The main text of web pages, found by comparing each page with its nearest neighbour on the same host.

Pages of a host repeat their frame: menus, notices, footers. Pages are put in
the order of host and URL path; each is aligned with its neighbour by the
longest common subsequence of their text lines, and lines that both share are
deleted. Three things bound what a comparison may delete:

* Lines inside an ``article`` or ``main`` element stay, even if another page
  quotes them. Lines outside it stay if the comparison leaves more text there
  than inside, as on pages whose only ``article`` is a teaser.
* Neighbours that share most of their prose are copies of one article; their
  common lines are no frame.
* Regions that HTML itself marks as something else (menus, forms, scripts,
  comments and the like, by element, role or class) go in any case, since
  adverts and comments differ from page to page.

A null or empty page has no lines and an empty text.
"""

from __future__ import annotations

import html
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg(?![^>]*/>)|iframe|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([\w:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr img".split()
)
MAIN = frozenset(("article", "main"))
# Elements that hold the whole page, whatever their class says.
WHOLE = frozenset(("html", "body"))
# Elements that never hold main text.
FRAME = frozenset("nav aside form menu dialog head".split())
# Elements, and words in class or id, that are frame unless they stand inside the main element.
OUTER_FRAME = frozenset("header footer".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu".split())
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup login share sharing social "
    "related recommended comment comments disqus respond reply replies pagination pager toolbar widget".split()
)
# Classes that say whether a page has such a part, like no-sidebar and comments-open, mark no part.
STATE = re.compile(r"(?:^|\s)(?:(?:no|has|with|without|is)-\S+|\S+-(?:open|closed|enabled|disabled|active|visible))(?=\s|$)", re.I)
# Lines of so many words are prose; two pages are copies when they share more than this part of it.
PROSE_WORDS = 12
COPY_SHARE = 0.5


@dataclass
class Line:
    """A block of text: its words with single spaces, and whether it stands in the main element."""

    text: str
    main: bool


def _is_frame(name: str, attributes: str, main: bool) -> bool:
    if name in FRAME or (name in OUTER_FRAME and not main):
        return True
    if name in WHOLE:
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if not values and "hidden" not in attributes:
        return False
    names = STATE.sub(" ", f"{values.get('class', '')} {values.get('id', '')}")
    words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()))
    return (
        bool(words & FRAME_WORDS or (words & OUTER_FRAME and not main and name not in MAIN))
        or values.get("role", "").lower() in FRAME_ROLES
        or values.get("aria-hidden", "").lower() == "true"
        or re.search(r"(^|\s)hidden(\s|$)", ATTRIBUTE.sub(" ", attributes)) is not None
        or re.search(r"display\s*:\s*none", values.get("style", "")) is not None
    )


def _closes(name: str, opened: list[tuple[str, bool, bool]]) -> int | None:
    """How deep the open elements stay when ``name`` opens; a new block ends an open paragraph, an item its predecessor."""
    ended = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dd": ("dt", "dd"), "dt": ("dt", "dd")}
    for depth in range(len(opened) - 1, -1, -1):
        tag = opened[depth][0]
        if tag == "p" or tag in ended.get(name, ()):
            return depth
        if tag not in INLINE:
            return None
    return None


def text_lines(page: str | None) -> list[Line]:
    """The page's text blocks in order, without markup and without regions marked as frame."""
    page = page or ""
    opened: list[tuple[str, bool, bool]] = []  # element, inside frame, inside main
    lines: list[Line] = []
    block: list[str] = []
    at = 0

    def flush(main: bool) -> None:
        words = " ".join("".join(block).split())
        if words:
            lines.append(Line(words, main))
        block.clear()

    for token in [*TOKEN.finditer(page), None]:
        frame, main = opened[-1][1:] if opened else (False, False)
        if not frame:
            block.append(html.unescape(page[at : token.start() if token else len(page)]))
        if token is None:
            flush(main)
            break
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name == "br":
            block.append(" ")
        elif name not in INLINE:
            flush(main)
        if name in VOID or (name == "svg" and token[4].endswith("/")):
            continue
        if token[2]:
            depth = next((d for d in range(len(opened) - 1, -1, -1) if opened[d][0] == name), None)
            if depth is not None:
                del opened[depth:]
            continue
        if name not in INLINE and (depth := _closes(name, opened)) is not None:
            del opened[depth:]
            frame, main = opened[-1][1:] if opened else (False, False)
        if not token[4].endswith("/") or name not in INLINE:
            opened.append((name, frame or _is_frame(name, token[4], main), main or name in MAIN))
    return lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` that belong to the longest common subsequence with ``other``.

    Equal beginnings and ends are matched first. Between them, an increasing
    run of positions in ``other`` is grown line by line.
    """
    start, end = 0, 0
    shortest = min(len(own), len(other))
    while start < shortest and own[start] == other[start]:
        start += 1
    while end < shortest - start and own[-1 - end] == other[-1 - end]:
        end += 1
    places = defaultdict(list)
    for j in range(len(other) - end - 1, start - 1, -1):
        places[other[j]].append(j)
    tails: list[int] = []
    steps: list[tuple[int, tuple | None]] = []
    for i in range(start, len(own) - end):
        for j in places.get(own[i], ()):
            at = bisect_left(tails, j)
            step = (i, steps[at - 1] if at else None)
            if at == len(tails):
                tails.append(j)
                steps.append(step)
            else:
                tails[at], steps[at] = j, step
    found = {*range(start), *range(len(own) - end, len(own))}
    step = steps[-1] if steps else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def main_text(page: list[Line], neighbour: list[Line] | None) -> str:
    """The page's lines without those it shares with its neighbour, joined by spaces; empty if nothing is left."""
    shared = shared_lines([line.text for line in page], [line.text for line in neighbour or []])
    size = lambda lines: sum(len(page[i].text) for i in lines)
    inside = {i for i, line in enumerate(page) if line.main}
    prose = {i for i, line in enumerate(page) if line.text.count(" ") >= PROSE_WORDS - 1}
    outside = set(range(len(page))) - inside
    if inside:
        own = outside - shared if neighbour else set()
        kept = inside | own if size(own) > size(inside) else inside
    else:
        copies = size(prose & shared) > COPY_SHARE * size(prose)
        kept = outside if copies else outside - shared
    return " ".join(page[i].text for i in sorted(kept))


def pack(lines: list[Line]) -> bytes:
    """Lines as one compressed text, each with a sign for its place; lines hold no line breaks of their own."""
    return zlib.compress("\n".join(f"{'+' if line.main else '-'}{line.text}" for line in lines).encode("utf-8", "replace"))


def unpack(packed: bytes) -> list[Line]:
    return [Line(line[1:], line[0] == "+") for line in zlib.decompress(packed).decode().split("\n") if line]


def packed_lines(html: Column) -> Column:
    """The packed text lines of each page, a fraction of its HTML."""

    @F.pandas_udf("binary")
    def packed(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: pack(text_lines(page)))

    return packed(html)
