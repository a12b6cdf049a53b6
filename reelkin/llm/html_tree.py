"""Parse a web page into elements and text blocks, with browser-like tolerance for malformed HTML."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
PAGE_TAGS = frozenset("html head body".split())
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in "iframe script style textarea title".split()
}

# As in a browser, unterminated markup extends to the end of the page, so no input is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<rest>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Maps each start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr", "caption"},
    "tbody": {"td", "th", "tr", "caption", "thead", "tbody"},
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}


class Element:
    """An HTML element with its document-order index, nearest block and article, and fields set during extraction."""

    plain_chars = chars = link_chars = 0
    points = 0.0
    dropped = kept = in_header = named_article = False

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None, index: int
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.number, self.end = index, math.inf
        self.block = self if tag in BLOCK_TAGS or not parent else parent.block
        self.article = self if tag == "article" else parent and parent.article
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.has_landmark = tag in ("h1", "main")
        self.has_article = tag == "article"

    def holds(self, other: Element) -> bool:
        return self.number <= other.number < self.end


class Page(NamedTuple):
    """A parsed page: its elements in preorder, and the text between block tags as ``(element, text)`` fragments."""

    elements: list[Element]
    blocks: list[list[tuple[Element, str]]]


def parse_page(html: str) -> Page:
    """Parse any string as HTML. Missing end tags are implied, unmatched ones are ignored, and depth is unlimited."""
    builder = _TreeBuilder()
    pos = int(html.startswith("\ufeff"))
    while markup := MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos, tag, attrs = markup.end(), (markup["tag"] or "").lower(), markup["rest"]
        if markup["end"]:
            builder.end(tag)
        elif tag:
            builder.start(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in ATTRIBUTE_PATTERN.findall(attrs)
                },
            )
            if attrs[-2:] in ("/", " /", '"/', "'/"):
                builder.end(tag)
            elif tag in RAW_TEXT_END_PATTERNS:
                pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    return builder.page


class _TreeBuilder:
    def __init__(self) -> None:
        self._current = Element("body", {}, None, 0)
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._after_break = False
        self.page = Page([self._current], [[]])

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in BLOCK_TAGS:
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._current.block)
            self._end_block()
        elif tag == "a":
            self.end(tag)
        if tag not in VOID_TAGS and tag not in PAGE_TAGS:
            self._current = Element(
                tag, attributes, self._current, len(self.page.elements)
            )
            self._open[tag].append(self._current)
            self.page.elements.append(self._current)

    def end(self, tag: str) -> None:
        if self._open[tag] and (
            tag not in FORMATTING_TAGS
            or self._open[tag][-1].block is self._current.block
        ):
            self._close(self._open[tag][-1])
        elif tag == "p":
            self._end_block()

    def add_text(self, raw: str) -> None:
        if text := (
            unescape(LONG_CHARREF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
        ):
            self.page.blocks[-1].append((self._current, text))
            self._after_break &= text.isspace()

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_block()
        self.add_text(" ")
        self._after_break = True

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            closed, self._current = (
                self._open[self._current.tag].pop(),
                self._current.parent,
            )
            closed.end = len(self.page.elements)
            if closed.block is closed:
                self._end_block()

    def _end_block(self) -> None:
        if self.page.blocks[-1]:
            self.page.blocks.append([])
