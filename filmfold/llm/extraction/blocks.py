"""Linear-time parsing of HTML, including malformed markup, into a sequence of text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|!\[CDATA\[.*?(?:\]\]>|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
# No code point has this many digits, and the longest references exceed Python's int parsing limit.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
# End tag patterns for elements whose content is not rendered as page text.
HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript template iframe svg select".split()
}
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that do not interrupt a line of text.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# Maps each start tag to the unclosed sibling tags that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")


class Element(NamedTuple):
    """An HTML element. ``parent`` is the index of an earlier element; index 0 is the root."""

    tag: str
    attributes: str
    parent: int


class Block(NamedTuple):
    """The text between two block boundaries and the innermost element that contains all of it."""

    text: str
    element: int
    link_share: float


class Page:
    """A parsed HTML page with its ``elements`` and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("", "", 0)]
        self.blocks: list[Block] = []
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]
        self._pieces: list[str] = []
        self._first = self._last = self._n_linked = 0
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        while match := MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag not in HIDDEN_TAG_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = HIDDEN_TAG_END_PATTERNS[tag].search(html, position).end()
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._end(tag)
        elif tag not in INLINE_TAGS:
            self._end_block()
            if tag not in VOID_TAGS:
                tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
                while (
                    self.elements[self._open[self._block_depths[-1]]].tag
                    in tags_to_close
                ):
                    self._close_from(self._block_depths[-1])
        self.elements.append(Element(tag, attributes, self._open[-1]))
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            if tag not in INLINE_TAGS:
                self._block_depths.append(len(self._open))
            self._open.append(len(self.elements) - 1)

    def _end(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        if tag in HEADING_TAGS and not self._depths[tag]:
            tag = next(
                (heading for heading in HEADING_TAGS if self._depths[heading]), tag
            )
        if depths := self._depths[tag]:
            if tag not in INLINE_TAGS or depths[-1] > self._block_depths[-1]:
                self._close_from(depths[-1])
            else:
                # Closing an inline element does not close the block elements opened inside it.
                depths.pop()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            depths = self._depths[self.elements[self._open.pop()].tag]
            if depths and depths[-1] == len(self._open):
                depths.pop()
        while self._block_depths[-1] >= depth:
            self._block_depths.pop()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if text and not text.isspace():
            self._last = self._open[-1]
            if not self._pieces:
                self._first = self._last
            if self._depths["a"]:
                self._n_linked += len(text)
        elif not self._pieces:
            return
        self._pieces.append(text)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        ancestor = self.common_ancestor(self._first, self._last)
        self.blocks.append(Block(text, ancestor, min(self._n_linked / len(text), 1.0)))
        self._pieces, self._n_linked = [], 0

    def common_ancestor(self, left: int, right: int) -> int:
        """Return the lowest common ancestor of two elements, which may be either of them."""
        while left != right:
            left, right = min(left, right), self.elements[max(left, right)].parent
        return left
